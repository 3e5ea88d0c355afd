"""mlweave: batch machine-learning and rating analytics as Spark jobs.

The package reads raw rating logs, rating feeds, feature files, similarity
graphs and review text from Parquet tables, and turns them into typed
DataFrames, rating summaries, fitted ``pyspark.ml`` models, predictions,
metrics and text reports.  Every job is a DataFrame plan; nothing that grows
with the data passes through the Spark driver.

Layout:

* ``sources``   -- parsers and validators for the raw line tables.
* ``functions`` -- reusable column expressions (number grammar, hashing,
  consecutive ids, vector helpers).
* ``operators`` -- rating-log operators: current snapshot, statistics,
  catalog cleaning, splits, merges.
* ``plans``     -- model workflows: fit, score, evaluate, report, persist.
* ``sinks``     -- text reports and model folders.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__all__ = ["session", "tables"]
