"""Parsers for the model-input line tables.

Each parser takes a DataFrame of ``line_id, file_name, value`` lines and
returns typed rows; ``*_rejects`` functions return the invalid lines with a
reason, for quarantine.  Per-file widths are computed by a small per-file
aggregation joined back on the file name, never by a window over a whole
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.functions import grammar as G
from mlweave.functions.ids import consecutive_ids
from mlweave.functions.vectors import sparse_vector

def measured(per_file: DataFrame) -> DataFrame:
    """Compute a table of one row per file before it is joined.

    Spark then knows its size, and broadcasts it where that is small instead
    of shuffling all lines by their file name, of which there are few.
    """
    table = per_file.persist()
    table.count()
    return table


_EDGE_SPACE = r"\A\s+|\s+\z"
_SPACES = r"\A +| +\z"
_LIBSVM_PAIR = rf"([0-9]+):({G.DECIMAL})"


def _trim_blank(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def _trim_spaces(col: Column) -> Column:
    return F.regexp_replace(col, _SPACES, "")


# ---------------------------------------------------------------- LIBSVM

def _libsvm_classified(lines: DataFrame) -> DataFrame:
    # Blank and comment lines are skipped whatever white space they hold; in
    # the others only spaces may surround the tokens.
    shown = _trim_blank(F.col("value"))
    staged = (lines.where((shown != "") & ~shown.startswith("#"))
              .withColumn("_body", _trim_spaces(F.col("value")))
              .withColumn("_tok", F.split("_body", " +", -1)))
    # Every check is a whole-line regular expression or an array function,
    # so parsing stays in generated code.
    idx = F.regexp_extract_all("_body", F.lit(r" +([0-9]+):"), 1) \
        .try_cast("array<int>")
    vals = F.regexp_extract_all("_body", F.lit(r":(\S+)"), 1) \
        .try_cast("array<double>")
    staged = staged.withColumn("_idx", idx).withColumn("_vals", vals)
    label_ok = G.matches(F.get(F.col("_tok"), 0), G.DECIMAL)
    pairs_ok = G.matches(F.col("_body"), rf"(?:{G.DECIMAL})(?: +{_LIBSVM_PAIR})*")
    typed_ok = (F.col("_idx").isNotNull() & F.col("_vals").isNotNull()
                & (F.size(F.array_compact("_idx")) == F.size("_idx"))
                & (F.size(F.array_compact("_vals")) == F.size("_vals")))
    zero = F.array_contains("_idx", 0)
    increasing = F.col("_idx") == F.array_sort(F.array_distinct("_idx"))
    reason = (F.when(~label_ok, F.lit("bad_label"))
              .when(~(pairs_ok & typed_ok), F.lit("bad_pair"))
              .when(zero, F.lit("index_zero"))
              .when(~increasing, F.lit("not_increasing")))
    return staged.withColumn("reason", reason)


def classify_libsvm(lines: DataFrame) -> DataFrame:
    """Every non-skipped LIBSVM line, parsed: line_id, file_name, value,
    reason (null when valid), label, indices (0-based), vals.

    Jobs write this once and derive the points, the per-file widths and the
    quarantine from the written table, so the line is parsed once.
    """
    c = _libsvm_classified(lines)
    ok = F.col("reason").isNull()
    return c.select(
        "line_id", "file_name", "value", "reason",
        F.when(ok, F.get(F.col("_tok"), 0).try_cast("double")).alias("label"),
        F.when(ok, F.transform("_idx", lambda i: i - 1)).alias("indices"),
        F.when(ok, F.col("_vals")).alias("vals"))


def libsvm_points_from(classified: DataFrame) -> DataFrame:
    """Valid rows of :func:`classify_libsvm` output with ``num_features``,
    the largest 1-based index among the file's valid lines."""
    ok = classified.where(F.col("reason").isNull()).select(
        "line_id", "file_name", "label", "indices", "vals")
    widths = ok.groupBy("file_name").agg(
        F.max(F.coalesce(F.array_max("indices") + 1, F.lit(0)))
        .cast("int").alias("num_features"))
    return ok.join(measured(widths), "file_name").select(
        "line_id", "file_name", "label", "indices", "vals", "num_features")


def libsvm_rejects_from(classified: DataFrame) -> DataFrame:
    """Invalid lines of :func:`classify_libsvm` output with their reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "value", "reason"))


def libsvm_points(lines: DataFrame) -> DataFrame:
    """Valid LIBSVM lines: line_id, file_name, label, indices (0-based),
    vals, num_features (largest 1-based index among the file's valid lines).

    Empty, blank and '#' lines are skipped.
    """
    return libsvm_points_from(classify_libsvm(lines))


def libsvm_rejects(lines: DataFrame) -> DataFrame:
    """Invalid LIBSVM lines: line_id, file_name, value, reason."""
    return libsvm_rejects_from(classify_libsvm(lines))


def libsvm_features(points: DataFrame) -> Column:
    """The sparse ``features`` vector of parsed LIBSVM rows, at the file's
    width."""
    return sparse_vector(F.col("num_features"), F.col("indices"), F.col("vals"))


# ----------------------------------------------------------- dense points

def _with_width(df: DataFrame, fields: str) -> DataFrame:
    """Join each line to its file's usual field count."""
    counted = df.withColumn("_w", F.size(fields))
    return counted.join(measured(G.usual_width(counted, "file_name", "_w")), "file_name")


def _dense_classified(lines: DataFrame, trim_files: tuple[str, ...]) -> DataFrame:
    text = F.when(F.col("file_name").isin(*trim_files),
                  _trim_spaces(F.col("value"))).otherwise(F.col("value"))
    staged = lines.withColumn("_t", text).withColumn("_f", F.split("_t", " ", -1))
    staged = _with_width(staged, "_f")
    reason = (F.when(F.col("value") == "", F.lit("empty"))
              .when(~G.all_fields_match(F.col("_t"), G.DECIMAL), F.lit("bad_number"))
              .when(F.col("_w") != F.col("width"), F.lit("width")))
    return staged.withColumn("reason", reason)


def dense_points(lines: DataFrame, trim_files: tuple[str, ...] = ("gmm.txt",)
                 ) -> DataFrame:
    """Valid space-separated vectors: line_id, file_name, features.

    Lines of ``trim_files`` are trimmed of surrounding spaces first.  A line
    must have the usual field count of its file.
    """
    return (_dense_classified(lines, trim_files)
            .where(F.col("reason").isNull())
            .select("line_id", "file_name",
                    G.to_doubles(F.col("_f")).alias("features")))


def dense_rejects(lines: DataFrame, trim_files: tuple[str, ...] = ("gmm.txt",)
                  ) -> DataFrame:
    """Invalid vector lines with a reason."""
    return (_dense_classified(lines, trim_files)
            .where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "value", "reason"))


# --------------------------------------------------------- labelled points

def _labeled_classified(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), ",", -1)
    staged = (lines.withColumn("_p", parts)
              .withColumn("_f", F.split(F.get(F.col("_p"), 1), " ", -1)))
    staged = _with_width(staged, "_f")
    reason = (F.when(F.col("value") == "", F.lit("empty"))
              .when(F.size("_p") != 2, F.lit("field_count"))
              .when(~G.matches(F.get(F.col("_p"), 0), G.DECIMAL)
                    | ~G.all_fields_match(F.get(F.col("_p"), 1), G.DECIMAL),
                    F.lit("bad_number"))
              .when(F.col("_w") != F.col("width"), F.lit("width")))
    return staged.withColumn("reason", reason)


def labeled_points(lines: DataFrame) -> DataFrame:
    """Valid ``label,f1 f2 ...`` lines: line_id, file_name, label, features."""
    return (_labeled_classified(lines).where(F.col("reason").isNull())
            .select("line_id", "file_name",
                    F.get(F.col("_p"), 0).try_cast("double").alias("label"),
                    G.to_doubles(F.col("_f")).alias("features")))


def weighted_points(lines: DataFrame) -> DataFrame:
    """Valid ``label,feature`` lines: line_id, label, feature, weight = 1."""
    p = F.split(F.col("value"), ",", -1)
    ok = ((F.size(p) == 2) & G.matches(F.get(p, 0), G.DECIMAL)
          & G.matches(F.get(p, 1), G.DECIMAL))
    return lines.where(ok).select(
        "line_id", F.get(p, 0).try_cast("double").alias("label"),
        F.get(p, 1).try_cast("double").alias("feature"), F.lit(1.0).alias("weight"))


# ---------------------------------------------------------- rating triples

def rating_triples(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Strict ``user<sep>item<sep>rating`` lines: exactly three fields,
    integer ids and a decimal rating; anything else gives no row."""
    f = F.split(F.col("value"), sep, -1)
    ok = ((F.size(f) == 3) & G.matches(F.get(f, 0), G.INTEGER)
          & G.matches(F.get(f, 1), G.INTEGER)
          & G.matches(F.get(f, 2), G.DECIMAL))
    return lines.where(ok).select(
        "line_id", F.get(f, 0).try_cast("bigint").alias("user_id"),
        F.get(f, 1).try_cast("bigint").alias("movie_id"),
        F.get(f, 2).try_cast("double").alias("rating")).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


# ------------------------------------------------------------------ edges

def similarity_edges(lines: DataFrame) -> DataFrame:
    """Valid ``src dst weight`` lines with a non-negative weight.

    Self pairs, reversed pairs and repeats are kept as they are.
    """
    f = F.split(F.col("value"), " ", -1)
    ok = ((F.size(f) == 3) & G.matches(F.get(f, 0), G.INTEGER)
          & G.matches(F.get(f, 1), G.INTEGER) & G.matches(F.get(f, 2), G.DECIMAL)
          & F.get(f, 0).try_cast("bigint").isNotNull()
          & F.get(f, 1).try_cast("bigint").isNotNull())
    typed = lines.where(ok).select(
        "line_id", F.get(f, 0).try_cast("bigint").alias("src"),
        F.get(f, 1).try_cast("bigint").alias("dst"), F.get(f, 2).try_cast("double").alias("weight"))
    return typed.where(F.col("weight") >= 0)


# ----------------------------------------------------------------- tokens

def tokens(col: Column) -> Column:
    """Split at every single space; empty tokens between spaces are kept,
    empty tokens at the end dropped, and an empty value gives one empty
    token.  Case, punctuation and accents are kept."""
    return F.when(col == "", F.array(F.lit(""))).otherwise(
        G.split_fields(col, " "))


def token_lines(lines: DataFrame) -> DataFrame:
    """line_id, tokens for every text line."""
    return lines.select("line_id", tokens(F.col("value")).alias("tokens"))


# ------------------------------------------------------------- term counts

def _term_classified(lines: DataFrame) -> DataFrame:
    staged = (lines.withColumn("_t", _trim_spaces(F.col("value")))
              .withColumn("_f", F.split("_t", " ", -1)))
    staged = _with_width(staged, "_f")
    reason = (F.when(~G.all_fields_match(F.col("_t"), G.COUNT), F.lit("bad_number"))
              .when(F.col("_w") != F.col("width"), F.lit("width")))
    return staged.withColumn("reason", reason)


def term_count_docs(lines: DataFrame) -> DataFrame:
    """Valid term-count lines as documents: doc_id (0-based, consecutive in
    line_id order), line_id, counts (doubles)."""
    ok = (_term_classified(lines).where(F.col("reason").isNull())
          .select("line_id", G.to_doubles(F.col("_f")).alias("counts")))
    return consecutive_ids(ok, "line_id", "doc_id").select(
        "doc_id", "line_id", "counts")
