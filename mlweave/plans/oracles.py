"""Reference SQL for the jobs whose results are fully determined.

Each ``sql/<job>.sql`` file states, in plain SQL over the input tables
registered as views under their own names, what the job of the same name
returns.  The test suite runs them in DuckDB and compares.  ``{name}``
placeholders are replaced by the shared fragment ``sql/<name>.sql`` as a
subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENTS = ("current_ratings", "feed_classified", "load_term_count_docs",
              "ratings_current_snapshot",
              "load_labeled_points", "load_weighted_points",
              "load_token_lines")


def _read(name: str) -> str:
    return resources.files("mlweave.plans").joinpath(
        f"sql/{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared fragments filled in."""
    text = _read(name)

    def fill(m: re.Match) -> str:
        return _read(m.group(1)).strip()

    return re.sub(r"\{(" + "|".join(_FRAGMENTS) + r")\}", fill, text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("mlweave.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names
                  if n not in ("current_ratings", "feed_classified"))
