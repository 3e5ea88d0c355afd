"""Every job of the package by name, for the command line and for callers
that pick jobs from configuration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mlweave.plans import (als, clustering, feed, inspection, loaders, ratings,
                           recommend, reviews, round_trip, supervised, text,
                           training_metrics, trees, tuning)
from mlweave.streaming import feed_streams, scoring

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name -> function taking (spark, source_dir)."""
    modules = [ratings, feed, loaders, als, supervised, trees, clustering,
               text, round_trip, inspection, recommend, reviews, tuning,
               training_metrics, feed_streams, scoring]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
