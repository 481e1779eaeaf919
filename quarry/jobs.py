"""The named jobs: every public function of ``(spark, base)`` in the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import businesses, court, movies, shows, stocks, tickets, votes

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name to function, for the jobs that read a folder of raw tables."""
    jobs: dict[str, Job] = {}
    for module in (tickets, court, movies, stocks, votes, shows, businesses):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                jobs[name] = fn
    return jobs
