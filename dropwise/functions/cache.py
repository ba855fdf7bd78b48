"""Reuse of built Column expressions within one Spark session.

Building a Column costs a round trip to the JVM per function call; a rule
set of a few hundred calls is built once per session and then shared by
every DataFrame that uses it. Columns are unresolved expressions, so one
Column can appear in any number of plans.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def _session_key() -> int:
    sc = SparkContext._active_spark_context
    return 0 if sc is None else id(sc._jsc)


def session_cached(fn):
    """Memoise a Column-building function per active Spark context."""
    cached = functools.lru_cache(maxsize=None)(lambda key, *args: fn(*args))

    @functools.wraps(fn)
    def wrapper(*args):
        return cached(_session_key(), *args)

    return wrapper
