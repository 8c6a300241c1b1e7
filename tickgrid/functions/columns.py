"""Keeping column expressions that are needed again and again."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Keep what ``build`` gives for its arguments, texts and numbers, for the Spark context.

    Every step of an expression is a call to the JVM. A job planned anew for each
    micro-batch would spend more time on them than on the rows of a small batch.
    """
    kept = lru_cache(maxsize=64)(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: kept(SparkContext.getOrCreate(), *args))
