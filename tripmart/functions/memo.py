"""Reusing built column expressions.

Columns are immutable expression trees, and building a large one from Python
costs one gateway call per node.  The fixed expressions of the rules and of
the typed layouts are therefore built once per JVM and argument set.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def _jvm_key():
    sc = SparkContext._active_spark_context
    return id(sc._gateway) if sc is not None else None


def per_jvm(fn):
    """Cache ``fn``'s result per JVM gateway and (hashable) arguments."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        key = (_jvm_key(), args, tuple(sorted(kwargs.items())))
        if key[0] is None:
            return fn(*args, **kwargs)
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        return cache[key]

    return wrapper
