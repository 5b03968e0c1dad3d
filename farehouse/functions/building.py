"""Helpers for building expressions with fewer JVM calls. Each ``Column`` operation costs one."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def array_literal(value: object, data_type: str) -> Column:
    """Convert nested lists to one literal of ``data_type``, such as ``array<array<double>>``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize the column expressions returned by ``build``, per Spark context."""

    @lru_cache(maxsize=1024)
    def cached_build(
        _: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
