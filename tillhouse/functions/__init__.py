"""Column expressions that clean and parse export values. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Builder = TypeVar("Builder", bound=Callable)


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or convert a literal column name to a Column."""
    return value if isinstance(value, Column) else F.col(quote_identifier(value))


def built_once(build: Builder) -> Builder:
    """Memoize an expression builder per Spark application, for calls that pass a column name.

    Building a parser takes hundreds of calls into the JVM, and every run date and micro-batch
    needs the same expressions.
    """

    @lru_cache(maxsize=256)
    def build_cached(_spark_context, name, *args, **kwargs):
        return build(name, *args, **kwargs)

    @wraps(build)
    def wrapper(value, *args, **kwargs):
        if isinstance(value, Column):
            return build(value, *args, **kwargs)
        return build_cached(SparkContext._active_spark_context, value, *args, **kwargs)

    return wrapper
