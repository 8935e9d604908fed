"""Memoize large column expressions to avoid rebuilding them for every micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[Columns](build: Callable[..., Columns]) -> Callable[..., Columns]:
    """Cache the columns returned by ``build``, keyed by the active SparkContext and the call arguments.

    Building an expression takes several Py4J calls per operator.
    """

    @lru_cache
    def cached_build(context: SparkContext | None, *args) -> Columns:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Columns:
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
