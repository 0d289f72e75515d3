"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark skips code generation for lambdas. This is useful for long, rarely taken branches, which would
    otherwise make a stage's generated method too large for the JVM to compile.
    """
    return F.transform(F.array(value), func)[0]
