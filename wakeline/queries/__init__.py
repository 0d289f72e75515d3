"""Entry points that run each job and report against a directory of tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write return the stored
data and accept a `work_dir` for their tables and checkpoints, which defaults to a new directory in the shared
workspace. When a `work_dir` is reused, a stream resumes from its checkpoint and a batch job updates its tables.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    apply,
    audits,
    batching,
    capture,
    history,
    merges,
    metrics,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            capture,
            apply,
            merges,
            history,
            batching,
            audits,
            metrics,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
