"""Null-safe predicates on the CDC operation type. They never return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.schemas import LIVE_OPERATIONS


def is_delete(column: str = "cdc_operation") -> Column:
    return F.col(column).eqNullSafe("delete")


def is_live(column: str = "cdc_operation") -> Column:
    """Check for an insert, update or replace, excluding tombstones and control events stored as rows."""
    return F.coalesce(F.col(column).isin(*LIVE_OPERATIONS), F.lit(False))
