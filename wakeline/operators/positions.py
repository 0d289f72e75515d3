"""Positions in the change stream."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Position(NamedTuple):
    """An event's position in the change stream. Positions sort the same way in Python and Spark."""

    cluster_t: int
    cluster_i: int
    event_id: str

    @classmethod
    def of_row(cls) -> Column:
        """Return an envelope's position as a struct column."""
        return F.struct(*cls._fields)

    def precedes_row(self) -> Column:
        """Return a predicate that matches envelopes strictly after this position.

        The separate condition on the seconds lets Spark filter out older events before parsing them.
        """
        seconds, ordinal = (
            F.lit(value).cast("bigint") for value in (self.cluster_t, self.cluster_i)
        )
        same_second = F.col("cluster_t") == seconds
        later_ordinal = F.col("cluster_i") > ordinal
        later_id = (F.col("cluster_i") == ordinal) & (F.col("event_id") > self.event_id)
        return (F.col("cluster_t") >= seconds) & (
            ~same_second | later_ordinal | later_id
        )


def get_current_position(tokens: DataFrame) -> Position | None:
    """Return the position of the most recently saved resume token, even if an earlier token is further ahead."""
    latest = tokens.orderBy(F.desc("save_no")).select(*Position._fields).first()
    return Position(*latest) if latest else None
