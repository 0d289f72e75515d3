"""Encode positions as sortable strings for stores that cannot compare structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock

# Sorts before every hex digit, so a prefix sorts before any longer value that starts with it.
_VALUE_TERMINATOR = "!"


def sort_key(df: DataFrame, order_columns: Sequence[str]) -> Column:
    """Encode string, timestamp and integer `order_columns` as an order-preserving ASCII key, with nulls first."""
    dtypes = dict(df.dtypes)

    def encode_hex(name: str) -> Column:
        if dtypes[name] == "string":
            return F.concat(F.lit("0"), F.hex(name))
        number = (
            clock.to_micros(F.col(name))
            if dtypes[name] == "timestamp_ntz"
            else F.col(name).cast("bigint")
        )
        return F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")

    return F.concat_ws(
        "",
        *(
            part
            for name in order_columns
            for part in (encode_hex(name), F.lit(_VALUE_TERMINATOR))
        )
    )
