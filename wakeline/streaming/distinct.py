"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.streaming.runner import RunPolicy, run_to_parquet


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream on `keys`, regardless of how far apart the duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so all duplicates of a hot key would be
    shuffled to a single task. To limit this skew, each Arrow batch is deduplicated locally first.
    """
    keys = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        keys
    )


def deduplicate_events(
    records: DataFrame, state_dir: str, run_policy: RunPolicy | None = None
) -> DataFrame:
    """Deduplicate records by player and event id, append them to `<state_dir>/events`, and return that table."""
    events = deduplicate_stream(records, ["id", "event_id"])
    return run_to_parquet(
        events, f"{state_dir}/events", f"{state_dir}/checkpoint", run_policy
    )
