from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import EPOCH, at, create_df, record
from wakeline.jobs import exports
from wakeline.operators import batching
from wakeline.queries.batching import microbatch_size_or_time
from wakeline.schemas import EVENT_ORDER, STAGED_RECORDS
from wakeline.sources.tables import read_table

FLUSH_INTERVAL = timedelta(milliseconds=500)


class ReferenceBatcher:
    """Reference implementation of size-or-time flushing that processes records and timer ticks sequentially."""

    def __init__(self, size: int):
        self.size = size
        self.buffer = []
        self.flushes = []
        self.next_tick = None

    def receive(self, timestamp, delivery_id) -> None:
        self.tick_until(timestamp)
        self.next_tick = (
            timestamp - (timestamp - EPOCH) % FLUSH_INTERVAL + FLUSH_INTERVAL
        )
        self.buffer.append(delivery_id)
        if len(self.buffer) == self.size:
            self.flush(timestamp, "size")

    def tick_until(self, timestamp) -> None:
        while self.buffer and self.next_tick <= timestamp:
            if (
                not self.flushes
                or self.next_tick - self.flushes[-1][0] >= FLUSH_INTERVAL
            ):
                self.flush(self.next_tick, "time")
            self.next_tick += FLUSH_INTERVAL

    def flush(self, timestamp, trigger: str) -> None:
        self.flushes.append(
            (timestamp, trigger, len(self.buffer), self.buffer[0], self.buffer[-1])
        )
        self.buffer = []


def _simulate_flushes(records, size: int) -> list[tuple]:
    arrivals = sorted(
        set(map(itemgetter("worker_id", "received_at", "delivery_id"), records))
    )
    flushes = []
    for worker_id, worker_arrivals in groupby(arrivals, itemgetter(0)):
        batcher = ReferenceBatcher(size)
        for _, received_at, delivery_id in worker_arrivals:
            batcher.receive(received_at, delivery_id)
        batcher.tick_until(batcher.next_tick + FLUSH_INTERVAL)
        flushes += [
            (worker_id, batch_no, *flush)
            for batch_no, flush in enumerate(batcher.flushes, start=1)
        ]
    return flushes


@pytest.mark.parametrize("size", [1, 4, 9])
def test_batch_by_size_or_time_matches_reference_batcher(spark, as_if_large, size):
    rng = Random(size)
    arrival_seconds = [
        rng.randrange(150) / 2 + rng.choice([0, 0, 0.1, 0.499999]) for _ in range(1200)
    ]
    rows = [
        record(i, received_at=at(seconds), worker_id=rng.choice([0, 0, 0, 1]))
        for i, seconds in enumerate(arrival_seconds + [20.0] * 300 + [40.25] * 601)
    ]
    batches_df = batching.batch_by_size_or_time(
        create_df(spark, STAGED_RECORDS, rows + rows[::5]), size, FLUSH_INTERVAL
    )
    assert_rows_equal(batches_df, _simulate_flushes(rows, size))


def test_query_matches_reference_batcher_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = _simulate_flushes(
        read_table(spark, data_dir, "staged_records").collect(), 1000
    )
    assert_rows_equal(microbatch_size_or_time(spark, data_dir), expected)


def test_export_lanes_balances_load_and_preserves_per_player_order(
    spark, tmp_path, as_if_large
):
    rng = Random(0)
    player_ids = (
        ["hot"] * 600
        + [f"busy{i}" for i in range(12)] * 80
        + [f"p{i}" for i in range(400)]
    )
    rows = [
        record(i, player_id, cdc_timestamp=at(rng.randrange(50)))
        for i, player_id in enumerate(player_ids)
    ]
    routed_rows = exports.export_lanes(
        create_df(spark, STAGED_RECORDS, rows + rows[::7]), str(tmp_path)
    ).collect()

    assert len({(row.id, row.lane) for row in routed_rows}) == len(set(player_ids))
    rows_per_lane = Counter(row.lane for row in routed_rows if row.id != "hot")
    assert (
        set(rows_per_lane) <= set(range(10))
        and max(rows_per_lane.values()) <= len(rows) / 5
    )

    written_rows = [
        row
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    rows_by_player = groupby(
        sorted(rows, key=itemgetter("id", *EVENT_ORDER)), itemgetter("id")
    )
    expected = [
        (row["delivery_id"], seq_no)
        for _, player_rows in rows_by_player
        for seq_no, row in enumerate(player_rows, start=1)
    ]
    assert [
        (row["delivery_id"], row["seq_no"])
        for row in sorted(written_rows, key=itemgetter("id"))
    ] == expected
