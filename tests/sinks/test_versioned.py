from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from wakeline.sinks.files import MAX_RETAINED_ENTRIES, ConcurrentWriteError, CommitLog
from wakeline.sinks.versioned import VersionedTable


def test_commit_log_prunes_old_entries_and_stale_readers_see_latest(spark, tmp_path):
    stale_log = CommitLog(spark, tmp_path)
    writer = CommitLog(spark, tmp_path)
    assert stale_log.current() == {}
    stale_log.add({"count": 0})
    for _ in range(3 * MAX_RETAINED_ENTRIES):
        writer.update(lambda entry: {"count": entry["count"] + 1})
    assert stale_log.current() == {"count": 3 * MAX_RETAINED_ENTRIES}
    assert len(list(tmp_path.glob("*.json"))) == 1 + MAX_RETAINED_ENTRIES


def test_commit_log_rejects_conflicting_writes(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError):
        CommitLog(spark, tmp_path).update(
            lambda entry: CommitLog(spark, tmp_path).add({"first": True})
        )


def test_reads_use_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    table.create(spark.range(9))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [(5,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.create(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "disk full").isNull()
            )
        )
    assert_rows_equal(table.read(), [(0,)])


def test_append_skips_replayed_batch(spark, tmp_path):
    for batch_tag, row_id in (("first", 1), ("second", 2), ("second", 2)):
        VersionedTable(spark, tmp_path).append(
            spark.range(row_id, row_id + 1), batch_tag
        )
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [(1,), (2,)])
    assert_rows_equal(VersionedTable(spark, tmp_path).read_last_batch(), [(2,)])


def test_rewrite_preserves_concurrent_appends_but_conflicts_with_another_rewrite(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path)
    table.create(spark.range(1))
    parts = table.parts
    table.append(spark.range(1, 2))
    table.replace(spark.range(7, 8), parts=parts)
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(8, 9), parts=parts)
    assert_rows_equal(table.read(), [(1,), (7,)])


def test_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, partition_by="day")
    table.create(create_df(spark, "day int, value string", [(1, "old"), (2, "old")]))
    table.replace_partitions(
        create_df(spark, "day int, value string", [(2, "new"), (3, "new")])
    )
    assert_rows_equal(table.read(), [(1, "old"), (2, "new"), (3, "new")])


def test_cleanup_deletes_only_retired_parts_written_by_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path).create(spark.range(1))
    (previous_run_part,) = tmp_path.glob("write=*")
    table = VersionedTable(spark, tmp_path, retention=timedelta(0))
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert list(map(Path, table.retired_parts())) == [previous_run_part]
    assert table.read().count() == 3
