import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df, player, record
from wakeline.operators import merge
from wakeline.plans.spans import compute_time_spans
from wakeline.schemas import EVENT_ORDER, PLAYERS, STAGED_RECORDS
from wakeline.sinks.folded import UpsertTable, AppendOnlyTable
from wakeline.sinks.players import DuplicateKeyError, PlayersTable

SECONDS_PER_DAY = 86_400


def test_upsert_result_is_unaffected_by_batch_order_replay_and_compaction(
    spark, tmp_path, awkward
):
    players_df = create_df(spark, PLAYERS, awkward["players"])
    records = awkward["staged_records"]
    table = PlayersTable(spark, tmp_path, EVENT_ORDER, max_parts=3)
    table.create(players_df)
    for batch_index in (3, 0, 2, 0, 1):
        table.upsert(create_df(spark, STAGED_RECORDS, records[batch_index::4]))
        assert len(table.table.parts) <= 3
    expected = merge.upsert(
        players_df, create_df(spark, STAGED_RECORDS, records)
    ).collect()
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert len(table.table.parts) == 1
    assert_rows_equal(table.read(), expected)


def test_create_rejects_duplicate_ids(spark, tmp_path):
    table = PlayersTable(spark, tmp_path)
    with pytest.raises(DuplicateKeyError):
        table.create(create_df(spark, PLAYERS, [player("a"), player("a", score=2)]))
    assert not table.exists()


def test_rewrite_rejects_duplicate_ids_and_preserves_concurrent_upserts(
    spark, tmp_path
):
    table = PlayersTable(spark, tmp_path)
    table.create(create_df(spark, PLAYERS, [player("a"), player("b")]))
    snapshot = table.snapshot()
    table.upsert(create_df(spark, STAGED_RECORDS, [record(1, "a")]))
    with pytest.raises(DuplicateKeyError, match="'a' occurs 2 times"):
        table.rewrite(snapshot, snapshot.states.union(snapshot.states))
    table.rewrite(
        snapshot,
        merge.overwrite_values(
            snapshot.states, snapshot.rows.replace("stored", "rewritten")
        ),
    )
    assert_rows_equal(
        table.read().select("id", "username"), [("a", "name1"), ("b", "rewritten")]
    )


def test_compaction_preserves_deletes_without_rewriting_large_base_part(
    spark, tmp_path
):
    def create_values_df(*pairs):
        return create_df(spark, "id bigint, value string", pairs)

    table = UpsertTable(spark, tmp_path, ["id"], max_parts=3)
    table.create(spark.range(50_000).selectExpr("id", "'base' AS value"))
    (base_part,) = table.table.parts
    table.upsert(
        create_values_df((1, "replaced")),
        removing=create_values_df((0, "base"), (1, "base")),
    )
    for value in ("first", "second", "third"):
        table.upsert(create_values_df((2, value)))
    assert table.table.parts[0] == base_part and len(table.table.parts) == 3
    assert_rows_equal(
        table.read().filter("id < 4"), [(1, "replaced"), (2, "third"), (3, "base")]
    )


def test_append_only_table_reads_only_days_that_overlap_batch(spark, tmp_path):
    def create_times_df(*seconds):
        return create_df(
            spark,
            "time timestamp_ntz, note string",
            [(at(offset), None) for offset in seconds],
        )

    table = AppendOnlyTable(spark, tmp_path, create_times_df().schema, timed_by="time")
    assert table.read().isEmpty()
    table.add(
        create_times_df(
            -30_000 * SECONDS_PER_DAY, 0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY
        )
    )
    batch_df = create_times_df(
        -30_000 * SECONDS_PER_DAY,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        SECONDS_PER_DAY + 1,
    )
    assert len(table.stored(compute_time_spans(batch_df, "time")).inputFiles()) == 2
    assert_rows_equal(table.unseen(batch_df), [(at(SECONDS_PER_DAY + 1), None)])
