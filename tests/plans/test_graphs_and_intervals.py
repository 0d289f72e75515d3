from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from wakeline.plans.components import connected_components
from wakeline.plans.intervals import build_overlap_edges, find_overlapping_pairs


def _find_connected_components(edges) -> dict[int, int]:
    components: dict[int, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_finds_connected_components_across_many_tasks(spark):
    rng = Random(0)
    path_nodes = rng.sample(range(-200, 200), 400)
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 1150)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *((node, node + 1) for node in range(2000, 2100, 2)),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task=50
    )
    assert_rows_equal(components_df, _find_connected_components(edges).items())


def test_overlaps_match_brute_force_comparison(spark, as_if_large):
    rng = Random(0)
    starts = enumerate(rng.randrange(1500) for _ in range(400))
    rows = [
        (rng.choice("aab"), item, start, start + rng.choice([1, 2, 5, 30]))
        for item, start in starts
    ]
    expected_pairs = [
        (x[1], y[1])
        for x, y in combinations(rows, 2)
        if x[0] == y[0] and x[2] < y[3] and y[2] < x[3]
    ]
    intervals_df = create_df(
        spark, "key string, item bigint, start bigint, end bigint", rows
    )

    item_columns = "earlier.item", "later.item"
    assert_rows_equal(
        find_overlapping_pairs(intervals_df, "key", "item").select(
            F.least(*item_columns), F.greatest(*item_columns)
        ),
        expected_pairs,
    )

    edges = build_overlap_edges(intervals_df, "key", "item").collect()
    assert len(edges) < len(rows)
    assert _find_connected_components(edges) == _find_connected_components(
        expected_pairs
    )


def test_non_overlapping_intervals_are_not_materialized_or_joined(spark, as_if_large):
    adjacent_rows = [("a", item, 10 * item, 10 * item + 10) for item in range(300)]
    intervals_df = create_df(
        spark,
        "key string, item bigint, start bigint, end bigint",
        [*adjacent_rows, ("a", -1, 15, 40)],
    )
    pairs_df = find_overlapping_pairs(intervals_df, "key", "item")
    assert_rows_equal(
        pairs_df.select("earlier.item", "later.item"), [(1, -1), (-1, 2), (-1, 3)]
    )
    assert spark.read.parquet(*pairs_df.inputFiles()).count() == 4
