"""Near-duplicate clustering using circulant MinHash, LSH banding and exact Jaccard verification.

One permutation maps a document's shingles onto a ring. A second one, circularly shifted by one more step for each
coordinate, produces the whole signature (C-MinHash; Li and Li, 2022). Documents that match on a band share a
bucket. Buckets are neither expanded into all pairs nor capped:

1. Identical shingle sets are collapsed into one node.
2. Each node is compared with the most central member (the pivot) of each of its buckets, connecting most clusters.
3. Where a bucket still spans several clusters, its members are paired by prefix filtering on their rarest shingles.
   The filter is exact, so it finds the remaining edges while pruning documents that only share a common passage.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wakeline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    rolling_hashes,
    run_starts,
    slice_batches,
    to_python_list,
)
from wakeline.llm.frames import (
    long_id,
    row_key,
    stored,
    materialize_result,
    text_bytes,
    join_doc_results,
)
from wakeline.plans.components import connected_components
from wakeline.plans.joins import lookup_join

_RING_BITS = 22
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Shingles have `shingle_words` words, and `percent` is the minimum Jaccard similarity.

    With the default `bands` and `rows`, a pair at exactly 75% has a one in thirty million chance of sharing no bucket.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    rows: int = 5
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Texts shorter than a shingle yield one; blank texts none."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.sort(
            rolling_hashes(hashes, max(1, min(self.shingle_words, len(words))))
        )
        return shingles[run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        first_perm, shifted_perms = _permutations(self.seed, self.bands * self.rows)
        positions = first_perm[shingles >> np.uint64(64 - _RING_BITS)]
        minima = np.full(shifted_perms.shape[1], 2**_RING_BITS, np.uint32)
        for offset in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                shifted_perms[positions[offset : offset + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each signature and band."""
        factors = np.random.default_rng(self.seed).integers(
            2**64, size=(self.bands, self.rows), dtype=np.uint64
        )
        return (
            ((signatures.reshape(-1, self.bands, self.rows) + np.uint64(1)) * factors)
            .sum(axis=2)
            .view(np.int64)
        )

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        ).cast("long")


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept` for each input row.

    Texts are split on ASCII whitespace, and A to Z are lower-cased. Only `doc_id` and `text` are read. Null or
    blank texts match nothing. Rows are clustered by text alone, even if they share an id, and `kept` is true for
    every row whose id equals its `component_id`. Null ids sort last.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept")
    return _assign_clusters(docs, config).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one unchanged row with the minimum id per cluster, even if `docs` contains duplicate rows."""
    canonical_keys = (
        _assign_clusters(docs, config)
        .filter("row_key = first.row_key")
        .groupBy("doc_id", "row_key")
        .count()
    )
    canonical_docs = join_doc_results(
        docs.select(long_id(), row_key(), F.struct("*").alias("document")),
        canonical_keys,
        "inner",
    )
    deduplicated = canonical_docs.filter("count > 1").dropDuplicates(
        ["doc_id", "row_key"]
    )
    return (
        canonical_docs.filter("count = 1")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `n_shingles`, plus the id and key of its cluster's `first` row."""
    texts = docs.select(long_id(), row_key(), text_bytes())

    def build() -> DataFrame:
        sketches = stored(
            _compute_sketches(texts, config).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "sketches",
        )
        non_empty = sketches.filter("n_shingles > 0")
        nodes = non_empty.groupBy("digest").agg(F.min("row").alias("node"))
        doc_nodes = lookup_join(sketches, nodes, "digest").withColumn(
            "node", F.coalesce("node", "row")
        )
        doc_nodes = stored(doc_nodes.drop("digest", "buckets"), "nodes")
        members = (
            _find_bucket_collisions(non_empty)
            .join(doc_nodes.filter("row = node"), "row")
            .drop("row")
        )
        labelled = _with_component_labels(
            doc_nodes, _link_components(members, texts, config)
        ).drop("row", "node")
        first_row = F.min(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
        ).alias("first")
        return lookup_join(
            labelled, labelled.groupBy("component").agg(first_row), "component"
        ).drop("component")

    return materialize_result(docs.sparkSession, "near-duplicates", build)


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = [
                config.shingles(text) for text in to_python_list(batch["text"])
            ]
            buckets = config.buckets(
                np.array([config.signature(shingles) for shingles in shingle_sets])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest() for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), np.arange(len(shingle_sets) + 1) * config.bands
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_key long, n_shingles long, digest binary, buckets array<long>",
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the (`row`, `bucket`) pairs of buckets with more than one row, and the bucket size as `count`."""
    banded = sketches.select("row", F.explode("buckets").alias("bucket"))
    return lookup_join(
        banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket", "inner"
    )


def _link_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the connected `component` of every `node` in the bucket `members` that has at least one edge."""
    # The set with the most collisions across all its buckets is the closest to the centre of its cluster.
    members = stored(
        members.withColumn("meets", F.sum("count").over(Window.partitionBy("node"))),
        "bucket-members",
    )
    shingle_sets = stored(
        _build_shingle_sets(
            members.select("doc_id", "row_key", "node").distinct(), texts, config
        ),
        "sets",
    )

    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("meets", "node", "n_shingles")).alias("pivot")
    )
    non_pivots = lookup_join(members, pivots, "bucket", "inner").filter(
        "node != pivot.node"
    )
    non_pivots = stored(
        non_pivots.select("bucket", "node", "n_shingles", "pivot"), "pivoted"
    )
    sizes = F.col("n_shingles"), F.col("pivot.n_shingles")
    candidates = non_pivots.filter(config.reached_by(F.least(*sizes), *sizes))
    labels = connected_components(
        _verify_candidate_pairs(
            candidates.select("pivot.node", "node"), shingle_sets, config
        )
    )

    labelled = _with_component_labels(non_pivots.drop("pivot"), labels)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(_has_multiple_components())
        .filter("several")
        .select("bucket")
    )
    unresolved = (
        lookup_join(labelled, mixed_buckets, "bucket", "inner")
        .select("node", "component")
        .distinct()
    )
    unresolved = stored(shingle_sets.join(unresolved, "node"), "undecided-sets")
    extra_edges = _verify_candidate_pairs(
        _prefix_filter_pairs(unresolved, config), unresolved.drop("component"), config
    )
    return connected_components(extra_edges.union(labels))


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = [
                config.shingles(text) for text in to_python_list(batch["text"])
            ]
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(s) for s in shingle_sets]),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    node_texts = join_doc_results(texts, nodes, "inner").select("node", "text")
    return node_texts.dropDuplicates(["node"]).mapInArrow(
        compute_shingles, "node long, shingles array<long>"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    joined = (
        pairs.toDF("a", "b")
        .distinct()
        .join(shingle_sets.toDF("b", "of_b"), "b")
        .join(shingle_sets.toDF("a", "of_a"), "a")
    )
    is_similar = config.reached_by(
        F.size(F.array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b")
    )
    return joined.filter(is_similar).select("a", "b")


def _prefix_filter_pairs(shingle_sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return candidate node pairs from different components, including every pair that meets the threshold.

    Shingles that occur in multiple components are ordered from rare to common. The overlap of two sets is bounded
    by the suffix of either one starting at their first shared shingle, so similar sets must share a prefix shingle.
    """
    postings = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), _has_multiple_components())
        .filter("several")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    ranked = lookup_join(postings, shared_shingles, "shingle", "inner").select(
        *postings.columns, suffix_length.alias("left")
    )
    prefixes = stored(
        ranked.filter(config.reached_by(F.col("left"), F.col("size"), F.col("left"))),
        "set-fronts",
    )

    # The joins below are split so that members of a shingle's largest component are never joined to each other.
    sizes = prefixes.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = lookup_join(prefixes, largest, "shingle", "inner").withColumn(
        "inside", F.col("component") == F.col("largest")
    )
    smaller = flagged.filter(
        config.reached_by(F.col("left"), F.col("size"), F.col("size"))
    ).alias("smaller")
    larger = flagged.alias("larger")
    join_condition = (
        F.expr(
            "smaller.shingle = larger.shingle AND smaller.component != larger.component"
        )
        & (
            F.array("smaller.size", "smaller.node")
            < F.array("larger.size", "larger.node")
        )
        & config.reached_by(
            F.least("smaller.left", "larger.left"),
            F.col("smaller.size"),
            F.col("larger.size"),
        )
    )
    outside_pairs = smaller.filter("NOT inside").join(larger, join_condition)
    inside_pairs = smaller.filter("inside").join(
        larger.filter("NOT inside"), join_condition
    )
    return outside_pairs.select("smaller.node", "larger.node").union(
        inside_pairs.select("smaller.node", "larger.node")
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return lookup_join(df, labels, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("several")


@lru_cache(maxsize=1)
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row `i` holds the second one's value at `i` for every shift."""
    rng = np.random.default_rng(seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(2**_RING_BITS, dtype=np.uint32)) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.append(second_perm, second_perm[: coordinates - 1]), coordinates
    )
