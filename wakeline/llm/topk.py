"""Exact top-k inner-product search by branch and bound over a vertical layout.

Queries are split into blocks and the corpus into shards. A task holds one block and streams one shard past it in
strips stored dimension by dimension. Scores are accumulated a few dimensions at a time. The dimensions still to
come can add at most the product of the two remaining norms, and pairs that cannot beat their query's k-th score
even so are dropped. Nothing is broadcast, so both sides may be large.

Where a norm exceeds 2^31, sums might not fit 64 bits. There doubles only rule pairs out, and Python's unbounded
integers score the rest.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 2**14
ROWS_PER_SHARD = 2**20

_DIMENSION_BLOCKS = 4
_FIRST_STRIP, _WIDEST_STRIP = 32, 1024
_QUERY_BATCH_SIZE = 128
# Multiplying whole matrices is cheaper than gathering pairs until no more than this share of them survives.
_COMPACTION_THRESHOLD = 0.05
_WIDE_NORM_THRESHOLD = 2.0**31
_EMPTY_SLOT = -(2**63) + 1
_RESULT_SCHEMA = "query_id long, vec_id long, score long, overflow binary"


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Each query's `k` highest integer inner products, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have a `vec_id` and a `vector` of integers; nothing else is read. Ties go to the smaller id, and a
    row with the query's own id is no candidate. Repeated corpus rows each count. Repeated queries count once, and
    different queries with one id share a ranking. A shorter vector is padded with zeros. Rows with a null id,
    vector or component take no part, nor do those with a component that is not finite.

    Integers too large for a long may be given as doubles. A pair whose inner product does not fit a long is
    ranked by its exact value like any other, and has a null `score`.
    """
    queries, corpus = _select_valid_vectors(
        queries, "query"
    ).distinct(), _select_valid_vectors(corpus, "vector")
    blocks = max(1, math.ceil(queries.count() / queries_per_block))
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(cores / blocks), math.ceil(corpus.count() / rows_per_shard))

    def dealt(
        side: DataFrame, own: str, own_count: int, other: str, other_count: int
    ) -> DataFrame:
        return side.select(
            "*",
            F.pmod(F.hash(*side.columns), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
            F.lit(side is queries).alias("is_query"),
        )

    tiles = (
        dealt(queries, "block", blocks, "shard", shards)
        .unionByName(
            dealt(corpus, "shard", shards, "block", blocks), allowMissingColumns=True
        )
        .repartitionById(blocks * shards, F.col("block") * shards + F.col("shard"))
        .sortWithinPartitions(F.desc("is_query"), "vec_id")
    )
    found = tiles.mapInArrow(lambda batches: _search_tile(batches, k), _RESULT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(rows: DataFrame, name: str) -> DataFrame:
    """Each side's vectors get a `name` of their own, because neither longs nor doubles can hold all of the other."""
    if rows.schema["vector"].dataType.simpleString() in (
        "array<float>",
        "array<double>",
    ):
        whole = F.transform(
            F.col("vector").cast("array<double>"), lambda part: part - part % 1
        )
    else:
        whole = F.col("vector").cast("array<long>")
    # NaN compares as greater than any number, so it fails like the infinities.
    finite = F.forall("vector", lambda part: F.abs(part.cast("double")) < math.inf)
    return rows.filter(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), whole.alias(name)
    )


def _search_tile(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The batches hold a block's queries, then a shard's rows by rising id."""
    waiting, search = [], None
    for batch in batches:
        n_queries = batch["is_query"].true_count
        if n_queries:
            waiting.append(batch.slice(0, n_queries))
        if waiting and n_queries < len(batch):
            search = search or TopKSearch(
                *_as_matrix(pa.concat_batches(waiting), "query"), k
            )
            search.scan(*_as_matrix(batch.slice(n_queries), "vector"))
    if search:
        yield search.results()


def _as_matrix(rows: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(rows[name]).to_numpy()
    parts = rows[name].flatten().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), parts.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = parts
    return rows["vec_id"].to_numpy(), matrix


class BlockedVectors:
    """Vectors stored as one matrix per block of dimensions, with the norm that remains after each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        edges = np.linspace(0, vectors.shape[1], _DIMENSION_BLOCKS + 1).astype(int)
        self.blocks = [
            np.ascontiguousarray(vectors.T[start:end], np.float64)
            for start, end in pairwise(edges)
        ]
        masses = [
            *(np.square(block).sum(axis=0) for block in self.blocks),
            np.zeros(len(ids)),
        ]
        self.norms, *self.remaining = np.sqrt(np.cumsum(masses[::-1], axis=0)[::-1])
        self.wide = self.norms.max() > _WIDE_NORM_THRESHOLD


class TopKSearch:
    """The best rows so far for a block of queries. Rows must come by rising id, so that a later tie loses."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Taking the heaviest dimensions first tightens the bounds soonest.
        self._dimensions = np.argsort(
            -np.square(vectors, dtype=np.float64).sum(axis=0), kind="stable"
        )
        groups = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        self._groups = [
            (group, BlockedVectors(ids[group], vectors[group][:, self._dimensions]))
            for group in groups
        ]
        self._query_ids = ids
        self._scores = np.full((len(ids), k), _EMPTY_SLOT)
        self._ids = np.zeros((len(ids), k), np.int64)
        self._strip = _FIRST_STRIP
        self._vacant = _EMPTY_SLOT
        self.pairs_completed = 0

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Strips start narrow, so that there are scores to beat before many pairs are looked at."""
        missing = max(0, len(self._dimensions) - vectors.shape[1])
        vectors = np.pad(vectors, ((0, 0), (0, missing)))[:, self._dimensions]
        start = 0
        while start < len(ids):
            strip = BlockedVectors(
                ids[start : start + self._strip], vectors[start : start + self._strip]
            )
            for group, queries in self._groups:
                if queries.wide or strip.wide:
                    self._widen()
                    query, row, scores = _score_wide_candidates(
                        queries, strip, self._scores[group, -1]
                    )
                else:
                    to_beat = (
                        self._scores[group, -1]
                        .clip(_EMPTY_SLOT, -_EMPTY_SLOT)
                        .astype(np.int64)
                    )
                    query, row, scores = _score_candidates(queries, strip, to_beat)
                other = queries.ids[query] != strip.ids[row]
                self._admit(
                    query[other] + group.start, strip.ids[row[other]], scores[other]
                )
                self.pairs_completed += len(query)
            start, self._strip = start + self._strip, min(
                2 * self._strip, _WIDEST_STRIP
            )

    def _widen(self) -> None:
        """Hold the scores as unbounded integers from now on. No integer can then mark a vacant place."""
        if self._scores.dtype != object:
            self._vacant = -math.inf
            self._scores = np.where(
                self._scores == _EMPTY_SLOT, self._vacant, self._scores.astype(object)
            )

    def _admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        k = self._scores.shape[1]
        query = np.concatenate([np.repeat(changed, k), query])
        ids = np.append(self._ids[changed], ids)
        scores = np.append(self._scores[changed], scores)
        order = np.lexsort((ids, -scores, query))
        best = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self._ids[changed], self._scores[changed] = ids[best], scores[best]

    def results(self) -> pa.RecordBatch:
        filled = np.nonzero(self._scores != self._vacant)
        scores = self._scores[filled]
        beyond = (scores < -(2**63)) | (scores > 2**63 - 1)
        overflow = np.array([_to_sortable_bytes(0)], object).repeat(len(scores))
        overflow[beyond] = np.array(
            [_to_sortable_bytes(score) for score in scores[beyond]], object
        )
        return pa.record_batch(
            {
                "query_id": self._query_ids[filled[0]],
                "vec_id": self._ids[filled],
                "score": pa.array(
                    np.where(beyond, 0, scores).astype(np.int64), mask=beyond
                ),
                "overflow": pa.array(overflow, pa.binary()),
            }
        )


def _to_sortable_bytes(number: int) -> bytes:
    """Bytes that sort as the integers do: the sign and size first, then the digits."""
    size = (number.bit_length() + 7) // 8
    return (2**15 + (size if number > 0 else -size)).to_bytes(2) + (
        number % 256**size
    ).to_bytes(size)


def _score_candidates(
    queries: BlockedVectors, strip: BlockedVectors, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The query, the row and the exact score of every pair that no bound rules out."""
    largest = queries.norms.max() * strip.norms.max()
    exact = np.float64 if largest < 2**52 else np.int64
    # Scores are whole numbers, and the bounds carry rounding errors far below this margin.
    needed = to_beat + 0.5 - 1e-9 * largest
    steps = zip(queries.blocks, strip.blocks, queries.remaining, strip.remaining)
    partial = np.zeros((len(queries.ids), len(strip.ids)), exact)
    for of_queries, of_rows, query_rest, row_rest in steps:
        partial += of_queries.T.astype(exact, copy=False) @ of_rows.astype(
            exact, copy=False
        )
        alive = partial + np.outer(query_rest, row_rest) >= needed[:, None]
        if np.count_nonzero(alive) <= _COMPACTION_THRESHOLD * alive.size:
            break
    query, row = np.divmod(np.flatnonzero(alive), len(strip.ids))
    scores = partial[query, row]
    for of_queries, of_rows, query_rest, row_rest in steps:
        scores += np.einsum(
            "dp,dp->p",
            of_queries[:, query],
            of_rows[:, row],
            dtype=exact,
            casting="unsafe",
        )
        alive = scores + query_rest[query] * row_rest[row] >= needed[query]
        query = query[alive]
        row = row[alive]
        scores = scores[alive]
    return query, row, scores.astype(np.int64)


def _score_wide_candidates(
    queries: BlockedVectors, strip: BlockedVectors, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `_survivors`, for vectors of any norm."""
    of_queries = np.concatenate(queries.blocks).T
    of_rows = np.concatenate(strip.blocks)
    bounds = of_queries @ of_rows + 1e-9 * (np.abs(of_queries) @ np.abs(of_rows))
    # A bound that overflows even a double rules nothing out.
    query, row = np.nonzero(
        np.where(np.isfinite(bounds), bounds, np.inf) > to_beat[:, None]
    )
    left, right = (
        {
            at: list(map(int, side.vectors[at].tolist()))
            for at in np.unique(places).tolist()
        }
        for side, places in ((queries, query), (strip, row))
    )
    scores = [
        sum(map(mul, left[one], right[other]))
        for one, other in zip(query.tolist(), row.tolist())
    ]
    return query, row, np.array(scores, object)
