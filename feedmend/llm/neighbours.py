"""Approximate nearest neighbour search with a permutation index.

Nearby vectors rank a set of pivots in nearly the same order by distance. Each vector is represented by its
nearest pivots, nearest first, and is added to each pivot's posting list along with that pivot's rank. A
query reads the posting lists of its own pivots, ranks the vectors by Spearman's footrule, and reranks the
top candidates by exact distance (Amato, Gennaro and Savino, "MI-File", 2014).

The index is sharded by id hash rather than by pivot, so popular pivots and duplicate vectors do not cause
skew. Each pair of query block and index shard is searched in one task, which returns only its local top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedmend.llm.batches import lengths_to_offsets, concat_ranges
from feedmend.llm.frames import materialize, sample_per_label

_VECTORS_PER_MATMUL = 512


@dataclass(frozen=True)
class PermutationIndex:
    """Holds the ``pivots`` and the index ``entries``: each vector's ``vec_id``, ``embedding`` and ``nearest_pivots``."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 2048, prefix: int = 128
    ) -> "PermutationIndex":
        """Sample up to ``pivots`` distinct vectors as pivots and index every vector by its ``prefix`` nearest ones.

        A row is skipped if its id or vector is null, or if the vector is all zeros, has a null or
        non-finite component, or does not have the most common length. Other columns are ignored.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common["length"] if most_common else 1
        valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
        sample = sample_per_label(
            valid_vectors.withColumn("label", size("embedding")), "embedding", pivots
        )
        pivot_vectors = np.unique(
            _to_matrix(sample.toArrow()["embedding"], dimensions), axis=0
        ).astype(np.float64)
        prefix = max(1, min(prefix, len(pivot_vectors)))
        return cls(
            pivot_vectors,
            prefix,
            materialize(_with_nearest_pivots(valid_vectors, pivot_vectors, prefix)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        wave: int = 256,
        shard_rows: int = 8192,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding the query's own ``vec_id``.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance in
        double precision. Ties go to the smaller id. Each shard's vectors are scored in footrule order, in
        batches of ``wave``, until a batch no longer improves the result; there is no fixed candidate limit.
        Queries that fail the validation in ``build`` produce no rows, and duplicate ids are deduplicated.
        """
        valid_queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self.pivots.shape[1]
        )
        valid_queries = materialize(
            _with_nearest_pivots(valid_queries, self.pivots, self.prefix)
        )
        partition_counts = {
            "shard": max(1, math.ceil(self.entries.count() / shard_rows)),
            "block": max(1, math.ceil(valid_queries.count() / block_rows)),
        }
        (num_pivots, dimensions), prefix = self.pivots.shape, self.prefix

        def group_by_tile(rows: DataFrame, partition_column: str, replica_column: str):
            partitioned = rows.withColumn(
                partition_column,
                pmod(xxhash64("vec_id"), lit(partition_counts[partition_column])).cast(
                    "int"
                ),
            )
            replicated = partitioned.withColumn(
                replica_column,
                explode(sequence(lit(0), lit(partition_counts[replica_column] - 1))),
            )
            return replicated.withColumn("content", xxhash64("embedding")).groupBy(
                "shard", "block"
            )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _Shard(shard, num_pivots, prefix, dimensions, k).search(
                _deduplicate_by_id(query_block), k, max(wave, k)
            )

        tiles = group_by_tile(valid_queries, "block", "shard").cogroup(
            group_by_tile(self.entries, "shard", "block")
        )
        shard_results = tiles.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(-1, width)


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    """Add ``nearest_pivots``. Centring on the pivot mean keeps dot products accurate for data far from the origin."""
    pivot_mean = pivots.sum(axis=0) / max(1, len(pivots))
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots - pivot_mean)

    @arrow_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        centred_vectors = _to_matrix(embeddings, len(pivot_mean)) - pivot_mean
        centred_pivots = broadcast_pivots.value
        nearest_pivots = np.empty((len(centred_vectors), prefix), np.int32)
        squared_norms = (centred_pivots**2).sum(axis=1)
        for start in range(0, len(centred_vectors), _VECTORS_PER_MATMUL):
            chunk = slice(start, start + _VECTORS_PER_MATMUL)
            distances = squared_norms - 2 * centred_vectors[chunk] @ centred_pivots.T
            top_indices = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            nearest_pivots[chunk] = np.take_along_axis(
                top_indices,
                np.take_along_axis(distances, top_indices, 1).argsort(axis=1),
                1,
            )
        return pa.ListArray.from_arrays(
            np.arange(len(centred_vectors) + 1) * prefix, nearest_pivots.ravel()
        )

    return vectors.withColumn("nearest_pivots", find_nearest_pivots("embedding"))


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    return rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])


class InvertedIndex:
    """Maps each pivot to a posting list of the rows that have it among their nearest pivots, with its rank in each."""

    def __init__(self, nearest_pivots: np.ndarray, num_pivots: int):
        self._count, self._prefix = nearest_pivots.shape
        self._rows, self._ranks = np.divmod(
            np.argsort(nearest_pivots.ravel()).astype(np.int32), self._prefix
        )
        self._sizes = np.bincount(nearest_pivots.ravel(), minlength=num_pivots)
        self._starts = lengths_to_offsets(self._sizes)

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return the query's Spearman footrule distance to each row. Pivots outside a prefix all rank just after it."""
        sizes = self._sizes[query_pivots]
        postings = concat_ranges(self._starts[query_pivots], sizes)
        max_ranks = np.maximum(
            self._ranks[postings], np.repeat(np.arange(self._prefix), sizes)
        )
        distance_reductions = np.bincount(
            self._rows[postings], 2 * (self._prefix - max_ranks), self._count
        )
        return self._prefix * (self._prefix + 1) - distance_reductions


class _Shard:
    """An index shard. Keeps the k + 1 smallest ids per duplicate vector, as the rest cannot be results and would fill batches."""

    def __init__(
        self, rows: pa.Table, num_pivots: int, prefix: int, dimensions: int, k: int
    ):
        rows = _deduplicate_by_id(rows)
        content_hashes = rows["content"].to_numpy()
        order = np.argsort(content_hashes, kind="stable")
        duplicate_ranks = np.arange(len(order)) - np.searchsorted(
            content_hashes[order], content_hashes[order]
        )
        rows = rows.take(np.sort(order[duplicate_ranks <= k]))
        self._prefix = prefix
        self._dimensions = dimensions
        self._ids, self._points, nearest_pivots = self._arrays(rows)
        self._files = InvertedIndex(nearest_pivots, num_pivots)

    def search(self, queries: pa.Table, k: int, wave: int) -> pa.Table:
        query_ids, query_vectors, nearest_pivots = self._arrays(queries)
        results = [
            self._nearest(*query, k, wave)
            for query in zip(query_ids, query_vectors, nearest_pivots)
        ]
        row_indices, scores = (
            np.concatenate(parts)
            for parts in zip((np.empty(0, int), np.empty(0)), *results)
        )
        result_counts = np.array([len(indices) for indices, _ in results], int)
        return pa.table(
            {
                "query_id": np.repeat(query_ids, result_counts),
                "vec_id": self._ids[row_indices],
                "score": scores,
            }
        )

    def _arrays(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _to_matrix(rows["embedding"], self._dimensions).astype(np.float64)
        return (
            rows["vec_id"].to_numpy(),
            vectors,
            _to_matrix(rows["nearest_pivots"], self._prefix),
        )

    def _nearest(
        self,
        query_id: int,
        query_vector: np.ndarray,
        pivots: np.ndarray,
        k: int,
        wave: int,
    ) -> tuple:
        candidates = np.argsort(self._files.footrule(pivots), kind="stable")
        candidates = candidates[self._ids[candidates] != query_id]
        best_indices = candidates[:0]
        best_distances = np.empty(0)
        for start in range(0, len(candidates), wave):
            batch = candidates[start : start + wave]
            row_indices = np.append(best_indices, batch)
            distances = np.append(
                best_distances,
                np.sqrt(((self._points[batch] - query_vector) ** 2).sum(axis=1)),
            )
            top_k = np.lexsort([row_indices, distances])[:k]
            if top_k.max() < len(best_indices):
                break
            best_indices = row_indices[top_k]
            best_distances = distances[top_k]
        return best_indices, best_distances
