"""Approximate nearest neighbour search using an LSH Forest (Bawa, Condie and Ganesan, 2005)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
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

from subtally.llm.frames import deduplicate_by_key, materialize
from subtally.llm.words import concat_ranges

HASH_BITS = 32
MIN_SHARDS = 4
MATMUL_BATCH_ROWS = 1024

NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class RecallTarget(NamedTuple):
    """Target probability (``recall``) of finding each of a query's ``k`` nearest neighbours."""

    k: int
    recall: float


class PrefixForest:
    """LSH index for one shard, storing the sorted hashes of its vectors for each tree.

    Each hash bit records which side of a random hyperplane a vector lies on. Hyperplanes capture
    only angles, so vectors are first projected stereographically onto a sphere, where nearby points
    have small angles. All trees share one array, with the tree index in the bits above the hash.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.vectors, self.trees = vectors, trees
        self.centre = vectors.mean(axis=0)
        norms = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = np.median(norms) or 1.0
        self.least_norm = norms.min() / self.radius
        shape = (vectors.shape[1] + 1, trees * HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self.hashes(vectors).ravel()
        order = np.argsort(hashes)
        self.sorted_hashes = hashes[order]
        self.rows = (order // trees).astype(np.int32)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per vector and one column per tree."""
        scaled = (vectors - self.centre) / self.radius
        squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
        projected = (
            np.hstack([2 * scaled, squared_norms - 1]) / (squared_norms + 1)
        ).astype(np.float32)
        packed_bits = [
            np.packbits(
                projected[start : start + MATMUL_BATCH_ROWS] @ self.planes > 0, axis=1
            )
            for start in range(0, len(projected), MATMUL_BATCH_ROWS)
        ]
        return np.vstack(packed_bits).view(">u4") | np.arange(self.trees) << HASH_BITS

    def search(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        target: RecallTarget,
        max_distance: float,
        seen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest rows found and their distances, skipping rows marked in ``seen``.

        The search starts at the longest prefix the query shares with any vector, then shortens it
        one bit at a time across all trees, marking compared rows in ``seen`` in place. It stops once
        it has as many candidates as trees and meets the ``target`` recall for vectors that are
        within ``max_distance`` and no farther than the current k-th neighbour.
        """
        best_rows = np.empty(0, np.int32)
        distances = np.empty(0)
        for depth in range(self._longest_prefix(hashes), -1, -1):
            bucket_width = 2 ** (HASH_BITS - depth)
            bucket_starts = hashes - hashes % bucket_width
            low, high = self.sorted_hashes.searchsorted(
                [bucket_starts, bucket_starts + bucket_width]
            )
            is_candidate = np.zeros_like(seen)
            is_candidate[
                self.rows[concat_ranges(low, high - low)] if depth else slice(None)
            ] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            new_distances = np.sqrt(
                np.square(self.vectors[new_rows] - query).sum(axis=1)
            )
            best_rows = np.append(best_rows, new_rows)
            distances = np.append(distances, new_distances)
            top_k = np.lexsort((best_rows, distances))[: target.k]
            best_rows = best_rows[top_k]
            distances = distances[top_k]
            if len(best_rows) == target.k and np.count_nonzero(seen) >= self.trees:
                collision_prob = self._bit_agreement(
                    query, min(max_distance, distances[-1])
                )
                if (1 - collision_prob**depth) ** self.trees <= 1 - target.recall:
                    break
        return best_rows, distances

    def _longest_prefix(self, hashes: np.ndarray) -> int:
        positions = self.sorted_hashes.searchsorted(hashes)
        adjacent_hashes = self.sorted_hashes.take(
            [positions - 1, positions], mode="clip"
        )
        return HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()

    def _bit_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability within ``distance``."""
        query_norm = np.linalg.norm(query - self.centre) / self.radius
        scaled_distance = distance / self.radius
        min_neighbour_norm = max(self.least_norm, query_norm - scaled_distance)
        half_chord = (
            scaled_distance
            / math.hypot(1, query_norm)
            / math.hypot(1, min_neighbour_norm)
        )
        return 1 - 2 * math.asin(min(1, half_chord)) / math.pi


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding the query's own id.

    Both tables have ``vec_id`` and ``embedding``. Every vector is indexed. Vectors are
    hash-partitioned by id into shards of about ``shard_rows``, so duplicate embeddings cannot skew
    a shard, and each shard's forest is searched with all queries, in blocks of the same size. The
    first pass stays near the leaves to get an upper bound on each query's k-th neighbour distance.
    The second widens the search until each true neighbour is found with probability at least
    ``recall``. Better-separated neighbours therefore need fewer comparisons, even in shards that
    contain none of them.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite value. Rows are deduplicated by id, keeping the greatest vector. Vectors of
    different dimensions are never compared. Other columns are ignored.
    """
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
    num_shards = max(MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / shard_rows))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return NEIGHBOURS_SCHEMA.empty_table()
        (ids, shard_vecs), (query_ids, query_vecs) = _unpack_vectors(
            shard.sort_by("vec_id")
        ), _unpack_vectors(block)
        forest = PrefixForest(shard_vecs, trees, seed)
        bounds = block["reach"].to_numpy()
        rows, scores = zip(
            *(
                forest.search(
                    query, hashes, RecallTarget(k, recall), bound, seen=ids == query_id
                )
                for query_id, query, hashes, bound in zip(
                    query_ids, query_vecs, forest.hashes(query_vecs), bounds
                )
            )
        )
        query_ids = np.repeat(query_ids, list(map(len, rows)))
        return pa.table(
            [query_ids, ids[np.concatenate(rows)], np.concatenate(scores)],
            NEIGHBOURS_SCHEMA,
        )

    def find_top_k(query_df: DataFrame) -> DataFrame:
        group_keys = ("shard", "block", "length")
        left = vectors.withColumn("shard", _hash_bucket(num_shards)).withColumn(
            "block", _explode_buckets(num_blocks)
        )
        right = query_df.withColumn("block", _hash_bucket(num_blocks)).withColumn(
            "shard", _explode_buckets(num_shards)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            left.groupBy(*group_keys)
            .cogroup(right.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )

    kth_neighbours = find_top_k(queries.withColumn("reach", lit(0.0))).filter(
        col("rank") == k
    )
    distance_bounds = materialize(
        kth_neighbours.select("query_id", "score").toDF("vec_id", "reach"), "reaches"
    )
    return find_top_k(
        queries.join(distance_bounds, "vec_id", "left").fillna(math.inf, "reach")
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    df = df.select(col("vec_id").cast("long"), vector.cast("array<double>"))
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    df = df.filter(is_finite & exists(vector, lambda x: x != 0))
    return deduplicate_by_key(df, "vec_id", "embedding").withColumn(
        "length", size(vector)
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
