import math
from collections import defaultdict

import numpy as np
import pytest

from subtally.llm.prefix_forest import (
    RecallTarget,
    PrefixForest,
    find_nearest_neighbours,
)
from subtally.llm.queries import embedding_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import read_tables, collect_rows, sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result: list[tuple], vectors: dict[int, np.ndarray]) -> float:
    """Validate the result's ranks and distances, and return recall@10 against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((score, vec_id))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        nearest = ids[
            np.lexsort((ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        ]
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(nearest[nearest != query_id][:10])
        )
    return hits / (10 * len(neighbours_by_query))


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(count // 40, 32))
    return rng.normal(centres[rng.integers(len(centres), size=count)], 0.2)


def test_recall_on_sample_embeddings(spark, large):
    rows = read_tables(large, "embeddings")["embeddings"]
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    result = collect_rows(embedding_neighbours(spark, large))
    assert result == sorted(result)
    assert {row[0] for row in result} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert compute_recall(result, vectors) >= 0.9


@pytest.mark.parametrize(
    "shape", ["clustered", "far_from_the_origin", "of_all_lengths", "flat"]
)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(2)
    points = {
        "clustered": clustered(1500),
        "far_from_the_origin": rng.normal(1000, 1, (1500, 24)),
        "of_all_lengths": rng.normal(size=(1500, 24)) * rng.lognormal(0, 1, (1500, 1)),
        "flat": rng.uniform(size=(1500, 2)),
    }[shape]
    vectors = spark.createDataFrame(enumerate(points.tolist()), SCHEMA)
    result = collect_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id < 320"), shard_rows=300)
    )
    assert (
        len(result) == 3200 and compute_recall(result, dict(enumerate(points))) >= 0.9
    )


def test_search_scans_few_vectors_given_close_neighbours_or_distance_bound():
    points = clustered(8000)
    forest = PrefixForest(points, trees=32, seed=0)
    distant_queries = points[:20, ::-1]
    for queries, max_distance in ((points[:20], math.inf), (distant_queries, 1.5)):
        for query, hashes in zip(queries, forest.hashes(queries)):
            visited = np.zeros(len(points), bool)
            forest.search(query, hashes, RecallTarget(10, 0.95), max_distance, visited)
            assert visited.mean() < 0.05


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 3 == 0 else [float(vec_id), 9.0])
        for vec_id in range(3000)
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = sorted_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 3"), k=3)
    )
    assert result == [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (3, 3, 9, 0.0)]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        *[(2, [4.0, 5.0])] * 2,
        (None, [1.0, 2.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors = spark.createDataFrame([*rows, *enumerate(invalid_embeddings, 10)], SCHEMA)
    vectors = with_conflicting_columns(
        vectors, "shard block length score rank query_id"
    )
    assert sorted_rows(find_nearest_neighbours(vectors, vectors)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_handles_empty_input(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert collect_rows(find_nearest_neighbours(vectors, vectors)) == []
