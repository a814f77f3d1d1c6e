import math

import numpy as np
import pytest

from feedmend.llm import queries
from feedmend.llm.neighbours import InvertedIndex, PermutationIndex
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import read_test_table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def find_exact_neighbours(vectors, query_id):
    distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
    return [
        (vec_id, distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:10]


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30) for _ in range(50)])
    ranks = np.minimum(permutations.argsort(axis=1), 8)
    distances = InvertedIndex(permutations[:, :8], 30).footrule(permutations[0, :8])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [(1, [1.0, 1.0]), (3, [1.0, 2.0]), (2, [2.0, 1.0]), (4, [4.0, 5.0])]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark,
            [*valid_rows * 2, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        ),
        "score",
    )
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 5.0),
    ]


def test_duplicate_vectors_do_not_reduce_recall_across_shards_and_blocks(
    spark, like_a_cluster
):
    vectors = (
        np.random.default_rng(1)
        .normal(1000, 1, (1500, 6))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = PermutationIndex.build(embeddings_df, pivots=200, prefix=40)
    actual = collect_sorted_tuples(
        index.search(
            embeddings_df.filter("vec_id < 30"), wave=32, shard_rows=400, block_rows=10
        )
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(30)
        for rank, hit in enumerate(find_exact_neighbours(vectors, query_id), 1)
    ]
    assert actual == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    assert (
        collect_rows(
            PermutationIndex.build(make_embeddings_df(spark, rows)).search(
                make_embeddings_df(spark, rows)
            )
        )
        == []
    )


def test_recall_on_sample_embeddings(spark, test_data):
    vectors = np.array(
        [row["embedding"] for row in read_test_table(test_data, "embeddings", "sf0.1")]
    )
    expected = {
        (query_id, *hit)
        for query_id in range(0, len(vectors), 100)
        for hit in find_exact_neighbours(vectors, query_id)
    }
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, str(test_data / "sf0.1")),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.95 * len(expected)
