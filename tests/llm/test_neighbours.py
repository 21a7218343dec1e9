import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_df, read_sample_column
from tillstream.llm import queries
from tillstream.llm.dimension_scan import VectorPage, TopKScan
from tillstream.llm.neighbours import SearchSettings, VectorIndex

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, 1)
        ]
    return rows


def measure_recall(result_df, vectors: dict, k: int) -> float:
    """Return recall@k, asserting that every query has ``k`` correctly ordered neighbours with exact scores."""
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k
    )
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == sorted(row[:2] for row in ground_truth)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    exact_scores = [np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    return len(
        {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, dimensions))
    return centroids[rng.integers(30, size=count)] + 0.5 * rng.standard_normal(
        (count, dimensions)
    )


def test_scan_prunes_most_blocks_and_maintains_recall():
    matrix = make_clustered_vectors(4096, 128)
    rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((128, 128))).Q
    scan = TopKScan(VectorPage.of(np.arange(50), matrix[:50], rotation, 16), 10, 2.1)

    for ids in np.split(np.arange(4096), 32):
        scan.visit(VectorPage.of(ids, matrix[ids], rotation, 16), np.arange(50))

    ground_truth = brute_force_knn(dict(enumerate(matrix)), range(50), 10)
    assert sum(
        vec_id in scan.ids[query_id] for query_id, _, vec_id, _ in ground_truth
    ) >= 0.99 * len(ground_truth)
    assert scan.blocks_read < 0.3 * 50 * 4096 * 8


def test_maintains_recall_with_varying_norms_and_duplicate_vectors(spark):
    matrix = make_clustered_vectors(1500, 20) * np.random.default_rng(3).lognormal(
        0, 0.5, (1500, 1)
    )
    matrix[::3] = 3 * matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = create_df(spark, vectors.items(), SCHEMA)
    index = VectorIndex(
        embeddings,
        SearchSettings(sample_rows=500, shard_numbers=32 * 100, block_queries=30),
    )

    result_df = index.search(embeddings.where("vec_id % 20 = 0"), 20)

    recall = measure_recall(result_df, vectors, 20)
    assert recall >= 0.9 and index.recall(
        result_df, embeddings.where("vec_id % 20 = 0"), 20
    ) == pytest.approx(recall)
    shard_sizes = (
        index.pages.selectExpr("shard", "length(ids) / 8 AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert (
        sum(size for _, size in shard_sizes) == 1500
        and max(size for _, size in shard_sizes) < 150
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        -20: [-1.0, 2.0],
        3: [0.5, 0.5],
        4: [0.5, 0.5],
        5: [-3.0, 0.0],
        6: [2.0, 0.0],
    }
    invalid_rows = [
        (20, None),
        (40, [0.0, 0.0]),
        (7, []),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    rows = [
        *(valid_vectors | {6: [2.0]}).items(),
        *invalid_rows,
        (None, [9.0, 9.0]),
        (3, [0.5, 0.5]),
    ]
    embeddings = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS score", "NULL AS shard", "1 AS list_no"
    )

    result_df = VectorIndex(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), 20, probes=1
    )

    assert_rows_equal(result_df, brute_force_knn(valid_vectors, [0, -20], 20))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = create_df(spark, rows, SCHEMA)

    assert VectorIndex(embeddings).search(embeddings, 20).isEmpty()


def test_query_meets_recall_target(spark, larger_archive):
    result_df = queries.nearest_embeddings(spark, larger_archive)

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        measure_recall(
            result_df,
            read_sample_column(larger_archive, "embeddings", "vec_id", "embedding"),
            20,
        )
        >= 0.93
    )
