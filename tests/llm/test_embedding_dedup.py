import math

import numpy as np
import pytest

from respframe.llm import queries
from respframe.llm.embedding_dedup import embedding_groups
from respframe.llm.stable_hashing import HashFamily, Projector
from tests.comparison import to_sorted_tuples
from tests.llm.helpers import components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(ids, vectors):
    unit_vectors = l2_normalize(np.array(vectors, np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)])
    return sorted(
        (id_, int(degree), roots[id_], roots[id_] == id_)
        for id_, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_links_and_components_match_brute_force(frame, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(3, 24)))
    angles = 0.4 * np.arange(8)[:, None]
    vectors = np.concatenate(
        [
            centroids[0] + 0.025 * rng.normal(size=(200, 24)),
            centroids[1] + 0.07 * rng.normal(size=(120, 24)),
            np.tile(centroids[2], (60, 1)),
            centroids[2] * [[0.5], [1e20]],
            np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
            rng.normal(size=(200, 24)),
        ]
    ).astype(np.float32)
    ids = (7 * rng.permutation(len(vectors)) - 50).tolist()
    embeddings_df = frame(
        "vec_id long, embedding array<float>", zip(ids, vectors.tolist())
    )
    assert to_sorted_tuples(
        embedding_groups(embeddings_df, recall=1 - 1e-7, block_rows=48)
    ) == brute_force_dedup(ids, vectors)


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**9])
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(1500, 64)))
    unrelated = rng.normal(size=(1500, 64))
    similar = 0.9 * anchors + math.sqrt(0.19) * l2_normalize(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    family = HashFamily.tuned(n_vectors, 0.9, 0.999, seed=13)
    projector = Projector(family, 64)

    def passes_sketch_filter(candidates):
        differing_bits = (
            projector.sketches(anchors) ^ projector.sketches(candidates)
        ).view(np.uint64)
        return np.bitwise_count(differing_bits).sum(axis=1) <= family.sketch_tolerance

    assert (
        (projector.cells(anchors) == projector.cells(similar)).any(axis=1)
        & passes_sketch_filter(similar)
    ).mean() >= 0.995
    assert (
        projector.cells(anchors) == projector.cells(l2_normalize(unrelated))
    ).mean() < 0.02
    assert passes_sketch_filter(l2_normalize(unrelated)).mean() < 0.002


def test_invalid_vectors_have_no_links(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = frame(
        "vec_id long, embedding array<double>, n_links string, id string",
        [(*row, "x", "y") for row in rows],
    )
    assert to_sorted_tuples(embedding_groups(embeddings_df)) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 22))],
    ]


def test_similarity_threshold_is_an_inclusive_lower_bound(frame):
    # The second vector has norm 10, so its cosine similarity with the first is exactly 0.9 in floating point.
    vectors = [[1.0, 0, 0, 0], [9.0, 3, 3, 1], [9.0, -3, -3, -1.000001]]
    groups_df = embedding_groups(
        frame("vec_id long, embedding array<double>", enumerate(vectors))
    )
    assert to_sorted_tuples(groups_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_duplicates_are_grouped_regardless_of_signed_zeros(frame):
    vectors = [[1.0, 0.0], [1.0, -0.0], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0], [1.0, 0.0]]
    groups_df = embedding_groups(
        frame("vec_id long, embedding array<float>", enumerate(vectors))
    )
    expected = [(0, 2, 0), (1, 2, 0), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 2, 0)]
    assert to_sorted_tuples(groups_df, "vec_id", "n_links", "component_id") == expected


def test_handles_empty_input(frame):
    assert (
        embedding_groups(frame("vec_id long, embedding array<float>", [])).collect()
        == []
    )


def test_query_matches_brute_force_with_injected_near_duplicates(
    spark, frame, learnable_dir, tmp_path
):
    rows = spark.read.parquet(f"{learnable_dir}/embeddings.parquet").collect()
    originals = l2_normalize(np.array([row.embedding for row in rows]))
    noise = (
        l2_normalize(np.random.default_rng(3).normal(size=originals[:100].shape))
        * np.linspace(0, 0.7, 100)[:, None]
    )
    vectors = np.concatenate([originals, originals[:100] + noise]).astype(np.float32)
    embeddings_df = frame(
        "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force_dedup(range(len(vectors)), vectors)
    assert (
        to_sorted_tuples(queries.embedding_duplicates(spark, str(tmp_path))) == expected
    )
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 100
