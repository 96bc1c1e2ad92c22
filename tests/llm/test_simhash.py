import random

import pytest

from respframe.llm import queries
from respframe.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    segment_probes,
    simhash_groups,
)
from tests.comparison import to_sorted_tuples
from tests.llm.helpers import EDGE_CASE_ROWS, rows_of, simhash, simhash_components


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(0, 3), (3, 4), (4, 2), (4, 3), (7, 3)]
)
def test_probes_cover_differences_at_max_hamming_distance(max_distance, n_segments):
    probes = segment_probes(max_distance, n_segments)
    rng = random.Random(0)
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(diff_bits >> shift & mask == flip for shift, mask, flip in probes)


def test_segment_count_decreases_with_corpus_size():
    assert [
        choose_segment_count(n, 4) for n in (0, 10**6, 10**9, 10**10, 10**11)
    ] == [3, 3, 3, 2, 2]


@pytest.mark.parametrize("n_segments", [None, 2])
def test_dense_near_duplicate_cluster_matches_brute_force(frame, n_segments):
    rng = random.Random(1)
    words = [f"word{rng.random()}" for _ in range(120)]
    texts = []
    for _ in range(500):
        mutated_words = list(words)
        for _ in range(rng.randint(0, 4)):
            mutated_words[rng.randrange(120)] = f"other{rng.random()}"
        texts.append(" ".join(mutated_words))
    fingerprints = {doc_id: simhash(text) for doc_id, text in enumerate(texts)}
    expected = simhash_components(fingerprints)
    assert 20 < len(set(expected.values())) < 400
    groups = simhash_groups(
        frame("doc_id long, text string", enumerate(texts)),
        n_segments=n_segments,
        block_rows=8,
    )
    assert to_sorted_tuples(groups, "doc_id", "component_id") == sorted(
        expected.items()
    )


def test_query_matches_brute_force(spark, learnable_dir, documents):
    fingerprints = {doc["doc_id"]: simhash(doc["text"]) for doc in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in simhash_components(fingerprints).items()
    ]
    assert to_sorted_tuples(queries.simhash_duplicates(spark, learnable_dir)) == sorted(
        expected
    )


def test_edge_case_rows(awkward_docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    component_ids = simhash_components(
        {doc_id: value for doc_id, value in fingerprints if doc_id is not None}
    )
    actual = [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in simhash_groups(awkward_docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        [(*row, component_ids.get(row[0])) for row in fingerprints], key=repr
    )
    expected = {row for row in rows_of(awkward_docs) if row[0] not in (2, 3, 5)}
    assert rows_of(drop_near_duplicates(awkward_docs)) == sorted(expected, key=repr)


def test_empty_input(no_docs):
    assert simhash_groups(no_docs).collect() == []
