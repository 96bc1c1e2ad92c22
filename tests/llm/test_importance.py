import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from respframe.llm import queries
from respframe.llm.importance import (
    ImportanceModel,
    NgramProfile,
    importance_ranking,
    resample,
)
from respframe.llm.ngram_hashing import NgramHasher
from tests.llm.helpers import EDGE_CASE_ROWS, rows_of

TEXTS_SCHEMA = "doc_id long, text string"


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_buckets(text, max_words=3):
    words = reference_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_ranking(docs, targets, percent=5, min_words=20):
    buckets_per_doc = [reference_buckets(text) for _, text in docs]
    raw_counts = Counter(b for buckets in buckets_per_doc for b in buckets)
    target_counts = Counter(b for t in targets for b in reference_buckets(t))
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    rows = []
    for (doc_id, text), buckets in zip(docs, buckets_per_doc):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        log_weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append(
            [
                doc_id,
                len(buckets),
                log_weight,
                log_weight + gumbel_noise,
                None,
                len(reference_words(text)),
            ]
        )
    eligible = sorted(
        (r for r in rows if r[5] >= min_words),
        key=lambda r: (-r[3], r[0] is not None, r[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aZ9 _\0\nÉ世", max_size=30), max_size=6),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_ngrams_respect_text_boundaries_for_any_window_size(
    texts, max_words, window_bytes
):
    chunks = NgramHasher(10_000, max_words, window_bytes).ngrams(
        pa.array([t.encode() for t in texts], pa.binary())
    )
    actual = [
        pair
        for chunk in chunks
        for pair in zip(chunk.row.tolist(), chunk.bucket.tolist())
    ]
    assert sorted(actual) == sorted(
        (row, b)
        for row, text in enumerate(texts)
        for b in reference_buckets(text, max_words)
    )


def test_importance_query_matches_reference(spark, learnable_dir, documents):
    targets = pq.read_table(os.path.join(learnable_dir, "benchmark.parquet"))[
        "text"
    ].to_pylist()
    expected = reference_ranking(
        [(doc["doc_id"], doc["text"]) for doc in documents], targets
    )
    assert rows_of(queries.benchmark_like_documents(spark, learnable_dir)) == expected


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_edge_case_ranking_matches_reference(awkward_docs, frame, percent):
    targets = ["five WORDS here", None, "x" * 300_000 + " y"]
    model = ImportanceModel.fit(
        awkward_docs, frame("text string", [(text,) for text in targets])
    )
    expected = reference_ranking(
        [row[:2] for row in EDGE_CASE_ROWS], targets, percent, min_words=0
    )
    assert (
        rows_of(importance_ranking(awkward_docs, model, percent / 100, min_words=0))
        == expected
    )


def test_breaks_ties_by_smallest_id(frame):
    docs = [(doc_id, "one text") for doc_id in range(4000)]
    docs_df = frame(TEXTS_SCHEMA, docs)
    ranked = rows_of(
        importance_ranking(
            docs_df, ImportanceModel.fit(docs_df, docs_df), 0.29, min_words=2
        )
    )
    assert ranked == reference_ranking(docs, ["one text"] * 4000, 29, min_words=2)
    selected_scores = [row[3] for row in ranked if row[4]]
    assert len(set(selected_scores)) < len(selected_scores) == 1160


def test_resampling_favors_target_domain_and_preserves_columns(frame, awkward_docs):
    docs_df = frame(
        TEXTS_SCHEMA,
        [
            (n, f"cell gene dose {n}" if n % 10 == 0 else f"ball goal team {n}")
            for n in range(200)
        ],
    )
    model = ImportanceModel.fit(
        docs_df, frame("text string", [("a cell gene dose",)] * 500)
    )
    assert sorted(
        row.doc_id for row in resample(docs_df, model, 0.1, min_words=4).collect()
    ) == list(range(0, 200, 10))
    assert rows_of(resample(awkward_docs, model, 1, min_words=0)) == rows_of(
        awkward_docs
    )


def test_saved_batch_profiles_sum_to_full_corpus_profile(
    spark, frame, no_docs, tmp_path
):
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    path = str(tmp_path / "profile.json")
    NgramProfile.of(frame(TEXTS_SCHEMA, rows[::2])).save(spark, path)
    merged = (
        NgramProfile.load(spark, path)
        + NgramProfile.of(frame(TEXTS_SCHEMA, rows[1::2]))
        + NgramProfile.of(no_docs)
    )
    expected = Counter(bucket for _, text in rows for bucket in reference_buckets(text))
    assert merged.counts.tolist() == [expected[bucket] for bucket in range(10_000)]
    for incompatible in (
        NgramProfile(merged.counts, 2),
        NgramProfile(merged.counts[:1], 3),
    ):
        with pytest.raises(ValueError, match="profiles differ"):
            merged + incompatible
        with pytest.raises(ValueError, match="profiles differ"):
            ImportanceModel.between(merged, incompatible)


def test_resampling_reduces_kl_divergence_from_target(frame):
    docs_df = frame(
        TEXTS_SCHEMA,
        [
            (n, 20 * ("cell gene dose " if n % 10 == 0 else "ball goal team "))
            for n in range(200)
        ],
    )
    target = NgramProfile.of(
        frame("text string", [("cell gene dose cell gene",)] * 500)
    )
    sampled = NgramProfile.of(
        resample(
            docs_df, ImportanceModel.between(NgramProfile.of(docs_df), target), 0.1
        )
    )
    distributions = [
        (profile.counts + 1) / (profile.counts + 1).sum()
        for profile in (target, sampled)
    ]
    assert target.divergence(sampled) == pytest.approx(
        sum(p * math.log(p / q) for p, q in zip(*distributions))
    )
    assert 0 == target.divergence(target) < target.divergence(sampled)
    assert (
        target.divergence(sampled)
        < target.divergence(NgramProfile.of(docs_df.where("doc_id < 20"))) / 2
    )


def test_handles_empty_input_and_rejects_invalid_parameters(no_docs, frame):
    model = ImportanceModel.fit(no_docs, no_docs)
    assert not model.gains.any() and importance_ranking(no_docs, model).collect() == []
    assert resample(no_docs, model).collect() == []
    with pytest.raises(ValueError):
        importance_ranking(no_docs, model, share=1.5)
    with pytest.raises(ValueError):
        ImportanceModel.fit(no_docs, no_docs, n_buckets=1 << 30)
