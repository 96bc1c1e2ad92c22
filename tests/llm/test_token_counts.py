import os
import threading
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as search_settings
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from respframe.llm import queries, tokenizing
from respframe.llm.token_counts import TokenRollup, signed_counts
from respframe.llm.tokenizing import Encoder, TokenizerFile
from respframe.session import run_concurrently
from tests.llm.helpers import EDGE_CASE_ROWS, DOCUMENTS_SCHEMA, rows_of

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'aZé\u0301Σİ7字😀",
    "'s",
    "word",
    "<|endoftext|>",
]


def reference_token_counts(rows, *tokenizers):
    totals = defaultdict(int)
    for tokenizer in tokenizers:
        reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
        for _, text, lang, source, _ in rows:
            n_tokens = len(
                reference_tokenizer.encode(text or "", add_special_tokens=False)
            )
            totals[source, lang, tokenizer.version] += np.array(
                [1, n_tokens, len((text or "").encode())]
            )
    return sorted([(*key, *sums.tolist()) for key, sums in totals.items()], key=repr)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHE_BYTES", 5000)
    definition = TokenizerFile(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    ).definition
    encoder = Encoder(definition)
    reference_tokenizer = Tokenizer.from_str(definition)
    assert encoder._by_word

    @search_settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array([text.encode() for text in texts])).to_pylist()
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_encodings_match()


def test_totals_reflect_inserts_updates_and_deletes(spark, frame, tokenizer, tmp_path):
    initial = [
        (n, f"document {n} " * n, "en" if n % 2 else None, f"s{n % 3}", 0)
        for n in range(12)
    ]
    updated = [(n, "shorter", "de", "moved", 0) for n in range(3)]
    deleted = [row for row in initial[3:] if row[3] == "s0"]
    current = updated + [row for row in initial[3:] if row not in deleted]
    deltas = signed_counts(
        tokenizer,
        deleted=frame(DOCUMENTS_SCHEMA, deleted),
        revised=(
            frame(DOCUMENTS_SCHEMA, initial[:3]),
            frame(DOCUMENTS_SCHEMA, updated),
        ),
    )
    rollup = TokenRollup(spark, str(tmp_path / "[rollup]"))
    other_tokenizer = TokenizerFile("byte_bpe_50k.json")
    assert rollup.totals().collect() == []
    assert rollup.commit(
        signed_counts(tokenizer, inserted=frame(DOCUMENTS_SCHEMA, initial)), "a/b"
    )
    assert rollup.commit(deltas, 1)
    assert rollup.commit(
        signed_counts(other_tokenizer, inserted=frame(DOCUMENTS_SCHEMA, current)), 2
    )
    reopened = TokenRollup(spark, str(tmp_path / "[rollup]"))
    assert not reopened.commit(deltas, 1) and not reopened.commit(deltas, "a/b")
    assert rows_of(reopened.totals()) == reference_token_counts(
        current, tokenizer, other_tokenizer
    )


def test_failed_commit_has_no_effect_and_can_be_retried(
    spark, frame, tokenizer, tmp_path
):
    rows = [(1, "one document", "en", "s", 0)]
    rollup = TokenRollup(spark, str(tmp_path))
    docs = frame(DOCUMENTS_SCHEMA, rows)
    counts = signed_counts(tokenizer, inserted=docs)
    with pytest.raises(Exception, match="lost"):
        rollup.commit(
            counts.withColumn("n_docs", F.raise_error(F.lit("lost")).cast("long")), 0
        )
    with pytest.raises(ValueError, match="negative"):
        rollup.commit(signed_counts(tokenizer, deleted=docs), 0)
    assert rollup.commit(counts, 0) and rows_of(
        rollup.totals()
    ) == reference_token_counts(rows, tokenizer)


def test_concurrent_writers_commit_each_batch_exactly_once(
    spark, frame, tokenizer, tmp_path
):
    rows = [(1, "one document", "en", "s", 0)]
    batch_ids = ["a", "b", "b"]
    counts = signed_counts(tokenizer, inserted=frame(DOCUMENTS_SCHEMA, rows))
    barrier = threading.Barrier(len(batch_ids))

    class RacingRollup(TokenRollup):
        def _publish(self, version):
            if version.serial == 1:
                barrier.wait(timeout=120)
            return super()._publish(version)

    def commit(batch_id):
        return RacingRollup(spark, str(tmp_path)).commit(counts, batch_id)

    assert sorted(run_concurrently(spark, commit, batch_ids, len(batch_ids))) == [
        False,
        True,
        True,
    ]
    assert rows_of(
        TokenRollup(spark, str(tmp_path)).totals()
    ) == reference_token_counts(rows * 2, tokenizer)


def test_stream_restart_after_commit_does_not_double_count(
    spark, frame, tokenizer, tmp_path
):
    rows = [(n, "some words " * n, "en", "s", 0) for n in range(2)]
    rollup = TokenRollup(spark, f"{tmp_path}/rollup")
    for row in rows:
        frame(DOCUMENTS_SCHEMA, [row]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
    stream = (
        spark.readStream.schema(DOCUMENTS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/arrivals")
    )
    writer = signed_counts(tokenizer, inserted=stream).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", f"{tmp_path}/progress")

    def commit_then_fail(deltas, batch_id):
        rollup.commit(deltas, batch_id)
        raise RuntimeError("stopped after the commit")

    with pytest.raises(Exception, match="stopped after the commit"):
        writer.foreachBatch(commit_then_fail).start().awaitTermination()
    writer.foreachBatch(rollup.commit).start().awaitTermination()
    assert rows_of(rollup.totals()) == reference_token_counts(rows, tokenizer)


def test_edge_case_rows_and_empty_input(
    spark, awkward_docs, no_docs, tokenizer, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    assert (
        rollup.commit(signed_counts(tokenizer, inserted=no_docs), 0)
        and rollup.totals().collect() == []
    )
    rollup.commit(signed_counts(tokenizer, inserted=awkward_docs), 1)
    assert rows_of(rollup.totals()) == reference_token_counts(EDGE_CASE_ROWS, tokenizer)


def test_query_matches_reference_counts(spark, learnable_dir, documents, tokenizer):
    expected = reference_token_counts([doc.values() for doc in documents], tokenizer)
    assert rows_of(queries.token_totals(spark, learnable_dir)) == expected
