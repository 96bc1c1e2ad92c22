import hashlib
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from respframe.llm import queries
from respframe.llm.alignment import (
    LinkCounts,
    align_documents,
    project_values_to_b,
    coalesce,
    token_groups,
    token_links,
)
from respframe.llm.spelling import load_encoder_factory
from respframe.llm.tokenizing import resolve_vocabulary_file
from tests.llm.helpers import EDGE_CASE_ROWS, rows_of

A_FILE, B_FILE = queries.ALIGNED_TOKENIZERS
FRAGMENTS = [
    *"ab.,;)' \t\n\r\x0b\x00\x1c\x85\xa0 　é世😀1",
    "  ",
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "a▁b",
    "x);\r\n\r\n y.\r",
    "<|endoftext|> </s><unk>",
    "�",
    "z" * 20_000,
]


@cache
def plain_tokenizers():
    a_tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(A_FILE)))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_file(B_FILE))
    )


@cache
def encoders():
    return load_encoder_factory(A_FILE)(), load_encoder_factory(B_FILE)()


def reference_alignment(text):
    """Compute a text's aligned token id groups and linked id pairs by mapping each byte to its token on both sides."""
    a_tokenizer, b_tokenizer = plain_tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(b_pieces) != f" {text}".encode():
        return [], []
    byte_to_token = [
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_encoding.tokens, b_pieces)
    ]
    links, groups, prev_link = (
        sorted(set(zip(*byte_to_token, strict=True))),
        [],
        (None, None),
    )
    for link in links:
        if link[0] != prev_link[0] and link[1] != prev_link[1]:
            groups.append(([], []))
        for side in (0, 1):
            groups[-1][side].extend([link[side]] * (link[side] != prev_link[side]))
        prev_link = link
    a_ids = a_encoding.ids
    groups = [
        ([a_ids[i] for i in left], [b_ids[i] for i in right]) for left, right in groups
    ]
    return groups, [(a_ids[left], b_ids[right]) for left, right in links]


def reference_scores(docs):
    alignments = [reference_alignment(text) for _, text in docs]
    counts = Counter(pair for _, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = []
    for (doc_id, _), (groups, links) in zip(docs, alignments):
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        count_sum = sum(map(counts.get, links))
        rows.append(
            (
                doc_id,
                n_a,
                n_b,
                len(groups),
                len(links),
                serialized_groups,
                n_best,
                count_sum,
            )
        )
    count_rows = [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]
    return sorted(rows, key=repr), sorted(count_rows, key=repr)


def test_groups_split_at_shared_token_boundaries():
    a_group, b_group, a_link, b_link = coalesce(
        np.array([0, 2, 5, 6, 9]), np.array([0, 3, 5, 6, 7, 9])
    )
    assert a_group.tolist() == [0, 0, 1, 2] and b_group.tolist() == [0, 0, 1, 2, 2]
    assert list(zip(a_link, b_link)) == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 3), (3, 4)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    a_tokenizer, b_tokenizer = plain_tokenizers()
    a_ids, b_ids = (
        encoder.encode(pa.array([f" {text}".encode() for text in texts]))
        for encoder in encoders()
    )
    assert a_ids.to_pylist() == [
        a_tokenizer.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert b_ids.to_pylist() == b_tokenizer.encode(texts)


def test_alignment_query_matches_reference(spark, learnable_dir, documents):
    rows, _ = reference_scores([(doc["doc_id"], doc["text"]) for doc in documents])
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in rows
    ]
    assert rows_of(queries.tokenizer_alignment(spark, learnable_dir)) == sorted(
        expected, key=repr
    )


def test_edge_case_scores_match_reference_with_broadcast_and_join(awkward_docs, frame):
    extra_rows = list(enumerate(EDGE_CASE_TEXTS, 100))
    docs_df = awkward_docs.unionByName(
        frame("doc_id long, text string", extra_rows), allowMissingColumns=True
    ).coalesce(2)
    expected_scores, expected_counts = reference_scores(
        [row[:2] for row in EDGE_CASE_ROWS] + extra_rows
    )
    counts = LinkCounts.of(align_documents(docs_df, A_FILE, B_FILE))
    assert rows_of(counts.table()) == expected_counts and counts.n_pairs == len(
        expected_counts
    )
    assert (
        rows_of(counts.documents())
        == expected_scores
        == rows_of(counts.documents(broadcast_pairs=0))
    )


@pytest.mark.parametrize("is_swapped", [False, True])
def test_token_groups_match_reference_in_either_tokenizer_order(frame, is_swapped):
    text = "Tokenisers disagree on 12345 and 世界"
    step = -1 if is_swapped else 1
    aligned_df = align_documents(
        frame("doc_id long, text string", [(7, text), (8, None)]),
        *(A_FILE, B_FILE)[::step],
    )
    expected = [
        (7, group_index, *group[::step])
        for group_index, group in enumerate(reference_alignment(text)[0])
    ]
    assert sorted(map(tuple, token_groups(aligned_df).collect())) == expected


def test_token_links_match_reference_and_cover_each_byte_once(frame):
    texts = [
        None,
        "Tokenisers disagree on 12345 and 世界😀",
        "",
        *EDGE_CASE_TEXTS,
        None,
    ]
    links_df = token_links(
        frame("doc_id long, text string", enumerate(texts)).coalesce(1), A_FILE, B_FILE
    )
    for text, row in zip(texts, sorted(links_df.collect()), strict=True):
        assert [
            (row.a_ids[link.a_no], row.b_ids[link.b_no]) for link in row.links
        ] == reference_alignment(text)[1]
        covered_offsets = [
            offset for link in row.links for offset in range(link.start, link.end)
        ]
        assert covered_offsets == list(
            range(len(f" {text}".encode()) if row.a_ids else 0)
        )


def test_values_are_projected_by_byte_overlap(frame):
    texts = [
        None,
        "Tokenisers disagree on 12345 and 世界😀",
        "a",
        "a",
        "",
        *EDGE_CASE_TEXTS,
    ]
    links_df = token_links(
        frame("doc_id long, text string", enumerate(texts)).coalesce(1), A_FILE, B_FILE
    )
    values = F.transform("a_ids", lambda a_id, index: F.when(index != 3, a_id + index))
    for row in links_df.select(
        "a_ids",
        "b_ids",
        values.alias("given"),
        project_values_to_b(values).alias("carried"),
    ).collect():
        a_sizes, b_sizes = (
            [len(encoder.spellings[token_id].as_py()) for token_id in ids]
            for encoder, ids in zip(encoders(), row[:2])
        )
        byte_values = iter(
            [
                value / size
                for value, size in zip(np.array(row.given, float), a_sizes)
                for _ in range(size)
            ]
        )
        expected = [sum(next(byte_values) for _ in range(size)) for size in b_sizes]
        assert row.carried == pytest.approx(expected, nan_ok=True)

    single_value_projection = project_values_to_b(
        F.when(F.col("doc_id") != 2, F.array(F.lit(5)))
    )
    assert [
        row[0]
        for row in links_df.where("doc_id < 4")
        .select(single_value_projection)
        .collect()
    ] == [None, None, None, [5.0]]
    assert tuple(
        links_df.where("doc_id = 0")
        .select(single_value_projection, project_values_to_b(values))
        .first()
    ) == (None, [])


def test_handles_empty_input_and_documents_without_tokens(no_docs, frame):
    assert (
        LinkCounts.of(align_documents(no_docs, A_FILE, B_FILE)).documents().collect()
        == []
    )
    no_tokens_df = align_documents(
        frame("doc_id long, text binary", [(1, b""), (2, b"not UTF-8: \xff")]),
        A_FILE,
        B_FILE,
    )
    assert rows_of(LinkCounts.of(no_tokens_df).documents()) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id in (1, 2)
    ]
