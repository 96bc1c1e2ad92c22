import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from respframe.llm import configurations, queries
from respframe.llm.linear_grouping import plan_packing
from respframe.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.helpers import EDGE_CASE_ROWS, assert_packed


def expected_pieces(docs, tokenizer, capacity):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    pieces = []
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return sorted(pieces, key=repr)


def count_packed_sequences(histogram, capacity, n_groups=256):
    pieces, ranks = [], set()
    for length, first_rank, n_pieces, first_id, per_sequence, offset in plan_packing(
        histogram, capacity, n_groups, 0.125
    ):
        for i in range(n_pieces):
            sequence, slot = divmod(i, per_sequence)
            pieces.append(
                {
                    "length": length,
                    "sequence_id": first_id + sequence,
                    "offset": offset + slot * length,
                }
            )
            ranks.add((length, first_rank + i))
    assert len(pieces) == len(ranks)
    assert ranks == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    return assert_packed(pieces, capacity)


def test_configuration_lp_finds_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    configs, bin_counts = configurations.solve_configuration_lp(sizes, demands, 100)
    assert (configs @ sizes <= 100).all() and bin_counts @ configs == pytest.approx(
        demands, abs=0.01
    )
    assert bin_counts.sum() == pytest.approx(452.25, abs=0.1)


def test_configuration_lp_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 1100 sequences for this histogram.
    assert (
        count_packed_sequences({1040: 600, 544: 600, 528: 600, 480: 1200}, 2048) == 900
    )


@pytest.mark.parametrize("n_pieces", [300, 100_000])
def test_plans_are_close_to_lower_bound(n_pieces):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, n_pieces).astype(int) % 2048 + 1
    )
    assert (
        count_packed_sequences(Counter(lengths.tolist()), 2048)
        <= 1.01 * lengths.sum() / 2048 + 1
    )


def test_medium_lengths_pack_within_half_percent_of_lower_bound():
    lengths = np.random.default_rng(0).integers(260, 700, 200_000)
    assert (
        count_packed_sequences(Counter(lengths.tolist()), 2048)
        <= 1.005 * lengths.sum() / 2048
    )


def test_plans_are_within_one_sequence_of_exact_optimum():
    rng, gaps = np.random.default_rng(2), []
    for _ in range(40):
        lengths, counts = (
            rng.choice(range(13, 70), 4, replace=False).tolist(),
            rng.integers(1, 9, 4).tolist(),
        )

        @cache
        def solve_exact(remaining, lengths=tuple(lengths)):
            """Return the minimum sequence count and, for that count, the minimum length of the last sequence."""
            candidates = []
            for index in np.flatnonzero(remaining):
                n_sequences, filled = solve_exact(
                    tuple(n - (i == index) for i, n in enumerate(remaining))
                )
                fits = filled + lengths[index] <= 100
                candidates.append(
                    (n_sequences, filled + lengths[index])
                    if fits
                    else (n_sequences + 1, lengths[index])
                )
            return min(candidates, default=(1, 0))

        gaps.append(
            count_packed_sequences(dict(zip(lengths, counts)), 100)
            - solve_exact(tuple(counts))[0]
        )
    assert set(gaps) <= {0, 1} and sum(gaps) <= 4


def test_duplicate_pieces_are_spread_across_distant_sequences(spark):
    pieces = spark.range(3000).selectExpr(
        "id DIV 3 AS doc_id", "0 AS piece", "100 + id DIV 3 % 2 * 300 AS length"
    )
    sequence_ids = (
        pack_pieces(pieces)
        .toPandas()
        .sort_values("sequence_id")
        .groupby("doc_id")
        .sequence_id
    )
    assert sequence_ids.diff().min() > 10


def test_plans_are_valid_for_random_histograms():
    rng = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(rng.integers(1, 70))
        lengths = rng.integers(1, capacity + 1, rng.integers(0, 12))
        histogram = {int(length): int(rng.choice([1, 2, 7, 300])) for length in lengths}
        count_packed_sequences(histogram, capacity, int(rng.integers(1, 9)))


def test_query_packs_every_token(spark, learnable_dir, documents, tokenizer):
    packed = queries.packed_documents(spark, learnable_dir).collect()
    expected = expected_pieces([doc.values() for doc in documents], tokenizer, 2048)
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        assert_packed(packed, 2048)
        <= 1.01 * sum(row.length for row in packed) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_packing(awkward_docs, tokenizer):
    packed = pack_pieces(split_into_pieces(awkward_docs, tokenizer, 512), 512)
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert assert_packed(pieces, 512) == len(sequences)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in pieces
    ]
    assert sorted(unpacked, key=repr) == expected_pieces(EDGE_CASE_ROWS, tokenizer, 512)


def test_splits_only_documents_exceeding_capacity(frame, tokenizer):
    pieces = split_into_pieces(
        frame("doc_id long, text string", [(1, "a b c"), (2, "a b c d")]), tokenizer, 4
    )
    assert sorted(row[:4] for row in pieces.collect()) == [
        (1, 0, 0, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 1),
    ]


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(
    frame, no_docs, tokenizer
):
    assert pack_pieces(split_into_pieces(no_docs, tokenizer)).collect() == []
    with pytest.raises(ValueError):
        pack_pieces(
            frame("doc_id long, piece int, length long", [(1, 0, 9), (2, 0, None)]), 8
        )
