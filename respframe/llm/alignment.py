"""Align the output of two tokenizers, A and B, on the same texts for cross-tokenizer distillation.

Each token covers a byte range. Tokens from both sides are sorted by start offset and merged into *groups*: a new group
begins when a start offset reaches the running maximum end offset. Overlapping A and B tokens in a group are *linked*.

Texts are tokenized once and never shuffled. Each document stores its ID pairs as one packed value, and tasks count the
distinct pairs before the shuffle. Corpus-wide counts are then broadcast back, or joined if there are too many.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respframe.llm.skew import salted_join
from respframe.llm.spelling import load_encoder_factory
from respframe.llm.texts import chunk_slices, concat_ranges, to_utf8
from respframe.session import materialize, materialize_with_metrics

# At 17 bytes per pair, this limits the broadcast to about 35 MB.
MAX_BROADCAST_PAIRS = 2_000_000
_ENCODE_CHUNK_BYTES = 4 << 20
_ALIGN_CHUNK_BYTES = 1 << 17
_MAX_TEXTS_PER_BATCH = 1 << 16
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = ", ".join(
    [
        "doc_id long",
        *[f"{name} long" for name in _COUNT_COLUMNS],
        "groups string, pairs binary",
    ]
)
_LINKS_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a_no: int, b_no: int, start: int, end: int>>"
# Delimiters that follow an ID in serialized groups: within a side, at the end of side A, and at the end of side B.
_SEPARATORS = ",|;"
_CODEC = "zstd"


class _Tokens(NamedTuple):
    """Flattened tokens of several texts: token `ids`, byte offsets (`bounds`) and per-text token offsets (`firsts`)."""

    ids: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    spelled: pa.Array

    @classmethod
    def of(cls, encoded: pa.ListArray, vocab_bytes: pa.Array) -> "_Tokens":
        ids = encoded.flatten()
        offsets = encoded.offsets.to_numpy() - encoded.offsets[0].as_py()
        token_bytes = vocab_bytes.take(ids)
        return cls(
            ids.to_numpy(),
            _string_offsets(token_bytes),
            offsets,
            _concat_string_groups(token_bytes, offsets),
        )


def _string_offsets(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(strings.buffers()[1], np.int32, len(strings) + 1)


def _concat_string_groups(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between consecutive `offsets` without copying their data."""
    buffers = [
        None,
        pa.py_buffer(_string_offsets(strings)[offsets]),
        strings.buffers()[2],
    ]
    return pa.Array.from_buffers(strings.type, len(offsets) - 1, buffers)


def coalesce(
    a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two tokenizations of the same bytes. Return each A and B token's group and each link's token indices."""
    n_b = len(b_bounds) - 1
    starts = np.r_[b_bounds[:-1], a_bounds[:-1]]
    ends = np.r_[b_bounds[1:], a_bounds[1:]]
    order = np.lexsort((np.arange(len(starts)) >= n_b, starts))
    is_group_start = starts[order] >= np.r_[0, np.maximum.accumulate(ends[order])][:-1]
    group = np.cumsum(is_group_start) - 1
    is_a = order >= n_b
    a_positions = np.flatnonzero(is_a)
    a_group = group[a_positions]
    # An A token starts in the last B token sorted before it. Within a group, it ends in the next A token's first B token.
    first_b = a_positions - np.arange(len(a_positions)) - 1
    n_links = np.diff(first_b, append=n_b) + (np.diff(a_group, append=-1) == 0)
    return (
        a_group,
        group[~is_a],
        np.repeat(np.arange(len(a_positions)), n_links),
        concat_ranges(first_b, n_links),
    )


def _pack_pairs(pairs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each text's sorted ID pairs, group the bytes by significance and compress them."""
    deltas = np.diff(pairs, prepend=0).astype("<i8", copy=False)
    codec = pa.Codec(_CODEC, 1)
    packed = []
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        deltas[start:stop][:1] = pairs[start:stop][:1]
        byte_planes = (
            deltas[start:stop]
            .view(np.uint8)
            .reshape(-1, 8)[:, : _ID_BITS // 4]
            .T.tobytes()
        )
        packed.append(
            (stop - start).to_bytes(4, "little")
            + codec.compress(byte_planes, asbytes=True)
        )
    return pa.array(packed, pa.binary())


def _unpack_pairs(
    packed: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row index, ID pair and link count of each row's distinct pairs, in chunks of bounded size."""
    codec, width = pa.Codec(_CODEC), _ID_BITS // 4
    for chunk in chunk_slices(packed, _ALIGN_CHUNK_BYTES):
        blobs = packed[chunk].to_pylist()
        offsets = np.cumsum(
            [0, *[int.from_bytes(blob[:4], "little") for blob in blobs]]
        )
        byte_planes = np.zeros((offsets[-1], 8), np.uint8)
        pairs = byte_planes.view("<i8").ravel()
        for blob, start, stop in zip(blobs, offsets.tolist(), offsets[1:].tolist()):
            decompressed = np.frombuffer(
                codec.decompress(blob[4:], (stop - start) * width), np.uint8
            )
            byte_planes[start:stop, :width] = decompressed.reshape(width, -1).T
            np.cumsum(pairs[start:stop], out=pairs[start:stop])
        is_run_start = np.diff(pairs, prepend=-1, append=-1) != 0
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        row_indices = np.repeat(
            np.arange(chunk.start, chunk.stop),
            np.diff(np.searchsorted(run_offsets, offsets)),
        )
        yield row_indices, pairs[run_offsets[:-1]], np.diff(run_offsets)


class _Aligner:
    def __init__(self, encoders: list):
        self._encoders = [factory() for factory in encoders]
        self._n_ids = max(len(encoder.spellings) for encoder in self._encoders)
        if self._n_ids > _ID_MASK:
            raise ValueError(f"a vocabulary may have at most {_ID_MASK} entries")
        self._notation = pa.array(
            [
                f"{token_id}{sep}"
                for sep in _SEPARATORS
                for token_id in range(self._n_ids)
            ]
        )

    def _tokens(
        self, prefixed_texts: pa.Array, encoded: list[pa.ListArray]
    ) -> list[_Tokens]:
        """Return the tokens of both sides. A text that fails to round-trip through either tokenizer gets no tokens."""
        sides = [
            _Tokens.of(ids, encoder.spellings)
            for ids, encoder in zip(encoded, self._encoders)
        ]
        is_lossless = pc.and_(
            *[pc.equal(side.spelled, prefixed_texts) for side in sides]
        )
        if is_lossless.false_count:
            valid_ids = [
                pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encoded
            ]
            sides = [
                _Tokens.of(ids, encoder.spellings)
                for ids, encoder in zip(valid_ids, self._encoders)
            ]
        return sides

    def _written(
        self, a: _Tokens, b: _Tokens, a_group: np.ndarray, b_group: np.ndarray
    ) -> pa.Array:
        is_last_a, is_last_b = (
            np.diff(group, append=-1) != 0 for group in (a_group, b_group)
        )
        a_group_ends = np.flatnonzero(is_last_a) + 1
        b_group_starts = np.r_[0, np.flatnonzero(is_last_b) + 1]
        indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        indices[np.arange(len(a.ids)) + b_group_starts[a_group]] = (
            a.ids + is_last_a * self._n_ids
        )
        indices[np.arange(len(b.ids)) + a_group_ends[b_group]] = b.ids + is_last_b * (
            2 * self._n_ids
        )
        return pc.ascii_rtrim(
            _concat_string_groups(self._notation.take(indices), a.firsts + b.firsts),
            _SEPARATORS[-1],
        )

    def _columns(self, a: _Tokens, b: _Tokens) -> dict[str, pa.Array | np.ndarray]:
        a_group, b_group, a_link, b_link = coalesce(a.bounds, b.bounds)
        group_offsets = np.r_[0, a_group + 1][a.firsts]
        link_offsets = np.searchsorted(a_link, a.firsts)
        counts = [
            np.diff(offsets).astype(np.int64)
            for offsets in (a.firsts, b.firsts, group_offsets, link_offsets)
        ]
        row_indices = np.repeat(np.arange(len(a.spelled)), counts[-1])
        pairs = (
            np.sort(
                (row_indices << _ID_BITS | a.ids[a_link]) << _ID_BITS | b.ids[b_link]
            )
            & (1 << 2 * _ID_BITS) - 1
        )
        details = {
            "groups": self._written(a, b, a_group, b_group),
            "pairs": _pack_pairs(pairs, link_offsets),
        }
        return dict(zip(_COUNT_COLUMNS, counts)) | details

    def align(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prefixed_texts = pa.array(
            [text and b" " + text for text in batch["text"].to_pylist()], pa.binary()
        )
        encoded = [encoder.encode(prefixed_texts) for encoder in self._encoders]
        for chunk in chunk_slices(prefixed_texts, _ALIGN_CHUNK_BYTES):
            sides = self._tokens(prefixed_texts[chunk], [ids[chunk] for ids in encoded])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], **self._columns(*sides)}
            )


class _LinkAligner(_Aligner):
    def _columns(self, a: _Tokens, b: _Tokens) -> dict[str, pa.Array]:
        _, _, a_link, b_link = coalesce(a.bounds, b.bounds)
        row_indices = np.searchsorted(a.firsts, a_link, "right") - 1
        text_starts = a.bounds[a.firsts[row_indices]]
        fields = {
            "a_no": a_link - a.firsts[row_indices],
            "b_no": b_link - b.firsts[row_indices],
            "start": np.maximum(a.bounds[a_link], b.bounds[b_link]) - text_starts,
            "end": np.minimum(a.bounds[a_link + 1], b.bounds[b_link + 1]) - text_starts,
        }
        links = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields.values()], list(fields)
        )
        return {
            "a_ids": pa.ListArray.from_arrays(a.firsts, a.ids.astype(np.int32)),
            "b_ids": pa.ListArray.from_arrays(b.firsts, b.ids.astype(np.int32)),
            "links": pa.ListArray.from_arrays(
                np.searchsorted(a_link, a.firsts).astype(np.int32), links
            ),
        }


def _align_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, kind: type[_Aligner]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Workers retain broadcast values between tasks, so the aligner and its word cache are reused.
        state = shared.value
        if "aligner" not in state:
            state["aligner"] = kind(state["encoders"])
        for start in range(0, len(batch), _MAX_TEXTS_PER_BATCH):
            sub_batch = batch.slice(start, _MAX_TEXTS_PER_BATCH)
            for chunk in chunk_slices(sub_batch["text"], _ENCODE_CHUNK_BYTES):
                yield from state["aligner"].align(sub_batch[chunk])


def _run_aligner(
    docs_df: DataFrame,
    files: list[str | os.PathLike],
    kind: type[_Aligner],
    schema: str,
) -> DataFrame:
    shared = docs_df.sparkSession.sparkContext.broadcast(
        {"encoders": [load_encoder_factory(file) for file in files]}
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        partial(_align_batches, shared=shared, kind=kind), schema
    )


def align_documents(
    docs_df: DataFrame, a_file: str | os.PathLike, b_file: str | os.PathLike
) -> DataFrame:
    """Align each (doc_id, text) row, returning doc_id, n_a, n_b, n_groups, n_links, `groups` and packed `pairs`.

    The files are byte-level `tokenizers` vocabularies or SentencePiece models. Both encode the text untruncated, with a
    space prepended. `groups` lists the IDs in order, formatted like '5,6|7;8|9,10'. A text that is null, empty or fails
    to round-trip through either tokenizer gets no tokens: its counts are 0 and `groups` is ''. Rows are aligned
    independently, even with a null or duplicate doc_id. Other columns are ignored. Empty input gives empty output.
    """
    return _run_aligner(docs_df, [a_file, b_file], _Aligner, _ALIGNMENT_SCHEMA)


def token_links(
    docs_df: DataFrame, a_file: str | os.PathLike, b_file: str | os.PathLike
) -> DataFrame:
    """Return doc_id, `a_ids`, `b_ids` and `links` for projecting training losses or labels between tokenizers.

    Each link holds the zero-based token indices `a_no` and `b_no` and the `start` and `end` byte offsets of their
    overlap, where the prepended space is byte 0. Edge cases are handled as in `align_documents`, and texts with no
    tokens produce empty arrays.
    """
    return _run_aligner(docs_df, [a_file, b_file], _LinkAligner, _LINKS_SCHEMA)


def _distribute_by_bytes(links: pa.Array, values: pa.Array) -> pa.Array:
    a_no, b_no, start, end = (field.to_numpy() for field in links.flatten().flatten())
    # Links cover each text contiguously from byte 0, so a token's links are adjacent and every token has at least one.
    a_token, b_token = (
        np.cumsum((start == 0) | (np.diff(indices, prepend=-1) != 0)) - 1
        for indices in (a_no, b_no)
    )
    weights = (end - start) / np.bincount(a_token, end - start)[a_token]
    projected = np.bincount(
        b_token, weights * values.flatten().to_numpy(zero_copy_only=False)[a_token]
    )
    offsets = np.r_[0, b_token + 1][
        np.r_[0, np.cumsum(links.value_lengths().fill_null(0).to_numpy())]
    ]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        pa.array(projected, pa.float64()),
        mask=links.is_null(),
    )


def project_values_to_b(values: Column) -> Column:
    """Project per-token values, such as log-probabilities, from A tokens to B tokens on `token_links` rows.

    Each value is split across its token's links by byte length, preserving each group's sum. Return null if the array
    is null or differs in length from `a_ids`. A null or NaN element propagates as NaN to the linked B tokens only.
    """
    length_matches = F.array_size(values) == F.array_size("a_ids")
    distribute_udf = F.arrow_udf(_distribute_by_bytes, "array<double>")
    return distribute_udf(
        F.when(length_matches, F.col("links")),
        F.when(length_matches, values.cast("array<double>")),
    )


def token_groups(aligned_df: DataFrame) -> DataFrame:
    """Explode aligned documents into one row per group: doc_id, zero-based group_no, `a_ids` and `b_ids`."""
    exploded = F.posexplode(F.split("groups", ";")).alias("group_no", "ids")
    groups_df = aligned_df.where("n_groups > 0").select("doc_id", exploded)
    sides = [
        F.split(F.split("ids", r"\|")[side], ",").cast("array<int>") for side in (0, 1)
    ]
    return groups_df.select(
        "doc_id", "group_no", sides[0].alias("a_ids"), sides[1].alias("b_ids")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["pairs"], 4 * _ENCODE_CHUNK_BYTES):
            counts = pa.chunked_array(
                [pairs for _, pairs, _ in _unpack_pairs(batch["pairs"][chunk])]
            ).value_counts()
            yield pa.record_batch(counts.flatten(), ["pair", "n_docs"])


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, pairs, n_links in _unpack_pairs(batch["pairs"]):
            yield pa.record_batch(
                {
                    "serial": batch["serial"].take(row_indices),
                    "pair": pairs,
                    "n_links": n_links,
                }
            )


def _score_pairs(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_pairs, *metrics = shared.value
        sums = np.zeros((len(metrics), len(batch)), np.int64)
        for row_indices, pairs, n_links in _unpack_pairs(batch["pairs"]):
            pair_indices = np.searchsorted(sorted_pairs, pairs)
            for total, metric in zip(sums, metrics):
                np.add.at(total, row_indices, n_links * metric[pair_indices])
        yield pa.record_batch([batch["row"], *sums], ["row", "n_best", "count_sum"])


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of the linked (A ID, B ID) pairs in a corpus."""

    _rows: DataFrame
    _counts: DataFrame
    n_pairs: int

    @classmethod
    def of(cls, aligned_df: DataFrame) -> "LinkCounts":
        """Count pairs over all `align_documents` rows, including duplicates.

        The rows are materialized once, so drop `groups` first if it is not needed.
        """
        row_struct = F.struct("*").dropFields("pairs").alias("row")
        rows_df = materialize(
            aligned_df.select(
                row_struct, "pairs", F.monotonically_increasing_id().alias("serial")
            )
        )
        partial_counts_df = rows_df.select("pairs").mapInArrow(
            _count_pairs, "pair long, n_docs long"
        )
        counts_df = partial_counts_df.groupBy("pair").agg(
            F.sum("n_docs").alias("n_docs")
        )
        # Window partitions are bounded: each A ID has at most one row per entry in B's vocabulary.
        max_n_docs = F.max("n_docs").over(
            Window.partitionBy(F.shiftright("pair", _ID_BITS))
        )
        counts_df = counts_df.withColumn("is_best", F.col("n_docs") == max_n_docs)
        counts_df, metrics = materialize_with_metrics(counts_df, n=F.count("*"))
        return cls(rows_df, counts_df, metrics["n"])

    def table(self) -> DataFrame:
        """Return one row per linked (`a_id`, `b_id`) pair with `n_docs` and `is_best`.

        `is_best` marks the most frequent pair for each A ID, including ties.
        """
        a_id = F.shiftright("pair", _ID_BITS)
        b_id = F.col("pair").bitwiseAND(_ID_MASK)
        return self._counts.select(
            a_id.cast("int").alias("a_id"),
            b_id.cast("int").alias("b_id"),
            "n_docs",
            "is_best",
        )

    def documents(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return the input rows with `n_best` (number of `is_best` links) and `count_sum` (`n_docs` summed over links).

        Counts are broadcast if there are at most `broadcast_pairs` pairs and joined otherwise, with the same result.
        """
        scored_df = (
            self._looked_up() if self.n_pairs <= broadcast_pairs else self._joined()
        )
        row = (
            F.col("row")
            .withField("n_best", F.zeroifnull("n_best"))
            .withField("count_sum", F.zeroifnull("count_sum"))
        )
        return scored_df.select(row.alias("row")).select("row.*")

    def _looked_up(self) -> DataFrame:
        counts = (
            self._counts.select("pair", "is_best", "n_docs").toArrow().sort_by("pair")
        )
        shared = self._rows.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in counts.columns]
        )
        schema = (
            self._rows.select("row")
            .schema.add("n_best", "long")
            .add("count_sum", "long")
        )
        return self._rows.select("row", "pairs").mapInArrow(
            partial(_score_pairs, shared=shared), schema
        )

    def _joined(self) -> DataFrame:
        links_df = self._rows.select("serial", "pairs").mapInArrow(
            _list_pairs, "serial long, pair long, n_links long"
        )
        n_best = F.sum(F.col("n_links") * F.col("is_best").cast("long")).alias("n_best")
        count_sum = F.sum(F.col("n_links") * F.col("n_docs")).alias("count_sum")
        sums_df = (
            salted_join(links_df, self._counts, ["pair"], "serial")
            .groupBy("serial")
            .agg(n_best, count_sum)
        )
        return self._rows.select("row", "serial").join(sums_df, "serial", "left")
