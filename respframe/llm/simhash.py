"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the distance threshold must
nearly match on at least one segment, so it is enough to probe a small Hamming ball around each segment and verify the
full Hamming distance of each candidate. The search is exact, with no false negatives.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.llm.components import union_sets, with_components
from respframe.llm.skew import has_unique_ids, join_by_id, salted_join
from respframe.llm.texts import map_texts
from respframe.llm.tiles import BLOCK_ROWS, Tiles, compare_in_tiles
from respframe.session import materialize, materialize_with_metrics

HASH_SEED = 42
# Estimated cost of shuffling and sorting one table lookup, relative to one distance check.
_LOOKUP_COST = 100
_WINDOW_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all shingles in the ASCII-lowercased text, one window at a time.

    A text with fewer than `shingle_words` words produces one shingle, and a text with no words produces none.
    """
    words: list[bytes] = []
    has_shingles = False
    for window in _WINDOW_PATTERN.finditer(text):
        words += window[0].lower().split()
        if (n_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                np.uint64,
                n_shingles,
            )
            words, has_shingles = words[n_shingles:], True
    if words and not has_shingles:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bit_weights = np.zeros((len(texts), 64), np.int64)
    for weights, text in zip(bit_weights, texts.to_pylist()):
        for hashes in shingle_hashes(text, shingle_words):
            weights += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
                axis=0, dtype=np.int32
            ) - len(hashes)
    return np.packbits(bit_weights > 0).view(np.int64)


def fingerprint(text: ColumnLike, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash (bitwise strict majority of shingle hashes), or 0 for null or blank text."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def _hamming_balls(
    max_distance: int, n_segments: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the bit offset, width and search radius of each segment.

    The sum of (radius + 1) over all segments is `max_distance` + 1, so a fingerprint outside every Hamming ball must
    exceed `max_distance`.
    """
    if not (0 <= max_distance < 64 and 2 <= n_segments <= 64):
        raise ValueError(
            "the distance must be from 0 to 63 and the segments from 2 to 64"
        )
    for segment in range(n_segments):
        low = 64 * segment // n_segments
        high = 64 * (segment + 1) // n_segments
        yield low, high - low, (max_distance - segment) // n_segments


def segment_probes(max_distance: int, n_segments: int) -> list[tuple[int, int, int]]:
    """Return (segment bit offset, segment mask, bit-flip mask) for each table lookup of a fingerprint."""
    probes = []
    for low, width, radius in _hamming_balls(max_distance, n_segments):
        flips = (
            bits
            for n_flips in range(radius + 1)
            for bits in combinations(range(width), n_flips)
        )
        probes += [
            (low, (1 << width) - 1, sum(1 << bit for bit in bits)) for bits in flips
        ]
    return probes


def choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose three segments, or two if verifying short-key collisions would cost more than the extra lookups."""

    def estimate_cost(n_segments: int) -> float:
        return sum(
            math.comb(width, n_flips) * (_LOOKUP_COST + n_fingerprints / 2**width)
            for _, width, radius in _hamming_balls(max_distance, n_segments)
            for n_flips in range(radius + 1)
        )

    return min((3, 2), key=estimate_cost)


def _table_entries(
    fingerprints: DataFrame, probes: list[tuple[int, int, int]]
) -> DataFrame:
    """Index each fingerprint by segment and emit probe rows (clique 0) for the other values in each Hamming ball."""
    lookups = F.array(
        *[
            F.expr("struct({} AS low, {}L AS mask, {}L AS flip)".format(*probe))
            for probe in probes
        ]
    )
    segment_value = F.expr("shiftrightunsigned(fingerprint, low) & mask")
    probe_value = segment_value.bitwiseXOR(F.col("flip"))
    # Matches are symmetric, so only the fingerprint with the larger segment value needs to probe.
    return (
        fingerprints.select("*", F.inline(lookups))
        .where(probe_value <= segment_value)
        .select(
            (probe_value * 64 + F.col("low")).alias("bucket"),
            "id",
            "fingerprint",
            F.when(F.col("flip") != 0, 0).alias("clique"),
        )
    )


def _verify_candidates(tiles: Tiles, max_distance: int) -> pa.RecordBatch:
    """Compare indexed fingerprints with the other rows in their tile and return a spanning forest of the matches."""
    ids = tiles.rows["id"].to_numpy()
    fingerprints = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(ids))
    for a, b in tiles.pairs():
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        roots = union_sets(roots, a[is_match], b[is_match])
    return pa.record_batch({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs` (doc_id, text).

    Documents match when their fingerprints differ in at most `max_distance` bits, and component_id is the smallest
    doc_id in the connected component. Null, empty and blank texts have fingerprint 0 and match like any other. Rows
    with the same doc_id are treated as one document and share a component; rows with a null doc_id match nothing and
    have no component. Texts are never truncated. Other columns are ignored. Empty input returns an empty DataFrame.

    `n_segments` and `block_rows` affect performance only: fewer segments mean more lookups and fewer false candidates.
    By default, `choose_segment_count` picks `n_segments` from the number of distinct fingerprints.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    non_null_df = fingerprints.where(F.col("doc_id").isNotNull())
    representatives = non_null_df.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("id")
    )
    distinct_df, metrics = materialize_with_metrics(representatives, n=F.count("*"))
    if n_segments is None:
        n_segments = choose_segment_count(metrics["n"], max_distance)
    probes = segment_probes(max_distance, n_segments)
    exact_edges = salted_join(
        non_null_df, distinct_df, ["fingerprint"], "doc_id"
    ).select("doc_id", "id")
    verify = partial(_verify_candidates, max_distance=max_distance)
    near_edges = compare_in_tiles(
        _table_entries(distinct_df, probes),
        ["bucket"],
        verify,
        "a long, b long",
        block_rows,
    )
    return with_components(fingerprints, "doc_id", near_edges.union(exact_edges))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest doc_id in each SimHash group, preserving all columns.

    For duplicate doc_ids, the row with the smallest text is kept. Rows with a null doc_id are deduplicated by exact
    text. Sorting by text happens only if there are duplicate or null doc_ids. See `simhash_groups` for other edge
    cases.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    ids_to_drop = groups.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    if has_unique_ids(groups):
        return join_by_id(
            docs.select("doc_id", F.struct("*").alias("doc")), ids_to_drop, "anti"
        ).select("doc.*")

    def build_dedup_key(text_digest: Column) -> Column:
        return F.struct(
            "doc_id", F.when(F.isnull("doc_id"), text_digest).alias("digest")
        ).alias("identity")

    keyed_df = docs.select(
        build_dedup_key(F.sha2("text", 256)), F.struct("*").alias("doc")
    )
    deduped_df = keyed_df.groupBy("identity").agg(
        F.min_by("doc", F.struct("doc.text")).alias("doc")
    )
    return deduped_df.join(
        ids_to_drop.select(build_dedup_key(F.lit(""))).distinct(), "identity", "anti"
    ).select("doc.*")
