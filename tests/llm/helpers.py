"""Synthetic test rows and single-machine reference implementations of the operators."""

import re

import xxhash

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_COLUMN_NAMES = (
    *(
        "bucket",
        "component_id",
        "content",
        "copies",
        "doc",
        "fingerprint",
        "id",
        "identity",
        "kept",
        "length",
    ),
    *(
        "order",
        "payload",
        "pii",
        "secrets",
        "sign",
        "size",
        "toxicity",
        "_salt",
        "dotted.name",
    ),
)
LONG_TEXT = " ".join(f"w{i * i % 5003}x" for i in range(120_000))
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", "a", 3),
    (4, "The same five words here", "en", "b", 24),
    (4, "The same five words here", "en", "b", 24),
    (5, "THE same\nfive  words here", None, "b", None),
    (-(2**63), "Grüße, 世界 😀\u00a0ÉTÉ \x00", "de", "B", 17),
    (2**63 - 1, LONG_TEXT, "en", None, len(LONG_TEXT)),
    (None, "a text without an id", "en", "a", 20),
    (None, None, "fr", "é", 0),
]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_words=4):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_components(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def rows_of(df):
    """Collect all rows as tuples in a deterministic order, independent of column names."""
    return sorted(map(tuple, df.collect()), key=repr)


def assert_packed(segments, capacity):
    """Assert that packed sequences have no gaps and fit within `capacity`. Return the number of sequences."""
    sequence_lengths = {}
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths.get(segment["sequence_id"], 0)
        sequence_lengths[segment["sequence_id"]] = segment["offset"] + segment["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
