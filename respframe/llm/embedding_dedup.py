"""Near-duplicate detection for embeddings: p-stable LSH finds candidate pairs and exact cosines verify them.

The hash tables hold compact sketches, and a full vector is shuffled only to buckets where its sketch has a likely match.
Pairs are never materialized. Each tile of such a bucket is one matrix product that yields link counts and a spanning
forest, and a pair is counted only in the first table where it collides.

Two optimizations avoid quadratic cost on very large groups: exact duplicates are hashed once and weighted, and vectors
within half the threshold angle of a common centroid form a *clique*, whose members are linked by the triangle inequality
and compared only with non-members.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.arrow import to_lists, to_matrix
from respframe.functions.draws import seeded_uniform
from respframe.functions.numbers import is_finite
from respframe.llm.components import union_sets, with_components
from respframe.llm.skew import salted_join, training_sample
from respframe.llm.stable_hashing import SKETCH_WORDS, HashFamily, Projector
from respframe.llm.tiles import BLOCK_ROWS, Tiles, compare_in_tiles
from respframe.schema import DEFAULT_SEED
from respframe.session import materialize, materialize_with_metrics

# Number of vectors sampled to find clique centroids. Groups missed by the sample are compared tile by tile instead.
CENTROID_SAMPLE_ROWS = 2048
_HASH_BATCH_SIZE = 512
_BUCKET_COLUMNS = ("n_dims", "cell", "table")
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
# Exact duplicates are joined to their group on a 128-bit hash, so that no join uses a vector as its key.
_DIGEST_COLUMNS = ("digest_low", "digest_high")


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = to_matrix(vectors, n_dims).astype(np.float64)
    # Scaling by a power of two is exact and keeps the squares of huge and tiny components in range.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dimensions = np.asarray(rows["n_dims"])
    for n_dims in np.unique(dimensions).tolist():
        yield n_dims, rows.filter(dimensions == n_dims)


def _find_dense_centroids(
    vectors: DataFrame, n_vectors: int, min_size: int, reach: float, seed: int
) -> dict[int, np.ndarray]:
    """For each vector length, the mean directions of tight groups that seem to have `min_size` members or more."""
    if n_vectors < min_size:
        return {}
    sample = training_sample(
        vectors, seeded_uniform(seed, "centres", "id"), CENTROID_SAMPLE_ROWS
    ).toArrow()
    min_sampled = max(3, min_size * len(sample) / max(n_vectors, 1))
    centroids_by_dim = {}
    for n_dims, rows in _group_by_dimension(sample):
        normalized = _unit_vectors(rows["vector"], n_dims)
        is_neighbor = normalized @ normalized.T >= reach
        centroids = []
        while (n_neighbors := is_neighbor.sum(axis=1)).max() >= min_sampled:
            members = is_neighbor[n_neighbors.argmax()]
            mean = normalized[members].mean(axis=0)
            centroids.append(mean / np.linalg.norm(mean))
            is_neighbor[:, members | (normalized @ centroids[-1] >= reach)] = False
        if centroids:
            centroids_by_dim[n_dims] = np.array(centroids)
    return centroids_by_dim


def _hash_vectors(
    batches: Iterator[pa.RecordBatch],
    family: HashFamily,
    centres: dict[int, np.ndarray],
    reach: float,
) -> Iterator[pa.RecordBatch]:
    """Add each vector's clique (the first centroid with cosine >= `reach`), its bucket per table and its sketch."""
    for batch in batches:
        for n_dims, group in _group_by_dimension(batch):
            projector = Projector(family, n_dims)
            for start in range(0, len(group), _HASH_BATCH_SIZE):
                rows = group.slice(start, _HASH_BATCH_SIZE)
                normalized = _unit_vectors(rows["vector"], n_dims)
                is_close = (
                    normalized @ centres.get(n_dims, np.zeros((1, n_dims))).T >= reach
                )
                clique = pa.array(
                    is_close.argmax(axis=1), pa.int32(), mask=~is_close.any(axis=1)
                )
                new_columns = [
                    clique,
                    to_lists(projector.cells(normalized)),
                    *projector.sketches(normalized).T,
                ]
                yield pa.record_batch(
                    [*rows.columns, *new_columns],
                    [*rows.column_names, "clique", "cells", *_SKETCH_COLUMNS],
                )


def _filter_by_sketch(tiles: Tiles, tolerance: int) -> pa.RecordBatch:
    """Return (id, table) for entries whose sketch is within Hamming distance `tolerance` of another in their tile."""
    words = [tiles.rows[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS]
    has_candidate = np.zeros(len(tiles.rows), bool)
    for a, b in tiles.pairs():
        is_close = (
            sum(np.bitwise_count(word[a] ^ word[b]) for word in words) <= tolerance
        )
        has_candidate[a[is_close]] = has_candidate[b[is_close]] = True
    return pa.record_batch(
        {name: tiles.rows[name].to_numpy()[has_candidate] for name in ("id", "table")}
    )


class _CosineVerifier:
    """Verifies pairs by exact cosine and emits (id, root, n_links): each vector's root and new link count per tile."""

    def __init__(self, family: HashFamily, min_cosine: float):
        self._family = family
        self._min_cosine = min_cosine
        self._projectors: dict[int, Projector] = {}

    def _first_met_in(
        self, table: int, normalized: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        n_dims = normalized.shape[1]
        if n_dims not in self._projectors:
            self._projectors = {n_dims: Projector(self._family, n_dims)}
        is_paired = np.bincount(pairs.ravel(), minlength=len(normalized)) > 0
        cells = np.zeros((table, len(normalized)), np.int64)
        cells[:, is_paired] = (
            self._projectors[n_dims].cells(normalized[is_paired]).T[:table]
        )
        for earlier_cells in cells:
            pairs = pairs[:, earlier_cells[pairs[0]] != earlier_cells[pairs[1]]]
        return pairs

    def __call__(self, tiles: Tiles) -> pa.RecordBatch:
        ids, copies, tables, dimensions = (
            tiles.rows[name].to_numpy() for name in ("id", "copies", "table", "n_dims")
        )
        cliques = tiles.rows["clique"].fill_null(-1).to_numpy()
        vectors = tiles.rows["vector"].combine_chunks()
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for tile in np.flatnonzero(tiles.stops - tiles.starts > 1):
            start = tiles.starts[tile]
            stop = tiles.stops[tile]
            n_left = tiles.host_stops[tile] - start
            right_start = 0 if tiles.hosts_meet[tile] else n_left
            normalized = _unit_vectors(vectors[start:stop], dimensions[start])
            clique = cliques[start:stop]
            a, b = np.nonzero(
                normalized[:n_left] @ normalized[right_start:].T >= self._min_cosine
            )
            b = b + right_start
            pairs = np.stack([a, b])[
                :, (a < b) & ((clique[a] != clique[b]) | (clique[a] < 0))
            ]
            if pairs.size:
                pairs = self._first_met_in(tables[start], normalized, pairs)
                np.add.at(
                    n_links, start + pairs.ravel(), copies[start + pairs[::-1].ravel()]
                )
                roots[start:stop] = start + union_sets(np.arange(stop - start), *pairs)
        return pa.record_batch(
            {"id": ids, "root": ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _bucket_links(
    hashed: DataFrame, family: HashFamily, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return (id, root, n_links) for links between vectors that share a bucket but not a clique."""
    sketches = hashed.select(
        "id",
        "clique",
        "n_dims",
        *_SKETCH_COLUMNS,
        F.posexplode("cells").alias("table", "cell"),
    )
    prefilter = partial(_filter_by_sketch, tolerance=family.sketch_tolerance)
    candidates = compare_in_tiles(
        sketches, _BUCKET_COLUMNS, prefilter, "id long, table int", block_rows
    )
    # Materialize the ids so their size is known and the join shuffles the vectors only if there are many ids.
    tables = materialize(
        candidates.groupBy("id").agg(F.collect_set("table").alias("tables"))
    )
    candidate_vectors = materialize(hashed.join(tables, "id"))
    entries = candidate_vectors.withColumn("table", F.explode("tables")).withColumn(
        "cell", F.col("cells")[F.col("table")]
    )
    entries = entries.select(*_BUCKET_COLUMNS, "id", "clique", "copies", "vector")
    verifier = _CosineVerifier(family, min_cosine)
    return compare_in_tiles(
        entries,
        _BUCKET_COLUMNS,
        verifier,
        "id long, root long, n_links long",
        block_rows,
    )


def _clique_links(hashed: DataFrame) -> DataFrame:
    """Return (id, root, n_links) for links within cliques. There are fewer than `CENTROID_SAMPLE_ROWS` cliques."""
    members = hashed.where(F.col("clique").isNotNull())
    cliques = members.groupBy("n_dims", "clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    joined = members.join(F.broadcast(cliques), ["n_dims", "clique"])
    return joined.select(
        "id", "root", (F.col("size") - F.col("copies")).alias("n_links")
    )


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate `vectors` (vec_id, embedding) and return n_links, component_id and kept for each vec_id.

    `n_links` counts the other vectors found with a double-precision cosine of at least `min_cosine`. Pairs below the
    threshold are never linked, pairs at it are found with probability `recall`, and closer pairs with higher
    probability. `component_id` is the smallest vec_id in the connected component, and that vector is `kept`.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Rows that share a vec_id are deduplicated to their greatest valid vector. The
    null id has no links or component and is kept. Other columns are ignored. Empty input returns no rows.
    """
    is_valid = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x)) & F.exists(
        "embedding", lambda x: x != 0
    )
    vector = F.when(is_valid & F.col("vec_id").isNotNull(), F.col("embedding"))
    digest = {
        name: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(name), "vector"))
        for name in _DIGEST_COLUMNS
    }
    vectors_by_id = materialize(
        vectors.groupBy("vec_id").agg(F.max(vector).alias("vector")).withColumns(digest)
    )
    valid_vectors = vectors_by_id.dropna(subset=_DIGEST_COLUMNS)
    min_id = F.min("vec_id").cast("long").alias("id")
    exact_groups = valid_vectors.groupBy(*_DIGEST_COLUMNS, "vector").agg(
        min_id, F.count("*").alias("copies")
    )
    exact_groups, metrics = materialize_with_metrics(
        exact_groups.withColumn("n_dims", F.size("vector")), n=F.count("*")
    )
    distinct = exact_groups.drop(*_DIGEST_COLUMNS)

    family = HashFamily.tuned(metrics["n"], min_cosine, recall, seed)
    # The cosine of half the threshold angle, with a margin far above any rounding error.
    min_centroid_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    centroids = _find_dense_centroids(
        distinct, metrics["n"], block_rows // 4, min_centroid_cosine, seed
    )
    schema = ", ".join(
        [
            distinct.schema.toDDL(),
            "clique int, cells array<long>",
            *[f"{name} long" for name in _SKETCH_COLUMNS],
        ]
    )
    hashed = materialize(
        distinct.mapInArrow(
            partial(
                _hash_vectors,
                family=family,
                centres=centroids,
                reach=min_centroid_cosine,
            ),
            schema,
        )
    )

    partial_links = _bucket_links(hashed, family, min_cosine, block_rows).union(
        _clique_links(hashed)
    )
    links = materialize(
        partial_links.groupBy("id", "root").agg(F.sum("n_links").alias("n_links"))
    )

    totals = exact_groups.join(
        links.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left"
    )
    totals = totals.select(
        *_DIGEST_COLUMNS,
        "id",
        (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links"),
    )
    members = materialize(
        salted_join(
            valid_vectors.drop("vector"), totals, _DIGEST_COLUMNS, "vec_id"
        ).drop(*_DIGEST_COLUMNS)
    )
    link_counts = vectors_by_id.select("vec_id").join(members, "vec_id", "left")
    return with_components(
        link_counts,
        "vec_id",
        links.select("id", "root").union(members.select("vec_id", "id")),
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
