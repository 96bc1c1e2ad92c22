"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, documents are assigned consecutive intervals whose lengths equal their expected copy counts, shifted by
one random offset. A document is emitted once per integer in its interval, so it gets its expected count rounded down
or up. Intervals are ordered by document size, which keeps each source's output within one document of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respframe.functions import ColumnLike, column
from respframe.functions.draws import seeded_hash, seeded_uniform
from respframe.llm.skew import has_unique_ids, join_by_id, salted_join
from respframe.operators.ordering import with_running_total, with_sorted_position
from respframe.schema import DEFAULT_SEED
from respframe.session import materialize, get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so consecutive intervals have no gaps or overlaps, even across tasks.
_POSITION_TYPE = "decimal(28, 14)"


def word_count(text: ColumnLike) -> Column:
    """Count words separated by ASCII whitespace. Null is treated as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "there must be weights, and they must be finite and not negative"
        )
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_sorted_position(sources, "rank", [F.asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", F.lit(values)[F.pmod("rank", len(values)).cast("int")]
    ).drop("rank")


def source_targets(
    sources: DataFrame, weights: Weights, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add `weight` and `target` columns to `sources` (source, source_size).

    A budget of `share` times the total size is allocated by weight. Each target is capped at `max_copies` times its
    source's size. The excess is redistributed by weight until no target exceeds its cap or no eligible source remains.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "the share must not be negative, and max_copies must be at least 1"
        )
    weighted = materialize(_with_weights(sources, weights))
    cap = (F.col("source_size") * max_copies).cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return weighted.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def _sample_copies(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    size: ColumnLike | None,
    seed: int,
) -> DataFrame:
    """Return each row of `docs` as a `doc` struct with its size, source size, source target and sampled copy count."""
    sort_key = seeded_hash(seed, "mixing order", "doc_id")
    rows = docs.select(
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.greatest(word_count("text") if size is None else column(size), F.lit(0))
        .cast("long")
        .alias("size"),
        F.shiftright(
            sort_key, 64 - get_shuffle_partitions(docs.sparkSession).bit_length()
        ).alias("salt"),
        sort_key.alias("order"),
        F.struct("*").alias("doc"),
    )
    # A block is a contiguous range of one source's intervals. Salting spreads skewed (source, size) keys across tasks.
    block_keys = ["origin", "size", "salt"]
    blocks = materialize(rows.groupBy(block_keys).agg(F.count("*").alias("n_docs")))

    sizes = blocks.groupBy("origin.source").agg(
        F.sum(F.col("size") * F.col("n_docs")).alias("source_size")
    )
    sampling_params = source_targets(sizes, weights, share, max_copies).select(
        F.struct("source").alias("origin"),
        "source_size",
        "target",
        F.zeroifnull(F.try_divide("target", "source_size"))
        .cast("decimal(20, 14)")
        .alias("expected"),
        seeded_uniform(seed, "mixing offset", "source")
        .cast(_POSITION_TYPE)
        .alias("offset"),
    )
    running_counts = with_running_total(
        blocks, "docs_before", ["salt"], [F.col("size")], ["origin"], weight="n_docs"
    )
    expected_before = F.col("docs_before").cast("decimal(14, 0)") * F.col("expected")
    block_starts = salted_join(
        materialize(running_counts),
        sampling_params,
        ["origin"],
        F.struct("size", "salt"),
    )
    block_starts = block_starts.withColumn(
        "block_start", (F.col("offset") + expected_before).cast(_POSITION_TYPE)
    )

    window = (
        Window.partitionBy(block_keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    interval_end = F.col("block_start") + F.sum("expected").over(window)
    copies = (F.floor("end") - F.floor(F.col("end") - F.col("expected"))).cast("int")
    intervals = rows.join(materialize(block_starts), block_keys, "left").withColumn(
        "end", interval_end
    )
    return intervals.select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def mixing_plan(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: ColumnLike | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, source and copies for each row of `docs` (doc_id, source, text).

    `weights` maps sources to weights (unlisted sources get 0), or is a list cycled over the sources in code point
    order, nulls last. See `source_targets` for `share` and `max_copies`. `size` defaults to the word count; null and
    negative sizes are treated as 0. `taken` is size times copies, and its sum per source differs from the target by
    less than the size of the source's largest document.

    Null is treated as its own source, and a source of size 0 yields no copies. Duplicate rows are sampled as separate
    documents. Sampling depends on the seed and the data, not on the cluster or input partitioning; only rows with the
    same doc_id, source and size may swap copy counts between runs. Texts are never truncated. Other columns are
    ignored. Empty input produces empty output.
    """
    sampled = _sample_copies(docs, weights, share, max_copies, size, seed)
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "doc.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: ColumnLike | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat each row of `docs` according to its copy count in `mixing_plan`, leaving its columns unchanged.

    Sampling uses only sizes and is joined back on doc_id. Full rows are sampled only if IDs are duplicated or null.
    """
    if has_unique_ids(docs):
        size = word_count("text") if size is None else column(size)
        sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
        copies = mixing_plan(sizes, weights, share, max_copies, "size", seed).select(
            "doc_id", "copies"
        )
        sampled = join_by_id(
            docs.select("doc_id", F.struct("*").alias("doc")),
            copies.where("copies > 0"),
            "inner",
        )
    else:
        sampled = _sample_copies(docs, weights, share, max_copies, size, seed)
    return sampled.select("doc", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "doc.*"
    )
