"""Preprocessing methods that convert a matrix to long-format (context, perturbation, readout, value) rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from respframe.functions.numbers import is_finite, nan_to_null
from respframe.operators.counts import TOP_READOUTS, normalize_counts, variable_readouts
from respframe.operators.joins import join_lookup
from respframe.operators.matrix import Matrix
from respframe.operators.medians import exact_median
from respframe.registry import Registry
from respframe.session import materialize, get_shuffle_partitions

DEFAULT_PREPROCESSING = "mean_aggregation"
PREPROCESSINGS: Registry[Callable[[Matrix], DataFrame]] = Registry("preprocessing")


@PREPROCESSINGS.register("raw")
def raw_rows(matrix: Matrix) -> DataFrame:
    """Return one row per measurement, without aggregating replicates or duplicate readouts."""
    return matrix.entries()


@PREPROCESSINGS.register("mean_aggregation")
def replicate_means(matrix: Matrix) -> DataFrame:
    """Average over replicates per position, then over each readout's positions. Both steps ignore null and NaN."""
    keys = [*matrix.replicate_key, "readout"]
    mean = F.avg(nan_to_null("value")).alias("value")
    per_position = (
        matrix.entries()
        .groupBy(*keys, "pos")
        .agg(mean, F.count("*").alias("n_samples"))
    )
    return per_position.groupBy(keys).agg(mean, F.max("n_samples").alias("n_samples"))


@PREPROCESSINGS.register("median_aggregation")
def replicate_medians(matrix: Matrix) -> DataFrame:
    """Take the exact median over replicates per position, then over each readout's positions. Robust to outliers."""
    keys = matrix.replicate_key
    group_sizes = matrix.samples.groupBy(keys).agg(F.count("*").alias("n_samples"))
    largest_group = group_sizes.agg(F.max("n_samples")).first()[0] or 0
    entries = matrix.entries().withColumn("value", nan_to_null("value").cast("double"))
    per_position = exact_median(
        entries, [*keys, "pos", "readout"], "value", largest_group
    )
    medians = per_position.groupBy(*keys, "readout").agg(
        F.median(nan_to_null("value")).alias("value")
    )
    return join_lookup(medians, group_sizes, keys)


@PREPROCESSINGS.register("standard_preprocessing")
@PREPROCESSINGS.register("standard_transcriptomics_preprocessing")
def standard_count_preprocessing(matrix: Matrix, top: int = TOP_READOUTS) -> DataFrame:
    """Normalise and log-transform molecule counts, select highly variable readouts and average replicates.

    Samples with a null perturbation are used for normalisation and readout selection but excluded from the output.
    """
    keys = matrix.replicate_key
    samples = _with_counts(matrix.samples)
    normalized = normalize_counts(samples.select(*keys, "counts"))
    selected_positions = variable_readouts(
        samples, normalized, matrix.readouts, top
    ).where("selected")
    selected_readouts = materialize(
        selected_positions.join(matrix.readouts, "pos").select(
            "context", "pos", "readout"
        )
    )

    # All positions are averaged over the same samples, so the mean of means reduces to a sum over non-zero entries.
    n_positions = F.count("*").over(Window.partitionBy("context", "readout"))
    entries = join_lookup(
        normalized,
        selected_readouts.withColumn("n_positions", n_positions),
        ["context", "pos"],
        "inner",
    )
    sums = entries.groupBy(*keys, "readout").agg(
        F.sum(F.col("log_value") / F.col("n_positions")).alias("total")
    )
    expressed = sums.groupBy(keys).agg(
        F.collect_list(F.struct("readout", "total")).alias("expressed")
    )

    # Fill in zeros last to avoid shuffling them. The arrays involved are bounded by the panel size.
    groups = (
        samples.where(F.col("perturbation").isNotNull())
        .groupBy(keys)
        .agg(F.count("*").alias("n_samples"))
    )
    groups = groups.join(expressed, keys, "left").repartition(
        get_shuffle_partitions(samples.sparkSession), *keys
    )
    panels = selected_readouts.groupBy("context").agg(
        F.collect_set("readout").alias("panel")
    )
    nonzero_entries = F.coalesce("expressed", F.array())
    zero_entries = F.transform(
        F.array_except("panel", nonzero_entries["readout"]),
        lambda readout: F.struct(readout.alias("readout"), F.lit(0.0).alias("total")),
    )
    dense = join_lookup(groups, panels, "context").select(
        *keys, "n_samples", F.inline(F.concat(nonzero_entries, zero_entries))
    )
    return dense.select(
        *keys,
        "readout",
        (F.col("total") / F.col("n_samples")).alias("value"),
        "n_samples"
    )


def _with_counts(samples: DataFrame) -> DataFrame:
    if "counts" in samples.columns:
        return samples
    entries = F.transform(
        "values", lambda n, pos: F.struct(pos.alias("pos"), n.alias("n"))
    )
    return samples.withColumn(
        "counts",
        F.filter(entries, lambda entry: is_finite(entry["n"]) & (entry["n"] != 0)),
    )
