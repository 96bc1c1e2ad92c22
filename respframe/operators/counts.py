"""Depth normalisation and highly variable readout selection for single-cell molecule counts.

Counts stay sparse throughout. Means and variances account for the implicit zeros through the sample count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from respframe.operators.joins import join_lookup
from respframe.operators.medians import exact_median
from respframe.session import materialize, materialize_with_metrics

TOP_READOUTS = 5000
EXPRESSION_BINS = 20
_MIN_STD_DEV = 1e-9


def normalize_counts(samples: DataFrame) -> DataFrame:
    """Explode `counts` and scale them so that each sample sums to the median positive total of its context.

    Keeps the other sample columns and adds `pos`, `scaled` and `log_value`, which is ln(1 + scaled).
    """
    total = F.aggregate(F.col("counts.n"), F.lit(0.0), lambda acc, n: acc + n)
    with_totals = samples.withColumn("total", total)
    totals, metrics = materialize_with_metrics(
        with_totals.select("context", "total"), n_samples=F.count("*")
    )
    medians = exact_median(
        totals.where(F.col("total") > 0), ["context"], "total", metrics["n_samples"]
    )
    targets = materialize(medians.withColumnRenamed("total", "target"))

    metadata_cols = [
        name for name in samples.columns if name not in ("values", "counts")
    ]
    entries = join_lookup(with_totals, targets, "context").select(
        *metadata_cols, "total", "target", F.inline("counts")
    )
    scaled = F.try_divide(F.col("n") * F.col("target"), F.col("total"))
    return entries.select(
        *metadata_cols,
        F.col("pos").cast("long"),
        scaled.alias("scaled"),
        F.log1p(scaled).alias("log_value")
    )


def variable_readouts(
    samples: DataFrame,
    normalized: DataFrame,
    readouts: DataFrame,
    top: int = TOP_READOUTS,
) -> DataFrame:
    """Score the variability of each position relative to positions with similar expression in the same context.

    `score` is the z-score of the log dispersion (variance over mean) within one of 20 equal-width bins of log mean.
    `selected` flags the `top` scores of each context, including ties. The windows run over one row per position.
    """
    n = F.col("n_samples")
    n_nonzero = F.coalesce("n_present", F.lit(0))
    nonzero_mean = F.coalesce("present_mean", F.lit(0.0))
    mean = nonzero_mean * n_nonzero / n
    sum_of_squares = n_nonzero * (
        F.col("present_variance") + nonzero_mean * nonzero_mean * (n - n_nonzero) / n
    )
    variance = F.try_divide(sum_of_squares, n - 1)
    moments = _position_moments(samples, normalized, readouts).select(
        "context",
        "pos",
        F.log1p(mean).alias("log_mean"),
        F.when((mean > 0) & (variance > 0), variance / mean).alias("dispersion"),
    )

    context_window = Window.partitionBy("context")
    min_log_mean = F.min("log_mean").over(context_window)
    max_log_mean = F.max("log_mean").over(context_window)
    bin_index = F.ceil(
        F.try_divide(F.col("log_mean") - min_log_mean, max_log_mean - min_log_mean)
        * EXPRESSION_BINS
    )
    binned = moments.withColumn("bin", F.greatest(bin_index, F.lit(1)))

    bin_window = Window.partitionBy("context", "bin")
    log_dispersion = F.log("dispersion")
    std_dev = F.stddev_samp(log_dispersion).over(bin_window)
    score = F.when(
        F.col("dispersion").isNotNull() & (F.count("dispersion").over(bin_window) == 1),
        1.0,
    ).when(
        std_dev >= _MIN_STD_DEV,
        (log_dispersion - F.avg(log_dispersion).over(bin_window)) / std_dev,
    )
    rank = F.rank().over(context_window.orderBy(F.round("score", 6).desc_nulls_last()))
    return binned.withColumn("score", score).withColumn(
        "selected", F.col("score").isNotNull() & (rank <= top)
    )


def _position_moments(
    samples: DataFrame, normalized: DataFrame, readouts: DataFrame
) -> DataFrame:
    """Return one row per context and readout position, with the moments of its non-zero entries, if any."""
    nonzero_stats = normalized.groupBy("context", "pos").agg(
        F.count("scaled").alias("n_present"),
        F.avg("scaled").alias("present_mean"),
        F.var_pop("scaled").alias("present_variance"),
    )
    max_pos = F.lit(readouts.agg(F.max("pos")).first()[0]).cast("long")
    contexts = samples.groupBy("context").agg(F.count("*").alias("n_samples"))
    grid = contexts.withColumn("pos", F.explode(F.sequence(F.lit(0), max_pos))).join(
        readouts, "pos", "left_semi"
    )
    return grid.join(nonzero_stats, ["context", "pos"], "left")
