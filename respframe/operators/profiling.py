"""Cheap estimates from mergeable sketches, for sizing a model or previewing a preprocessing step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.numbers import is_finite
from respframe.functions.symbols import components
from respframe.schema import PAIR_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The approximate median has a relative rank error of at most 1/1000.
_MEDIAN_ACCURACY = 1000


def estimate_symbol_counts(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct components, pairs and readouts, per dataset and overall, in one scan."""
    exploded = df.select(
        *PAIR_KEYS,
        "readout",
        F.posexplode(components("perturbation")).alias("piece_no", "piece"),
    )
    is_first_component = F.col("piece_no") == 0
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch_inputs = {
        "n_components": F.xxhash64("piece"),
        "n_pairs": F.when(is_first_component, F.xxhash64(*PAIR_KEYS)),
        "n_readouts": F.when(is_first_component, F.xxhash64("readout")),
    }
    sketches = exploded.groupBy("dataset").agg(
        F.count_if(is_first_component).alias("n_rows"),
        *[
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    merged = sketches.rollup("dataset").agg(
        F.when(F.grouping("dataset") == 1, "all").otherwise("dataset").alias("scope"),
        F.sum("n_rows").alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ],
    )
    return merged.select(
        "scope",
        F.coalesce("dataset", F.lit("")).alias("dataset"),
        "n_rows",
        *sketch_inputs,
    )


def estimate_replicate_medians(df: DataFrame) -> DataFrame:
    """Estimate the median of the finite values per (context, perturbation, readout), in bounded memory."""
    return (
        df.where(is_finite("value"))
        .groupBy("context", "perturbation", "readout")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("value", 0.5, _MEDIAN_ACCURACY).alias("median_value"),
        )
    )
