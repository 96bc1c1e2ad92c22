"""Audit a split table for leakage, balance and overlap between source and target contexts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions.numbers import floor_div
from respframe.functions.symbols import components
from respframe.operators.joins import join_lookup
from respframe.reporting import log_metrics
from respframe.schema import CONTROL, SPLITS
from respframe.session import collect_metadata, materialize, materialize_with_metrics

LEAKAGE_CHECKS = (
    "perturbation_not_in_train",
    "context_not_in_train",
    "perturbation_in_val_and_test",
)


def find_leakage(pairs: DataFrame) -> DataFrame:
    """Return one row per finding and symbol, with its holdout pair count. The result is empty if all checks pass."""
    symbols = pairs.unpivot("split", ["perturbation", "context"], "kind", "symbol")
    counts = symbols.groupBy("kind", "symbol").agg(*_split_counts())
    in_val_and_test = (
        (F.col("kind") == "perturbation") & (F.col("n_val") > 0) & (F.col("n_test") > 0)
    )
    findings = F.array(
        F.when(F.col("n_train") == 0, F.concat("kind", F.lit("_not_in_train"))),
        F.when(in_val_and_test, "perturbation_in_val_and_test"),
    )
    return counts.select(
        F.explode(F.array_compact(findings)).alias("finding"),
        "symbol",
        (F.col("n_val") + F.col("n_test")).alias("n_pairs"),
    )


def report_findings(findings: DataFrame) -> dict[str, int]:
    """Log and return the symbol count per finding, including zeros. Also log the contexts missing from train."""
    missing_context = F.when(
        F.col("finding") == "context_not_in_train", F.col("symbol")
    )
    count_rows = collect_metadata(
        findings.groupBy("finding", missing_context).count(), "contexts"
    )
    contexts = sorted(context for _, context, _ in count_rows if context is not None)
    counts = {
        name: sum(n for finding, _, n in count_rows if finding == name)
        for name in LEAKAGE_CHECKS
    }
    log_metrics("Split audit", counts | {"contexts_missing_from_train": contexts})
    return counts


def split_balance(pairs: DataFrame) -> DataFrame:
    """Return the count and fraction of pairs in each split, per dataset."""
    counts = pairs.groupBy("dataset").agg(
        *_split_counts(), F.count("*").alias("n_total")
    )
    return counts.withColumns(
        {
            f"{name}_frac": _fraction(F.col(f"n_{name}"), F.col("n_total"))
            for name in SPLITS
        }
    )


def verify_split(pairs: DataFrame) -> None:
    """Log a final split's findings and sizes. Raise if val and test overlap or a pair has no valid split label."""
    if report_findings(find_leakage(pairs))["perturbation_in_val_and_test"]:
        raise ValueError("val and test share a perturbation")
    for sizes in collect_metadata(split_balance(pairs), "datasets"):
        log_metrics("Split sizes", sizes.asDict())
        if sizes.n_train + sizes.n_val + sizes.n_test != sizes.n_total:
            raise ValueError(
                f"dataset {sizes.dataset!r} has pairs that are neither train, val nor test"
            )


def transfer_overlap(df: DataFrame) -> DataFrame:
    """For each target context, count the perturbation components and readouts that also occur in other contexts.

    Avoids a cross join of contexts: a symbol is shared if and only if it occurs in more than one context, and the
    source set is all symbols except those unique to the target.
    """
    is_val = F.col("split") == "val"
    distinct_values = (
        df.unpivot(["context", "split"], ["perturbation", "readout"], "kind", "text")
        .groupBy("context", "kind", "text")
        .agg(F.bool_or(is_val).alias("in_val"), F.bool_or(~is_val).alias("in_train"))
    )
    is_readout = F.col("kind") == "readout"
    symbol_usage = materialize(
        distinct_values.withColumn(
            "symbol",
            F.explode(
                F.when(is_readout, F.array("text")).otherwise(components("text"))
            ),
        )
        .groupBy("context", "kind", "symbol")
        .agg(
            F.bool_or("in_val").alias("in_val"), F.bool_or("in_train").alias("in_train")
        )
    )

    # Every perturbation set includes the control, even if it has no rows.
    def count_perturbations(condition: Column) -> Column:
        return F.count_if(~is_readout & (F.col("symbol") != CONTROL) & condition) + 1

    match_all = F.lit(True)
    is_shared = F.col("n_contexts") > 1
    context_counts, totals = materialize_with_metrics(
        symbol_usage.groupBy("kind", "symbol").agg(F.count("*").alias("n_contexts")),
        perturbations=count_perturbations(match_all),
        readouts=F.count_if(is_readout),
    )
    agg_exprs = {
        "n_source": totals["perturbations"] - count_perturbations(~is_shared) + 1,
        "n_target": count_perturbations(match_all),
        "n_shared": count_perturbations(is_shared),
        "n_target_train": count_perturbations(F.col("in_train")),
        "n_shared_train": count_perturbations(F.col("in_train") & is_shared),
        "n_target_val": count_perturbations(F.col("in_val")),
        "n_shared_val": count_perturbations(F.col("in_val") & is_shared),
        "n_source_readouts": totals["readouts"] - F.count_if(is_readout & ~is_shared),
        "n_target_readouts": F.count_if(is_readout),
        "n_shared_readouts": F.count_if(is_readout & is_shared),
    }
    per_context = join_lookup(symbol_usage, context_counts, ["kind", "symbol"]).groupBy(
        "context"
    )
    return per_context.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def _split_counts() -> list[Column]:
    return [F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS]


def _fraction(count: Column, total: Column) -> Column:
    """Round count / total half-even to 3 decimals, detecting ties with integers to avoid floating-point error."""
    thousandths = floor_div(count * 1000, total)
    twice_remainder = count * 1000 % total * 2
    rounds_up = (twice_remainder > total) | (
        (twice_remainder == total) & (thousandths % 2 == 1)
    )
    return (thousandths + rounds_up.cast("long")) / 1000
