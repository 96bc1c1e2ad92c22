"""Jobs that create, repair, audit and apply train/val/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.operators import labels, sampling, split_reports, splits
from respframe.plans.inputs import (
    labelled_counts,
    labelled_pairs,
    labelled_rows,
    responses,
)
from respframe.schema import PAIR_KEYS
from respframe.session import materialize, scratch_folder

TRANSFER_TARGETS = ("NRV", "LINE_")
GROUP_RATIOS = (0.5, 0.25, 0.125)
SAMPLE_SIZE, SAMPLE_SEED = 100, 42


def collect_sample_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct experimental conditions of every source file."""
    return materialize(
        labels.distinct_sample_annotations(responses(spark, data_dir)),
        scratch_folder(spark, "annotations"),
    )


def split_pairs_leakage_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a split in which every holdout perturbation appears in train and val and test share none."""
    return splits.write_split_table(
        responses(spark, data_dir), scratch_folder(spark, "splits")
    )


def split_context_perturbations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each context's perturbations 70/15/15, keeping the control in train, and return their row counts."""
    counts_df = (
        responses(spark, data_dir)
        .groupBy("context", "perturbation")
        .agg(F.count("*").alias("n_rows"))
    )
    return splits.with_context_split(materialize(counts_df)).select(
        "context", "perturbation", "split", "n_rows"
    )


def repair_unseen_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored split so every holdout perturbation appears in train, preserving holdout sizes if possible."""
    pairs_df = labelled_pairs(spark, data_dir).withColumn(
        "was_holdout", F.col("split") != "train"
    )
    repaired_df = splits.repair_holdout(pairs_df)
    old_split, new_split = (
        F.when(F.col(name), "holdout").otherwise("train")
        for name in ("was_holdout", "is_holdout")
    )
    return repaired_df.select(
        *PAIR_KEYS, old_split.alias("old_split"), "unseen", new_split.alias("new_split")
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored split for holdout symbols missing from train and perturbations in both val and test."""
    findings_df = materialize(
        split_reports.find_leakage(labelled_pairs(spark, data_dir))
    )
    split_reports.report_findings(findings_df)
    return findings_df


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each dataset's pairs across train, val and test."""
    return split_reports.split_balance(labelled_pairs(spark, data_dir))


def unlabelled_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source file that a store would drop because their pair is missing from the split table."""
    return labels.count_unlabelled_rows(
        responses(spark, data_dir), labelled_pairs(spark, data_dir)
    )


def two_fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the train or val fold; rows in the stored test split go to train."""
    return labels.with_fold(labelled_rows(spark, data_dir), ["val"]).select(
        "row_id", "context", "split", "fold"
    )


def three_fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out val and test rows in the target contexts only, and assign all other rows to train."""
    target_contexts = labels.match_names(
        labelled_counts(spark, data_dir), TRANSFER_TARGETS
    )
    folds_df = labels.with_fold(
        labelled_rows(spark, data_dir), ["val", "test"], target_contexts
    )
    return folds_df.select("row_id", "context", "split", "fold")


def ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the rows into groups of 50%, 25% and 12.5%, dropping the remainder."""
    return sampling.split_by_ratios(
        responses(spark, data_dir).select("row_id"), ["row_id"], GROUP_RATIOS
    )


def sample_perturbations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 perturbations uniformly, regardless of their row counts."""
    counts_df = (
        responses(spark, data_dir)
        .groupBy("perturbation")
        .agg(F.count("*").alias("n_rows"))
    )
    return sampling.sample_at_most(
        counts_df, ["perturbation"], SAMPLE_SIZE, SAMPLE_SEED
    )


def transfer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each context as a transfer learning target by its symbol overlap with the other contexts."""
    return split_reports.transfer_overlap(labelled_rows(spark, data_dir))
