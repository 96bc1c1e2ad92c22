"""Random train/val/test splits, grouped by perturbation to prevent replicates from leaking into training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.draws import seeded_hash
from respframe.functions.numbers import floor_fraction
from respframe.operators.joins import join_lookup, union_all
from respframe.operators.ordering import with_shuffled_position
from respframe.operators.split_reports import verify_split
from respframe.reporting import log_metrics
from respframe.schema import CONTROL, DEFAULT_SEED, PAIR_KEYS
from respframe.session import materialize, materialize_with_metrics

VAL_FRACTION = 0.15
TEST_FRACTION = 0.15


def context_splits(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    val_fraction: float = VAL_FRACTION,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return one row per (context, perturbation) with its `split`. Each context is sampled independently.

    The fractions apply to each context's non-control perturbations. The control is always assigned to train.
    """
    pairs = materialize(df.select("context", "perturbation").distinct())
    flagged = pairs.withColumn("is_control", F.col("perturbation") == CONTROL)
    ranked = with_shuffled_position(
        flagged,
        "rank",
        ["perturbation"],
        seed,
        "context split",
        within=["context", "is_control"],
        total="n",
    )
    n_val = floor_fraction("n", val_fraction)
    n_test = floor_fraction("n", test_fraction)
    split = (
        F.when(F.col("is_control"), "train")
        .when(F.col("rank") < n_val, "val")
        .when(F.col("rank") < n_val + n_test, "test")
        .otherwise("train")
    )
    return ranked.select("context", "perturbation", split.alias("split"))


def with_context_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `split` by context and perturbation, unless the column already exists. A null split fails the job."""
    if "split" not in df.columns:
        df = join_lookup(
            df, materialize(context_splits(df, seed)), ["context", "perturbation"]
        )
    return df.withColumn(
        "split", F.coalesce("split", F.raise_error("a row has no split"))
    )


def sample_holdout(
    pairs: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `was_holdout`, which flags a random `fraction` of each dataset's pairs."""
    key_cols = ["context", "perturbation"]
    ranked = with_shuffled_position(
        pairs, "rank", key_cols, seed, "holdout", within=["dataset"], total="n"
    )
    return ranked.select(
        *PAIR_KEYS, (F.col("rank") < floor_fraction("n", fraction)).alias("was_holdout")
    )


def repair_holdout(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ensure every holdout perturbation also occurs in train. Add `unseen` and `is_holdout` based on `was_holdout`.

    A holdout pair is unseen if its perturbation has no train pair in any dataset. It is moved to train and replaced by
    a train pair from the same dataset, provided the replacement's perturbation stays in train in another dataset.

    Swaps can run in parallel because each perturbation keeps its train pairs in one anchor dataset. Two passes exhaust
    all possible replacements: after the first, a dataset with unfilled holdout slots only has train pairs for the
    perturbations it anchors, and the second moves those anchors to datasets without unfilled slots where possible.
    """
    train_coverage = pairs.groupBy("perturbation").agg(
        F.bool_or(~F.col("was_holdout")).alias("is_trained")
    )
    flagged = join_lookup(pairs, train_coverage, "perturbation").select(
        *PAIR_KEYS,
        "was_holdout",
        (~F.col("is_trained")).alias("unseen"),
        (F.col("was_holdout") & F.col("is_trained")).alias("is_holdout"),
    )
    flagged, counts = materialize_with_metrics(flagged, unseen=F.count_if("unseen"))
    repaired, swaps, n_swapped = flagged, [], 0
    while len(swaps) < 2 and n_swapped < counts["unseen"]:
        replacements, metrics = materialize_with_metrics(
            _select_holdout_replacements(repaired, seed), n=F.count("*")
        )
        swaps = [*swaps, replacements]
        n_swapped = n_swapped + metrics["n"]
        repaired = join_lookup(flagged, union_all(swaps), PAIR_KEYS)
        repaired = repaired.withColumn(
            "is_holdout", F.coalesce("is_chosen", "is_holdout")
        ).drop("is_chosen")
    log_metrics(
        "Holdout repair",
        counts | {"swapped": n_swapped, "unreplaced": counts["unseen"] - n_swapped},
    )
    return repaired


def _select_holdout_replacements(pairs: DataFrame, seed: int) -> DataFrame:
    """Select the train pairs to move into unfilled holdout slots in a single pass."""
    open_slots = pairs.groupBy("dataset").agg(
        (F.count_if("was_holdout") - F.count_if("is_holdout")).alias("n_open")
    )
    train_pairs = join_lookup(
        pairs.where(~F.col("was_holdout") & ~F.col("is_holdout")), open_slots, "dataset"
    )

    priority = F.struct(
        F.col("n_open") > 0,
        seeded_hash(seed, "anchor", "perturbation", "dataset"),
        "dataset",
    )
    anchors = train_pairs.groupBy("perturbation").agg(
        F.min(priority)["dataset"].alias("anchor")
    )
    candidates = join_lookup(
        train_pairs.where(F.col("n_open") > 0), anchors, "perturbation"
    )
    candidates = materialize(
        candidates.where(F.col("dataset") != F.col("anchor")).select(
            *PAIR_KEYS, "n_open"
        )
    )

    ranked = with_shuffled_position(
        candidates,
        "rank",
        ["context", "perturbation"],
        seed,
        "substitute",
        within=["dataset"],
    )
    return ranked.where(F.col("rank") < F.col("n_open")).select(
        *PAIR_KEYS, F.lit(True).alias("is_chosen")
    )


def split_holdout(
    pairs: DataFrame,
    val_fraction: float,
    test_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split` based on `is_holdout`. Each holdout perturbation is assigned to either val or test, never both."""
    held_out = pairs.where("is_holdout").select("perturbation").distinct()
    ranked = with_shuffled_position(
        held_out, "rank", ["perturbation"], seed, "val or test", total="n"
    )
    n_val = F.bround(F.col("n") * val_fraction / (val_fraction + test_fraction))
    assignments = ranked.select(
        "perturbation",
        F.when(F.col("rank") < n_val, "val").otherwise("test").alias("side"),
    )
    split = F.when(F.col("is_holdout"), F.col("side")).otherwise("train")
    return join_lookup(pairs, assignments, "perturbation").select(
        *pairs.columns, split.alias("split")
    )


def leakage_safe_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    val_fraction: float = VAL_FRACTION,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return one row per pair with its `first_split` (before holdout repair) and final `split`.

    Every val and test perturbation also occurs in train, so the model learns an embedding for it. No perturbation
    occurs in both val and test.
    """
    if min(val_fraction, test_fraction) < 0 or not 0 < val_fraction + test_fraction < 1:
        raise ValueError(
            "val and test shares must not be negative and must add up to between 0 and 1"
        )
    pairs = materialize(df.select(*PAIR_KEYS).distinct())
    sampled = materialize(
        sample_holdout(pairs, round(val_fraction + test_fraction, 12), seed)
    )
    final = split_holdout(
        repair_holdout(sampled, seed), val_fraction, test_fraction, seed
    )
    return final.select(
        *PAIR_KEYS,
        F.when(F.col("was_holdout"), "holdout").otherwise("train").alias("first_split"),
        "split",
    )


def write_split_table(df: DataFrame, path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the leakage-safe split of `df` as Parquet, then read it back, validate it and return it."""
    pairs = leakage_safe_split(df, seed)
    files.replace_table(pairs, path)
    written = df.sparkSession.read.schema(pairs.schema).parquet(files.escape_glob(path))
    verify_split(written)
    return written
