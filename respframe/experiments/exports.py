"""Export trained networks' symbols, embedding vectors and predictions for unmeasured combinations."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.experiments.results import TRAINING_LOG
from respframe.functions.numbers import floor_div, is_finite
from respframe.functions.symbols import folder_name, is_informative, perturbation_type
from respframe.models.base import MODEL_FILE, load_trained_model
from respframe.models.ensembles import mean_and_std_dev, find_vocabulary_mismatches
from respframe.models.network.scoring import Scorer
from respframe.models.network.weights import Network
from respframe.operators.joins import join_lookup, union_all
from respframe.operators.ordering import with_sorted_position
from respframe.operators.sampling import sample_at_most
from respframe.reporting import log_metrics
from respframe.session import materialize, materialize_with_metrics, run_concurrently

EXPORTED_KINDS = ("context", "perturbation", "readout")
MAX_EXPORTED_PERTURBATIONS = 10_000
EXPORT_SEED = 42
_PREDICTIONS_PER_TASK = 2_000_000


class Conditions(NamedTuple):
    """Experimental conditions used to predict unmeasured combinations."""

    dataset: str
    log_dose: float = 1.0
    time_h: float = 24.0


def describe_symbols(symbols: DataFrame) -> DataFrame:
    """Add `symbol_type` and `informative` to (kind, symbol) rows."""
    kind = F.col("kind")
    symbol_type = F.when(kind == "perturbation", perturbation_type("symbol")).when(
        kind == "readout", "Transcriptome"
    )
    informative = (kind != "perturbation") | is_informative("symbol")
    return symbols.select(
        "kind",
        "symbol",
        symbol_type.alias("symbol_type"),
        informative.alias("informative"),
    )


def write_symbol_info(
    symbol_info: DataFrame, out_dir: str, descriptions: Mapping[str, str] | None = None
) -> None:
    """Write the informative symbols to one CSV table per kind, such as 'context_info.csv'."""
    description_map = F.create_map(
        [F.lit(text) for entry in (descriptions or {}).items() for text in entry]
    )
    description = description_map.cast("map<string, string>")[F.col("symbol")].alias(
        "description"
    )

    def write_table(kind: str) -> None:
        detail_col = (
            description
            if kind == "context"
            else F.col("symbol_type").alias(f"{kind}_type")
        )
        kind_df = symbol_info.where((F.col("kind") == kind) & F.col("informative"))
        files.write_csv(
            kind_df.select(F.col("symbol").alias(kind), detail_col),
            f"{out_dir}/{kind}_info.csv",
        )

    run_concurrently(
        symbol_info.sparkSession,
        write_table,
        EXPORTED_KINDS,
        at_once=len(EXPORTED_KINDS),
    )


def extract_learned_vectors(model_weights: DataFrame) -> DataFrame:
    """Return the context and informative perturbation embeddings from each model's lowest-numbered trial."""
    layer = F.col("layer")
    embeddings = model_weights.where(
        (layer == "context") | ((layer == "perturbation") & is_informative("symbol"))
    )
    first_trials = model_weights.groupBy("model").agg(F.min("trial").alias("trial"))
    vectors = join_lookup(embeddings, first_trials, ["model", "trial"], "left_semi")
    return vectors.select(
        "model", layer.alias("kind"), "symbol", F.col("weights").alias("vector")
    )


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write JSON lines of the form {"symbol": [numbers]}, partitioned by model and kind."""
    lines = vectors.select("model", "kind", F.to_json(F.create_map("symbol", "vector")))
    files.replace_table(lines, path, "text", partition_by=["model", "kind"])


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.schema("value string, model string, kind string").text(
        files.escape_glob(path)
    )
    entries = F.from_json("value", "map<string, array<float>>")
    return lines.select("model", "kind", F.explode(entries).alias("symbol", "vector"))


def load_sibling_trials(spark: SparkSession, model_path: str) -> dict[int, Network]:
    """Load all trials with the same config directory and sweep as the network at '<config>/trial_<n>/model'."""
    config_dir, trial_name, model_folder = model_path.rstrip("/").rsplit("/", 2)
    model_files = files.matches(
        spark, f"{files.escape_glob(config_dir)}/trial_*/{model_folder}/{MODEL_FILE}"
    )

    def read_sweep_id(name: str) -> str | None:
        log_path = f"{config_dir}/{name}/{TRAINING_LOG}"
        return (
            files.read_json(spark, log_path).get("sweep_id")
            if files.exists(spark, log_path)
            else None
        )

    return {
        int(name.removeprefix("trial_")): load_trained_model(
            spark, f"{config_dir}/{name}/{model_folder}"
        ).network
        for name in sorted(path.split("/")[-3] for path in model_files)
        if read_sweep_id(name) == read_sweep_id(trial_name)
    }


def build_weight_table(
    trials: Mapping[int, Network], model: str = "network"
) -> DataFrame:
    """Union the weight tables of a model's trials, adding `model` and `trial` columns."""
    return union_all(
        network.table.withColumns({"model": F.lit(model), "trial": F.lit(trial)})
        for trial, network in trials.items()
    )


def export_predictions(
    trials: Mapping[int, Network],
    measurements: DataFrame,
    conditions: Conditions,
    out_dir: str,
    max_perturbations: int = MAX_EXPORTED_PERTURBATIONS,
) -> DataFrame:
    """Export predictions for each (context, informative perturbation, readout) in an ensemble's vocabulary.

    Each row has the mean `prediction` and `std_dev` across trials, plus the mean measured value as `truth`, if any.
    Writes the symbol tables and 'predictions' (CSV partitioned by context), and returns the written predictions.
    """
    if find_vocabulary_mismatches(build_weight_table(trials)):
        raise ValueError(
            "the trials have different vocabularies and cannot be combined"
        )
    vocabulary = trials[min(trials)].vocabulary
    if vocabulary.of("dataset").where(F.col("symbol") == conditions.dataset).isEmpty():
        raise ValueError(f"the model doesn't know the dataset {conditions.dataset!r}")

    candidates = describe_symbols(
        vocabulary.table.where(F.col("kind").isin(*EXPORTED_KINDS))
    ).where("informative")
    is_perturbation = F.col("kind") == "perturbation"
    sample = sample_at_most(
        candidates.where(is_perturbation), ["symbol"], max_perturbations, EXPORT_SEED
    )
    symbols, sizes = materialize_with_metrics(
        with_sorted_position(
            candidates.where(~is_perturbation).unionByName(sample),
            "index",
            ["symbol"],
            within=["kind"],
        ),
        **{kind: F.count_if(F.col("kind") == kind) for kind in EXPORTED_KINDS},
    )
    n_excluded = candidates.where(is_perturbation).count() - sizes["perturbation"]
    log_metrics(
        "Exported perturbations",
        {"exported": sizes["perturbation"], "left_out": n_excluded},
    )
    write_symbol_info(symbols, out_dir)

    literals = {name: F.lit(value) for name, value in conditions._asdict().items()}
    grid = _build_prediction_grid(
        symbols, sizes, _mean_truth_by_grid_id(measurements, symbols, sizes)
    ).withColumns(literals)
    scored_df = Scorer(list(trials.values())).with_predictions(grid)
    ensemble_stats = mean_and_std_dev(
        [F.col("predictions")[i] for i in range(len(trials))]
    )
    output_df = scored_df.select(*EXPORTED_KINDS, *ensemble_stats, "truth", "folder")
    files.write_csv(output_df, f"{out_dir}/predictions", partition_by=["folder"])
    return files.read_csv(
        output_df.sparkSession, f"{out_dir}/predictions", output_df.schema
    ).drop("folder")


def _select_axis_symbols(symbols: DataFrame, kind: str) -> DataFrame:
    return symbols.where(F.col("kind") == kind).select(
        "index", F.col("symbol").alias(kind)
    )


def _mean_truth_by_grid_id(
    measurements: DataFrame, symbols: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Return the mean finite value of each measured combination as `truth`, keyed by its flat grid index `id`."""
    df = measurements.where(is_finite("value")).withColumn("id", F.lit(0).cast("long"))
    for kind in EXPORTED_KINDS:
        df = join_lookup(df, _select_axis_symbols(symbols, kind), kind, "inner")
        df = df.withColumn("id", F.col("id") * sizes[kind] + F.col("index")).drop(
            "index"
        )
    return materialize(df.groupBy("id").agg(F.avg("value").alias("truth")))


def _build_prediction_grid(
    symbols: DataFrame, sizes: Mapping[str, int], truth_df: DataFrame
) -> DataFrame:
    """Build the grid by decoding flat ids into axis indices. Symbols are joined last to avoid shuffling them."""
    spark = symbols.sparkSession
    n_rows = sizes["context"] * sizes["perturbation"] * sizes["readout"]
    grid = spark.range(
        n_rows,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, n_rows // _PREDICTIONS_PER_TASK
        ),
    )
    grid = join_lookup(grid, truth_df, "id")
    stride = 1
    for kind in reversed(EXPORTED_KINDS):
        axis = _select_axis_symbols(symbols, kind)
        size = max(1, sizes[kind])
        if kind == "context":
            axis = axis.withColumn("folder", folder_name("context"))
        grid = join_lookup(
            grid.withColumn("index", floor_div("id", stride) % size), axis, "index"
        ).drop("index")
        stride *= size
    return grid.drop("id")
