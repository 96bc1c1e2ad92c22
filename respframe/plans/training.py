"""Model training jobs."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.experiments.data import DataSource
from respframe.experiments.evaluation import (
    MODEL_FOLDER,
    errors_by_argument,
    evaluate_model,
    load_logged_scores,
    reevaluate_runs,
)
from respframe.experiments.results import TRAINING_LOG
from respframe.experiments.sweeps import load_sweep, record_run, run_sweep
from respframe.functions.documents import field
from respframe.functions.numbers import is_finite
from respframe.models import (
    ResponseNetwork,
    ResponseRegressor,
    SymbolEncoder,
    create_model,
    load_trained_model,
)
from respframe.models.features import FEATURE_COLUMNS, FixedFeatures
from respframe.models.network.fine_tuning import fine_tune
from respframe.models.network.weights import Network
from respframe.operators.joins import join_lookup, union_all
from respframe.operators.labels import Folds
from respframe.operators.vocabulary import symbol_counts
from respframe.plans.genes import KNOCKOUT_PREFIX, PCA_DIMENSIONS
from respframe.plans.inputs import (
    labelled_pairs,
    labelled_source_hash,
    lower_case_columns,
    modelling_rows,
    filter_splits,
    responses,
    load_saved_network,
)
from respframe.plans.storage import create_scratch_store
from respframe.schema import CONTROL, FOLDER_KEYS, POSITION_COLUMNS, RESPONSE_COLUMNS
from respframe.session import (
    collect_metadata,
    materialize,
    run_concurrently,
    scratch_folder,
    create_local_dataframe,
)
from respframe.sources.annotations import PATHWAY_FILE
from respframe.sources.contexts import ContextCache
from respframe.sources.embedding_files import load_embedding, register_gene_sets
from respframe.sources.store import ShardStore
from respframe.sources.studies import builtin_contexts
from respframe.sources.tables import read_table

NARROW_NETWORK = {
    "embedding_dim": 32,
    "hidden_dim": 256,
    "num_layers": 2,
    "optimizer_name": "AdamW",
    "learning_rate": 0.002,
    "learning_rate_decay": 0.996,
    "batch_size": 5_000,
    "seed": 17,
}
# Symbol embeddings make up nearly all parameters, as in a network with a very large perturbation vocabulary.
SYMBOL_HEAVY_NETWORK = {
    "embedding_dim": 128,
    "hidden_dim": 32,
    "num_layers": 1,
    "batch_size": 256,
    "seed": 17,
}
# Small batches give 64 workers enough steps to warrant outer momentum, even on a modest dataset.
SMALL_BATCH_NETWORK = {
    "embedding_dim": 16,
    "hidden_dim": 32,
    "learning_rate": 0.005,
    "learning_rate_decay": 0.8,
    "batch_size": 256,
    "max_epochs": 6,
}
ATLAS_DATASETS = ("atlas_p1", "atlas_p2")
STUDY_NAMES = {
    "bead_assay_compound": "compound",
    "bead_assay_knockout": "knockout",
    "cell_screen_zscores": "cell",
    "growth_screen": "growth",
}
PREDICTION_COLUMNS = ("row_id", "split", "value", "prediction")
SCORE_COLUMNS = ("split", "n_rows", "RMSE", "MAE", "R2", "Pearson")


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fixed features of the training rows: one-hot context, pathway components, random readout vector."""
    train_df = filter_splits(modelling_rows(spark, data_dir), "train")
    features = FixedFeatures.fit(
        train_df,
        load_embedding(spark, "pathways", data_dir, KNOCKOUT_PREFIX, PCA_DIMENSIONS),
    )
    feature_arrays = [vector_to_array(name).alias(name) for name in FEATURE_COLUMNS]
    return features.add_to(train_df).select("row_id", *feature_arrays, "value")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate boosted trees on fixed features; return the reloaded model's held-out predictions."""
    return _train_and_predict(spark, data_dir, "boosted_trees")


def train_response_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the full-size network; return the reloaded model's held-out predictions."""
    return _train_and_predict(spark, data_dir, "network")


def train_user_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom regressor (linear least squares) on the combined train and val splits, and predict all rows."""
    df = modelling_rows(spark, data_dir)
    model = create_model("least_squares", {"data_dir": data_dir}).fit(
        filter_splits(df, "train"), filter_splits(df, "val")
    )
    return _select_predictions(model.predict(df))


def train_on_gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on sparse gene set membership vectors without PCA; return held-out predictions."""
    register_gene_sets("gene_sets", PATHWAY_FILE)
    df = _materialize_modelling_rows(spark, data_dir)
    path = scratch_folder(spark, "model")
    model_args = {
        "data_dir": data_dir,
        "embedding": "gene_sets",
        "pca_dimensions": None,
        "ridge": 0.1,
    }
    create_model("least_squares", model_args).fit(filter_splits(df, "train")).save(
        spark, path
    )
    return _select_predictions(
        load_trained_model(spark, path).predict(filter_splits(df, "val", "test"))
    )


def train_as_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a Spark ML pipeline of the encoder and a narrow network; return held-out predictions."""
    df = _materialize_modelling_rows(spark, data_dir)
    path = scratch_folder(spark, "pipeline")
    stages = [
        SymbolEncoder(),
        ResponseRegressor("network", **NARROW_NETWORK, max_epochs=10),
    ]
    Pipeline(stages=stages).fit(df).save(path)
    return _select_predictions(
        PipelineModel.load(path).transform(filter_splits(df, "val", "test"))
    )


def train_on_many_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-size network on 4 and on 16 workers; return each reloaded model's held-out predictions."""
    df = _materialize_modelling_rows(spark, data_dir)
    sweep = load_sweep(spark, "network_workers")

    def predict_for_run(run_dir: str) -> DataFrame:
        model = load_trained_model(spark, f"{run_dir}/{MODEL_FOLDER}")
        n_workers = F.lit(model.workers).cast("long").alias("n_workers")
        return _select_predictions(
            model.predict(filter_splits(df, "val", "test"))
        ).select(n_workers, "*")

    return union_all(
        map(
            predict_for_run,
            run_sweep(sweep, DataSource(spark, df), scratch_folder(spark, "results")),
        )
    )


def train_with_outer_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small network on 4 workers, and on 64 with and without outer momentum; return the validation curves.

    Use this to estimate the accuracy lost by scaling out before training a full-size network on a large cluster.
    """
    df = _materialize_modelling_rows(spark, data_dir)
    folds = Folds(filter_splits(df, "train"), filter_splits(df, "val"))
    runs = {
        "few": {"workers": 4},
        "averaged": {"workers": 64, "outer_momentum": 0.0},
        "momentum": {"workers": 64},
    }

    def train_model(model_args: dict[str, float]) -> ResponseNetwork:
        return ResponseNetwork(**SMALL_BATCH_NETWORK, **model_args).fit(
            folds.train, folds.val
        )

    models = run_concurrently(spark, train_model, runs.values(), at_once=len(runs))
    n_train = folds.train.count()
    baseline_rmse, _ = _compute_validation_rmse(models[0], folds)
    curves = [
        epoch_log
        | {"run": run, "n_workers": model.workers, "baseline_rmse": baseline_rmse}
        | {
            "worker_batch": model.worker_batch(n_train),
            "outer_momentum": model.momentum(n_train),
        }
        for run, model in zip(runs, models)
        for epoch_log in model.epochs
    ]
    schema = (
        "run string, n_workers long, worker_batch long, outer_momentum double, epoch long, waves long, n_val long, "
        "baseline_rmse double, val_rmse double"
    )
    return create_local_dataframe(spark, curves, schema)


def train_across_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw studies, train the network on one growth context alone and pooled with all others; predict every row.

    Only that context has held-out rows, so comparing the two runs' held-out errors shows whether pooling helps.
    """
    registry = builtin_contexts(spark, data_dir)
    cache = ContextCache(spark, scratch_folder(spark, "contexts"))
    sweep = load_sweep(spark, "network_across_studies")
    for config in sweep["data_configs"]:
        # A small bead assay may have no cell line with enough signatures to be registered.
        terms = [
            term
            for term in config["training_contexts"]
            if any(term in name for name in registry.names())
        ]
        config["training_contexts"] = terms or config["training_contexts"]
    run_dirs = run_sweep(
        sweep,
        DataSource(spark, registry=registry, cache=cache),
        scratch_folder(spark, "results"),
    )
    context_metadata = [
        {
            "context": context_id,
            "study": STUDY_NAMES.get(study.name),
            "cell_line": cell_line,
        }
        for context_id, (study, cell_line) in registry.items()
    ]

    def predict_for_run(run_dir: str) -> DataFrame:
        config = files.read_json(spark, f"{run_dir}/{TRAINING_LOG}")["data_config"]
        df = registry.load(config["training_contexts"], cache).where(is_finite("value"))
        scored_df = load_trained_model(spark, f"{run_dir}/{MODEL_FOLDER}").predict(df)
        enriched_df = join_lookup(
            scored_df,
            create_local_dataframe(
                spark,
                context_metadata,
                "context string, study string, cell_line string",
            ),
            "context",
        )
        fold = F.when(
            F.col("context") == config["val_and_test_from"], F.col("split")
        ).otherwise("train")
        columns = ["study", "cell_line", "perturbation", "readout", "value"]
        return enriched_df.select(
            F.lit(config["name"]).alias("data_config"),
            *columns,
            fold.alias("fold"),
            "prediction",
        )

    return union_all(
        run_concurrently(spark, predict_for_run, run_dirs, at_once=len(run_dirs))
    )


def train_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled responses to a shard store, then train networks from it on all folders and on the atlas folders.

    Returns each reloaded model's held-out predictions, keyed by the row's position in the store.
    """
    store = create_scratch_store(spark, data_dir)
    work_dir = scratch_folder(spark, "training")
    stored_folders = sorted(
        collect_metadata(
            store.catalog().select("folder", "dataset").distinct(), "folders"
        )
    )
    sources = {
        "all": [name for name, _ in stored_folders],
        "atlas": [
            name for name, dataset in stored_folders if dataset in ATLAS_DATASETS
        ],
    }
    sweep = load_sweep(spark, "network_from_store", store=store.root)
    (template,) = sweep["data_configs"]
    configs = [
        template | {"name": name, "data_sources": folders}
        for name, folders in sources.items()
        if folders
    ]
    files.write_json(spark, f"{work_dir}/sweep.json", sweep | {"data_configs": configs})
    run_dirs = run_sweep(
        load_sweep(spark, f"{work_dir}/sweep.json"),
        DataSource(spark),
        f"{work_dir}/results",
    )

    def predict_for_run(run_dir: str) -> DataFrame:
        config_name = files.read_json(spark, f"{run_dir}/{TRAINING_LOG}")[
            "data_config"
        ]["name"]
        columns = [*RESPONSE_COLUMNS, *POSITION_COLUMNS]
        held_out_df = store.read_folders(
            store.catalog(sources[config_name]), ["val", "test"], columns
        )
        scored_df = load_trained_model(spark, f"{run_dir}/{MODEL_FOLDER}").predict(
            held_out_df.where(is_finite("value"))
        )
        key_columns = [
            F.lit(config_name).alias("data_config"),
            *FOLDER_KEYS,
            *POSITION_COLUMNS,
        ]
        return scored_df.where(F.col("prediction").isNotNull()).select(
            *key_columns, "split", "value", "prediction"
        )

    return union_all(map(predict_for_run, run_dirs))


def run_experiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mean baselines with two seeds and three holdout strategies; return the logged scores."""
    source = DataSource(spark, _materialize_modelling_rows(spark, data_dir))
    results_dir = scratch_folder(spark, "results")
    run_sweep(load_sweep(spark, "baselines"), source, results_dir, runs_at_once=6)
    return _load_run_scores(spark, results_dir)


def reevaluate_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save baseline and network runs on the first delivery, append later deliveries, and re-evaluate every run."""
    store = ShardStore(spark, scratch_folder(spark, "store"))
    source_hash = labelled_source_hash(spark, data_dir)
    responses_df = responses(spark, data_dir)
    pairs_df = materialize(labelled_pairs(spark, data_dir))
    store.write(responses_df.where(F.col("delivery") == 1), source_hash, pairs_df)

    sweep = load_sweep(spark, "baselines_from_store", store=store.root)
    results_dir = scratch_folder(spark, "results")
    run_sweep(sweep, DataSource(spark), results_dir, runs_at_once=6)
    (cell_lines_config,) = (
        config for config in sweep["data_configs"] if config["name"] == "lines"
    )
    networks = list(
        Network.restore_all(read_table(spark, data_dir, "model_weights")).items()
    )

    def save_network(index: int) -> None:
        (model_id, trial), network = networks[index]
        training_log = {
            "data_config": cell_lines_config,
            "model_id": model_id,
            "trial": trial,
        }
        record_run(
            spark,
            f"{results_dir}/networks/{index}",
            training_log,
            ResponseNetwork.of(network),
        )

    run_concurrently(spark, save_network, range(len(networks)), at_once=6)
    store.append(
        responses_df.where(F.col("delivery") != 1), "later", source_hash, pairs_df
    )
    reevaluate_runs(spark, results_dir, runs_at_once=6)
    return _load_run_scores(spark, results_dir)


def benchmark_cached_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every registered context of every study and run all baselines on them; return the logged scores."""
    registry = builtin_contexts(spark, data_dir)
    cache = ContextCache(spark, scratch_folder(spark, "contexts"))
    results_dir = scratch_folder(spark, "results")
    run_sweep(
        load_sweep(spark, "context_baselines"),
        DataSource(spark, registry=registry, cache=cache),
        results_dir,
    )
    model_id = field("training", "model_id").alias("model_id")
    return lower_case_columns(
        load_logged_scores(spark, results_dir).select(model_id, *SCORE_COLUMNS)
    )


def sweep_network_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one network per depth and select the one with the lowest logged validation error."""
    results_dir = scratch_folder(spark, "results")
    run_sweep(
        load_sweep(spark, "network_depths"),
        DataSource(spark, _materialize_modelling_rows(spark, data_dir)),
        results_dir,
    )
    return errors_by_argument(spark, results_dir, "num_layers", "long")


def compare_gene_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on each gene embedding, including gene set membership; select the best by validation error."""
    register_gene_sets("gene_sets", PATHWAY_FILE)
    df = _materialize_modelling_rows(spark, data_dir)
    results_dir = scratch_folder(spark, "results")
    sweep = load_sweep(spark, "gene_embeddings", data_dir=data_dir)
    run_sweep(sweep, DataSource(spark, df), results_dir)
    symbol_counts_df = symbol_counts(
        filter_splits(df, "train"), ["perturbation"]
    ).where(F.col("symbol") != CONTROL)
    train_symbols_df = materialize(
        symbol_counts_df.select("symbol", F.lit(True).alias("is_trained"))
    )

    def compute_coverage(name: str) -> DataFrame:
        embedding = load_embedding(spark, name, data_dir, KNOCKOUT_PREFIX)
        genes_df = embedding.table.join(train_symbols_df, "symbol", "left")
        stats_df = genes_df.agg(
            F.count("*"), F.lit(embedding.width()).cast("long"), F.count("is_trained")
        )
        return stats_df.toDF("n_symbols", "n_dims", "n_covered").withColumn(
            "embedding", F.lit(name)
        )

    embedding_names = sweep["model_configs"][0]["model_args"]["embedding"]
    coverage_df = union_all(
        run_concurrently(
            spark, compute_coverage, embedding_names, at_once=len(embedding_names)
        )
    )
    return coverage_df.join(
        errors_by_argument(spark, results_dir, "embedding", "string"), "embedding"
    )


def resume_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ten epochs uninterrupted, and again resuming from a snapshot after five; return both validation curves."""
    df = _materialize_modelling_rows(spark, data_dir)
    folds = Folds(filter_splits(df, "train"), filter_splits(df, "val"))
    stop_epochs = {"straight": [10], "resumed": [5, 10]}

    def train_model(run: str) -> ResponseNetwork:
        run_dir = scratch_folder(spark, run)
        snapshot_path = None
        for stop_epoch in stop_epochs[run]:
            model = ResponseNetwork(
                **NARROW_NETWORK,
                max_epochs=stop_epoch,
                snapshot_every=1,
                resume_from=snapshot_path,
            )
            model.fit(folds.train, folds.val, run_dir)
            snapshot_path = f"{run_dir}/snapshots/last.json"
        return model

    models = run_concurrently(spark, train_model, stop_epochs, at_once=len(stop_epochs))
    baseline_rmse, _ = _compute_validation_rmse(models[0], folds)
    curves = [
        epoch_log | {"run": run, "baseline_rmse": baseline_rmse}
        for run, model in zip(stop_epochs, models)
        for epoch_log in model.epochs
    ]
    schema = "run string, epoch long, learning_rate double, n_val long, baseline_rmse double, val_rmse double"
    return create_local_dataframe(spark, curves, schema)


def train_with_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three epochs with table-backed parameters, stopping and resuming after two, and save the network.

    Returns each epoch's errors, number of `waves`, state table size (`state_rows`) and number of state rows written.
    """
    df = _materialize_modelling_rows(spark, data_dir)
    run_dir = scratch_folder(spark, "run")
    snapshot_path = None
    folds = Folds(filter_splits(df, "train"), filter_splits(df, "val"))
    for stop_epoch in (2, 3):
        model_args = {
            "max_epochs": stop_epoch,
            "snapshot_every": 2,
            "resume_from": snapshot_path,
            "broadcast_state": False,
        }
        model = ResponseNetwork(**SYMBOL_HEAVY_NETWORK, **model_args).fit(
            folds.train, folds.val, run_dir
        )
        snapshot_path = f"{run_dir}/snapshots/last.json"
    model.save(spark, f"{run_dir}/{MODEL_FOLDER}")

    baseline_rmse, _ = _compute_validation_rmse(model, folds)
    schema = (
        "epoch long, waves long, state_rows long, state_rows_written long, n_val long, baseline_rmse double, "
        "train_rmse double, val_rmse double"
    )
    return create_local_dataframe(
        spark,
        [epoch_log | {"baseline_rmse": baseline_rmse} for epoch_log in model.epochs],
        schema,
    )


def train_network_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on validation error (patience of three epochs) and save the best epoch's network."""
    df = _materialize_modelling_rows(spark, data_dir)
    run_dir = scratch_folder(spark, "run")
    folds = Folds(filter_splits(df, "train"), filter_splits(df, "val"))
    model = ResponseNetwork(**NARROW_NETWORK, max_epochs=25, early_stopping_patience=3)
    model.fit(folds.train, folds.val, run_dir).save(spark, f"{run_dir}/{MODEL_FOLDER}")

    baseline_rmse, final_rmse = _compute_validation_rmse(model, folds)
    metrics = {"baseline_rmse": baseline_rmse, "final_rmse": final_rmse}
    curve = [
        epoch_log | metrics | {"is_best": epoch_log["epoch"] == model.best_epoch}
        for epoch_log in model.epochs
    ]
    schema = (
        "epoch long, n_val long, baseline_rmse double, train_rmse double, val_rmse double, is_best boolean, "
        "final_rmse double"
    )
    return create_local_dataframe(spark, curve, schema)


def fine_tune_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a saved network's dense layers on the current training rows; save the copy and return its errors."""
    df = modelling_rows(spark, data_dir)
    tuned_network, curve = fine_tune(
        load_saved_network(spark, data_dir),
        filter_splits(df, "train"),
        filter_splits(df, "val"),
    )
    ResponseNetwork.of(tuned_network).save(spark, scratch_folder(spark, "tuned"))
    return create_local_dataframe(
        spark, curve, "epoch long, train_rmse double, val_rmse double"
    )


def _materialize_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the modelling rows so that multi-pass jobs compute the split labels only once."""
    return materialize(
        modelling_rows(spark, data_dir).select("row_id", *RESPONSE_COLUMNS, "split")
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, sweep_name: str
) -> DataFrame:
    df = modelling_rows(spark, data_dir)
    sweep = load_sweep(spark, sweep_name, data_dir=data_dir)
    (run_dir,) = run_sweep(
        sweep, DataSource(spark, df), scratch_folder(spark, "results")
    )
    model = load_trained_model(spark, f"{run_dir}/{MODEL_FOLDER}")
    return _select_predictions(model.predict(filter_splits(df, "val", "test")))


def _load_run_scores(spark: SparkSession, results_dir: str) -> DataFrame:
    scores_df = load_logged_scores(spark, results_dir).select(
        field("training", "data_config.name").alias("data_config"),
        field("training", "model_id").alias("model_id"),
        field("training", "trial", "long").alias("trial"),
        *SCORE_COLUMNS,
    )
    return lower_case_columns(scores_df)


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.where(F.col("prediction").isNotNull()).select(*PREDICTION_COLUMNS)


def _compute_validation_rmse(
    model: ResponseNetwork, folds: Folds
) -> tuple[float | None, float | None]:
    """Return the unrounded validation RMSE of the training-mean baseline and the model, on rows the model scores."""
    evaluation = evaluate_model(model, folds)
    n_rows = evaluation.get("n_rows", {}).get("val")
    if not n_rows:
        return None, None
    return math.sqrt(evaluation["baseline_sum_sq"]["val"] / n_rows), math.sqrt(
        evaluation["sum_sq"]["val"] / n_rows
    )
