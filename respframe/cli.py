"""The command line: `python -m respframe <command> ...`. Under spark-submit, submit `respframe/__main__.py`."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from respframe.experiments import exports
from respframe.experiments.data import DataSource
from respframe.experiments.evaluation import reevaluate_runs
from respframe.experiments.results import process_results
from respframe.experiments.sweeps import load_sweep, run_sweep
from respframe.models import METRICS, MODELS, load_trained_model
from respframe.models.network.optimizers import OPTIMIZERS
from respframe.operators.preprocessing import PREPROCESSINGS
from respframe.plans.inputs import (
    labelled_pairs,
    labelled_rows,
    labelled_source_hash,
    responses,
)
from respframe.schema import DEFAULT_SEED
from respframe.session import get_session, release_scratch
from respframe.sources.contexts import ContextCache
from respframe.sources.embedding_files import EMBEDDINGS
from respframe.sources.preparation import STAGES, prepare_store
from respframe.sources.store import ShardStore
from respframe.sources.store_batches import store_batches
from respframe.sources.studies import builtin_contexts

_SOURCES_HELP = "folders by name or as '<dataset>_<context>'; default: all"
_REGISTRIES = {
    "models": MODELS,
    "metrics": METRICS,
    "embeddings": EMBEDDINGS,
    "preprocessings": PREPROCESSINGS,
    "optimizers": OPTIMIZERS,
}


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Flatten, split and store the fold-change matrices of a data folder."""
    prepare_store(spark, args.data_dir, args.out_dir, args.start_at, args.seed)


def store(spark: SparkSession, args: Namespace) -> None:
    """Build a shard store from the responses and split table of a data folder, or complete a stopped build."""
    rows = responses(spark, args.data_dir)
    pairs = labelled_pairs(spark, args.data_dir)
    ShardStore(spark, args.store_dir).build(
        rows, labelled_source_hash(spark, args.data_dir), pairs
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the short shards that appends have left in a store."""
    for folder in ShardStore.open(spark, args.store_dir).compact():
        print(folder)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Write all that a store holds on some perturbation components, readouts or both to a new folder."""
    rows, n_opened = ShardStore(spark, args.store_dir).fetch(
        args.pieces, args.readouts, args.sources
    )
    rows.write.parquet(args.out_dir)
    print(f"opened {n_opened} shards")


def batches(spark: SparkSession, args: Namespace) -> None:
    """Write each loader worker's training batches for some epochs, from a store's folders."""
    dealt = store_batches(
        ShardStore(spark, args.store_dir),
        args.batch_size,
        args.sources,
        args.epochs,
        args.nodes,
        args.workers_per_node,
    )
    dealt.write.partitionBy("epoch", "node", "worker").parquet(args.out_dir)


def cache(spark: SparkSession, args: Namespace) -> None:
    """Convert registered contexts into a cache and name them. Fresh ones are left as they are."""
    registry = builtin_contexts(spark, args.data_dir)
    target = ContextCache(spark, args.cache_dir)
    for context in registry.refresh(
        args.contexts, target, args.preprocessing, args.rename_genes
    ).rebuilt:
        print(context)


def train(spark: SparkSession, args: Namespace) -> None:
    """Run a sweep, given as a YAML or JSON file or by the name of a shipped one."""
    sweep = load_sweep(
        spark, args.sweep, data_dir=args.data_dir or "", store=args.store or ""
    )
    for run_dir in run_sweep(
        sweep,
        _data_source(spark, args),
        args.results_dir,
        args.replace,
        args.probability,
    ):
        print(run_dir)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate all saved models below a folder again and rewrite their evaluation logs."""
    for run_dir in reevaluate_runs(spark, args.results_dir, _data_source(spark, args)):
        print(run_dir)


def results(spark: SparkSession, args: Namespace) -> None:
    """Gather the run logs below a folder into 'results.csv' and 'best_runs.csv' there."""
    process_results(spark, args.results_dir)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Add a saved model's predictions to a Parquet table of rows and write them to a new folder."""
    load_trained_model(spark, args.model_dir).predict(
        spark.read.parquet(args.rows)
    ).write.parquet(args.out_dir)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the predictions, symbols and learned vectors of a saved network together with its other trials."""
    trials = exports.load_sibling_trials(spark, args.model_dir)
    conditions = exports.Conditions(args.dataset, args.log_dose, args.time_h)
    exports.export_predictions(
        trials, responses(spark, args.data_dir), conditions, args.out_dir
    )
    exports.write_vectors(
        exports.extract_learned_vectors(exports.build_weight_table(trials)),
        f"{args.out_dir}/vectors",
    )


def describe(spark: SparkSession, args: Namespace) -> None:
    """List and describe what is registered. Contexts need --data-dir."""
    registry = (
        builtin_contexts(spark, args.data_dir)
        if args.kind == "contexts"
        else _REGISTRIES[args.kind]
    )
    for name in registry.names():
        print(f"{name}: {registry.describe(name).partition(chr(10))[0]}")


def run(spark: SparkSession, arguments: Sequence[str]) -> None:
    """Run one command in an existing session."""
    args = _parser().parse_args(arguments)
    args.command(spark, args)


def main() -> None:
    args = _parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("respframe").setLevel(logging.INFO)
    spark = get_session()
    try:
        args.command(spark, args)
    finally:
        release_scratch(spark)


def _data_source(spark: SparkSession, args: Namespace) -> DataSource:
    if args.data_dir is None:
        return DataSource(spark)
    if args.cache_dir is None:
        return DataSource(spark, labelled_rows(spark, args.data_dir))
    return DataSource(
        spark,
        registry=builtin_contexts(spark, args.data_dir),
        cache=ContextCache(spark, args.cache_dir),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "respframe", description="Perturbation-response experiments on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name in positionals:
            options.add_argument(name)
        return options

    options = add(prepare, "data_dir", "out_dir")
    options.add_argument(
        "--start-at",
        choices=STAGES,
        default=STAGES[0],
        help="reuse the earlier stages' output",
    )
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add(store, "data_dir", "store_dir")
    add(compact, "store_dir")

    options = add(fetch, "store_dir", "out_dir")
    options.add_argument("--sources", nargs="+", help=_SOURCES_HELP)
    options.add_argument(
        "--pieces", nargs="+", help="components of perturbations, such as a compound"
    )
    options.add_argument("--readouts", nargs="+")

    options = add(batches, "store_dir", "out_dir")
    options.add_argument("--sources", nargs="+", help=_SOURCES_HELP)
    options.add_argument(
        "--batch-size", type=int, help="by default, each shard is one batch"
    )
    options.add_argument("--epochs", type=int, nargs="+", default=[1])
    options.add_argument("--nodes", type=int, default=1)
    options.add_argument("--workers-per-node", type=int, default=1)

    options = add(cache, "data_dir", "cache_dir")
    options.add_argument("contexts", nargs="+", help="context ids or fragments of them")
    options.add_argument(
        "--preprocessing",
        choices=PREPROCESSINGS.names(),
        help="by default, each study's own",
    )
    options.add_argument(
        "--rename-genes", action="store_true", help="bring gene symbols up to date"
    )

    training = add(train, "sweep", "results_dir")
    training.add_argument(
        "--store", help="the shard store that the sweep calls ${store}"
    )
    training.add_argument(
        "--replace",
        action="store_true",
        help="take the place of the folder's earlier sweep",
    )
    training.add_argument(
        "--probability", type=float, default=1.0, help="keep each run with this chance"
    )
    for options in (training, add(evaluate, "results_dir")):
        options.add_argument(
            "--data-dir",
            help="training_contexts select from this folder's labelled responses",
        )
        options.add_argument(
            "--cache-dir",
            help="select from its registered contexts instead, cached here",
        )

    add(results, "results_dir")
    add(predict, "model_dir", "rows", "out_dir")

    options = add(export, "model_dir", "data_dir", "out_dir")
    options.add_argument(
        "--dataset", required=True, help="the dataset that predictions are made for"
    )
    options.add_argument("--log-dose", type=float, default=1.0)
    options.add_argument("--time-h", type=float, default=24.0)

    options = add(describe)
    options.add_argument("kind", choices=[*_REGISTRIES, "contexts"])
    options.add_argument("--data-dir", default=".")
    return parser
