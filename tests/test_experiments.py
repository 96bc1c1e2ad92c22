import csv
import json
from itertools import product

import pytest
import yaml
from pyspark.sql import functions as F

from respframe import cli, files
from respframe.experiments import exports
from respframe.experiments.results import config_groups
from respframe.models.network.weights import Network
from respframe.plans import runs
from respframe.plans.inputs import responses
from respframe.sources.tables import read_table
from respframe.sources.text_files import read_documents

ALL_CONTEXTS_CONFIG = {"training_contexts": "", "val_and_test_from": "all"}


def make_sweep_config(data_config, model_id, **model_args):
    return {
        "environment_configs": [{"trial": 1}, {"trial": 2}],
        "data_configs": [data_config],
        "model_configs": [
            {"model_id": model_id, "model_args": model_args, "save_model": True}
        ],
    }


def spelled(model_args):
    """Serialise to JSON with sorted keys, so that comparisons distinguish 0.0 from 0."""
    return json.dumps(model_args, sort_keys=True)


def read_csv_rows(folder):
    texts = [path.read_text() for path in sorted(folder.rglob("part-*.csv"))]
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_grid_expansion_matches_nested_loop_reference(spark, data_dir):
    expected = {}
    for path, body in (
        read_table(spark, data_dir, "run_files")
        .where("path LIKE 'configs/%'")
        .collect()
    ):
        try:
            sweep = json.loads(body)
        except json.JSONDecodeError:
            continue
        sections = [
            enumerate(sweep[name])
            for name in ("environment_configs", "data_configs", "model_configs")
        ]
        for (env_idx, environment), (data_idx, _), (model_idx, model) in product(
            *sections
        ):
            param_grid = {
                name: values
                for name, values in sorted(model["model_args"].items())
                if isinstance(values, list)
            }
            for combination in product(*map(enumerate, param_grid.values())):
                choice = ",".join(
                    f"{name}={i}" for name, (i, _) in zip(param_grid, combination)
                )
                model_args = model["model_args"] | {
                    name: value for name, (_, value) in zip(param_grid, combination)
                }
                key = (path, env_idx, data_idx, model_idx, choice)
                expected[key] = (
                    environment["trial"],
                    model["model_id"],
                    spelled(model_args),
                )
    expanded = runs.expand_config_grid(spark, data_dir).collect()
    actual = {
        run[:5]: (run.trial, run.model_id, spelled(json.loads(run.model_args)))
        for run in expanded
    }
    assert actual == expected != {}
    assert sorted(
        run[:5] for run in runs.thin_config_grid(spark, data_dir).collect()
    ) == sorted(expected)


def test_cli_end_to_end_from_raw_rows_to_exported_predictions(
    spark, data_dir, tmp_path
):
    store_dir, results_dir, export_dir, config_path = (
        tmp_path / name for name in ("store", "results", "export", "sweep.yaml")
    )
    cli.run(spark, ["store", data_dir, str(store_dir)])
    cli.run(spark, ["compact", str(store_dir)])
    atlas_sources = sorted(
        path.name.removeprefix("folder=") for path in store_dir.glob("folder=atlas_*")
    )
    cli.run(
        spark,
        [
            "fetch",
            str(store_dir),
            str(tmp_path / "controls"),
            "--pieces",
            "Control",
            "--sources",
            *atlas_sources,
        ],
    )
    assert (
        spark.read.parquet(str(tmp_path / "controls"))
        .select(F.every(F.expr("dataset LIKE 'atlas%'")))
        .first()[0]
    )
    cli.run(
        spark,
        [
            "batches",
            str(store_dir),
            str(tmp_path / "batches"),
            "--sources",
            *atlas_sources,
            "--nodes",
            "2",
        ],
    )
    assert len(list(tmp_path.glob("batches/epoch=1/node=*/worker=0"))) == 2
    data_config = {
        "shard_root": str(store_dir),
        "data_sources": atlas_sources,
        "val_and_test_from": "ALL",
    }
    config_path.write_text(
        yaml.safe_dump(
            make_sweep_config(
                data_config, "network", embedding_dim=2, hidden_dim=4, max_epochs=1
            )
        )
    )
    cli.run(spark, ["train", str(config_path), str(results_dir)])
    with pytest.raises(FileExistsError):
        cli.run(spark, ["train", str(config_path), str(results_dir)])

    first_trial, second_trial = sorted(results_dir.glob("network_*/trial_*"))
    groups_df = config_groups(read_documents(spark, str(results_dir)))
    (group,) = groups_df.select("config_hash", "n_trials").distinct().collect()
    assert (first_trial.parent.name, 2) == (
        f"network_{group.config_hash}",
        group.n_trials,
    )

    evaluation = json.loads((second_trial / "evaluation_log.json").read_text())
    files.write_json(spark, str(second_trial / "evaluation_log.json"), {})
    cli.run(spark, ["evaluate", str(results_dir)])
    assert (
        json.loads((second_trial / "evaluation_log.json").read_text())["RMSE"]
        == evaluation["RMSE"]
        != {}
    )

    cli.run(spark, ["results", str(results_dir)])
    results = read_csv_rows(results_dir / "results.csv")
    assert (
        [row["place"] for row in results] == ["1", "2"]
        and "model_args" in results[0]
        and "peak_mb" not in results[0]
    )

    cli.run(
        spark,
        [
            "export",
            str(second_trial / "model"),
            data_dir,
            str(export_dir),
            "--dataset",
            "atlas_p1",
        ],
    )
    n_contexts, n_perturbations, n_readouts = (
        len(read_csv_rows(export_dir / f"{kind}_info.csv"))
        for kind in exports.EXPORTED_KINDS
    )
    predictions = read_csv_rows(export_dir / "predictions")
    assert len(predictions) == n_contexts * n_perturbations * n_readouts > 0
    assert all(row["std_dev"] for row in predictions)
    assert len(list(export_dir.glob("predictions/folder=*"))) == n_contexts


def test_export_requires_matching_vocabularies_and_samples_perturbations_above_limit(
    spark, data_dir, tmp_path
):
    networks = Network.restore_all(
        read_table(spark, data_dir, "model_weights").where(F.col("model") == "net_b")
    )
    networks_by_trial = {trial: network for (_, trial), network in networks.items()}
    export_args = (
        responses(spark, data_dir),
        exports.Conditions("atlas_p1"),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="different vocabularies"):
        exports.export_predictions(networks_by_trial, *export_args)
    sampled_df = exports.export_predictions(
        {13: networks_by_trial[13]}, *export_args, max_perturbations=3
    )
    assert sampled_df.agg(
        F.count_distinct("perturbation"), F.count("std_dev")
    ).first() == (3, 0)
