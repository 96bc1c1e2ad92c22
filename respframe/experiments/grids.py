"""Expand sweep configs into runs and validate their data configs.

A sweep lists `environment_configs`, `data_configs` and `model_configs`. Its runs are their Cartesian product, and
a list directly inside `model_args` is an additional axis of that grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.functions.documents import canonical_json, field, parse_json_object
from respframe.functions.numbers import floor_div
from respframe.operators.ordering import replicate_rows

RUN_KEY = ("path", "env_no", "data_no", "model_no", "choice")
STORAGE_KINDS = ("on_disk", "in_memory")
# Fields that identify an experiment. The trial is excluded because it only sets the random seed.
CONFIG_FIELDS = ("data_config", "model_id", "model_args", "compile")


def parse_sweeps(config_files: DataFrame) -> DataFrame:
    """Add a parsed `sweep` column to (path, body) rows; null if the body is not a valid JSON object."""
    return config_files.withColumn("sweep", parse_json_object("body"))


def expand_sweeps(sweeps: DataFrame) -> DataFrame:
    """Return one row per planned run, with the `RUN_KEY` columns and the run's settings."""
    raw_configs = F.from_json(
        "body", "model_configs array<struct<model_args: map<string, string>>>"
    )["model_configs"]
    models = sweeps.withColumn("written", raw_configs).select(
        "*", _entries("model_configs").alias("model_no", "model")
    )
    raw_args = F.get("written", "model_no")["model_args"]
    arg_options = F.transform(
        F.map_entries(field("model", "model_args", "map<string, variant>")),
        lambda entry: _argument_options(
            entry["key"], entry["value"], raw_args[entry["key"]]
        ),
    )
    models = models.withColumn(
        "arguments", F.coalesce(F.array_sort(arg_options), F.array())
    )

    # Decode each combination index as a mixed-radix number over the axis sizes; each digit selects one option.
    def count_combinations(arguments: Column) -> Column:
        return F.aggregate(
            arguments,
            F.lit(1).cast("long"),
            lambda acc, argument: acc * F.size(argument["options"]),
        )

    def select_option(argument: Column, idx: Column) -> Column:
        digit = floor_div(
            "combination", count_combinations(F.slice("arguments", 1, idx))
        ) % F.size(argument["options"])
        choice = F.when(
            argument["is_axis"],
            F.concat(argument["name"], F.lit("="), digit.cast("string")),
        )
        member = F.concat(
            _json_string(argument["name"]),
            F.lit(":"),
            F.get(argument["options"], digit.cast("int")),
        )
        return F.struct(choice.alias("choice"), member.alias("member"))

    n_combinations = count_combinations(F.col("arguments"))
    combinations = replicate_rows(
        models.drop("body", "written"),
        "combination",
        n_combinations,
        ["path", "model_no"],
    )
    resolved_models = combinations.withColumn(
        "picks", F.transform("arguments", select_option)
    ).select(
        "path",
        "sweep",
        "model_no",
        F.array_join("picks.choice", ",").alias("choice"),
        field("model", "model_id").alias("model_id"),
        F.concat(F.lit("{"), F.array_join("picks.member", ","), F.lit("}")).alias(
            "model_args"
        ),
        F.coalesce(field("model", "save_model", "boolean"), F.lit(False)).alias(
            "save_model"
        ),
    )
    runs = resolved_models.select(
        "*", _entries("data_configs").alias("data_no", "data_config")
    )
    runs = runs.select(
        "*", _entries("environment_configs").alias("env_no", "environment")
    )
    trial = field("environment", "trial", "long").alias("trial")
    runs = runs.withColumns(
        {name: F.col(name).cast("long") for name in ("env_no", "data_no", "model_no")}
    )
    return runs.select(
        *RUN_KEY, trial, "model_id", "model_args", "save_model", "data_config"
    )


def check_data_configs(sweeps: DataFrame) -> DataFrame:
    """Return one row per sweep and data config, with the validation columns from `data_config_checks`."""
    configs = sweeps.select(
        "path", _entries("data_configs").alias("data_no", "data_config")
    )
    return configs.select(
        "path", F.col("data_no").cast("long"), *data_config_checks("data_config")
    )


def data_config_checks(config: ColumnLike) -> list[Column]:
    """Return a data config's `verdict`, `n_folds` and `held_out_from` (target context selector, null for all)."""
    has_contexts, has_root, has_sources, has_test, has_val = (
        field(config, name).isNotNull()
        for name in (
            "training_contexts",
            "shard_root",
            "data_sources",
            "val_and_test_from",
            "val_from",
        )
    )
    verdict = (
        F.when(has_contexts & (has_root | has_sources), "both_sources")
        .when(has_root != has_sources, "half_store")
        .when(~has_contexts & ~has_root, "no_source")
        .when(~field(config, "storage").isin(*STORAGE_KINDS), "bad_storage")
        .otherwise("ok")
    )
    n_folds = F.when(has_test, 3).when(has_val, 2).otherwise(1).cast("long")
    held_out_from = F.when(
        F.lower(target_contexts(config)) != "all", target_contexts(config)
    )
    return [
        verdict.alias("verdict"),
        n_folds.alias("n_folds"),
        held_out_from.alias("held_out_from"),
    ]


def target_contexts(config: ColumnLike) -> Column:
    """Return the selector for the contexts that supply a data config's held-out rows."""
    return F.coalesce(field(config, "val_and_test_from"), field(config, "val_from"))


def config_digest(run: ColumnLike) -> Column:
    """Return the SHA-256 of a run's `CONFIG_FIELDS`. Digests match exactly when the fields are equal as JSON values."""
    values = F.array(
        [canonical_json(field(run, name, "variant")) for name in CONFIG_FIELDS]
    )
    return F.sha2(F.to_json(values), 256)


def short_hash(digest: ColumnLike) -> Column:
    return F.substring(digest, 1, 16)


def _entries(name: str) -> Column:
    return F.posexplode(field("sweep", name, "array<variant>"))


def _argument_options(name: Column, value: Column, written: Column) -> Column:
    """Build a struct of a model argument and its options as JSON text: each element of a list, or the single value."""
    is_axis = F.to_json(value).startswith("[")
    elements = F.zip_with(
        value.try_cast("array<variant>"),
        F.from_json(written, "array<string>"),
        _raw_json_text,
    )
    options = F.when(is_axis, elements).otherwise(
        F.array(_raw_json_text(value, written))
    )
    return F.struct(
        name.alias("name"), is_axis.alias("is_axis"), options.alias("options")
    )


def _raw_json_text(value: Column, written: Column) -> Column:
    """Return a value's original JSON text. A VARIANT normalizes 1.0 to 1, while `written` omits a string's quotes."""
    return F.when(
        F.to_json(value).startswith('"') | written.isNull(), F.to_json(value)
    ).otherwise(written)


def _json_string(text: Column) -> Column:
    return F.to_json(text.cast("variant"))
