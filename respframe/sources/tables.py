"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from respframe import files
from respframe.schema import require_columns
from respframe.sources.text_files import read_documents, read_lines

_LINES_SCHEMA = "file_name string, line_no long, body string"

SCHEMAS = {
    "responses": (
        "row_id long, source_file string, delivery int, dataset string, context string, perturbation string, "
        "log_dose double, time_h double, readout string, value double"
    ),
    "split_labels": (
        "label_id long, dataset string, context string, perturbation string, log_dose double, time_h double, "
        "split string"
    ),
    "signatures": (
        "sample_id long, source_file string, panel string, dataset string, cell_type string, compound_id string, "
        "dose_um double, time_h double, logfc array<double>"
    ),
    "assay_matrix": "sig_id string, assay string, zscores array<float>",
    "assay_info": (
        "sig_id string, pert_name string, cell_line string, pert_type string, is_hiq int, cc_q75 double, "
        "pct_self_rank_q25 double, pert_idose string, pert_itime string"
    ),
    "cells": (
        "cell_id long, cell_line string, gene string, gem_group int, zscores array<float>, "
        "counts array<struct<pos: int, n: int>>"
    ),
    "panel_genes": "panel string, pos long, stable_id string, gene_symbol string, feature_space string",
    "model_weights": (
        "model string, trial long, layer string, row_no long, symbol string, weights array<float>, bias float"
    ),
    "vector_lines": _LINES_SCHEMA,
    "annotation_lines": _LINES_SCHEMA,
    "run_files": "path string, body string",
    "events": "event_id long, ts timestamp_ntz, event_type string, value double",
}

# These tables can also be provided as a directory of raw text files.
_TEXT_READERS = {
    "vector_lines": read_lines,
    "annotation_lines": read_lines,
    "run_files": read_documents,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing column raises an error instead of being filled with nulls."""
    path = table_path(data_dir, name)
    if name in _TEXT_READERS and not files.exists(spark, path):
        return _TEXT_READERS[name](spark, f"{data_dir}/{name}")
    raw_df = spark.read.parquet(files.escape_glob(path))
    if name not in SCHEMAS:
        return raw_df
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(raw_df, schema.names, path)
    return spark.read.schema(schema).parquet(files.escape_glob(path))


def source_hash(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the named tables, to record in the manifests of derived outputs."""
    paths = [table_path(data_dir, name) for name in names]
    return files.fingerprint(
        spark,
        *[p if files.exists(spark, p) else p.removesuffix(".parquet") for p in paths],
    )
