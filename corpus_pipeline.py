"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return input rows with
the schema unchanged. Every stage processes texts of any length without truncation, passes through extra columns
regardless of name, and returns empty output for empty input. See the operators' docstrings for details.

`python corpus_pipeline.py DATA OUT` checkpoints every stage, outputs token ids, and resumes after an interruption.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from respframe import files
from respframe.llm import queries
from respframe.llm.exact_dedup import drop_exact_duplicates
from respframe.llm.mixing import mix_sources
from respframe.llm.simhash import drop_near_duplicates
from respframe.llm.toxicity import drop_toxic
from respframe.session import get_session, materialize, repartition_small_scan
from respframe.sources.tables import read_table

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def _prepare_for_python_udfs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Repartition small scans across cores and cap Arrow batches at a few MB, unless a limit is already configured.

    Python workers are reused across stages and retain the memory allocated for their largest batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_small_scan(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Null text is treated as empty."""
    return drop_toxic(
        _prepare_for_python_udfs(spark, docs),
        queries.train_toxicity_model(spark, sf_dir),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest doc_id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(
        _prepare_for_python_udfs(spark, docs), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times with the same doc_id."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, including repeats, with its position in a sequence of up to 2048 tokens."""
    return queries.packing_manifest(_prepare_for_python_udfs(spark, docs))


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents as in `pack`, but return one row per sequence with its token ids for training."""
    return queries.training_sequences(_prepare_for_python_udfs(spark, docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_corpus(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output under `out_dir`, ending with training sequences, and return the tables by stage name.

    Previously completed stages are read rather than recomputed, so use a new directory for different input. An
    interrupted stage reruns into a new subdirectory; its partial output is neither read nor deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    tables = {}
    for name, stage in [*STAGES[:-1], ("sequences", pack_with_ids)]:
        success_glob = f"{files.escape_glob(out_dir)}/{name}/*/_SUCCESS"
        if not files.has_glob_matches(spark, success_glob):
            stage(spark, docs, data_dir).write.parquet(
                f"{out_dir}/{name}/{uuid.uuid4().hex[:12]}"
            )
        tables[name] = docs = spark.read.parquet(
            min(files.matches(spark, success_glob)).rpartition("/")[0]
        )
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="where the stages' tables go; name it again to resume"
    )
    args = parser.parse_args()
    for name, table in build_corpus(get_session(), args.data_dir, args.out_dir).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
