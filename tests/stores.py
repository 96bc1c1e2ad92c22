"""Small shard stores for tests."""

from pyspark.sql import functions as F

from respframe.schema import RESPONSE_COLUMNS
from tests.comparison import to_sorted_tuples

CONTEXTS = ["a/b", "A/B", "λ" * 300, ""]
STORED_COLUMNS = [*RESPONSE_COLUMNS, "split"]
# Deliberately invalid Parquet content: any job that opens the file fails.
CORRUPT_BYTES = b"not parquet"


def make_store_rows(spark):
    """Build 700 rows skewed towards the first context, 100 of them with a null split."""
    return spark.range(700).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") < 600, "first").otherwise("second").alias("dataset"),
        F.get(
            F.lit(CONTEXTS),
            F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 4).cast("int"),
        ).alias("context"),
        F.concat(F.lit("A+p"), F.col("id") % 9).alias("perturbation"),
        F.concat(F.lit("r"), F.col("id") % 5).alias("readout"),
        F.lit(float("-inf")).alias("log_dose"),
        F.lit(None).cast("double").alias("time_h"),
        (F.col("id") / 2).alias("value"),
        F.get(
            F.lit(["train"] * 4 + ["val", "test"]), (F.col("id") % 7).cast("int")
        ).alias("split"),
    )


def labelled(df):
    return to_sorted_tuples(df.where("split IS NOT NULL"), *STORED_COLUMNS)


def snapshot_mtimes(root):
    """Return the modification time of each shard, catalog file and manifest."""
    return {
        path: path.stat().st_mtime_ns
        for pattern in ("part-*", "manifest.json")
        for path in root.rglob(pattern)
    }
