"""Read directories of text files into DataFrames, with one row per file or per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.files import list_files, escape_glob
from respframe.operators.ordering import with_running_total
from respframe.session import hadoop_path


def read_documents(
    spark: SparkSession, root: str, name_pattern: str = "*.json"
) -> DataFrame:
    """Return one row per matching file under `root`, with its relative `path` and its text as `body`."""
    files_df = list_files(spark, [escape_glob(root)], name_pattern)
    return files_df.select(
        _relative_path(spark, root).alias("path"),
        F.col("content").cast("string").alias("body"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per line of the text files under `root`: relative `file_name`, 1-based `line_no` and `body`.

    Large files are read in multiple input splits, so line numbers are derived from the per-split line counts.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(escape_glob(root))
    lines_df = text_df.select(
        _relative_path(spark, root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("body"),
    )
    numbered_df = with_running_total(
        lines_df, "earlier", ["serial"], [F.col("split_start")], within=["file_name"]
    )
    return numbered_df.select(
        "file_name", (F.col("earlier") + 1).alias("line_no"), "body"
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    file_system, root_path = hadoop_path(spark, root)
    depth = file_system.makeQualified(root_path).depth()
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    # The path is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
