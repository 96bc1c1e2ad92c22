"""File utilities for any Hadoop-compatible storage: small text and JSON files, file listings and tables."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from respframe.session import hadoop_path

# Use standard quoting and disable trimming so that every symbol round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path) and fs.getFileStatus(fs_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    fs, fs_path = hadoop_path(spark, pattern)
    return len(fs.globStatus(fs_path) or ()) > 0


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, escaped for Spark readers."""
    fs, fs_path = hadoop_path(spark, pattern)
    return [
        escape_glob(status.getPath().toString())
        for status in fs.globStatus(fs_path) or ()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a log."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config. Raise ValueError on a checksum mismatch."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        raise FileNotFoundError(path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        raise ValueError(f"{path} is damaged") from None
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create `folder` with one file in it, unless it exists. Exactly one concurrent caller gets True."""
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_path = f"{folder.rpartition('/')[0]}/{staging_name}"
    write_text(spark, f"{staging_path}/{name}", text)
    fs, fs_path = hadoop_path(spark, staging_path)
    # Renaming onto an existing folder either fails or moves the staging folder inside it.
    if fs.rename(fs_path, hadoop_path(spark, folder)[1]):
        fs_path = hadoop_path(spark, f"{folder}/{staging_name}")[1]
        if not fs.exists(fs_path):
            return True
    fs.delete(fs_path, True)
    if not exists(spark, folder):
        raise OSError(f"cannot create {folder}")
    return False


def find_last_path_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the highest number among paths numbered consecutively from 1, or 0 if there are none.

    Exponential search needs only a few existence checks and no directory listing.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, path_of(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def list_files(
    spark: SparkSession, paths: Sequence[str], name_pattern: str = "*"
) -> DataFrame:
    """Recursively list the files under `paths`. File content is read only if the caller selects it."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(list(paths))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten. Only metadata is read."""
    files_df = list_files(spark, [escape_glob(path) for path in paths])
    return (
        files_df.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


def replace_table(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a table, overwriting any previous version.

    Spark's overwrite mode deletes everything at `path`, so raise FileExistsError if it contains unrelated files.
    """
    fs, fs_path = hadoop_path(table.sparkSession, path)
    if fs.exists(fs_path):
        output_prefixes = (
            f"{partition_by[0]}=" if partition_by else "part-",
            "_SUCCESS",
            "_temporary",
        )
        names = (status.getPath().getName() for status in fs.listStatus(fs_path))
        if unexpected_name := next(
            (name for name in names if not name.startswith(output_prefixes)), None
        ):
            raise FileExistsError(
                f"{path} holds {unexpected_name!r}, which is no part of an earlier result"
            )
    writer = table.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.format(file_format).partitionBy(*partition_by).save(path)


def write_csv(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table as CSV files with headers, overwriting any previous version."""
    replace_table(table, path, "csv", partition_by, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read delimited files with headers. Only empty, unquoted fields become null; 'NA' is an ordinary value."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=separator, multiLine=True, nullValue="\0"
    )
    return reader.csv(escape_glob(path))


def read_or_build_csv(
    spark: SparkSession, path: str, schema: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the CSV table at `path`, building and writing it first if it has no _SUCCESS marker."""
    if not exists(spark, f"{path}/_SUCCESS"):
        write_csv(build(), path)
    return read_csv(spark, path, schema)
