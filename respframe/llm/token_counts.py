"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is a signed count: an insert adds, a delete subtracts, and an update does both. A batch of changes is
aggregated and merged into the previous totals, so its cost scales with the batch rather than the corpus.
"""

import hashlib
import uuid
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions import ColumnLike
from respframe.llm.texts import map_texts, to_utf8
from respframe.llm.tokenizing import ENCODED_BYTES, TokenizerFile
from respframe.operators.joins import union_all
from respframe.session import (
    hadoop_path,
    materialize,
    create_local_dataframe,
    temporary_folder,
)

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [*[f"{key} string" for key in KEYS], *[f"{measure} long" for measure in MEASURES]]
)


def token_count(
    text: ColumnLike, tokenizer: TokenizerFile, spark: SparkSession
) -> Column:
    """Count the tokens in a text, without truncating or adding special tokens. Null is treated as empty."""
    encode = tokenizer.ship(spark)
    return map_texts(
        lambda texts: pc.list_value_length(encode(texts)), text, "long", ENCODED_BYTES
    )


def signed_counts(
    tokenizer: TokenizerFile,
    inserted: DataFrame | None = None,
    deleted: DataFrame | None = None,
    revised: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return one row of `KEYS` and signed `MEASURES` for each changed document (source, lang, text).

    `revised` is a (before, after) pair, so an update may also change a document's source or language. Null is a valid
    source or language, and a null text is treated as an empty document. Duplicate rows are counted separately, texts
    are never truncated, and other columns are ignored. Empty input produces an empty result.
    """
    before, after = revised or (None, None)
    inputs = [
        pair
        for pair in ((inserted, 1), (after, 1), (deleted, -1), (before, -1))
        if pair[0] is not None
    ]
    if not inputs:
        raise ValueError("give inserted, deleted or revised documents")
    changes = union_all(
        docs.select("source", "lang", "text", F.lit(sign).alias("sign"))
        for docs, sign in inputs
    )
    sign = F.col("sign").cast("long")
    return changes.select(
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer.version).alias("tokenizer_version"),
        sign.alias("n_docs"),
        (sign * token_count("text", tokenizer, changes.sparkSession)).alias("n_tokens"),
        (sign * F.length(to_utf8("text"))).alias("n_bytes"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy(*KEYS).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES]
    )
    return sums.where((F.least(*MEASURES) != 0) | (F.greatest(*MEASURES) != 0))


class _Version(NamedTuple):
    """The state after `serial` commits: the last batch id and the totals table's path relative to the rollup folder."""

    serial: int = 0
    batch_id: str | None = None
    table: str | None = None


class TokenRollup:
    """Versioned token totals in a folder on shared storage, supporting concurrent readers and writers.

    Commits use optimistic concurrency: each writes a new snapshot of the totals, then publishes it by renaming a small
    marker folder to the next serial number. A commit that fails before the rename has no effect, and one that hits a
    conflict retries from the latest totals. Renames are not atomic on object stores, so use a single writer there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def totals(self) -> DataFrame:
        """Return `KEYS` and `MEASURES` as of the latest commit, omitting keys whose documents were all deleted."""
        return self._totals_of(self._latest())

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Merge `changes`, in the schema of `signed_counts`, into the totals. Idempotent per `batch_id`.

        Returns True if the batch was applied and False if it was already committed. The signature matches
        `foreachBatch`, so a restarted stream never double-counts. A batch that would make any total negative raises
        ValueError and is not committed.
        """
        delta = None
        with temporary_folder(self._spark, "token-delta") as temp_dir:
            while base := self._base_for(str(batch_id)):
                if delta is None:
                    delta = materialize(_sum_counts(changes), temp_dir)
                if self._publish(self._write_next(base, delta, str(batch_id))):
                    return True
        return False

    def _marker(self, serial: int) -> str:
        return f"{self._folder}/commits/{serial:012}"

    def _receipt(self, batch_id: str) -> str:
        return f"{self._folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _version(self, serial: int) -> _Version:
        return _Version(
            **files.read_json(self._spark, f"{self._marker(serial)}/version.json")
        )

    def _latest(self) -> _Version:
        serial = files.find_last_path_number(self._spark, self._marker)
        return self._version(serial) if serial else _Version()

    def _totals_of(self, version: _Version) -> DataFrame:
        if version.table is None:
            return create_local_dataframe(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            files.escape_glob(f"{self._folder}/{version.table}")
        )

    def _base_for(self, batch_id: str) -> _Version | None:
        """Return the latest version, or None if the batch is already committed.

        Writers mark a version's batch as committed before building on it, so one lookup covers the whole history.
        """
        latest = self._latest()
        if latest.batch_id is not None:
            files.make_folder(self._spark, self._receipt(latest.batch_id))
        return None if files.exists(self._spark, self._receipt(batch_id)) else latest

    def _write_next(self, base: _Version, delta: DataFrame, batch_id: str) -> _Version:
        version = _Version(
            base.serial + 1,
            batch_id,
            f"totals/{base.serial + 1:012}-{uuid.uuid4().hex}",
        )
        _sum_counts(union_all([self._totals_of(base), delta])).write.parquet(
            f"{self._folder}/{version.table}"
        )
        if (
            negative_row := self._totals_of(version)
            .where(F.least(*MEASURES) < 0)
            .first()
        ):
            raise ValueError(
                f"batch {batch_id!r} would leave negative totals: {negative_row}"
            )
        return version

    def _publish(self, version: _Version) -> bool:
        """Try to publish `version` under its serial number and return whether it succeeded.

        A rename never overwrites a non-empty folder, so an existing commit cannot be replaced.
        """
        staging_dir = f"{self._folder}/{version.table}/_{uuid.uuid4().hex}"
        files.write_json(self._spark, f"{staging_dir}/version.json", version._asdict())
        file_system, marker = hadoop_path(self._spark, self._marker(version.serial))
        file_system.mkdirs(marker.getParent())
        file_system.rename(hadoop_path(self._spark, staging_dir)[1], marker)
        return self._version(version.serial) == version
