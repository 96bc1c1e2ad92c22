"""Read web archives in parallel by byte range, verifying every record boundary.

A payload may contain bytes that look like a record, so a task cannot identify true boundaries from its range alone.
Each task emits every candidate with its successor's offset. True records are the candidates reachable from the start
of the file. Reachability is computed by pointer jumping, first within each range and then across ranges with joins.
The number of join rounds is logarithmic in the largest file's range count. Records are only parsed after this step.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from respframe import files
from respframe.llm.skew import salted_join
from respframe.llm.texts import CHUNK_BYTES
from respframe.llm.warc import records
from respframe.llm.warc.writing import PAGE_ID_FIELD
from respframe.reporting import log_metrics
from respframe.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

RANGE_BYTES = 32 << 20
_PLAIN_MAGIC = re.compile(rb"WARC/1\.")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_READ_AHEAD_BYTES = 8192
_TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "payload": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(("size", "start", "stop"), pa.int64()),
        **dict.fromkeys(("offsets", "successors", "exits"), pa.list_(pa.int64())),
    }
)


class _RangeBuffer:
    """In-memory buffer for a byte range of an open file, plus a small read-ahead."""

    def __init__(self, file: pa.NativeFile, path: str, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._is_compressed = path.endswith(".gz")
        self._data = file.read_at(stop - start + _READ_AHEAD_BYTES, start)

    def _read(self, offset: int, size: int) -> bytes:
        buffered = self._data[offset - self._start : offset - self._start + size]
        return buffered if len(buffered) == size else self._file.read_at(size, offset)

    def _inflate(self, offset: int) -> Iterator[tuple[list[bytes], int]]:
        """Decompress the gzip member at `offset` incrementally, yielding (completed records, end offset) per chunk."""
        decompressor = zlib.decompressobj(wbits=31)
        pending = bytearray()
        while not decompressor.eof and (
            chunk := self._read(offset, _READ_AHEAD_BYTES + len(pending) // 16)
        ):
            pending += decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)
            yield records.pop_complete_records(pending), offset
        if pending or not decompressor.eof:
            raise ValueError("a gzip member ends inside a record")

    def _claimed_end(self, offset: int) -> int | None:
        """Return the record end declared by the header at `offset`, reading past the buffer if the header needs it."""
        data, data_start = self._data, self._start
        while (
            declared_end := records.declared_record_end(data, offset - data_start)
        ) is None:
            if data_start + len(data) >= self._size or not records.is_partial_header(
                data, offset - data_start
            ):
                return None
            data = self._file.read_at(2 * (data_start + len(data) - offset), offset)
            data_start = offset
        return data_start + declared_end

    def _successor(self, offset: int) -> int | None:
        """Return the end offset of the record or gzip member at `offset`, or None if it is invalid or incomplete."""
        if self._is_compressed:
            try:
                return max(end for _, end in self._inflate(offset))
            except (zlib.error, ValueError):
                return None
        end = self._claimed_end(offset)
        if end is None or end > self._size:
            return None
        return (
            end
            if self._read(end - len(records.TRAILER), len(records.TRAILER))
            == records.TRAILER
            else None
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor) for each candidate record start in the range."""
        for magic in (_GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC).finditer(
            self._data
        ):
            if (offset := self._start + magic.start()) >= self._stop:
                return
            if successor := self._successor(offset):
                yield offset, successor

    def chain(
        self, offset: int, successors: dict[int, int]
    ) -> Iterator[tuple[int, bytes]]:
        """Follow `successors` from `offset`, yielding (offset, record). Records in a gzip member share its offset."""
        while successor := successors.get(offset):
            if self._is_compressed:
                yield from (
                    (offset, record)
                    for completed, _ in self._inflate(offset)
                    for record in completed
                )
            else:
                yield offset, self._read(offset, successor - offset)
            offset = successor


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, _RangeBuffer]]:
    for batch in batches:
        for row in range(len(batch)):
            (task,) = batch.slice(row, 1).to_pylist()
            file_system, location = records.resolve_path(task["path"])
            with file_system.open_input_file(location) as file:
                yield task, _RangeBuffer(
                    file, task["path"], task["start"], task["stop"]
                )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's successor chain that is not a candidate in this range."""
    next_index = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_index = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(offsets))
    )
    while not np.array_equal(jump_index := last_index[last_index], last_index):
        last_index = jump_index
    return successors[last_index]


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for task, buffer in _open_ranges(batches):
        edges = np.fromiter(buffer.candidates(), np.dtype((np.int64, 2)))
        offsets, successors = edges[edges[:, 1] <= task["size"]].T
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": _find_exit_offsets(offsets, successors),
        }
        yield pa.RecordBatch.from_pylist([task | candidates], _CANDIDATE_SCHEMA)


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for task, buffer in _open_ranges(batches):
        rows, n_bytes = [], 0
        for offset, record in buffer.chain(
            task["entry"], dict(zip(task["offsets"], task["successors"]))
        ):
            fields, payload = records.parse(record)
            header_columns = {
                name: fields.get(field) for name, field in _TEXT_FIELDS.items()
            }
            rows.append(
                {"path": task["path"], "offset": offset, "payload": payload}
                | header_columns
            )
            if (n_bytes := n_bytes + len(record)) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _entries(scanned: DataFrame, max_ranges: int) -> DataFrame:
    """Return (path, start, entry, exit) for each range reachable from the start of its file."""
    entry_exit_pairs = F.inline(F.arrays_zip("offsets", "exits")).alias("entry", "exit")
    candidates = scanned.select("path", "start", entry_exit_pairs)
    # A range's entry offset must be either the start of the file or an exit offset of an earlier range.
    targets = scanned.select(
        "path",
        F.explode(F.array_union("exits", F.array(F.lit(0).cast("long")))).alias(
            "entry"
        ),
    )
    nodes = candidates.join(targets, ["path", "entry"], "semi").withColumns(
        {"jump": F.col("exit"), "reached": F.col("entry") == 0}
    )
    for _ in range((max_ranges - 1).bit_length()):
        nodes = materialize(nodes)
        reachable = (
            nodes.where("reached")
            .selectExpr("path", "jump AS entry", "true AS landed")
            .distinct()
        )
        next_hops = nodes.selectExpr("path", "entry AS jump", "jump AS doubled")
        nodes = (
            nodes.join(reachable, ["path", "entry"], "left")
            .join(next_hops, ["path", "jump"], "left")
            .selectExpr(
                "path",
                "start",
                "entry",
                "exit",
                "doubled AS jump",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return materialize(nodes.where("reached").select("path", "start", "entry", "exit"))


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    manifest = f"{folder}/{records.MANIFEST}"
    if files.exists(spark, manifest):
        return spark.read.parquet(files.escape_glob(manifest))
    archives = files.list_files(spark, [files.escape_glob(folder)], "*.{warc,warc.gz}")
    return archives.select("path", F.col("length").alias("size"))


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Return one row per WARC record: path, offset, record_type, record_id, refers_to, url, date, page_id and payload.

    Reads the files in the folder's manifest or, if there is none, all .warc and .warc.gz files under the folder.
    Missing fields are null. A truncated or corrupt file raises ValueError if `strict`; otherwise it is logged and
    the records before the corruption are returned. `range_bytes` does not affect the result.

    Gzip members are not splittable, so a file compressed as a single member is streamed by one task.
    """
    n_ranges = F.ceil(F.col("size") / range_bytes)
    archives = _list_archive_files(spark, folder).where("size > 0")
    archives, metrics = materialize_with_metrics(
        archives, total=F.sum(n_ranges), most=F.max(n_ranges)
    )
    # Range rows are tiny but expensive to process, so the partition count must not be based on their size.
    n_tasks = min(
        metrics["total"] or 1,
        max(get_shuffle_partitions(spark), (metrics["total"] or 0) // 8),
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ).alias("start")
    tasks = archives.select("path", "size", starts).withColumn(
        "stop", F.least("size", F.col("start") + range_bytes)
    )
    scanned = materialize(
        tasks.repartition(n_tasks).mapInArrow(
            _scan_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )

    entries = _entries(scanned, metrics["most"] or 1)
    corrupt_files = archives.join(
        entries.selectExpr("path", "exit AS size"), ["path", "size"], "anti"
    )
    n_corrupt, example_path = corrupt_files.agg(F.count("*"), F.min("path")).first()
    if n_corrupt and strict:
        raise ValueError(
            f"{n_corrupt} archives are cut short or damaged, among them {example_path}"
        )
    if n_corrupt:
        log_metrics("damaged archives", {"files": n_corrupt, "first": example_path})
    reachable_ranges = (
        scanned.drop("exits")
        .join(entries.drop("exit"), ["path", "start"])
        .repartition(n_tasks)
    )
    parsed = reachable_ranges.mapInArrow(
        _parse_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    return parsed.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(warc_records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the referenced record for revisits, or else from the record itself.

    `original` is null for a revisit whose response is missing. The input is scanned multiple times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = warc_records.where(is_revisit).drop("original")
    others = warc_records.where(~is_revisit)
    originals = others.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    resolved = salted_join(revisits, originals, ["refers_to"], "record_id")
    return others.withColumn("original", F.struct(*columns)).unionByName(resolved)
