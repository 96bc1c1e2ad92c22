"""Write pages to web archives, deduplicating payloads with revisit records."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe import files
from respframe.functions import ColumnLike
from respframe.llm.skew import broadcast_or_salted_join
from respframe.llm.texts import chunk_slices, to_utf8
from respframe.llm.warc import records
from respframe.session import hadoop_path, materialize_with_metrics

PAGE_ID_FIELD = "X-Page-ID"
FILE_BYTES = 1 << 30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: ColumnLike) -> Column:
    """Return the Base32-encoded SHA-1 digest of `payload`, as used in WARC-Payload-Digest."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _build_record(page: dict, date: str) -> bytes:
    page_id, url, payload, digest, first_id = page.values()
    is_revisit = first_id is not None and page_id != first_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest, date) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return records.build(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to files unique to this task attempt, yielding (path, size) for each file."""
    pages = (
        page
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    serialized = (_build_record(page, date) for page in pages)
    if compress:
        serialized = (zlib.compress(record, 3, wbits=31) for record in serialized)
    for first_record in serialized:
        path = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' * compress}"
        file_system, location = records.resolve_path(path)
        with file_system.open_output_stream(
            f"{location}.open", compression=None, buffer_size=1 << 20
        ) as stream:
            size = 0
            for record in chain([first_record], serialized):
                size += stream.write(record)
                if size >= file_bytes:
                    break
        file_system.move(f"{location}.open", location)
        yield pa.record_batch({"path": [path], "size": [size]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
    captured: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (page_id, url, html) into a new folder on shared storage.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least `min_revisit_bytes` are
    deduplicated: every row with the smallest page_id (nulls last) is written as a response, and the rest as revisits.
    Null or empty URLs become about:blank; other URLs are percent-encoded as needed. URLs and HTML are never truncated.
    Other columns are ignored. Empty input produces an archive with no records.

    A manifest of completed files is committed last, so orphaned files from failed or retried tasks are never read.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/{records.MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    rows = pages.select(
        F.col("page_id").cast("long"),
        to_utf8("url").alias("url"),
        to_utf8("html").alias("payload"),
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = (
        groups.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicates, metrics = materialize_with_metrics(duplicates, n=F.count("*"))
    joined = broadcast_or_salted_join(
        rows, duplicates, metrics["n"], ["content"], F.struct("page_id", "url")
    )

    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    date = f"{(captured or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    qualified_path = file_system.makeQualified(location).toString()
    write_partition = partial(
        _write_files,
        folder=qualified_path,
        date=date,
        compress=compress,
        file_bytes=file_bytes,
    )
    output = joined.select(
        "page_id",
        "url",
        "payload",
        payload_digest("payload").alias("digest"),
        "first_id",
    )
    output.mapInArrow(write_partition, "path string, size long").write.parquet(
        f"{folder}/{records.MANIFEST}"
    )
