import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from respframe.llm import queries, queries_sql, skew
from respframe.llm.warc import records
from respframe.llm.warc.reading import read_warc, resolve_revisits
from respframe.llm.warc.writing import write_warc
from tests.comparison import assert_same_rows, connect, run_sql, to_sorted_tuples

# Synthetic payloads that look like WARC records.
FORGED_RECORD = records.build(
    {"WARC-Type": "response", "X-Page-ID": 666}, b"forged"
).decode()
PAGES = [
    (5, "http://example.com/a b\r\nWARC-Type: revisit", "<p>Grüße 😀</p>"),
    (3, None, "<p>Grüße 😀</p>"),
    (7, "", None),
    (8, "http://example.com/é", ""),
    (9, "http://example.com/nested", FORGED_RECORD * 40),
    (10, "http://example.com/open", "\r\n\r\nWARC/1.1\r\nContent-Length: 300\r\n\r\n"),
    (11, "http://example.com/" + "u" * 2_000_000, "long " * 1000),
    *[
        (100 + number, f"http://example.com/{number}", f"page {number % 20} " * 9)
        for number in range(60)
    ],
]
SCHEMA = "page_id long, url string, html string"


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        pa.table(list(zip(*PAGES)), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    result = queries.archive_round_trip(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        result, run_sql(connect(str(tmp_path)), queries_sql.ARCHIVED_PAGES)
    )
    assert (
        base64.b32encode(hashlib.sha1(b"").digest()).decode()
        in result["payload_digest"].to_pylist()
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_over_many_byte_ranges(
    spark, frame, tmp_path, compress, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    out_dir = str(tmp_path / "odd [name] 100%")
    write_warc(frame(SCHEMA, PAGES), out_dir, compress=compress, file_bytes=6000)
    warc_records = read_warc(spark, out_dir, range_bytes=700).cache()
    restored = to_sorted_tuples(
        resolve_revisits(warc_records, "payload"), "page_id", "original.payload"
    )
    assert restored == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    assert to_sorted_tuples(
        warc_records.where("page_id < 9"), "page_id", "record_type", "url"
    ) == [
        (3, "response", "about:blank"),
        (5, "revisit", "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"),
        (7, "response", "about:blank"),
        (8, "revisit", "http://example.com/%C3%A9"),
    ]
    warc_records.unpersist()


@pytest.mark.parametrize("compress", [False, True])
def test_long_urls_and_pages_round_trip(spark, frame, tmp_path, compress):
    noise = hashlib.shake_128().hexdigest(1_000_000)
    pages = [
        (1, f"http://example.com/{noise}", "short"),
        (2, "http://example.com/", noise * 3 + FORGED_RECORD),
        (3, "x", ""),
    ]
    write_warc(frame(SCHEMA, pages).coalesce(1), str(tmp_path), compress=compress)
    actual = to_sorted_tuples(
        read_warc(spark, str(tmp_path), range_bytes=700_000),
        "page_id",
        "url",
        "payload",
    )
    assert actual == [(page_id, url, html.encode()) for page_id, url, html in pages]


def test_is_partial_header_matches_only_truncated_headers():
    record = FORGED_RECORD.encode()
    header_bytes = record.index(b"forged")
    assert [
        records.is_partial_header(record[:end], 0) for end in range(len(record))
    ].index(False) == header_bytes
    assert not records.is_partial_header(b"WARC/1.1\r\nno field here", 0)


def test_gzip_member_inside_payload_is_not_parsed_as_record(spark, tmp_path):
    payloads = [gzip.compress(FORGED_RECORD.encode()) * 20, b"last"]
    members = [
        gzip.compress(records.build({"WARC-Type": "resource"}, payload), 0)
        for payload in payloads
    ]
    (tmp_path / "foreign.warc.gz").write_bytes(b"".join(members))
    actual = to_sorted_tuples(
        read_warc(spark, str(tmp_path), range_bytes=600), "offset", "payload"
    )
    assert actual == [(0, payloads[0]), (len(members[0]), b"last")]


def test_truncated_archive_raises_if_strict_and_is_reported_otherwise(
    spark, tmp_path, reports
):
    (tmp_path / "cut.warc").write_bytes((FORGED_RECORD * 3).encode()[:-5])
    with pytest.raises(ValueError, match="cut short"):
        read_warc(spark, str(tmp_path))
    assert read_warc(spark, str(tmp_path), strict=False).count() == 2
    assert reports("damaged archives")[0]["files"] == 1


@pytest.mark.parametrize(
    "name, store", [("wrong.warc", bytes), ("wrong.warc.gz", gzip.compress)]
)
def test_recovers_records_before_incorrect_content_length(spark, tmp_path, name, store):
    valid_record = records.build({"WARC-Type": "resource"}, b"intact")
    # Corrupt the third record so its Content-Length is smaller than its payload.
    raw_records = [
        valid_record,
        valid_record,
        valid_record.replace(b"Length: 6", b"Length: 2"),
        valid_record,
    ]
    (tmp_path / name).write_bytes(b"".join(map(store, raw_records)))
    with pytest.raises(ValueError, match="damaged"):
        read_warc(spark, str(tmp_path))
    assert (
        to_sorted_tuples(read_warc(spark, str(tmp_path), strict=False), "payload")
        == [(b"intact",)] * 2
    )


def test_reads_archive_with_whole_file_compression(spark, tmp_path):
    payloads = [
        hashlib.shake_128(bytes([page_id])).digest(page_id * 200)
        for page_id in range(100)
    ]
    archive = b"".join(
        records.build({"X-Page-ID": page_id}, payload)
        for page_id, payload in enumerate(payloads)
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(archive) + gzip.compress(b"")
    )
    actual = read_warc(spark, str(tmp_path), range_bytes=600_000)
    assert to_sorted_tuples(actual, "page_id", "payload") == list(enumerate(payloads))


@pytest.mark.parametrize(
    "response",
    [
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=y\r\na\r\n\r\n6\r\n\r\npage\r\n0\r\n\r\n",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\na\r\n\r\npage",
        b"HTTP/1.0 200 OK\nServer: old\n\na\r\n\r\npage",
    ],
)
def test_strips_http_framing_from_payload(response):
    assert (
        records.parse(records.build({"Content-Type": "application/http"}, response))[1]
        == b"a\r\n\r\npage"
    )


def test_duplicate_and_null_ids_small_payloads_and_orphan_files(spark, frame, tmp_path):
    rows = [
        (1, "x", "long enough"),
        (1, "x", "long enough"),
        (None, "x", "long enough"),
        (2, "x", "a"),
        (3, "x", "a"),
    ]
    write_warc(
        frame(f"{SCHEMA}, payload int, content int", [(*row, 0, 0) for row in rows]),
        str(tmp_path),
        5,
    )
    (tmp_path / "from-a-lost-task.warc").write_text(FORGED_RECORD, newline="")
    record_types = to_sorted_tuples(
        read_warc(spark, str(tmp_path)), "page_id", "record_type"
    )
    assert record_types == [
        (None, "revisit"),
        (1, "response"),
        (1, "response"),
        (2, "response"),
        (3, "response"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(frame(SCHEMA, []), str(tmp_path))


def test_empty_input(spark, frame, tmp_path):
    write_warc(frame(SCHEMA, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
