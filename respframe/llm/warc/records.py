"""WARC record serialization and parsing, and archive file access from executors."""

import re
from collections.abc import Mapping

import pyarrow.fs

TRAILER = b"\r\n\r\n"
MANIFEST = "_manifest"

_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_FIELD = rb"(?:[\w-]++:|[ \t])[^\r\n]*+"
_HEADER = re.compile(rb"%s((?:%s\r\n)++)\r\n" % (_VERSION_LINE, _FIELD))
_PARTIAL_HEADER = re.compile(
    rb"(?s:.{0,9})|%s(?:%s\r\n)*+(?:%s|[\w-]*+)\r?" % (_VERSION_LINE, _FIELD, _FIELD)
)
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[ \t]*chunked\b")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15}) *(?:;[^\r\n]*)?\r\n")


def resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{relative_path}"


def build(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + TRAILER
    )


def declared_record_end(data: bytes, start: int) -> int | None:
    """Return the end offset of the record at `start` from its Content-Length, or None if there is no valid header."""
    header = _HEADER.match(data, start)
    length = header and _CONTENT_LENGTH.search(header[1])
    return header.end() + int(length[1]) + len(TRAILER) if length else None


def is_partial_header(data: bytes, start: int) -> bool:
    """Return whether the bytes from `start` onward could be an incomplete record header."""
    return _PARTIAL_HEADER.fullmatch(data, start) is not None


def pop_complete_records(pending: bytearray) -> list[bytes]:
    """Remove and return the complete records at the start of `pending`. Raise ValueError on malformed data."""
    completed = []
    while (end := declared_record_end(pending, 0)) and end <= len(pending):
        if not pending.endswith(TRAILER, 0, end):
            raise ValueError("a record does not end where its header says")
        completed.append(bytes(pending[:end]))
        del pending[:end]
    if end is None and not is_partial_header(pending, 0):
        raise ValueError("a record header is missing")
    return completed


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if the crawler already decoded it."""
    chunks, offset = [], 0
    while line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(line[1], 16)):
            return b"".join(chunks)
        offset = line.end() + size
        chunks.append(body[line.end() : offset])
    return body


def _extract_http_body(block: bytes) -> bytes:
    separator = _HTTP_HEADER_END.search(block)
    body = block[separator.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED.search(block, 0, separator.start())
        else body
    )


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a complete record into header fields, keyed by lowercase name, and a payload without HTTP framing."""
    header = _HEADER.match(record)
    lines = _LINE_FOLDING.sub(" ", header[1].decode(errors="replace")).split("\r\n")[
        :-1
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = record[header.end() : -len(TRAILER)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, _extract_http_body(block) if is_http else block
