"""Read WARC files (ISO 28500) into a DataFrame of records and canonicalize their URLs."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.llm.tasks import Batches, map_batches

_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_START = b"WARC/"
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_BLANK_LINE = re.compile(rb"\n[ \t\r\f\v]*\n")
_BATCH_BYTES = 4 << 20
_LINE_FOLD_PATTERN = r"\r?\n[ \t]+"
_URL_PATTERN = (
    r"(?is)\A\s*<?(?:https?://)?(?:[^/?#@]*@)?([^/?#>]*)/?([^?#>]*)\??([^#>]*)"
)


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.strip():
            headers = [line]
            while headers[-1].strip():
                headers.append(stream.readline())
            headers = b"".join(headers)
            length_match = _CONTENT_LENGTH.search(headers)
            if not headers.startswith(b"WARC/") or not length_match:
                raise ValueError(f"Not the header of a WARC record: {headers[:80]!r}")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError("A WARC file ends in the middle of a record.")
            yield headers + block


def _open_stream(content: pa.Buffer) -> BinaryIO:
    """Open a file's bytes as a zero-copy stream, decompressing on the fly if gzipped."""
    stream = io.BufferedReader(pa.BufferReader(content))
    return gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _ReassembledStream(io.RawIOBase):
    """A stream that reassembles a file from chunks split on the `_RECORD_START` delimiter."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        size = self._current.readinto(buffer)
        if size or (chunk := next(self._pieces, None)) is None:
            return size
        self._current = io.BytesIO(_RECORD_START + chunk)
        return self._current.readinto(buffer)


def _extract_single_record(content: bytes) -> bytes | None:
    """Return the record in `content` if complete and followed only by line breaks, else None."""
    blank_line = _BLANK_LINE.search(content)
    if not blank_line or not (
        length_match := _CONTENT_LENGTH.search(content, 0, blank_line.end())
    ):
        return None
    end = blank_line.end() + int(length_match[1])
    return (
        content[:end]
        if end <= len(content) and not content[end:].strip(b"\r\n")
        else None
    )


def _reassemble_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the records in a file's chunks.

    A chunk is usually exactly one record. From the first that is not, fall back to stream parsing.
    """
    content = next(chunks)
    if not content:
        for chunk in chunks:
            content = _RECORD_START + chunk
            if (record := _extract_single_record(content)) is None:
                break
            yield record
        else:
            return
    yield from _split_records(
        io.BufferedReader(_ReassembledStream(chain([content], chunks)))
    )


def _read_split_files(batches: Batches) -> Iterator[list]:
    """Yield batches of records from files split on `_RECORD_START`.

    The delimiter can also occur in a payload, so only Content-Length determines record boundaries.
    """
    columns = (
        [batch[name].to_numpy(False) for name in ("file", "piece")] for batch in batches
    )
    rows = (row for files, chunks in columns for row in zip(files, chunks))
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield from (
            [records]
            for records in _batch_records(
                _reassemble_records(map(itemgetter(1), file_rows))
            )
        )


def _read_whole_files(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for file in batch["content"]:
            stream = _open_stream(file.as_buffer())
            yield from ([records] for records in _batch_records(_split_records(stream)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary `record` column. A corrupt file fails the job.

    Files named `*.gz` are streamed and can be any size. Other files are loaded fully into memory.
    """
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    chunks = spark.read.text(path, lineSep=_RECORD_START.decode()).filter(is_gzipped)
    chunks = chunks.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS piece"
    )
    files = (
        spark.read.format("binaryFile").load(path).filter(~is_gzipped).select("content")
    )
    ddl = "record binary"
    return map_batches(chunks, _read_split_files, ddl).union(
        map_batches(files, _read_whole_files, ddl)
    )


def _head_size(content: Column, protocol: str) -> Column:
    """Return the header size in bytes, including the blank line; 0 without a `protocol` prefix."""
    text = content.cast("string")
    up_to_crlf = F.substring_index(text, "\n\r\n", 1)
    size, size_to_lf = map(
        F.octet_length, (up_to_crlf, F.substring_index(up_to_crlf, "\n\n", 1))
    )
    with_blank_line = F.when(size_to_lf < size, size_to_lf + 2).otherwise(size + 3)
    return F.when(text.startswith(f"{protocol}/"), with_blank_line).otherwise(0)


def header(headers: Column | str, name: str) -> Column:
    """Return the first value of header `name` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(headers, rf"\n(?i:{name}):[ \t]*+([^\r\n]+)", 1)
    # Avoid `nullif`, which would evaluate the regex twice when used in a condition.
    return F.rtrim(F.get(F.array_remove(F.array(value), ""), 0))


def parse_header_fields(headers: Column) -> Column:
    """Parse all header fields into structs of `name` (lower-cased) and `value`."""
    names = F.regexp_extract_all(F.lower(headers), F.lit(r"\n([^:\n]++):"))
    values = F.regexp_extract_all(headers, F.lit(r"\n[^:\n]++:[ \t]*+([^\r\n]*)"))
    return F.arrays_zip(names, values).cast(
        "array<struct<name: string, value: string>>"
    )


def _unfold_headers(headers: Column) -> Column:
    is_folded = headers.contains("\n ") | headers.contains("\n\t")
    return F.when(
        is_folded, F.regexp_replace(headers, _LINE_FOLD_PATTERN, " ")
    ).otherwise(headers)


def parse_records(records: DataFrame) -> DataFrame:
    """Split each `record` into unfolded headers (`warc_head`, `http_head`) and a `payload`.

    A block that is not an HTTP response is treated entirely as payload. Null or malformed records
    get empty headers.
    """
    record = F.col("record")
    block = F.col("block")
    start = F.col("start")
    df = records.select(F.coalesce("record", F.lit(b"")).alias("record"))
    df = df.withColumn("start", _head_size(record, "WARC"))
    df = df.withColumn(
        "warc", F.make_valid_utf8(F.substring(record, 1, start).cast("string"))
    )
    size = F.coalesce(
        header("warc", "content-length").try_cast("int"), F.length(record)
    )
    df = df.select("warc", F.substring(record, start + 1, size).alias("block"))
    df = df.withColumn("start", _head_size(block, "HTTP"))
    df = df.withColumn("http", F.decode(F.substring(block, 1, start), "ISO-8859-1"))
    headers = [
        _unfold_headers(F.col(name)).alias(f"{name}_head") for name in ("warc", "http")
    ]
    # The generator blocks predicate pushdown, so filters cannot make Spark parse a record twice.
    payload = F.substr(block, start + 1).alias("payload")
    return df.select(F.inline(F.array(F.struct(*headers, payload))))


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that variants of the same page compare equal.

    Removes the HTTP scheme, user info, a leading `www.`, a default port, the fragment and
    `utm_` parameters. Lower-cases the host and sorts the remaining query parameters.
    """
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(host), r"\Awww\.|:(80|443)?\z", "")
    parameters = F.regexp_extract_all(query, F.lit(r"(?:\A|&)(?!(?i:utm_))([^&]+)"))
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    suffix = F.coalesce(F.concat(F.lit("?"), query), F.lit(""))
    return F.concat(host, F.lit("/"), path, suffix)
