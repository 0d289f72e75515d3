"""Build, read and write WARC 1.1 records as DataFrames.

A record is a row of three binary columns: the WARC `header` and the `http_header`, each with its trailing blank
line, and the `payload`. Concatenating them and appending two CRLFs gives the record's exact bytes.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.binding import let
from wakeline.llm.arrays import SLICE_BYTES, slice_batches, to_python_list
from wakeline.llm.frames import freeing_shuffles, long_id, text_bytes
from wakeline.plans.joins import lookup_join
from wakeline.sinks.files import Folder

RECORD_COLUMNS = ("header", "http_header", "payload")
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTML_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_RECORD_SCHEMA = pa.schema([(name, pa.binary()) for name in RECORD_COLUMNS])
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def build_response_records(
    pages: DataFrame, captured_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`; other columns are ignored.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and a null id omits its field. Line breaks
    and spaces in a URL are percent-encoded. The record id is a hash of the row, so duplicate rows share it.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in "\r\n ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = text_bytes("html")
    hashed_pages = pages.select(
        long_id("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    record_hash = F.md5(
        F.concat_ws(" ", "page_id", "url", "digest", F.lit(captured_at))
    )
    fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("payload") + len(_HTML_RESPONSE_HEADER),
    }
    header = _build_header(F.lit("WARC/1.1\r\n"), fields)
    return hashed_pages.select(
        header.alias("header"),
        F.lit(_HTML_RESPONSE_HEADER).alias("http_header"),
        "payload",
    )


def field(name: str) -> Column:
    """Extract a field from the `header` column, or null if it is missing or empty."""
    value = F.regexp_extract(
        F.col("header").cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def build_revisit_header(original_id: Column) -> Column:
    """Rewrite the `header` column as a revisit header that refers to record `original_id` for its payload."""
    strip_pattern = r"(?i)(?<=\n)(WARC-Type|WARC-Block-Digest|Content-Length):[^\n]*\n|(?<=\n)\r?\n\z"
    fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": original_id,
        "Content-Length": F.length("http_header"),
    }
    return _build_header(
        F.regexp_replace(F.col("header").cast("string"), strip_pattern, ""), fields
    )


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(payload), hex_to_base32)


def resolve_revisits(records: DataFrame, details: Column) -> DataFrame:
    """Add an `original` column: the `details` of the referenced response for revisits, otherwise the record's own.

    It is null for a revisit whose response is not in `records`.
    """
    is_revisit = field("WARC-Type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).withColumn("original", details)
    details_by_id = originals.groupBy(field("WARC-Record-ID").alias("original_id")).agg(
        F.min("original").alias("original")
    )
    revisits = records.filter(is_revisit).withColumn(
        "original_id", field("WARC-Refers-To")
    )
    return originals.unionByName(
        lookup_join(
            revisits, details_by_id.dropna(subset="original_id"), "original_id"
        ).drop("original_id")
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    file_megabytes: int = 64,
    compression_level: int = 3,
) -> None:
    """Write `.warc.gz` files to a new directory, compressing each record into its own gzip members.

    Files hold about `file_megabytes` before compression. Using Spark's text writer means failed tasks leave no
    partial output and any file system is supported. That writer appends a separator to each row, and a gzip
    member under 16 MiB ends with a zero byte, so each row omits that byte and a NUL separator restores it.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            members = (
                gzip.compress(
                    record[start : start + _MAX_GZIP_MEMBER_BYTES],
                    compression_level,
                    mtime=0,
                )
                for record in to_python_list(batch["record"])
                for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
            )
            yield pa.record_batch({"members": [b"".join(members)[:-1]]})

    serialized = records.select(
        F.concat(*map(text_bytes, RECORD_COLUMNS), F.lit(_BLANK_LINE)).alias("record")
    )
    compressed = serialized.mapInArrow(compress, "members binary").select(
        F.col("members").cast("string")
    )
    with freeing_shuffles(records.sparkSession):
        compressed.write.option(
            "maxRecordsPerFile", file_megabytes * 2**20 // SLICE_BYTES
        ).text(output_dir, "none", "\0")
    folder = Folder(records.sparkSession, output_dir)
    for name in folder.find("part-*.txt"):
        folder.publish(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`. A corrupt file fails the job with an error naming the file.

    A task loads a whole file into memory as stored and decompresses it record by record; Spark limits files to 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _to_record_batches(
                        parse_records(_open_stream(content.as_py()))
                    )
                except (ValueError, EOFError, gzip.BadGzipFile) as error:
                    raise ValueError(
                        f"{name} is not a sound WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse, ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the header, HTTP header and payload of each record. A non-HTTP block is treated entirely as payload."""
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        if not first_line.startswith(b"WARC/") or not length_match:
            raise ValueError(f"no record header at {first_line[:40]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record does not end where its Content-Length says")
        separator_match = re.search(
            rb"(?i)\nContent-Type:[ \t]*application/http", header
        ) and re.search(rb"\n\r?\n", block)
        payload_start = separator_match.end() if separator_match else 0
        yield header, block[:payload_start], block[payload_start:]


def _build_header(prefix: Column, fields: dict[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", prefix, *lines, F.lit("\r\n")).cast("binary")


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _to_record_batches(
    records: Iterator[tuple[bytes, bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(map(len, record))
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
