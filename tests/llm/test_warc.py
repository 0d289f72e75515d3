import gzip
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_sql,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, warc
from wakeline.llm.archive import ContentArchive

HTTP_HEADER = b"HTTP/1.0 200 Fine\r\nX-Odd:  \xff\r\n\r\n"


def make_warc_record(
    record_type: bytes, http_header: bytes, payload: bytes, extra_fields: bytes = b""
) -> tuple[bytes, bytes, bytes]:
    """Build a synthetic WARC record with header casing and whitespace that normalisation would lose."""
    content_type = b"application/http" if http_header else b"text/plain"
    fields = b"warc-type:%b\r\n%bcontent-type: %b\r\n" % (
        record_type,
        extra_fields,
        content_type,
    )
    return (
        b"WARC/1.0\r\n%bcontent-length:   %d\r\n\r\n"
        % (fields, len(http_header + payload)),
        http_header,
        payload,
    )


EXTERNAL_RECORDS = [
    make_warc_record(b"warcinfo", b"", b"software: none\r\n\r\nWARC/1.0\r\n"),
    make_warc_record(
        b"response", HTTP_HEADER, b"\x00\xfe\r\n\r\nsame", b"X-Note: caf\xe9\r\n"
    ),
    make_warc_record(
        b"response",
        HTTP_HEADER,
        b"\x00\xfe\r\n\r\nsame",
        b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n",
    ),
    make_warc_record(b"resource", b"", b""),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture
def foreign(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(
        b"".join(b"".join(parts) + b"\r\n\r\n" for parts in EXTERNAL_RECORDS)
    )
    return warc.read_warc(spark, str(tmp_path / "foreign.warc"))


def test_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, foreign, tmp_path
):
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add(foreign)
    archive.add(foreign)
    assert_rows_equal(archive.records(), EXTERNAL_RECORDS * 2)
    assert archive.payloads().count() == 3
    assert archive.headers().filter("NOT declared_digest_holds").count() == 2


def test_export_does_not_shuffle_stored_payloads(
    spark, as_if_large, foreign, tmp_path, capsys
):
    ContentArchive(spark, str(tmp_path / "it's 100% odd"), buckets=3).add(foreign)
    exported_df = ContentArchive(
        spark, str(tmp_path / "it's 100% odd")
    ).deduplicated_records(F.length("header"))
    assert_rows_equal(
        exported_df.select(warc.field("WARC-Type")),
        [("warcinfo",), ("response",), ("revisit",), ("resource",)],
    )
    exported_df.explain()
    assert "Bucketed: true" in capsys.readouterr().out


def test_corrupt_payload_raises_error(spark, foreign, tmp_path):
    valid_archive = ContentArchive(spark, str(tmp_path / "sound"))
    valid_archive.add(foreign)
    valid_archive.headers().write.parquet(str(tmp_path / "damaged/headers"))
    valid_archive.payloads().withColumn("payload", F.lit(b"rot")).write.parquet(
        str(tmp_path / "damaged/payloads")
    )
    with pytest.raises(Exception, match="missing or damaged payload"):
        ContentArchive(spark, str(tmp_path / "damaged")).records().collect()


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_RECORDS[1])[:-2])
    )
    with pytest.raises(PythonException, match="short.warc.gz is not a sound WARC file"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    # The synthetic URLs attempt CRLF header injection.
    rows = [(n, f"http://a.test/{n} x\r\nEvil: 1", "<p>é</p>") for n in range(3)]
    records_df = warc.build_response_records(create_pages_df(spark, rows))
    warc.write_warc(records_df.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    content = file.read_bytes()
    for row in records_df.collect():
        decompressor = zlib.decompressobj(wbits=31)
        assert decompressor.decompress(content) == b"".join(row) + b"\r\n\r\n"
        assert b"\nEvil" not in row.header
        content = decompressor.unused_data
    assert content == b""


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(spark, queries.archived_pages, sample_dir, "pages")


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, empty):
    rows = [(page_id, None, html) for page_id, html in make_edge_case_rows()] + [
        (5, "u", "x" * 2**24)
    ]
    rows += [(n, f"http://a.test/{n}", "\r\n\r\nWARC/1.1\r\n") for n in range(10, 300)]
    create_pages_df(spark, [] if empty else rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(spark, queries.archived_pages, str(tmp_path), "pages")
