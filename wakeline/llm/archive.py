"""A content-addressed store for WARC records.

The store consists of two Parquet tables: `payloads` holds deduplicated payloads keyed by SHA-256, and `headers`
holds each record's raw header bytes and payload address. Joining them reconstructs the records byte for byte.
Payloads are bucketed by address, so appends and deduplicated exports never shuffle the stored payloads.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import warc
from wakeline.llm.frames import freeing_shuffles, text_bytes
from wakeline.plans.joins import lookup_join
from wakeline.sinks.files import Folder

_HEADERS_SCHEMA = (
    "address binary, header binary, http_header binary, declared_digest_holds boolean"
)
_LAYOUT_FILE = "layout.json"


class ContentArchive:
    """A single-writer archive stored at `path`. See `warc` for the record schema.

    `buckets` sets the payload bucket count for a new archive and defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists(_LAYOUT_FILE):
            for table in ("payloads", "headers"):
                Folder(spark, self._folder / table).create()
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.create_json(_LAYOUT_FILE, {"buckets": buckets})

    def payloads(self) -> DataFrame:
        with self._payload_table() as table:
            return self._spark.table(table)

    def headers(self) -> DataFrame:
        """`declared_digest_holds` tells whether a response's payload had the SHA-1 that its header claims."""
        return self._spark.read.schema(_HEADERS_SCHEMA).parquet(
            self._folder / "headers"
        )

    def add(self, records: DataFrame) -> None:
        """Append all records, including duplicates, writing only new payloads. Null fields are stored as empty bytes.

        Payloads are written first, so a failure never leaves a header without its payload.
        """
        hashed_records = records.select(
            *map(text_bytes, warc.RECORD_COLUMNS)
        ).withColumn("address", _content_address())
        unique_payloads = hashed_records.select("address", "payload").dropDuplicates(
            ["address"]
        )
        declared_digest = F.upper(warc.field("WARC-Payload-Digest"))
        is_verifiable = (warc.field("WARC-Type") == "response") & declared_digest.rlike(
            "^SHA1:[A-Z2-7]{32}$"
        )
        digest_matches = F.when(
            is_verifiable, declared_digest.endswith(warc.base32_sha1(F.col("payload")))
        ).alias("declared_digest_holds")
        headers = hashed_records.select(
            "address", "header", "http_header", digest_matches
        )
        with freeing_shuffles(self._spark), self._payload_table() as table:
            unique_payloads.join(
                self._spark.table(table), "address", "left_anti"
            ).write.insertInto(table)
            headers.write.parquet(
                self._folder / "headers", mode="append", compression="zstd"
            )

    def records(self) -> DataFrame:
        """Return all records as they were added. A missing payload or digest mismatch fails the job.

        Any number of records may share a payload, so the join ignores bucketing to let skewed partitions be split.
        """
        return _verify_payloads(lookup_join(self.headers(), self.payloads(), "address"))

    def deduplicated_records(self, rank: Column) -> DataFrame:
        """Return all records, converting a response to a revisit if one with a lower `rank` has the same payload.

        `rank` is an expression over `header`. Nulls rank last, and responses tied for first all keep their payload.
        """
        is_response = warc.field("WARC-Type").eqNullSafe("response")
        ranked = self.headers().withColumn(
            "rank", F.when(is_response, F.struct(rank.isNull(), rank))
        )
        earliest = F.min(
            F.struct("rank", warc.field("WARC-Record-ID").alias("record_id"))
        ).alias("earliest")
        with_earliest = lookup_join(
            ranked,
            ranked.filter(is_response).groupBy("address").agg(earliest),
            "address",
        )
        is_duplicate = F.coalesce(F.col("rank") > F.col("earliest.rank"), F.lit(False))
        revisits = with_earliest.filter(is_duplicate).select(
            warc.build_revisit_header(F.col("earliest.record_id")).alias("header"),
            "http_header",
            F.lit(b"").alias("payload"),
        )
        return _verify_payloads(
            with_earliest.filter(~is_duplicate).join(self.payloads(), "address", "left")
        ).unionByName(revisits)

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register an external table, as bucketing requires the catalog. Dropping it keeps the files."""
        table_name = f"archive_payloads_{uuid.uuid4().hex}"
        buckets = int(self._folder.read_json(_LAYOUT_FILE)["buckets"])
        self._spark.sql(
            f"CREATE TABLE {table_name} (address binary, payload binary) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (address) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=self._folder.qualified("payloads"),
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _verify_payloads(joined: DataFrame) -> DataFrame:
    error_message = F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    payload = F.when(
        _content_address() == F.col("address"), F.col("payload")
    ).otherwise(F.raise_error(error_message))
    return joined.select("header", "http_header", payload.alias("payload"))


def _content_address() -> Column:
    return F.unhex(F.sha2("payload", 256))
