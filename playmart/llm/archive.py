"""A content-addressed web archive that reconstructs the original WARC records with a join.

The `payloads` table stores each payload once, keyed and bucketed by its SHA-256 digest. The `heads`
table stores the exact header bytes of every record along with its payload digest. Joins on the
digest therefore shuffle only headers; payloads are shuffled once, on insert.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import FileSystem
from playmart.llm import warc
from playmart.llm.corpus import anti_join_keys, null_to_empty, semi_join_keys
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.rows import get_parallelism, with_unique_ids
from playmart.session import materialize
from playmart.warehouse import Table, Warehouse

RECORD_HEADERS = Table("heads", {"head": "binary", "sha256": "binary"})
PAGE_FIELD = "Page-ID"

_MIN_HOT_RECORDS = 1000


class WarcArchive:
    """A WARC archive stored at `location`. Concurrent writers are not supported.

    `buckets` applies only to a new archive and defaults to the number of shuffle partitions.
    Payloads are written first, then headers in one commit, so an interrupted write adds no records.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._warehouse = Warehouse(spark, location)
        fs = FileSystem(spark, location)
        location = self._warehouse.location
        if not fs.exists(f"{location}/_buckets"):
            fs.create_text(
                f"{location}/_buckets", str(buckets or get_parallelism(spark))
            )
            fs.create_text(f"{location}/payloads/_created", "")
        self._buckets = int(fs.read_text(f"{location}/_buckets"))
        self._entry = (
            f"playmart_payloads_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._entry} (sha256 binary, payload binary)"
            " USING parquet OPTIONS (compression 'zstd')"
            f" CLUSTERED BY (sha256) INTO {self._buckets} BUCKETS LOCATION :folder",
            args={"folder": f"{location}/payloads"},
        )

    def add_records(self, records: DataFrame) -> None:
        """Store each binary `record`, including duplicates. Skip nulls and raise if malformed."""
        parts = warc.split_records(records)
        self._add(parts.select("head", self.address("payload").alias("sha256")), parts)

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: str = "1970-01-01T00:00:00Z",
        revisit_bytes: int = 1000,
    ) -> None:
        """Store one record per row from `page_id`, `url` and `html`, ignoring other columns.

        The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads
        of at least `revisit_bytes`, the row with the largest ID becomes the response record and the
        rest, including duplicate rows, become revisit records that refer to it. Null IDs sort
        lowest, and a null URL is written as about:blank.
        """
        pages = pages.select(
            "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
        )
        metadata_cols = {
            "sha256": self.address("payload"),
            "sha1": F.sha1("payload"),
            "size": F.octet_length("payload"),
            "url": F.coalesce("url", F.lit("about:blank")),
        }
        captures = with_unique_ids(
            pages.withColumns(metadata_cols).drop("payload"), "serial"
        )
        capture = F.struct("page_id", "url", "sha1", "serial")
        response = F.col("response")
        large_by_digest = captures.where(F.col("size") >= revisit_bytes).groupBy(
            "sha256"
        )
        responses = large_by_digest.agg(
            F.max(capture).alias("response"), F.count("*").alias("copies")
        )
        is_revisit = response.isNotNull() & (response["serial"] != F.col("serial"))
        revisit_fields = {
            "WARC-Profile": F.lit(warc.REVISIT_PROFILE),
            "WARC-Refers-To": warc.generate_record_id(response.alias("capture")),
            "WARC-Refers-To-Target-URI": response["url"],
            "WARC-Refers-To-Date": F.lit(captured_at),
        }
        fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": warc.generate_record_id(capture.alias("capture")),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            PAGE_FIELD: F.col("page_id"),
            **{
                name: F.when(is_revisit, value)
                for name, value in revisit_fields.items()
            },
        }
        headers = skew_join(
            captures, responses.where("copies > 1"), ["sha256"], "left"
        ).select(
            warc.build_http_record_header(fields, F.col("size"), ~is_revisit).alias(
                "head"
            ),
            F.when(is_revisit, self.address(F.lit(b"")))
            .otherwise(F.col("sha256"))
            .alias("sha256"),
        )
        self._add(headers, pages.select("payload").union(self._spark.sql("SELECT X''")))

    def records(self) -> DataFrame:
        """Reconstruct every stored `record` byte for byte. Raise on a missing or corrupt payload.

        Hot digests, with more records than an average bucket, are joined separately to avoid skew.
        """
        headers = self._warehouse.read_or_empty(RECORD_HEADERS)
        payloads = self.payloads()
        hot_threshold = max(headers.count() // self._buckets, _MIN_HOT_RECORDS)
        hot_keys = materialize(
            headers.groupBy("sha256")
            .count()
            .where(f"count > {hot_threshold}")
            .drop("count")
        )
        joined = anti_join_keys(headers, [headers["sha256"]], hot_keys).join(
            payloads, "sha256", "left"
        )
        if not hot_keys.isEmpty():
            hot_payloads = materialize(
                semi_join_keys(payloads, [payloads["sha256"]], hot_keys)
            )
            hot_headers = semi_join_keys(headers, [headers["sha256"]], hot_keys)
            joined = joined.unionByName(
                lookup_join(hot_headers, hot_payloads, ["sha256"], "left")
            )
        record = F.concat("head", "payload", F.lit(warc.RECORD_END.encode()))
        is_intact = self.address("payload") == F.col("sha256")
        return joined.select(
            _assert_valid(record, is_intact, "no intact payload for").alias("record")
        )

    def pages(self) -> DataFrame:
        """Return page metadata parsed from the reconstructed records written by `add_pages`.

        The columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`,
        `refers_to` and `url`. Size and digest are computed from the bytes read back. For a revisit,
        they come from the response whose page ID is `refers_to`.
        """
        parsed = materialize(
            warc.split_records(self.records()).select(
                warc.get_header_field("head", PAGE_FIELD)
                .cast("bigint")
                .alias("page_id"),
                F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
                warc.get_header_field("head", "WARC-Type").alias("record_type"),
                warc.get_header_field("head", "WARC-Target-URI").alias("url"),
                warc.get_header_field("head", "WARC-Record-ID").alias("record_id"),
                warc.get_header_field("head", "WARC-Refers-To").alias("original"),
            )
        )
        responses = parsed.where("record_type = 'response'")
        payload_cols = ["payload_bytes", "payload_digest"]
        originals = responses.selectExpr(
            "record_id AS original", "page_id AS refers_to", *payload_cols
        )
        revisits = parsed.where("record_type = 'revisit'").drop(*payload_cols)
        resolved = skew_join(revisits, originals.distinct(), ["original"], "left")
        combined = responses.unionByName(resolved, allowMissingColumns=True)
        return combined.select(
            "page_id", *payload_cols, "record_type", "refers_to", "url"
        )

    def payloads(self) -> DataFrame:
        """Return each stored `payload` with its `sha256` digest."""
        self._spark.catalog.refreshTable(self._entry)
        return self._spark.table(self._entry)

    @staticmethod
    def address(payload: Column | str) -> Column:
        return F.unhex(F.sha2(payload, 256))

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Insert new payloads, then append the headers. Raise on a hash collision.

        Payloads with the same digest, whether incoming or stored, are compared byte for byte.
        Map-side deduplication before the shuffle keeps frequent payloads from causing skew.
        """
        by_digest = payloads.groupBy(self.address("payload").alias("sha256"))
        incoming = by_digest.agg(F.collect_set("payload").alias("variants"))
        joined = incoming.repartition(self._buckets, "sha256").join(
            self.payloads(), "sha256", "left"
        )
        payload = F.col("variants")[0]
        is_stored = F.col("payload").isNotNull()
        is_unique = (F.size("variants") == 1) & (
            ~is_stored | (F.col("payload") == payload)
        )
        is_new = _assert_valid(
            ~is_stored, is_unique, "different payloads have the digest"
        )
        joined.where(is_new).select("sha256", payload).write.insertInto(self._entry)
        self._warehouse.append(RECORD_HEADERS, headers)


def _assert_valid(value: Column, is_valid: Column, message: str) -> Column:
    error = F.raise_error(F.concat_ws(" ", F.lit(message), F.lower(F.hex("sha256"))))
    return F.when(is_valid, value).otherwise(error)
