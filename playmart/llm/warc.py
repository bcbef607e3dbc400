"""Build headers for, parse, read and write WARC 1.1 records stored as binary values.

A record consists of a head, a payload and two CRLFs. The head is the WARC header, followed by the
HTTP header if the record contains an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 * 2**20


def build_http_record_header(
    fields: dict[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the WARC and HTTP headers for an HTML response record, omitting null WARC `fields`.

    If `has_payload` is false, the record block ends after the HTTP header, as in a revisit record.
    """
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    block_fields = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(has_payload, payload_bytes).otherwise(0),
    }
    return F.concat(
        _format_header("WARC/1.1", fields | block_fields), http_header
    ).cast("binary")


def generate_record_id(*key_columns: Column | str) -> Column:
    """Generate a deterministic record id, a name-based UUID, from `key_columns`."""
    digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def get_header_field(record: Column | str, name: str) -> Column:
    """Extract a WARC header field from a record or its head. Returns null if it is missing."""
    header = F.substring_index(_cast_to_string(record), RECORD_END, 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return F.get(F.regexp_extract_all(header, F.lit(pattern)), 0)


def split_records(records: DataFrame) -> DataFrame:
    """The `head` and the `payload` of each `record`. Nulls are skipped; a broken record raises."""
    record = F.col("record")
    is_http = F.lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    header_ends = [
        F.octet_length(F.substring_index(_cast_to_string(record), RECORD_END, n))
        for n in (1, 2)
    ]
    payload_end = F.octet_length(record) - len(RECORD_END)
    block_end = (
        header_ends[0]
        + len(RECORD_END)
        + get_header_field(record, "Content-Length").try_cast("bigint")
    )
    is_valid = (block_end == payload_end) & F.endswith(
        record, F.lit(RECORD_END.encode())
    )
    head_length = F.least(
        F.when(is_http, header_ends[1]).otherwise(header_ends[0]) + len(RECORD_END),
        payload_end,
    )
    head_length = F.when(is_valid, head_length).otherwise(
        F.raise_error("not exactly one whole WARC record")
    )
    with_head_length = records.where(record.isNotNull()).select(
        record, head_length.alias("cut")
    )
    return with_head_length.select(
        F.substring(record, 1, "cut").alias("head"),
        F.substring(record, F.col("cut") + 1, payload_end - F.col("cut")).alias(
            "payload"
        ),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write each `record` to gzipped WARC part files in `output_dir`, which must not exist yet."""
    body = F.substring("record", 1, F.octet_length("record") - len(RECORD_END))
    writer = records.where("record IS NOT NULL").select(_cast_to_string(body)).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "gzip", RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` and its source `file` from the plain or gzipped WARC files under `path`.

    A task holds one raw file in memory and decompresses it a few megabytes at a time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        _extract_record_batches, "file string, record binary"
    )


def _extract_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek().startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            while records := list(_read_next_records(stream, path)):
                yield pa.record_batch(
                    {"file": [path] * len(records), "record": records}
                )


def _read_next_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    batch_end = stream.tell() + _BATCH_BYTES
    while stream.tell() < batch_end and (header := stream.readline()):
        while not header.endswith(RECORD_END.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        body_size = (
            int(length_match[1]) + len(RECORD_END)
            if length_match and header.startswith(b"WARC/")
            else 0
        )
        body = stream.read(body_size)
        if len(body) < body_size or not body.endswith(RECORD_END.encode()):
            raise ValueError(f"{path} has a broken record before byte {stream.tell()}")
        yield header + body


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), _escape_newlines(value))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(RECORD_END))


def _escape_newlines(value: Column) -> Column:
    escaped = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
    return F.replace(escaped, F.lit("\n"), F.lit("%0A"))


def _cast_to_string(record: Column | str) -> Column:
    """Cast bytes to string as is. Spark's string searches and text writer don't validate UTF-8."""
    return (F.col(record) if isinstance(record, str) else record).cast("string")
