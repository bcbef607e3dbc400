"""Tests that WARC records round-trip byte for byte. All pages and corrupt records are synthetic."""

import gzip
import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.llm.archive import WarcArchive
from playmart.llm.duckdb_sql import ARCHIVED_PAGES_SQL
from playmart.llm.queries import archived_pages
from playmart.llm.warc import read_warc_files, write_warc_files
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.samples import EDGE_CASE_TEXTS, append_data_file, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string, size string"


def record(block, kind=b"application/http; msgtype=response"):
    header = b"WARC/1.0\r\ncontent-type:  %s\r\nX-Odd: \xff\r\nCONTENT-LENGTH: %d"
    return b"\r\n\r\n".join([header % (kind, len(block)), block, b""])


def make_records_df(spark, records):
    return make_df(spark, "record binary", [(record,) for record in records])


def collect_sorted_records(records_df):
    return sorted(bytes(row.record) for row in records_df.collect())


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(spark, str(tmp_path / "archive"), buckets=3)


def test_pages_are_read_back_as_responses_and_revisits(
    spark, tmp_path, without_broadcasts
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "long " * 10**6,
    ]
    htmls += [
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        *["<p>hot</p>" * 100] * 1500,
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [rows[13], (None, None, "é" * 500), (None, None, None)]
    folder = append_data_file(tmp_path / "pages.parquet", PAGE_SCHEMA, rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/*.parquet").create_view("pages")
        expected = connection.execute(ARCHIVED_PAGES_SQL).fetchall()
    digest = hashlib.sha1(htmls[12].encode()).hexdigest()
    assert (12, 1000, digest, "revisit", 13, "http://example.com/12") in expected
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_add_pages_writes_well_formed_warc_record(spark, archive):
    archive.add_pages(
        make_df(spark, PAGE_SCHEMA, [(7, "http://a/\r\nX: y", "hé")]),
        "2024-05-06T07:08:09Z",
    )
    warc_header, http_header, payload, trailer = collect_sorted_records(
        archive.records()
    )[0].split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, payload, trailer) == ("WARC/1.1", "hé".encode(), b"")
    assert fields.pop("WARC-Record-ID").startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://a/%0D%0AX: y",
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Page-ID": "7",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http_header) + 4 + 3),
    }


def test_external_warc_files_round_trip_with_deduplicated_payloads(
    spark, archive, tmp_path, without_broadcasts
):
    image = bytes(range(256)) + b"\r\n\r\n\xf0"
    first_batch = [
        record(b"HTTP/1.1 200 OK\r\nA: \xe9\r\n\r\n" + image),
        record(b"HTTP/1.1 304\r\n"),
    ]
    second_batch = [
        record(image, b"image/png"),
        record(b"", b"text/plain"),
        first_batch[0],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_batch)))
    (tmp_path / "b.warc").write_bytes(b"".join(second_batch))
    archive.add_records(read_warc_files(spark, str(tmp_path / "a.warc.gz")))
    reopened = WarcArchive(spark, str(tmp_path / "archive"))
    reopened.add_records(read_warc_files(spark, str(tmp_path / "b.warc")))

    assert sorted(row.payload for row in archive.payloads().collect()) == [b"", image]
    assert "Bucketed: true" in get_executed_plan(archive.records())
    write_warc_files(archive.records(), str(tmp_path / "out"))
    assert collect_sorted_records(
        read_warc_files(spark, str(tmp_path / "out"))
    ) == sorted(first_batch + second_batch)


def test_rejects_truncated_records_and_files(spark, archive, tmp_path):
    with pytest.raises(Exception, match="whole WARC record"):
        archive.add_records(
            make_records_df(spark, [record(b"fine"), record(b"cut")[:-5]])
        )
    assert archive.records().collect() == []
    (tmp_path / "cut.warc").write_bytes(record(b"fine") + record(b"cut")[:-1])
    with pytest.raises(Exception, match="broken record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_detects_digest_collision_on_write(spark, archive, monkeypatch):
    monkeypatch.setattr(
        archive, "address", lambda payload: F.unhex(F.hex(F.length(payload)))
    )
    archive.add_records(make_records_df(spark, [record(b"one", b"text/plain"), None]))
    with pytest.raises(Exception, match="different payloads"):
        archive.add_records(make_records_df(spark, [record(b"two", b"text/plain")]))


def test_detects_corrupt_payload_on_read(spark, archive, tmp_path):
    archive.add_records(make_records_df(spark, [record(b"one", b"text/plain")]))
    for path in (tmp_path / "archive" / "payloads").glob("*.parquet"):
        pq.write_table(pq.read_table(path).set_column(1, "payload", [[b"0ne"]]), path)
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


def test_empty_input_produces_empty_archive(spark, archive):
    archive.add_pages(make_df(spark, PAGE_SCHEMA, []))
    assert archive.pages().collect() == []
