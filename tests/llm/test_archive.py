import gzip
import hashlib
import io
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from musterbook.llm.archive import Archive
from musterbook.llm.jobs import warc_archive
from musterbook.llm.warc import (
    read_warc_files,
    split_records,
    warc_field,
    write_warc_files,
)
from tests.llm.support import get_executed_plan, read_stored_rows, table
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
BINARY_BODY = b"\x00\xff binary \r\n\r\nWARC/1.1\r\n" * 50


def record(fields, content):
    return b"WARC/1.0\r\n%bcontent-LENGTH:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(content),
        content,
    )


# Synthetic records that mimic a third-party writer: irregular spacing and case, a folded header, non-UTF-8 bytes.
THIRD_PARTY_RECORDS = [
    record(b"WARC-Type:warcinfo\r\nX-Note: caf\xe9\r\n  folded\r\n", b""),
    record(
        b"WARC-Type: response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.1 200 OK\r\nAge: 1\r\n\r\n" + BINARY_BODY,
    ),
    record(
        b"WARC-Type: response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.1 200 OK\r\nAge: 2\r\n\r\n" + BINARY_BODY,
    ),
    *[record(b"WARC-Type: resource\r\n", BINARY_BODY)] * 2,
]


def members(folder):
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def brute_force(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            (
                other_id
                for other_id, _, body in pages
                if body == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, latest_id)
        type_and_ref = ("revisit", latest_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture
def archive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[2:]))
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc_files(spark, str(tmp_path / "in")))
    return archive


def test_records_round_trip_exactly_with_deduplicated_payloads(archive, tmp_path):
    assert sorted(
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist()
    ) == [b"", BINARY_BODY]
    write_warc_files(archive.records(), str(tmp_path / "out"))
    assert sorted(members(tmp_path / "out")) == sorted(THIRD_PARTY_RECORDS)
    record_types = archive.records().select(warc_field("warc-type"))
    assert to_multiset(record_types) == {
        ("warcinfo",): 1,
        ("response",): 2,
        ("resource",): 2,
    }
    with pytest.raises(FileExistsError):
        write_warc_files(archive.records(), str(tmp_path / "out"))


def test_size_limited_files_are_independent_of_input_order(
    spark, tmp_path, through_spark
):
    serialized = [
        record(b"WARC-Type: resource\r\n", hashlib.shake_128(b"%d" % seed).digest(500))
        for seed in range(200)
    ]
    records = list(split_records(io.BytesIO(b"".join(serialized))))
    outputs = []
    for name, rows in (("a", records), ("b", records[::-1])):
        write_warc_files(
            table(spark, rows, "headers binary, payload binary", 1),
            f"{tmp_path}/{name}",
            file_bytes=5000,
        )
        outputs.append(
            {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}
        )
    assert (
        outputs[0] == outputs[1]
        and len(outputs[0]) > 20
        and max(map(len, outputs[0].values())) < 5700
    )
    for folder in (str(tmp_path / "a"), through_spark(tmp_path / "a")):
        assert to_multiset(
            read_warc_files(spark, folder).select("headers", "payload")
        ) == to_multiset(records)
    assert "content" not in get_executed_plan(
        read_warc_files(spark, str(tmp_path / "a"))
    )


@pytest.mark.parametrize(
    ("keep", "fault"), [(2, "does not match its digest"), (0, "is missing")]
)
def test_detects_corrupt_or_missing_payloads(spark, archive, tmp_path, keep, fault):
    payloads = pq.read_table(tmp_path / "archive/payloads")
    (tmp_path / "damaged").mkdir()
    # The payloads are corrupted on purpose.
    pq.write_table(
        payloads.set_column(1, "payload", pa.array([b"x", b"y"]))[:keep],
        tmp_path / "damaged/payloads",
    )
    pq.write_table(
        pq.read_table(tmp_path / "archive/headers"), tmp_path / "damaged/headers"
    )
    with pytest.raises(Exception, match=fault):
        Archive(spark, str(tmp_path / "damaged")).records().collect()


def test_rejects_digest_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "musterbook.llm.archive._address", lambda: F.substring("payload", 1, 1)
    )
    records = table(
        spark, [(b"", b"one"), (None, b"other")], "headers binary, payload binary"
    )
    with pytest.raises(Exception, match="shares its digest"):
        Archive(spark, str(tmp_path)).store_records(records)


@pytest.mark.parametrize(
    "content",
    [THIRD_PARTY_RECORDS[1][:-9], THIRD_PARTY_RECORDS[1][:20], b"<html>\r\n\r\n"],
)
def test_rejects_truncated_or_non_warc_files(content):
    with pytest.raises(ValueError):
        list(split_records(io.BytesIO(content)))


def test_job_matches_brute_force(spark, small_data):
    pages = read_stored_rows(small_data, "pages", "page_id", "url", "html")
    assert to_multiset(warc_archive(spark, small_data)) == to_multiset(
        brute_force(pages)
    )


def test_handles_edge_case_pages_and_heavily_duplicated_payload(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    pages = [
        (page_id, f"http://example.org/{page_id}", large) for page_id in range(100, 300)
    ]
    pages += [
        (300, None, large),
        (300, None, large),
        (None, "u", large),
        (1, "u", small),
        (2, "u", small),
    ]
    pages += [
        (3, None, None),
        (4, "", ""),
        (5, "a\r\n\r\nWARC-Type: revisit", "\r\n\r\n"),
        (6, "ü", "y" * 5_000_000),
    ]
    table(spark, pages, PAGES_SCHEMA).withColumn("address", F.lit("own")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert to_multiset(
        warc_archive(spark, str(tmp_path), str(tmp_path / "out"))
    ) == to_multiset(brute_force(pages))
    assert (
        sum(large.encode() in member for member in members(tmp_path / "out/warc")) == 3
    )
