"""Tests for WARC round trips, revisit records and corrupt files. All pages are synthetic."""

import gzip
import hashlib
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from reeltally.llm import warc
from reeltally.llm.warc import index_records, read_archives, write_archives
from reeltally.llm.warc_format import encode_record, read_records
from tests.support import rows

SCHEMA = "page_id long, url string, html string"
LONG_PAGE = random.Random(0).randbytes(400_000).hex()
PAGES = [
    (5, "http://example.com/a", "<p>same é</p>"),
    (2, "http://example.com/b c\r\nWARC-Type: forged", "<p>same é</p>"),
    (9, None, "<p>same é</p>"),
    (9, None, "<p>same é</p>"),
    (3, "", None),
    (4, "http://example.com/empty", ""),
    (
        6,
        "http://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (None, "http://example.com/long", LONG_PAGE),
]


def test_round_trip_deduplicates_payloads(spark, frame, tmp_path, no_broadcasts):
    archive_dir = tmp_path / "my archives"
    pages_df = frame(PAGES, SCHEMA).withColumns(
        {"payload": lit(1), "record_id": lit(1)}
    )
    assert write_archives(pages_df.repartition(3), str(archive_dir)) == len(PAGES)
    records_df = read_archives(spark, str(archive_dir))
    assert rows(
        index_records(records_df),
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
    ) == [
        (None, "response", None, len(LONG_PAGE)),
        (2, "response", None, 14),
        (3, "response", None, 0),
        (4, "revisit", 3, 0),
        (5, "revisit", 2, 14),
        (6, "response", None, len(PAGES[6][2])),
        (9, "revisit", 2, 14),
        (9, "revisit", 2, 14),
    ]
    html = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    for record in records_df.collect():
        assert record.payload == (
            html[record.page_id] if record.record_type == "response" else b""
        )
        archive_bytes = (archive_dir / record.path.rpartition("/")[2]).read_bytes()
        header = gzip.decompress(archive_bytes[record.offset :]).partition(b"\r\n\r\n")[
            0
        ]
        assert (
            header.startswith(b"WARC/1.1\r\n") and record.record_id.encode() in header
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, frame, tmp_path):
    write_archives(frame(PAGES, SCHEMA), f"{tmp_path}/out", min_revisit_bytes=14)
    revisits_df = read_archives(spark, f"{tmp_path}/out").filter(
        col("record_type") == "revisit"
    )
    assert rows(revisits_df, "page_id") == [(5,), (9,), (9,)]


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, frame, tmp_path
):
    assert write_archives(frame([], SCHEMA), f"{tmp_path}/out") == 0
    assert index_records(read_archives(spark, f"{tmp_path}/out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(frame(PAGES, SCHEMA), f"{tmp_path}/out")


def test_task_failures_and_retries_write_each_record_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    page = {
        "page_id": 1,
        "url": "",
        "payload": b"",
        "record_id": "0" * 32,
        "refers_to": None,
    }
    batch = pa.RecordBatch.from_pylist([page | {"sha1": hashlib.sha1().digest()}])

    def fail_after_first_batch():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(warc._write_archive(fail_after_first_batch(), tmp_path.as_uri(), "today"))
    assert read_archives(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        list(warc._write_archive(iter([batch]), tmp_path.as_uri(), "today"))
    assert read_archives(spark, str(tmp_path)).count() == 1


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    """Return a deliberately corrupted WARC record inside a valid gzip member."""
    return gzip.compress(gzip.decompress(encode_record({}, b"hello")).replace(old, new))


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_corrupt_record(b"hello", b"jello"), "warc-block-digest does not match"),
        (make_corrupt_record(b"Length: 5", b"Length: 4"), "Content-Length says"),
        (
            make_corrupt_record(b"Length: 5", b"Length: 99999999999999"),
            "Content-Length says",
        ),
        (make_corrupt_record(b"Length: 5", b"Length: five"), "no Content-Length"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b""),
            "warc-payload-digest",
        ),
    ],
    ids=["block", "short", "long", "unreadable", "version", "payload"],
)
def test_reader_continues_after_corrupt_record(damaged, error):
    corrupt, valid = read_records(io.BytesIO(damaged + encode_record({}, b"fine")))
    assert error in corrupt.error
    assert (valid.offset, valid.payload, valid.error) == (len(damaged), b"fine", None)


def test_detects_truncation_at_any_offset():
    encoded = encode_record({}, b"first")
    for length in range(1, len(encoded)):
        valid, truncated = read_records(io.BytesIO(encoded + encoded[:length]))
        assert valid.payload == b"first" and "gzip" in truncated.error


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(
        make_corrupt_record(b"hello", b"jello") + encode_record({}, b"fine")
    )
    with pytest.raises(PythonException, match="byte 0: warc-block-digest"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert rows(permissive_df, "error") == [
        (None,),
        ("warc-block-digest does not match",),
    ]
