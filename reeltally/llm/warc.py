"""Read and write web pages as WARC archives. Each task streams whole archive files."""

import os
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.lookups import prepare_lookup_table
from reeltally.llm.task_files import resolve_filesystem
from reeltally.llm.warc_format import (
    WarcError,
    encode_record,
    read_records,
    format_sha1_digest,
)
from reeltally.operators.skew import skew_join
from reeltally.sources import filesystem
from reeltally.sources.scratch import materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_BATCH_RECORDS = 2_000

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per (page_id, url, html) row to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a ``response`` and the rest as ``revisit`` records with no payload. Null ids sort
    first, null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``.
    Duplicate rows produce identical records, other columns are ignored, and empty input produces
    no archives.

    Each archive is written to a temporary file and renamed when complete, so a retried task
    replaces the whole file. A ``_SUCCESS`` marker indicates that the folder is complete.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    record_id = F.md5(to_json(struct("page_id", "url", "sha256")))
    records = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("sha256", unhex(sha2("payload", 256)))
        .withColumn("record_id", record_id)
    )
    records = (
        records.join(
            _find_revisit_targets(records, min_revisit_bytes), "record_id", "left"
        )
        .withColumn("sha1", unhex(sha1("payload")))
        .drop("sha256")
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    filesystem.make_folder(spark, folder)
    write_partition = partial(
        _write_archive, folder=filesystem.qualify_path(spark, folder), date=date
    )
    num_written = (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return num_written or 0


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one row per record, verifying digests.

    ``offset`` is the byte offset of the record's gzip member, and ``payload`` is its content block
    without HTTP headers. A corrupt record fails the job if ``strict`` is true; otherwise it
    produces a row with ``error`` set.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    read_partition = partial(_read_archive_batches, strict=strict)
    headers = col("headers")
    records = files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        *_RECORD_SCHEMA.names,
    )


def index_records(records: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``, dropping headers and payloads and resolving revisits.

    ``payload_bytes`` is the size of the full payload and ``refers_to`` is the id of the page that a
    revisit duplicates. Both are null for a revisit with no matching response in ``records``.
    """
    with_sizes = records.withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    )
    index = materialize(with_sizes.drop("headers", "payload"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        index.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = index.where(is_revisit).drop("payload_bytes")
    resolved = skew_join(
        revisits, responses, ["refers_to_record", "payload_digest"], "left"
    )
    return index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisit_targets(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit to its original record by SHA-256, since SHA-1 collisions can be crafted."""
    eligible = records.where(octet_length("payload") >= min_bytes)
    digests = materialize(eligible.select("page_id", "record_id", "sha256"))
    original_id = F.min(struct("page_id", "record_id"))["record_id"]
    originals = (
        digests.groupBy("sha256")
        .agg(original_id.alias("refers_to"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = skew_join(digests, originals, "sha256").where(
        col("record_id") != col("refers_to")
    )
    return prepare_lookup_table(duplicates.select("record_id", "refers_to").distinct())


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, output_dir = resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{output_dir}/_{filename}.{os.urandom(8).hex()}"
    num_written = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as out:
        for batch in chain([first_batch], batches):
            for page in batch.to_struct_array():
                out.write(_encode_page(page.as_py(), date))
            num_written += batch.num_rows
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"records": [num_written]})


def _encode_page(page: dict, date: str) -> bytes:
    def format_urn(md5: str) -> str:
        return f"<{uuid.UUID(md5, version=3).urn}>"

    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if not page["refers_to"]:
        return encode_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": format_urn(page["refers_to"]),
    }
    return encode_record({**headers, **revisit_headers}, http_headers)


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_stream(fs_path, compression=None) as stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise WarcError(f"{path}, byte {record.offset}: {record.error}")
                rows.append({"path": path, **record._asdict()})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
