"""Write web pages as WARC archives and recover readable records from corrupt archives.

Each task writes one archive, with one gzip member per record. Archives are streamed in parallel.
See :mod:`lotledger.llm.warc_records` for record validation and resynchronization after a failure.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.joins import join_materialized
from lotledger.llm.tasks import (
    ROW_BYTES,
    SLICE_BYTES,
    id_as_bigint,
    slice_batches,
    text_of,
)
from lotledger.llm.warc_records import (
    Gap,
    Record,
    compress_record,
    serialize_record,
    recover_records,
    sha1_base32,
    split_block,
)
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.sources.folders import materialize
from lotledger.sources.stored import VersionedFolder, replace_table
from lotledger.sources.task_files import OutputFile, open_file, write_from_tasks

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields linking a record to its source row, and a revisit to the original response's row.
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"
PLACEHOLDER_URL = "about:blank"

SCAN_SCHEMA = """path string, offset bigint, length bigint, damage string, record_type string,
    fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary"""

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)


class RecoveryResult(NamedTuple):
    """Recovered records and a ``(path, offset, length, damage)`` log of unreadable byte ranges."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> str:
    """Overwrite the archives at ``path`` and return the folder containing the .warc.gz files.

    Writes one record per row. Payloads of at least ``min_revisit_bytes`` are deduplicated: the row
    with the smallest id becomes a response, and its duplicates become revisit records. Records are
    dated ``captured_at`` (default: now) and gzipped at ``compression_level``.

    Null HTML becomes an empty payload. A missing URL is written as ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Revisits never refer to a row with a null id,
    and all rows tied for the smallest id are responses. Other columns are ignored, and empty input
    produces no files.
    """
    payload = F.coalesce(text_of(html_col), F.lit("")).cast("binary")
    # The archive identifies payloads by SHA-1, which isn't collision-resistant enough to dedupe on.
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    records_df = pages_df.select(
        id_as_bigint(id_col), text_of(url_col), payload, content_hash
    )
    records_df = records_df.toDF("page_id", "url", "payload", "content")
    hash_counts_df = records_df.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    duplicates_df = materialize(hash_counts_df.where("n > 1").drop("n").dropna())
    records_df = join_materialized(
        repartition_if_few_splits(records_df), duplicates_df, ["content"], "left"
    ).drop("content")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[OutputFile]:
        pages = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        gzip_members = (
            compress_record(build_page_record(date=date, **page), compression_level)
            for page in pages
        )
        if first_member := next(gzip_members, None):
            yield chain([first_member], gzip_members), {}

    versioned_folder = VersionedFolder(pages_df.sparkSession, path)
    folder = versioned_folder.draft()
    write_from_tasks(records_df, folder, ".warc.gz", build_archive)
    versioned_folder.publish(folder)
    return folder


def scan_archives(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Scan a folder or glob of archives, returning one ``SCAN_SCHEMA`` row per record or gap.

    Gap rows have only a location and a ``damage`` reason; records have null ``damage``. ``fields``
    keys are lowercase. Size and SHA-1 are computed from the payload, or taken from the headers for
    revisits. ``payload`` is null unless ``include_payloads`` is set. Empty files produce no rows.
    """
    schema = StructType.fromDDL(SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_file(file_path) as file:
                for entry in recover_records(file):
                    rows.append(
                        {"path": file_path, **_to_scan_row(entry, include_payloads)}
                    )
                    buffered_bytes += ROW_BYTES + len(rows[-1].get("payload") or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(scan_partition, schema)
    )


def recover_archives(
    spark: SparkSession, path: str, gap_log_path: str, include_payloads: bool = True
) -> RecoveryResult:
    """Recover records in one pass and overwrite the table at ``gap_log_path`` with the gaps."""
    scanned_df = materialize(scan_archives(spark, path, include_payloads))
    gaps_df = scanned_df.where(F.isnotnull("damage")).select(
        "path", "offset", "length", "damage"
    )
    return RecoveryResult(
        scanned_df.where(F.isnull("damage")).drop("damage"),
        replace_table(gaps_df, gap_log_path),
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or a revisit if ``original`` is another page's id."""
    digest = sha1_base32(payload)

    def make_record_id(page_key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_key}/{digest}').urn}>"

    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not is_revisit:
        return serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        ORIGINAL_FIELD: original,
    }
    return serialize_record(fields, http_header)


def _to_scan_row(entry: Record | Gap, include_payloads: bool) -> dict:
    row = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return row | {"damage": entry.reason}
    http_header, payload = split_block(entry)
    row |= {"record_type": entry.fields["warc-type"], "fields": entry.fields}
    if row["record_type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        algorithm, _, digest = (
            entry.fields.get("warc-payload-digest", "").upper().partition(":")
        )
        digest = digest if algorithm == "SHA1" else None
        return row | {
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": digest,
        }
    row |= {"payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}
    return row | {"payload": payload if include_payloads else None}
