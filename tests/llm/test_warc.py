"""WARC round trips, and salvage. All pages and all damage are made up for the tests."""

import gzip
import random
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.warc import (
    build_page_record,
    recover_archives,
    scan_archives,
    write_archives,
)
from lotledger.llm.warc_records import (
    GZIP_MAGIC,
    Gap,
    Record,
    compress_record,
    serialize_record,
    recover_records,
    split_block,
)
from lotledger.session import create_local_df
from lotledger.sources.stored import StoredTable
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import with_task_retry, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Each payload contains bytes that could be mistaken for the start of a record.
PAYLOADS = [
    generate_text(n, 40).encode() + b"\r\n\r\nWARC/1.1\r\n" + GZIP_MAGIC
    for n in range(5)
]
UNCOMPRESSED_RECORDS = [
    build_page_record(n, "u", text, None, "2026-01-01T00:00:00Z")
    for n, text in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [compress_record(record, 6) for record in UNCOMPRESSED_RECORDS]


def recover_payloads_and_gaps(data):
    """Return the payloads and gaps, asserting that records and gaps cover every byte once."""
    items = list(recover_records(pa.BufferReader(data)))
    offsets = list(accumulate((item.length for item in items), initial=0))
    assert offsets == [item.offset for item in items] + [len(data)]
    payloads = [split_block(item)[1] for item in items if isinstance(item, Record)]
    return payloads, [item for item in items if isinstance(item, Gap)]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (GZIP_MEMBERS[2][:-6] + b"\0" * 6, "corrupt gzip member"),
        (b"\0\0" + GZIP_MEMBERS[2][2:], "no version line"),
        (
            compress_record(UNCOMPRESSED_RECORDS[2].replace(b"200 OK", b"404 NO"), 6),
            "wrong block digest",
        ),
        (compress_record(b"", 6), "empty gzip member"),
        (
            UNCOMPRESSED_RECORDS[2].replace(
                b"Payload-Digest: sha1", b"Payload-Digest: md5"
            ),
            "wrong payload digest",
        ),
        (
            UNCOMPRESSED_RECORDS[2].replace(
                b"Content-Length: ", b"Content-Length: 99999", 1
            ),
            "truncated record",
        ),
        (
            UNCOMPRESSED_RECORDS[2].replace(
                b"Content-Length: ", b"Content-Length: -", 1
            ),
            "wrong content length",
        ),
        (UNCOMPRESSED_RECORDS[2][:-50], "wrong content length"),
        (UNCOMPRESSED_RECORDS[2][:60], "malformed header"),
        (
            UNCOMPRESSED_RECORDS[2].replace(b"WARC-Date", b"WARC-Data"),
            "missing header field",
        ),
        (random.Random(0).randbytes(3 * 2**20), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_recovers_records_after_corruption_and_reports_exact_gap(damaged, reason):
    for records in (UNCOMPRESSED_RECORDS, GZIP_MEMBERS):
        prefix = b"".join(records[:2])
        payloads, gaps = recover_payloads_and_gaps(
            prefix + damaged + b"".join(records[3:])
        )
        assert payloads == PAYLOADS[:2] + PAYLOADS[3:]
        assert gaps == [Gap(len(prefix), len(damaged), reason)]


@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIP_MEMBERS]),
    st.integers(0, 3500),
    st.integers(0, 600),
    st.binary(),
)
@settings(deadline=None, max_examples=400)
def test_recovers_intact_records_after_random_splice(
    records, pos, num_deleted, inserted
):
    data = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    payloads, _ = recover_payloads_and_gaps(
        data[:pos] + inserted + data[pos + num_deleted :]
    )
    intact = {
        text
        for text, start, end in zip(PAYLOADS, offsets, offsets[1:])
        if end <= pos or start >= pos + num_deleted
    }
    assert intact <= set(payloads) <= set(PAYLOADS)


def test_quarantines_only_truncated_records():
    for records in (UNCOMPRESSED_RECORDS, GZIP_MEMBERS):
        for length in range(1, len(records[0]) - 4):
            payloads, gaps = recover_payloads_and_gaps(
                records[0][:length] + records[1] + records[2][:length]
            )
            assert payloads == PAYLOADS[1:2]
            assert [gap.length for gap in gaps] == [length, length]


def test_reads_format_variants_from_other_writers():
    fields = {
        "warc-type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2026\r\n\t01",
    }
    record = serialize_record(fields, b"plain").replace(b"WARC/1.1", b"WARC/1.0")
    items = list(recover_records(pa.BufferReader(gzip.compress(record * 2))))
    assert [(item.fields["warc-date"], item.block) for item in items] == [
        ("2026 01", b"plain")
    ] * 2


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "after", [b"", b"\xff" * 2**16 + GZIP_MEMBERS[0]], ids=["cut", "overwritten"]
)
def test_recovers_records_before_corruption_in_whole_file_gzip(level, after):
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    truncated = compressor.compress(
        b"".join(UNCOMPRESSED_RECORDS[1:])[:-100]
    ) + compressor.flush(zlib.Z_SYNC_FLUSH)
    payloads, gaps = recover_payloads_and_gaps(truncated + after)
    assert payloads == PAYLOADS[1:4] + (PAYLOADS[:1] if after else [])
    assert [gap.offset for gap in gaps] == [0]


def test_deeply_nested_gzip_does_not_drop_other_records():
    assert recover_payloads_and_gaps(compress_record(GZIP_MEMBERS[0], 6)) == (
        PAYLOADS[:1],
        [],
    )
    nested = UNCOMPRESSED_RECORDS[0]
    for _ in range(600):
        nested = compress_record(nested, 0)
    items = recover_records(pa.BufferReader(nested + GZIP_MEMBERS[1]))
    assert [
        split_block(item)[1] for item in items if isinstance(item, Record)
    ] == PAYLOADS[:2]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_with_duplicates_as_revisits(
    spark, output_dir, shuffled_joins, min_bytes
):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, None),
        (2, "http://a/\r\nX: y", ""),
        (3, "u", long_text),
        (None, "u", "<p>é😀"),
    ]
    rows += [(n, "u", "<p>é😀") for n in range(300, 3, -1)]
    pages_df = with_task_retry(create_local_df(spark, rows, PAGE_SCHEMA).repartition(3))
    archive_dir = write_archives(
        with_conflicting_columns(pages_df), output_dir, min_bytes
    )
    assert not list(Path(archive_dir).glob("_attempts*"))
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(archive_dir).glob("*.gz")
    )
    scanned_rows = scan_archives(spark, archive_dir).collect()
    assert decompressed.count(b"WARC/1.1\r\n") == len(scanned_rows) == len(rows)

    rows_by_id = {int(row.fields.get("page-id", 0)): row for row in scanned_rows}
    assert rows_by_id[1].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert rows_by_id[2].fields["warc-target-uri"] == "http://a/%0D%0AX:%20y"
    assert rows_by_id[2].record_type == ("response" if min_bytes else "revisit")
    assert [rows_by_id[n].payload.decode() for n in (1, 3, 4)] == [
        "",
        long_text,
        "<p>é😀",
    ]
    for revisit in (rows_by_id[n] for n in (0, *range(5, 301))):
        assert (revisit.record_type, revisit.payload_bytes, revisit.payload) == (
            "revisit",
            9,
            None,
        )
        assert revisit.payload_digest == rows_by_id[4].payload_digest
        assert (
            revisit.fields["warc-refers-to"] == rows_by_id[4].fields["warc-record-id"]
        )


def test_logs_gaps_to_table(spark, tmp_path, output_dir):
    archive_dir = tmp_path / "crawl 100%"
    archive_dir.mkdir()
    (archive_dir / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + b"junk" + GZIP_MEMBERS[1] + GZIP_MEMBERS[2][:30]
    )
    (archive_dir / "b.warc").write_bytes(
        UNCOMPRESSED_RECORDS[3] + UNCOMPRESSED_RECORDS[4]
    )
    records_df, _ = recover_archives(spark, str(archive_dir), output_dir)
    assert {bytes(row.payload) for row in records_df.collect()} == set(PAYLOADS) - {
        PAYLOADS[2]
    }
    assert collect_sorted_rows(
        StoredTable(spark, output_dir).read(), "offset", "length", "damage"
    ) == [
        (len(GZIP_MEMBERS[0]), 4, "no version line"),
        (len(GZIP_MEMBERS[0]) + 4 + len(GZIP_MEMBERS[1]), 30, "truncated gzip member"),
    ]


def test_empty_input_round_trips(spark, output_dir):
    archive_dir = write_archives(create_local_df(spark, [], PAGE_SCHEMA), output_dir)
    assert scan_archives(spark, archive_dir).collect() == []
