"""Tests for WARC reading and writing. All archives are synthetic, and some are intentionally corrupted."""

import gzip
import hashlib
import io
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from cohortlens.llm.archiving import archive_inventory, archive_pages
from cohortlens.llm.warc_records import Record, WarcError, compress_record, read_records
from cohortlens.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tests.llm.corpus import make_corpus_table, with_extra_columns
from tests.rows import collect_row_counts

HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


NESTED_RECORD = make_warc_record("resource", b"inner")
CHUNKED_RESPONSE = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n3;x\r\nway\r\n0\r\n\r\n"
RECORDS = [
    make_warc_record(
        "warcinfo", b"", "Note: folded", "\tline", "WARC-Date: 2020-01-02T03:04:05Z"
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>",
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://a",
    ),
    make_warc_record(
        "response",
        CHUNKED_RESPONSE,
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: https://b",
    ),
    make_warc_record("resource", NESTED_RECORD, "WARC-Target-URI: https://c"),
]
EXPECTED_PAYLOADS = [b"", b"<p>", b"noway", NESTED_RECORD]
FILE_LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "by-record.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


def make_reader(path, *filters: ds.Filter, **options: str) -> WarcReader:
    reader = WarcReader(
        StructType().add("payload", "binary"), {"path": str(path), **options}
    )
    assert not reader.pushFilters(list(filters))
    return reader


def read_payloads(reader: WarcReader) -> list[bytes]:
    return [
        row["payload"]
        for part in reader.partitions()
        for batch in reader.read(part)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("layout", FILE_LAYOUTS)
@pytest.mark.parametrize(
    ("filters", "wanted"),
    [
        ([], [0, 1, 2, 3]),
        ([ds.EqualTo(("record_type",), "response")], [1, 2]),
        (
            [
                ds.In(("record_type",), ("resource", "warcinfo")),
                ds.IsNotNull(("target_uri",)),
            ],
            [3],
        ),
        ([ds.Not(ds.StringStartsWith(("target_uri",), "https"))], [1]),
        ([ds.Not(ds.In(("record_type",), ("resource", None)))], []),
        ([ds.GreaterThanOrEqual(("http_status",), 400)], [2]),
        (
            [ds.EqualTo(("note",), "folded line"), ds.LessThan(("content_length",), 1)],
            [0],
        ),
    ],
)
def test_decodes_payloads_only_for_matching_records(
    tmp_path, monkeypatch, layout, filters, wanted
):
    (tmp_path / layout).write_bytes(FILE_LAYOUTS[layout])
    decoded, decode = [], Record.payload
    monkeypatch.setattr(
        Record, "payload", lambda self: decoded.append(decode(self)) or decoded[-1]
    )
    assert (
        read_payloads(make_reader(tmp_path, *filters))
        == decoded
        == [EXPECTED_PAYLOADS[i] for i in wanted]
    )


def test_skips_unused_blocks_without_reading_them():
    class CountingBytesIO(io.BytesIO):
        fetched = 0

        def read(self, size=-1):
            self.fetched += len(chunk := super().read(size))
            return chunk

    file = CountingBytesIO(
        compress_record(
            {"WARC-Type": "resource"}, random.Random(1).randbytes(1_000_000)
        )
        * 5
    )
    assert [record.headers["content-length"] for record in read_records(file)] == [
        "1000000"
    ] * 5
    assert file.fetched < 50_000


def test_partition_planning_packs_small_files_and_prunes_by_filter(tmp_path):
    sizes = {
        "a.warc": 900,
        "b.warc": 300,
        "c.warc.gz": 200,
        "sub/d.warc": 100,
        "_e.warc": 1,
        "notes.txt": 1,
    }
    (tmp_path / "sub").mkdir()
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"\n" * size)

    def plan_partitions(*filters):
        partitions = make_reader(tmp_path, *filters, partitionBytes="500").partitions()
        return [
            [path.removeprefix(f"{tmp_path}/") for path in part.value]
            for part in partitions
        ]

    assert plan_partitions() == [["a.warc"], ["b.warc", "c.warc.gz"], ["sub/d.warc"]]
    assert plan_partitions(ds.StringEndsWith(("file",), ".gz")) == [["c.warc.gz"]]


@pytest.mark.parametrize("layout", ["plain.warc", "by-record.warc.gz"])
def test_truncated_archive_raises_unless_ignoring_corrupt_files(tmp_path, layout):
    (tmp_path / layout).write_bytes(FILE_LAYOUTS[layout][:-25])
    with pytest.raises(WarcError, match=f"{layout}.*cut off"):
        read_payloads(make_reader(tmp_path, ds.EqualTo(("record_type",), "response")))
    assert (
        read_payloads(make_reader(tmp_path, ignoreCorruptFiles="true"))
        == EXPECTED_PAYLOADS[:3]
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 150, 1000])
@pytest.mark.parametrize("layout", [*FILE_LAYOUTS, "own.warc.gz"])
def test_file_splits_return_each_record_exactly_once(tmp_path, layout, split_bytes):
    rng = random.Random(2)
    blocks = [
        b"WARC/1.1\r\n\r\n\x1f\x8b\x08" + rng.randbytes(size)
        for size in (0, 900, 40, 0, 300, 5)
    ]
    plain = [make_warc_record("resource", block) for block in blocks]
    compressed = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    members = dict(
        zip(
            FILE_LAYOUTS,
            [plain, map(gzip.compress, plain), [gzip.compress(b"".join(plain))]],
        )
    )
    (tmp_path / layout).write_bytes(b"".join(members.get(layout, compressed)))
    reader = make_reader(tmp_path, splitBytes=str(split_bytes))
    assert len(reader.partitions()) > 1 and read_payloads(reader) == blocks


@pytest.mark.parametrize("after", [[], [b"last"]])
def test_split_boundary_before_nested_record_raises(tmp_path, after):
    blocks = [b"x" * 500 + NESTED_RECORD, *after]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_warc_record("resource", block) for block in blocks)
    )
    with pytest.raises(WarcError, match="without splitting"):
        read_payloads(make_reader(tmp_path, splitBytes="200"))
    assert read_payloads(make_reader(tmp_path, splitBytes="0")) == blocks


def test_spark_reads_single_archive_in_multiple_partitions(spark, tmp_path):
    records = spark.range(500, numPartitions=1).selectExpr(
        "'resource' AS record_type", "binary(string(id)) AS payload"
    )
    write_warc(records, str(tmp_path))
    result_df = read_warc(spark, str(tmp_path), records.columns, split_bytes=20_000)
    assert (
        collect_row_counts(result_df) == collect_row_counts(records)
        and result_df.selectExpr("spark_partition_id()").distinct().count() > 3
    )


def test_aborted_write_removes_only_its_own_files(tmp_path):
    (tmp_path / "_other.warc.gz").touch()
    writer = WarcWriter({"path": str(tmp_path)})
    writer.abort(
        [writer.write(iter([pa.record_batch({"record_type": ["resource"]})])), None]
    )
    assert [file.name for file in tmp_path.iterdir()] == ["_other.warc.gz"]


def test_filters_are_pushed_down_and_dataframe_is_reusable(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(FILE_LAYOUTS["plain.warc"] * 2)
    (tmp_path / "empty.warc").touch()
    responses = read_warc(
        spark,
        tmp_path.as_uri(),
        where="record_type = 'response' AND length(payload) > 0",
    )
    responses.explain()
    (post_scan_filter,) = re.findall(r"Filter .*payload.*", capsys.readouterr().out)
    assert "record_type" not in post_scan_filter
    result_df = (
        responses.filter("http_status = 200")
        .union(responses)
        .select("http_content_type", "payload")
    )
    assert collect_row_counts(result_df) == {
        ("text/html", b"<p>"): 4,
        (None, b"noway"): 2,
    }


def test_records_round_trip_through_write_and_read(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(FILE_LAYOUTS["plain.warc"])
    columns = ["record_type", "target_uri", "note", "http_status", "payload"]
    records = read_warc(spark, f"{tmp_path}/a.warc", [*columns, "date", "offset"])
    write_warc(records, f"{tmp_path}/copy", file_bytes=1)
    files = list((tmp_path / "copy").iterdir())
    assert len(files) == 4 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    copied = read_warc(spark, f"{tmp_path}/copy", [*columns, "date"]).toArrow()
    assert Counter(
        tuple(row.values()) for row in copied.select(columns).to_pylist()
    ) == collect_row_counts(records.select(columns))
    assert (
        datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc) in copied["date"].to_pylist()
    )


def test_deduplicates_large_payloads(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "<p>\r\n\r\nWARC/1.1\r\n" * 300_000
    pages = [(9, "http://a", large), (10, None, large)] * 2 + [
        (None, "http://c", large),
        (5, "é", huge),
    ]
    pages += [
        (1, "http://a\r\nWARC-Type: forged", small),
        (2, "", small),
        (3, None, None),
        (4, None, ""),
    ]
    archive_pages(
        with_extra_columns(
            make_corpus_table(spark, "pages", pages), "payload", "first", "record_id"
        ),
        str(tmp_path),
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 9
        type_and_reference = ("revisit", "9") if is_revisit else ("response", None)
        return (
            page_id and str(page_id),
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    assert collect_row_counts(archive_inventory(spark, str(tmp_path))) == Counter(
        build_expected_row(*page) for page in pages
    )


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive_pages(make_corpus_table(spark, "pages", []), f"{tmp_path}/new")
    assert archive_inventory(spark, f"{tmp_path}/new").collect() == []
