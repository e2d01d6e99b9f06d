"""Spark data source for WARC archives on any file system that Arrow supports (local, HDFS, S3, GCS, Azure)."""

import operator
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from io import BufferedReader
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.warc_records import (
    Record,
    WarcError,
    compress_record,
    build_http_head,
    read_split,
)

COLUMNS = {
    "file": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "timestamp",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "payload": "binary",
}
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
PARTITION_BYTES = 128 * 1024**2
SPLIT_BYTES = 256 * 1024**2
FILE_BYTES = 1024**3

_BATCH_BYTES = 8 * 1024**2
_BUFFER_BYTES = 256 * 1024
_NON_PUSHDOWN_COLUMNS = {"date", "headers", "payload"}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _make_column_getter(column: str, file: str) -> Callable[[Record], object]:
    header = _header_name(column).lower()
    custom_getters = {
        "file": lambda record: file,
        "offset": lambda record: record.offset,
        "date": lambda record: _parse_timestamp(record.headers.get(header, "")),
        "content_length": lambda record: int(record.headers[header]),
        "headers": lambda record: record.headers,
        "http_status": lambda record: record.http()[0],
        "http_content_type": lambda record: record.http()[1].get("content-type"),
        "payload": lambda record: record.payload(),
    }
    return custom_getters.get(column, lambda record: record.headers.get(header))


def _strip_negation(condition: ds.Filter) -> ds.Filter:
    return (
        _strip_negation(condition.child) if isinstance(condition, ds.Not) else condition
    )


def _evaluate_filter(condition: ds.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it. Hadoop's s3a and s3n schemes are mapped to s3."""
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@dataclass
class _WarcPartition(ds.InputPartition):
    """An input partition covering either a group of whole files or a byte range of one file."""

    value: list[str]
    start: int = 0
    stop: int = sys.maxsize


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.tolerant = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self.conditions: list[tuple[str, ds.Filter]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        unsupported_filters = []
        for condition in filters:
            base_filter = _strip_negation(condition)
            is_supported = type(base_filter) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
            if is_supported and base_filter.attribute[0] not in _NON_PUSHDOWN_COLUMNS:
                self.conditions.append((base_filter.attribute[0], condition))
            else:
                unsupported_filters.append(condition)
        self.conditions.sort(
            key=lambda pushed_filter: pushed_filter[0].startswith("http_")
        )
        return unsupported_filters

    def _archives(self) -> list[fs.FileInfo]:
        """List the archives that match the pushed filters on ``file``, largest first."""
        filesystem, root = _resolve_filesystem(self.path)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            visible = (
                info
                for info in entries
                if not re.search(r"/[_.]", info.path[len(root.rstrip("/")) :])
            )
            archives = [
                info
                for info in visible
                if info.is_file and info.path.endswith((".warc", ".warc.gz"))
            ]
        file_filters = [
            condition for column, condition in self.conditions if column == "file"
        ]
        archives = [
            info
            for info in archives
            if all(_evaluate_filter(f, info.path) for f in file_filters)
        ]
        return sorted(archives, key=lambda info: (-info.size, info.path))

    def partitions(self) -> Sequence[_WarcPartition]:
        """Split large files into byte ranges and bin-pack small files into partitions."""
        archives = self._archives()
        target_bytes = min(
            self.partition_bytes,
            sum(info.size for info in archives) / self.min_partitions,
        )
        splits, groups, group_bytes = [], [[]], 0
        for info in archives:
            if 0 < self.split_bytes < info.size and not self.tolerant:
                boundaries = [*range(0, info.size, self.split_bytes), info.size]
                splits += [
                    _WarcPartition([info.path], start, stop)
                    for start, stop in pairwise(boundaries)
                ]
                continue
            if groups[-1] and group_bytes + info.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(info.path)
            group_bytes += info.size
        return splits + [
            _WarcPartition(group) for group in groups if group or not splits
        ]

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for size, row in chain.from_iterable(
            self._rows(file, partition) for file in partition.value
        ):
            rows.append(row)
            buffered_bytes += size
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, file: str, partition: _WarcPartition) -> Iterator[tuple[int, dict]]:
        filters = [
            (_make_column_getter(column, file), condition)
            for column, condition in self.conditions
        ]
        getters = {
            column: _make_column_getter(column, file) for column in self.schema.names
        }
        with BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(file), _BUFFER_BYTES
        ) as stream:
            try:
                for record in read_split(stream, partition.start, partition.stop):
                    if all(
                        _evaluate_filter(condition, getter(record))
                        for getter, condition in filters
                    ):
                        yield record.size, {
                            column: getter(record) for column, getter in getters.items()
                        }
            except WarcError as error:
                if not self.tolerant:
                    raise WarcError(f"{file}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages task output in hidden files and renames the files of successful task attempts on commit."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))

    @staticmethod
    def _encode(row: dict) -> bytes:
        status = row.pop("http_status", None)
        media_type = row.pop("http_content_type", None)
        block = row.pop("payload", None) or b""
        if status is not None:
            row["content_type"], block = (
                "application/http; msgtype=response",
                build_http_head(status, media_type) + block,
            )
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["date"] = (
            f"{(row.get('date') or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        )
        return compress_record(
            {_header_name(column): value for column, value in row.items()}, block
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        records = (
            self._encode(row.as_py())
            for batch in iterator
            for row in batch.to_struct_array()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{root}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete this write's staged files from completed tasks. Files from failed tasks remain but are never read."""
        filesystem, root = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/_{name}")


class WarcDataSource(ds.DataSource):
    """The ``warc`` format. Columns not in ``COLUMNS`` map to headers by name, with underscores replaced by hyphens.

    Spark 4.1 caches one planned reader per ``load()``, so a filter pushed down for one query also applies to every
    other use of that DataFrame. Call ``load()`` for each query, or use ``read_warc``, which avoids the problem.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema_ddl(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite or "record_type" not in schema.names:
            raise ValueError(
                "archives can only be appended to, and every record needs a record_type"
            )
        return WarcWriter(self.options)


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(
        f"`{column}` {COLUMNS.get(column, 'string')}" for column in columns
    )


def register_warc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
    ignore_corrupt_files: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read records from one archive, or from all ``*.warc`` and ``*.warc.gz`` files under a directory.

    ``where`` is any predicate on ``columns``. Spark pushes filters on the record type and other headers down
    to the reader, which evaluates them as soon as the WARC headers are parsed, followed by filters on the HTTP
    status and headers. A payload is read only if its record matches and ``columns`` includes it.

    Files larger than ``split_bytes`` are split across tasks. The read fails if a split boundary falls inside a
    payload containing nested records. Setting ``split_bytes=0`` or ``ignore_corrupt_files`` disables splitting.

    Missing headers are null, records are not deduplicated, and an empty directory or file yields no rows.
    A corrupt file raises an error naming the file, unless ``ignore_corrupt_files`` is set, in which case the
    records before the corruption are returned.
    """
    register_warc(spark)
    reader = (
        spark.read.format("warc")
        .schema(_build_schema_ddl(columns))
        .option("ignoreCorruptFiles", ignore_corrupt_files)
    )
    reader = reader.options(partitionBytes=partition_bytes, splitBytes=split_bytes)
    records_df = reader.load(path, minPartitions=spark.sparkContext.defaultParallelism)
    # The nondeterministic filter blocks pushdown of later filters, so the DataFrame is safe to reuse.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append records to a directory as compressed WARC files of about ``file_bytes`` each.

    The schema matches ``read_warc``. Records with an ``http_status`` get an HTTP status line and headers, missing
    IDs and dates are generated, and null headers are omitted. The ``file``, ``offset``, ``headers`` and
    ``content_length`` columns are ignored.
    """
    register_warc(records_df.sparkSession)
    writer = records_df.drop(
        "file", "offset", "headers", "content_length"
    ).write.format("warc")
    writer.mode("append").option("fileBytes", file_bytes).save(path)
