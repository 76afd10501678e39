"""The ``warc`` data source: one row per record in a file, or in all archives under a folder.

The reader plans partitions of whole files and evaluates filters on header columns before reading a
record's payload. Only the columns in the requested schema are read; without ``payload``, no payload
is decoded. A corrupt archive fails the job with an error that names the file.

The writer appends gzipped archives to a folder. Tasks write to hidden files, and only the files of
committed task attempts are renamed, so losing an executor does not produce duplicate records.
"""

import io
import operator
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from http.client import responses
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger.llm.tasks import (
    resolve_filesystem,
    configure_session_for_text,
    qualify_path,
)
from homeledger.llm.warc.records import (
    Record,
    WarcFormatError,
    gzip_member,
    scan,
    serialize,
)

# WARC fields exposed as separate columns. ``headers`` holds every field, keyed by lowercase name.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = dict.fromkeys(_HEADER_FIELDS, "string") | {
    "content_length": "long",
    "http_status": "int",
    "http_content_type": "string",
    "headers": "map<string,string>",
    "payload": "binary",
}
_FILTERABLE_COLUMNS = list(COLUMNS)[:-2]

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
}

_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records under ``path``, optionally filtered by ``where``. Option: ``partition_bytes``.

    ``where`` is a condition on ``columns``; its header predicates are pushed down to the reader.
    Spark 4.1 shares one set of pushed filters across all queries on a loaded Python source, so one
    query could get another's rows. Filters added later are therefore not pushed down, which makes
    the result safe to reuse. ``spark.read.format("warc")`` has no such barrier and suits a single use.
    """
    register(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    records = spark.read.load(qualify_path(spark, path), "warc", schema, **options)
    # Pushdown barrier: always true, but Spark pushes no filter past a non-deterministic predicate.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options: object) -> None:
    """Append ``records`` as archives in ``folder``. Options: ``file_bytes``, ``level`` (gzip).

    Rows require ``record_type``, ``record_id`` and ``date``. Null fields are omitted and unknown
    columns are ignored. If ``http_status`` is set, the payload is wrapped in an HTTP response.
    """
    spark = records.sparkSession
    register(spark)
    projected = records.select(*(name for name in COLUMNS if name in records.columns))
    projected.write.save(qualify_path(spark, folder), "warc", "append", **options)


def register(spark: SparkSession) -> None:
    """Configure the session and register the ``warc`` data source."""
    configure_session_for_text(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 16 * 2**20))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        file_bytes = self.options.get("file_bytes", 10**9)
        level = self.options.get("level", 3)
        return WarcWriter(self.options["path"], int(file_bytes), int(level))


class WarcReader(ds.DataSourceReader):
    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self.uri = uri
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        pushed = [
            condition
            for condition in filters
            if _get_filter_column(condition) in _FILTERABLE_COLUMNS
        ]
        # Evaluate WARC header filters first, to reject most records before reading HTTP headers.
        self.filters = sorted(
            pushed, key=lambda f: _FILTERABLE_COLUMNS.index(_get_filter_column(f))
        )
        return [condition for condition in filters if condition not in pushed]

    def partitions(self) -> list[ds.InputPartition]:
        """Plan one partition per large archive and bin-pack the small ones, largest first."""
        filesystem, root = resolve_filesystem(self.uri)
        archives = [filesystem.get_file_info(root)]
        if archives[0].type != FileType.File:
            entries = filesystem.get_file_info(FileSelector(root, recursive=True))
            archives = [
                file for file in entries if _is_archive(file.path.removeprefix(root))
            ]
        groups = [[]]
        remaining_bytes = self.partition_bytes
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if groups[-1] and file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        columns = self.schema.names
        with io.BufferedReader(
            resolve_filesystem(self.uri)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for record in scan(file):
                    if all(
                        _evaluate_filter(condition, record)
                        for condition in self.filters
                    ):
                        yield {name: _value(name, record) for name in columns}
            except (WarcFormatError, EOFError, OSError, zlib.error) as error:
                raise WarcFormatError(f"Cannot read {path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, uri: str, file_bytes: int, level: int):
        self.uri = uri
        self.file_bytes = file_bytes
        self.level = level

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = resolve_filesystem(self.uri)
        filesystem.create_dir(folder)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (gzip_member(_serialize_row(row), self.level) for row in rows)
        file_names = []
        for first_member in members:
            file_names.append(
                f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz"
            )
            with filesystem.open_output_stream(
                f"{folder}/_{file_names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = resolve_filesystem(self.uri)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")


def _is_archive(relative_path: str) -> bool:
    is_hidden = any(name.startswith(("_", ".")) for name in relative_path.split("/"))
    return not is_hidden and relative_path.removesuffix(".gz").endswith(
        (".warc", ".wet", ".wat")
    )


def _value(column: str, record: Record) -> object:
    match column:
        case "payload":
            return record.payload()
        case "headers":
            return record.headers
        case "content_length":
            return int(record.headers["content-length"])
        case "http_status":
            return (
                int(status) if (status := record.http_headers.get(":status")) else None
            )
        case "http_content_type":
            return record.http_headers.get("content-type")
    return record.headers.get(_HEADER_FIELDS[column].lower())


def _get_filter_column(condition: ds.Filter) -> str:
    if isinstance(condition, ds.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _evaluate_filter(condition: ds.Filter, record: Record) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = _value(_get_filter_column(condition), record)
    match condition:
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _serialize_row(row: dict) -> bytes:
    fields = {field: row.get(column) for column, field in _HEADER_FIELDS.items()}
    if not all(fields[field] for field in ("WARC-Type", "WARC-Record-ID", "WARC-Date")):
        raise ValueError("Every record needs a record_type, a record_id and a date")
    block = row.get("payload") or b""
    if status := row.get("http_status"):
        fields["Content-Type"] = "application/http; msgtype=response"
        mime_type = " ".join(
            (row.get("http_content_type") or "application/octet-stream").split()
        )
        http_header = f"HTTP/1.1 {status} {responses.get(status, '')}\r\nContent-Type: {mime_type}\r\n\r\n"
        block = http_header.encode() + block
    # The block is rebuilt, so its original length and digest no longer apply.
    replaced = {
        "content-length",
        "warc-block-digest",
        *(f.lower() for f in fields if fields[f]),
    }
    extra_headers = row.get("headers") or ()
    fields |= {
        name: value for name, value in extra_headers if name.lower() not in replaced
    }
    return serialize(
        {name: value for name, value in fields.items() if value is not None}, block
    )
