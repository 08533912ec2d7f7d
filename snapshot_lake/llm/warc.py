"""WARC archives as a Spark data source.

`register(spark)`, then `spark.read.format("warc").load(folder)` and
`df.write.format("warc").mode("append").save(folder)`.  A folder is any location
that pyarrow's file systems open; executors must share it.

Reading plans one partition per archive file (`.warc` or `.warc.gz`).  Filters on
record type and other header columns are applied to a record's headers, and the
payload of a record that fails them is skipped unread.  So are all payloads when
the schema, given with `.schema(...)`, has no `payload` column.

Each writing task makes one file, which only a successful job renames to its
final name.  A record with a payload is a response; one without, a revisit, names
the record that has the payload in `refers_to` and keeps its length and digest.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.operators import bloom

#: The columns and the header that each comes from.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
BATCH_BYTES = 8_000_000
LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


def record(row: dict) -> bytes:
    """One archive record; a null column leaves its header out."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    headers = [f"{header}: {str(row[name]).translate(LINE_BREAKS)}" for name, header in HEADERS.items() if row[name] is not None]
    if row["record_type"] == "revisit":
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    length = len(http) + len(payload or b"")
    head = "\r\n".join(["WARC/1.1", *headers, "Content-Type: application/http; msgtype=response", f"Content-Length: {length}"])
    return b"".join([head.encode(), b"\r\n\r\n", http, payload or b"", b"\r\n\r\n"])


def read_headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next empty line, by name in lower case; the first line, of the version, is left out."""
    fields, name = {}, ""
    while (line := file.readline().decode("utf-8", "replace").rstrip("\r\n")) != "":
        if line[0] in " \t" and name:  # a continued line
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(file: io.BufferedIOBase, wanted: dict[str, set], present: set[str], with_payload: bool) -> Iterator[dict]:
    """Records whose header columns hold one of the wanted values, or any where `present` says so; others are passed over."""
    while start := file.readline():
        if not start.startswith(b"WARC/"):
            if start.strip():
                raise ValueError(f"not at the start of a record: {start[:80]!r}")
            continue
        fields = read_headers(file)
        left = int(fields["content-length"])
        row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        row |= {"payload_length": None, "payload": None}
        if all(row[name] in values for name, values in wanted.items()) and all(row[name] is not None for name in present):
            if "application/http" in fields.get("content-type", ""):
                before = file.tell()
                file.readline()
                length = read_headers(file).get("content-length")
                left -= file.tell() - before
                row["payload_length"] = int(length) if length else left
            else:
                row["payload_length"] = left
            if with_payload and row["record_type"] != "revisit":
                row["payload"], left = file.read(left), 0
            yield row
        file.seek(left, io.SEEK_CUR)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema
        self.wanted: dict[str, set] = {}
        self.present: set[str] = set()

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In | IsNotNull) else None
            if name not in HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.present.add(name)
            else:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFile]:
        files, path = opened(self.folder)
        found = files.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(i.path) for i in found if i.is_file and i.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(self.schema)
        rows, held = [], 0
        with opened(self.folder)[0].open_input_file(partition.path) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            for row in read_records(file, self.wanted, self.present, "payload" in schema.names):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, path = opened(self.folder)
        files.create_dir(path)
        name = f"part-{uuid.uuid4().hex}.warc"
        with files.open_output_stream(f"{path}/{name}.unfinished") as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, path = opened(self.folder)
        for m in filter(None, messages):
            files.move(f"{path}/{m.name}.unfinished", f"{path}/{m.name}")

    def abort(self, messages: list[Written | None]) -> None:
        files, path = opened(self.folder)
        for m in filter(None, messages):
            files.delete_file(f"{path}/{m.name}.unfinished")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def to_records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """The archive records of pages; null html counts as empty.

    Of pages with equal payloads of at least `least` bytes the one with the
    least id is the response, and the others revisit it.  A page without an id
    is a response of its own, and no other refers to it.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    first = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    repeated = first.where("copies > 1").select(F.col("digest").alias("known"), "first_id").checkpoint()
    blocks = bloom.blocks_for(repeated.count())
    block, bits = bloom.places(F.xxhash64("known"), blocks)
    filter = bloom.bitmaps(repeated.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit")))
    marked = bloom.with_test(rows, F.xxhash64("digest"), filter, blocks, "suspect")  # other payloads need not shuffle
    suspects = marked.where("suspect").join(repeated, F.col("digest") == F.col("known"), "left").drop("known")
    joined = suspects.unionByName(marked.where("NOT suspect"), allowMissingColumns=True)
    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    name = "<urn:page:{}>"
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.format_string(name.format("%d"), "id").alias("record_id"),
        "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisit, F.format_string(name.format("%d"), "first_id")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
