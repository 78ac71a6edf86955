"""Conversion of legacy ARC archives into WARC archives, and a reader for those.

An ARC file opens with a version block; its second line names the version, which says
what the fields of every later header line are. Each header declares the length of the
bytes that follow it. The converter reads records by those lengths and gives each the
WARC fields that ARC lacks: an identifier, an ISO date, a type and digests. A payload
that was archived before becomes a revisit of the first record with it.

The first pass lists all records without their contents. Spark then finds the repeated
payloads, and a second pass writes one WARC file for each ARC file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ENTRIES = ("path string, record int, record_id string, url string, headers string, "
           "payload_bytes long, payload_digest string")
RECORDS = ("record_id string, record_type string, url string, date string, headers string, "
           "payload_bytes long, payload_digest string, refers_to string")


class ArcRecord(NamedTuple):
    fields: dict[str, str]
    headers: bytes  # of the HTTP response, with the empty line; empty for other contents
    payload: bytes


def open_archive(path: str) -> BinaryIO:
    """A stream of an archive's records, unpacked if it is compressed."""
    store, place = fs.FileSystem.from_uri(path)
    source = io.BufferedReader(store.open_input_file(place), 1 << 20)
    return gzip.GzipFile(fileobj=source) if source.peek(2)[:2] == b"\x1f\x8b" else source


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The headers of an HTTP response, and its payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def read_arc(source: BinaryIO) -> Iterator[ArcRecord]:
    """The records after the version block."""
    opening = source.readline().split()
    if not opening:
        return
    about = source.read(int(opening[-1])).decode("utf-8", "replace")
    names = ARC_FIELDS[about.split(" ", 1)[0]]
    while line := source.readline():
        if not line.strip():
            continue
        fields = dict(zip(names, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1), strict=True))
        block = source.read(int(fields["length"]))
        if len(block) < int(fields["length"]):
            raise ValueError(f"the archive ends within the record of {fields['url']}")
        yield ArcRecord(fields, *split_http(block))


def record_id(path: str, record: int) -> str:
    """The same identifier whenever the same record of the same file is converted."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record}").urn


def list_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The paths of the archives in a folder, one to a partition."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return found.repartition(max(1, found.count()))


def list_arc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files in ``folder``, without its payload."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            with open_archive(path) as source:
                for i, r in enumerate(read_arc(source)):
                    rows.append((path, i, record_id(path, i), r.fields["url"], r.headers.decode("latin-1"),
                                 len(r.payload), hashlib.sha256(r.payload).hexdigest()))
            yield from _batches(rows, ENTRIES)

    return list_archives(spark, folder, "*.arc*").mapInArrow(entries, ENTRIES)


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    columns = [c.strip().split(" ") for c in schema.split(",")]
    for at in range(0, len(rows), 5000):
        parts = zip(*rows[at:at + 5000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(p, kinds[k]) for p, (_, k) in zip(parts, columns, strict=True)],
                                         names=[n for n, _ in columns])


def header(name: str) -> Column:
    """The value of an HTTP header in ``headers``, null if it isn't there."""
    value = F.regexp_extract("headers", rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def find_revisits(entries: DataFrame, order: Column, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``, the ``record_id`` of the first record with the same payload, or null."""
    first = (entries.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.min(F.struct(order.alias("o"), "record_id"))["record_id"].alias("first_id")))
    return (entries.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))).drop("first_id"))


def warc_record(record: ArcRecord, own_id: str, refers_to: str | None) -> bytes:
    """One record in its own gzip member; a revisit keeps only the HTTP headers."""
    date = record.fields["date"].ljust(14, "0")
    digest = hashlib.sha256(record.payload).hexdigest()
    block = record.headers if refers_to else record.headers + record.payload
    kind = "revisit" if refers_to else "response" if record.headers else "resource"
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{own_id}>",
        f"WARC-Target-URI: {record.fields['url']}", f"WARC-IP-Address: {record.fields['ip']}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Payload-Length: {len(record.payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to else []),
        "Content-Type: " + ("application/http; msgtype=response" if record.headers else record.fields["content_type"]),
        f"Content-Length: {len(block)}", "", "",
    ]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 1)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None) -> None:
    """Write a WARC file into ``warc_folder`` for every ARC file in ``arc_folder``.

    ``order`` (over the columns of ``list_arc_records``) says which of several records with
    one payload is the response; by default the first in the first file. Finished files are
    listed in an index table beside them, and a repeated task writes a file of its own.
    An ARC file without records gives no WARC file. Each archive is converted in its own task.
    """
    entries = staged(list_arc_records(spark, arc_folder), "arc-records")
    marked = find_revisits(entries, F.struct("path", "record") if order is None else order)

    def convert(rows: pa.Table) -> pa.Table:
        path = rows.column("path")[0].as_py()
        refers_to = dict(zip(rows.column("record").to_pylist(), rows.column("refers_to").to_pylist(), strict=True))
        made = f"{warc_folder}/{uuid.uuid4().hex}.warc.gz"
        store, place = fs.FileSystem.from_uri(made)
        store.create_dir(place.rpartition("/")[0])
        with open_archive(path) as source, store.open_output_stream(place, compression=None) as out:
            for i, record in enumerate(read_arc(source)):
                out.write(warc_record(record, record_id(path, i), refers_to[i]))
        return pa.table({"path": [made]})

    archives = staged(entries.select("path").distinct().select(
        "path", (F.row_number().over(Window.orderBy("path")) - 1).alias("archive")), "archives")
    (marked.select("path", "record", "refers_to").join(archives, "path")
     .repartitionById(max(1, archives.count()), "archive").groupBy("archive").applyInArrow(convert, "path string")
     .write.parquet(f"{warc_folder}/index"))


def read_warc(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields, with lower-case names, and its block."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = source.read(int(fields["content-length"]))
        source.read(4)
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC files that ``convert_archives`` wrote into ``folder``.

    Length and digest of a stored payload are computed from its bytes; those of a revisit
    are the ones that it declares.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            with open_archive(path) as source:
                for fields, block in read_warc(source):
                    headers, payload = split_http(block)
                    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
                    rows.append((
                        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"],
                        fields["warc-date"], headers.decode("latin-1"),
                        int(fields["payload-length"]) if refers_to else len(payload),
                        fields["warc-payload-digest"].removeprefix("sha256:") if refers_to
                        else hashlib.sha256(payload).hexdigest(), refers_to))
            yield from _batches(rows, RECORDS)

    index = spark.read.schema("path string").parquet(f"{folder}/index")
    return index.repartition(max(1, index.count())).mapInArrow(records, RECORDS)
