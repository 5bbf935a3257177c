"""Web archives packaged as ZIP files (WACZ).

A package holds gzipped WARC files and an index of their records, stored
uncompressed in the ZIP, so a reader finds them through the (ZIP64) central
directory and reads single records by byte range, without unpacking anything.

Index lines consist of a sort key, a time and a JSON object with the record's
``offset``, ``length`` and, in packages of several archives, its ``filename``.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zipfile
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.llm._shared import new_folder, saved

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX, MANIFEST = ARCHIVES + "data.warc.gz", INDEXES + "index.cdxj", "datapackage.json"
#: Records of one package that a task reads together.
RANGE_BYTES = 8 << 20
#: Ranges that a task reads where there are more than tasks to spread them over.
RANGES_PER_TASK = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOCAL_HEADER = 30


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it after ``sha1:``."""
    return b32encode(sha1(payload).digest()).decode()


def _sort_key(url: str) -> str:
    """A URL with its host reversed, by which indexes are ordered."""
    host, slash, path = url.split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + "".join(path.split())


def _record(page_id: str, url: str, payload: bytes, refers_to: str | None) -> tuple[bytes, str]:
    digest = payload_digest(payload)
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = answer if refers_to is not None else answer + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0), digest


def _package(folder: str):
    """Writes the rows of a partition into one package and reports its path.
    Every attempt writes a file of its own; only reported ones count."""
    def write(batches):
        files, base = FileSystem.from_uri(folder)
        name, stream, index, at = f"{uuid.uuid4().hex}.wacz", None, [], 0
        for batch in batches:
            if not len(batch):
                continue
            if stream is None:
                stream = files.open_output_stream(f"{base}/{name}")
                package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                archive = package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                record, digest = _record(page_id, url, payload, refers_to)
                archive.write(record)
                entry = {"url": url, "digest": f"sha1:{digest}", "offset": at, "length": len(record), "filename": ARCHIVE.removeprefix(ARCHIVES)}
                index.append(f"{_sort_key(url)} 19700101000000 {json.dumps(entry)}")
                at += len(record)
        if stream is not None:
            archive.close()
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(sorted(index)))
            package.writestr(zipfile.ZipInfo(MANIFEST), json.dumps({"profile": "data-package", "wacz_version": "1.1.1"}))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], names=["path", "records"])

    return write


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark takes it to be on."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def write_packages(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "payload",
                   revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into packages in the shared folder; returns
    their (path, records).

    Among pages with equal payloads of at least ``revisit_bytes`` bytes, the
    one with the smallest id is stored as a response and the others as revisits
    of it. Null payloads and urls count as empty. Rows that repeat the smallest
    id are all stored as responses.
    """
    spark = pages.sparkSession
    folder = _qualified(spark, new_folder(spark, "packages"))
    spark.createDataFrame([], "path string").write.parquet(folder)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), F.coalesce(url, F.lit("")).alias("url"), body.alias("payload"))
    first = (
        rows.filter(F.length("payload") >= revisit_bytes).groupBy(F.sha1("payload").alias("digest"))
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    )
    joined = rows.withColumn("digest", F.sha1("payload")).join(first, "digest", "left")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first").cast("string"))
    records = joined.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", refers_to.alias("refers_to"))
    return saved(records.mapInArrow(_package(folder), "path string, records long"), "packages")


def _member_start(source, member: zipfile.ZipInfo) -> int:
    """Where the content of a stored member begins in the package."""
    if member.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{member.filename} is compressed in its package, so its records can't be read by range")
    source.seek(member.header_offset + _LOCAL_HEADER - 4)
    name, extra = (int.from_bytes(source.read(2), "little") for _ in range(2))
    return member.header_offset + _LOCAL_HEADER + name + extra


def _index_entries(package: zipfile.ZipFile) -> list[tuple[str, int, int]]:
    """(archive member, offset, length) of every indexed record, in stored order."""
    names = package.namelist()
    archives = [name for name in names if name.startswith(ARCHIVES)]
    entries = []
    for name in names:
        if name.startswith(INDEXES) and ".cdx" in name:
            content = package.read(name)
            for line in (gzip.decompress(content) if name.endswith(".gz") else content).splitlines():
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{") :])
                    archive = ARCHIVES + entry["filename"].rpartition("/")[2] if "filename" in entry else archives[0]
                    entries.append((archive, int(entry["offset"]), int(entry["length"])))
    return sorted(entries)


_RANGE = pa.schema([("path", pa.string()), ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])


def _ranges(batches):
    """The places of each package's records, grouped to be read together."""
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            files, path = FileSystem.from_uri(uri)
            with files.open_input_file(path) as source, zipfile.ZipFile(source) as package:
                entries = _index_entries(package)
                begins = {name: _member_start(source, package.getinfo(name)) for name in {archive for archive, *_ in entries}}
            rows, size = [], RANGE_BYTES
            for archive, offset, length in entries:
                if size >= RANGE_BYTES:
                    rows.append({"path": uri, "starts": [], "lengths": []})
                    size = 0
                rows[-1]["starts"].append(begins[archive] + offset)
                rows[-1]["lengths"].append(length)
                size += length
            yield pa.RecordBatch.from_pylist(rows, _RANGE)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(record: bytes) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = _fields(head)
    answer, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    stored = headers["warc-type"] == "response"
    size = len(payload) if stored else _fields(answer).get("content-length")
    # Records of pages are named by page id, others keep their whole id.
    name = lambda field: headers[field].strip("<>").removeprefix("urn:page:") if field in headers else None
    return {
        "page_id": name("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
        "refers_to": name("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None if size is None else int(size), "payload": payload if stored else None,
    }


_FIELDS = [("page_id", "string"), ("url", "string"), ("record_type", "string"), ("refers_to", "string"),
           ("payload_digest", "string"), ("payload_bytes", "long"), ("payload", "binary")]


def _records(batches):
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in _FIELDS])
    for batch in batches:
        for row in batch.to_pylist():
            files, path = FileSystem.from_uri(row["path"])
            with files.open_input_file(path) as source:
                rows = [_parse(source.read_at(length, start)) for start, length in zip(row["starts"], row["lengths"], strict=True)]
            damaged = [r["page_id"] for r in rows if None not in (r["payload"], r["payload_digest"]) and payload_digest(r["payload"]) != r["payload_digest"]]
            if damaged:
                raise ValueError(f"payload and digest differ in {row['path']}: {damaged[:5]}")
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_packages(packages: DataFrame) -> DataFrame:
    """The indexed records of the packages in column ``path``: ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null for revisits).

    Packages may come from other writers, with several archives each. Ids that
    don't name a page are returned whole, and fields that a record lacks as
    null. A damaged payload fails the job. Long archives are read by several
    tasks; without packages there are no rows.
    """
    ranges = saved(packages.select("path").mapInArrow(_ranges, "path string, starts array<long>, lengths array<long>"), "ranges")
    count = ranges.count()
    tasks = min(count, max(count // RANGES_PER_TASK, 4 * packages.sparkSession.sparkContext.defaultParallelism))
    spread = ranges.repartition(max(tasks, 1), F.col("path"), F.col("starts")[0])
    return spread.mapInArrow(_records, ", ".join(f"{name} {kind}" for name, kind in _FIELDS))
