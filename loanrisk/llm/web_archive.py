"""Web archives in ZIP packages: writing pages, and reading them by range.

A package holds two stored members: ``archive/data.warc.gz``, one gzip member per
WARC record, and ``indexes/index.cdx``, a line per record with its offset and size.
Readers find both through the ZIP directory and fetch single records; nothing is
extracted.  Packages lie in a folder that all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.zip_files import data_offset, read_directory
from loanrisk.session import fresh_path, materialize, ship_package

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Records that one read of an index line range fetches together.
RANGE_RECORDS = 256
_DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int) -> str:
    return f"<urn:page:{page}>"


def make_record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit without it."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page),
            "WARC-Date": _DATE, "WARC-Target-URI": "".join(c for c in url or "" if c.isprintable()),
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Payload-Length": str(len(payload)),
            "Content-Type": "text/html; charset=utf-8"}
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = record_id(refers_to)
        payload = b""
    head["Content-Length"] = str(len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one record."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def _write(folder: str):
    """One package per task.  A task that runs again writes another file, and
    only files named in the stored result are read."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, index, offset = f"{root}/{uuid4().hex}.wacz", [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(_Counted(out), "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in batches:
                    for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = make_record(page, url, (html or "").encode(), refers_to)
                        archive.write(record)
                        index.append(json.dumps({"page": page, "offset": offset, "length": len(record)}))
                        offset += len(record)
            package.writestr(INDEX, "\n".join(index))
        yield pa.record_batch({"file": [path.rsplit("/", 1)[1]], "records": pa.array([len(index)], pa.int64())})
    return run


class _Counted:
    """A stream that can only be appended to, as ZIP writers expect it."""

    def __init__(self, out):
        self.out = out

    def write(self, data) -> int:
        self.out.write(data)
        return len(data)

    def flush(self) -> None:
        """Object stores take the data when the file is closed."""


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Writes every page as a WARC record; returns the packages (file, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a response and the others are revisits that refer to it.  Null
    payloads are empty; an empty table gives packages without records.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.col(payload_col).alias("html"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    seen = materialize(rows.select("page", F.sha2(payload, 256).alias("sum"), F.length(payload).alias("n")), "payloads")
    first = seen.where(F.col("n") >= least_bytes).groupBy("sum").agg(F.min("page").alias("first"), F.count("*").alias("copies"))
    again = (seen.join(first.where("copies > 1"), "sum").where((F.col("page") != F.col("first")) & (F.col("n") >= least_bytes))
             .select("page", "first").distinct())
    known = rows.join(again, "page", "left").select("page", "url", "html", "first")
    return materialize(known.mapInArrow(_write(folder), "file string, records long"), "packages")


def _ranges(folder: str):
    """Cuts each package's index into ranges of consecutive records."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    members = {m.name: m for m in read_directory(file)}
                    base = data_offset(file, members[ARCHIVE])
                    file.seek(data_offset(file, members[INDEX]))
                    lines = [json.loads(x) for x in file.read(members[INDEX].size).splitlines()]
                parts = [lines[i:i + RANGE_RECORDS] for i in range(0, len(lines), RANGE_RECORDS)]
                yield pa.record_batch({
                    "file": pa.array([name] * len(parts), pa.string()),
                    "offset": pa.array([base + p[0]["offset"] for p in parts], pa.int64()),
                    "lengths": pa.array([[x["length"] for x in p] for p in parts], pa.list_(pa.int64()))})
    return run


def _read(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, offset, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                with store.open_input_file(f"{root}/{name}") as file:
                    file.seek(offset)
                    for length in lengths:
                        head, body = parse_record(file.read(length))
                        number = lambda key: int(head[key].strip("<>").rsplit(":", 1)[1]) if key in head else None
                        rows.append((number("WARC-Record-ID"), head["WARC-Target-URI"], int(head["X-Payload-Length"]),
                                     head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"],
                                     number("WARC-Refers-To"), body if head["WARC-Type"] == "response" else None))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)
    return run


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages named in column ``file``.

    Ranges of records are dealt out over the cluster, so one large package is
    read by many tasks.  A revisit has no ``payload``; its size and digest are those
    of the payload it stands for.
    """
    ship_package(packages.sparkSession)
    ranges = packages.select("file").mapInArrow(_ranges(folder), "file string, offset long, lengths array<long>")
    return ranges.repartition("file", "offset").mapInArrow(
        _read(folder), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                       "refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back."""
    folder = fresh_path(spark, "web-archives")
    if urlsplit(folder).scheme in ("", "file"):
        folder = "file://" + urlsplit(folder).path
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    packages = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(packages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
