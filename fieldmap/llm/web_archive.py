"""Web pages as WARC archives with a two-level capture index.

Every page becomes one compressed WARC record; pages with equal payloads share
one response record, which the others revisit.  Captures are sorted by a key
that starts with the reversed host and written in compressed blocks; each index
file ends with a sparse directory of its blocks.  A lookup searches the list of
index files, then a directory, then one block, and reads single records.

Files are named by the task attempt that writes them and count only once listed
in a stored table, so a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmap.session import job_dir

from .frames import inner, own, stored

DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", path)))


def payload_digest(payload: Column) -> Column:
    """Upper-case base 32 SHA-1 of a text's UTF-8 bytes, five hex digits at a time."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then the path; all pages of a site are neighbours."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return re.sub(r"\s", "", url)
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return re.sub(r"\s", "", f"{host}{f':{port}' if port else ''}){rest}")


def warc_record(page: dict, date: str, level: int) -> bytes:
    """One compressed record: a response with its payload, or a revisit without."""
    revisit, payload = page["refers_to"] is not None, page["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": date,
        # Kept as JSON text so that any character of a URL survives on one line.
        "WARC-Target-URI": json.dumps(page["url"])[1:-1] if page["url"] is not None else None,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(raw: bytes) -> dict:
    """A page's row from its compressed record; the digest of a response is taken anew from its payload."""
    text = zlib.decompress(raw, 31)
    head, _, block = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[10:-1])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": None if url is None else json.loads(f'"{url}"'),
        "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
        else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if response else None,
    }


def _archive_writer(folder: str, date: str, level: int, file_bytes: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = None, None
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                if out is None or out.tell() >= file_bytes:
                    if out:
                        out.close()
                    name = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz")
                    files, path = open_storage(name)
                    files.create_dir(posixpath.dirname(path))
                    out = files.open_output_stream(path, compression=None)
                at = out.tell()
                out.write(warc_record(page, date, level))
                entries.append({"url_key": url_key(page["url"]), "archive": name, "offset": at, "length": out.tell() - at})
            yield from pa.Table.from_pylist(entries, pa.schema(
                [("url_key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])).to_batches()
        if out:
            out.close()

    return write


def _index_writer(folder: str, block_entries: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = posixpath.join(folder, f"{uuid.uuid4().hex}.index")
        out, directory, lines, last = None, [], [], ""

        def flush():
            packed = zlib.compress("\n".join(lines).encode())
            directory.append((lines[0].split("\t", 1)[0], out.tell(), len(packed)))
            out.write(packed)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files, path = open_storage(name)
                    files.create_dir(posixpath.dirname(path))
                    out = files.open_output_stream(path, compression=None)
                lines.append("\t".join(map(str, row.values())))
                last = row["url_key"]
                if len(lines) == block_entries:
                    flush()
        if out is None:
            return
        if lines:
            flush()
        at, packed = out.tell(), zlib.compress(json.dumps(directory).encode())
        out.write(packed)
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"index": name, "first_key": directory[0][0], "last_key": last, "offset": at, "length": len(packed)}])

    return write


@dataclass
class WebArchive:
    """Where an archive's index files lie, and the keys that each spans: one row a file."""

    index_files: DataFrame

    def read(self, keys: DataFrame) -> DataFrame:
        """All records whose URL key is among ``keys`` (one column, ``url_key``)."""
        files = sorted(self.index_files.collect(), key=lambda r: (r.first_key, r.last_key))
        shared = keys.sparkSession.sparkContext.broadcast([tuple(f) for f in files])

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spans, directories, reader = shared.value, {}, RangeReader()
            first, last = [f[1] for f in spans], [f[2] for f in spans]
            for batch in batches:
                found = []
                for key in batch["url_key"].to_pylist():
                    for k in range(bisect_left(last, key), bisect_right(first, key)):
                        if k not in directories:
                            directories[k] = json.loads(zlib.decompress(reader.read(spans[k][0], *spans[k][3:])))
                        blocks = directories[k]
                        # The block before the first one that starts at the key may end with it.
                        low = max(bisect_left(blocks, key, key=lambda b: b[0]) - 1, 0)
                        for _, at, size in blocks[low: bisect_right(blocks, key, key=lambda b: b[0])]:
                            found.append({"index": spans[k][0], "at": at, "size": size, "url_key": key})
                yield from pa.Table.from_pylist(found, pa.schema(
                    [("index", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("url_key", pa.string())])).to_batches()

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, now, lines = RangeReader(), None, []
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    if now != (row["index"], row["at"]):
                        now = row["index"], row["at"]
                        lines = [x.split("\t") for x in zlib.decompress(reader.read(*now, row["size"])).decode().split("\n")]
                    key = row["url_key"]
                    for k in range(bisect_left(lines, key, key=lambda x: x[0]), bisect_right(lines, key, key=lambda x: x[0])):
                        found.append({"archive": lines[k][1], "offset": int(lines[k][2]), "length": int(lines[k][3])})
                yield from pa.Table.from_pylist(found, pa.schema(
                    [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])).to_batches()

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = RangeReader()
            kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                     "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
            for batch in batches:
                rows = batch.to_pylist()
                for low in range(0, len(rows), 500):
                    pages = [parse_record(reader.read(*r.values())) for r in rows[low: low + 500]]
                    yield from pa.Table.from_pylist(pages, pa.schema(list(kinds.items()))).to_batches()

        blocks = stored(keys.select("url_key").distinct().mapInArrow(
            find_blocks, "index string, at long, size long, url_key string"), "index-blocks")
        tasks = read_tasks(blocks.select("index", "at", "size").distinct(), "size")
        captures = stored(
            blocks.repartition(tasks, "index", "at").sortWithinPartitions("index", "at")
            .mapInArrow(read_blocks, "archive string, offset long, length long"), "found-captures")
        stretch = F.floor(F.col("offset") / (4 << 20))
        return (captures.repartition(read_tasks(captures, "length"), "archive", stretch)
                .sortWithinPartitions("archive", "offset").mapInArrow(read_records, RECORD))


def read_tasks(parts: DataFrame, size: str, each: int = 16 << 20) -> int:
    """Tasks for reading parts of files: addresses are small, so the bytes that lie there decide."""
    total = parts.agg(F.sum(size)).first()[0] or 0
    return max(parts.sparkSession.sparkContext.defaultParallelism, total // each + 1)


class RangeReader:
    """Reads parts of files, keeping the last file open."""

    def __init__(self):
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            files, path = open_storage(name)
            self.name, self.file = name, files.open_input_file(path)
        return self.file.read_at(length, offset)


def write_archive(
    pages: DataFrame,
    date: str,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_bytes: int = 0,
    block_entries: int = 1000,
    file_bytes: int = 256 << 20,
    level: int = 4,
) -> WebArchive:
    """Write one record for every page, dated ``date``, and index them.

    Of pages whose payloads are equal and have at least ``min_bytes`` bytes, the
    one with the largest id is stored in full and the others refer to it.
    Payloads are compared by SHA-1 and length.  A null payload is empty; a null
    URL has an empty key; a null id is the smallest.  Without ``folder`` the
    files go to a new one in the session's shared folder.
    """
    spark = pages.sparkSession
    folder = folder or job_dir(spark, "web-archive")
    rows = inner(pages, id_col, html_col).select(
        own(id_col).cast("long").alias("id"), own(url_col).alias("url"), F.coalesce(own(html_col), F.lit("")).alias("payload")
    ).withColumn("digest", payload_digest(F.col("payload")))
    stored_as = stored(
        rows.filter(F.octet_length("payload") >= min_bytes)
        .groupBy(F.col("digest").alias("same"), F.octet_length("payload").alias("size"))
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "shared-payloads",
    )
    records = rows.join(
        stored_as, (rows["digest"] == stored_as["same"]) & (F.octet_length("payload") == stored_as["size"]), "left",
    ).select("id", "url", "payload", "digest",
             F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))
    captures = stored(
        records.mapInArrow(_archive_writer(folder, date, level, file_bytes),
                           "url_key string, archive string, offset long, length long"),
        "captures",
    )
    ordered = captures.repartitionByRange("url_key", "archive", "offset").sortWithinPartitions("url_key", "archive", "offset")
    return WebArchive(stored(
        ordered.mapInArrow(_index_writer(folder, block_entries),
                           "index string, first_key string, last_key string, offset long, length long"),
        "capture-index",
    ))


def url_keys(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """The index keys of a table's URLs."""

    @F.arrow_udf("string")
    def key(urls: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())

    return pages.select(key(F.col(url_col)).alias("url_key"))
