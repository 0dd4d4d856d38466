"""Web pages as WARC records in ZIP packages, and back by ranges of bytes.

A package has two stored (not compressed) members: a WARC file of records that are
each compressed alone, and an index of their sizes. A reader takes the package's
directory from its end, finds where the members begin, and reads just the records it
wants. Packages lie in the shared work folder; the file system is that of its address.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import small_batches
from graphloom.session import materialize, scratch_path, ship_package

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/sizes.txt"
#: Bytes of records in a package and in one read.
PACKAGE_BYTES, READ_BYTES = 256 << 20, 8 << 20
PAGE = "urn:page:"


def write_pages(pages: DataFrame, least_revisit: int = 1000) -> DataFrame:
    """Writes a record for each row of page_id, url and html; returns the packages: path, records.

    Of records with equal payloads of at least ``least_revisit`` bytes, those of the
    largest page_id are responses, the others revisits that refer to it. Null html is an
    empty payload. A task that is run again writes packages of its own; only those
    listed in the result count.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "packages")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"))
    large = pages.filter(F.octet_length("html") >= least_revisit).select("page_id", F.sha1("html").alias("digest"))
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = large.join(first, "digest").filter("page_id <> refers_to").select("page_id", "refers_to").distinct()
    rows = pages.join(revisits, "page_id", "left").withColumn("refers_to", F.when(F.octet_length("html") >= least_revisit, F.col("refers_to")))
    rows = rows.select("page_id", "url", "html", F.sha1("html").alias("digest"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for part in small_batches(iter([batch]), "html"):
                for row in part.to_pylist():
                    package = package or Package(folder)
                    package.add(record(**row))
                    if package.size >= PACKAGE_BYTES:
                        yield package.close()
                        package = None
        if package:
            yield package.close()

    return materialize(rows.mapInArrow(write, "path string, records long"), "package-list")


class Package:
    """A ZIP file under way."""

    def __init__(self, folder: str):
        self.path, self.size, self.sizes = f"{folder}/{uuid.uuid4().hex}.zip", 0, []
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, content: bytes) -> None:
        self.member.write(content)
        self.sizes.append(len(content))
        self.size += len(content)

    def close(self) -> pa.RecordBatch:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(map(str, self.sizes)))
        self.zip.close()
        self.file.close()
        return pa.RecordBatch.from_pydict({"path": [self.path], "records": [len(self.sizes)]})


def record(page_id, url: str | None, html: bytes, digest: str, refers_to) -> bytes:
    """One compressed WARC record; a revisit has the response's header without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE}{refers_to}>"
    block = http + (html if refers_to is None else b"")
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    head = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def members(file) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file begin and how long they are, from its directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[at + 10 : at + 20])
    if tail[at - 20 : at - 16] == b"PK\x06\x07":  # a ZIP64 end record stands before
        file.seek(struct.unpack("<Q", tail[at - 12 : at - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while extra:
            kind, long = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values of those that don't fit, in this order
                values = iter(struct.unpack(f"<{long // 8}Q", extra[4 : 4 + long // 8 * 8]))
                full, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + long :]
        if method == 0:
            file.seek(header + 26)
            found[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + names + extras + comment
    return found


def read_pages(packages: DataFrame) -> DataFrame:
    """The records of packages: page_id, record_type, refers_to, payload_bytes, payload_digest and payload.

    Size and digest of a response are those of the bytes read; it fails if its record says
    otherwise. ``payload`` is null for revisits, whose records hold both for the response.
    """
    ship_package(packages.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column("path").to_pylist():
                system, path = fs.FileSystem.from_uri(address)
                with system.open_input_file(path) as file:
                    found = members(file)
                    start, length = found[INDEX]
                    file.seek(start)
                    sizes = list(map(int, file.read(length).split()))
                at, runs = found[RECORDS][0], []
                for size in sizes:
                    if not runs or at - runs[-1]["start"] >= READ_BYTES:
                        runs.append({"path": address, "start": at, "sizes": []})
                    runs[-1]["sizes"].append(size)
                    at += size
                yield pa.RecordBatch.from_pylist(runs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(run["path"])
                with system.open_input_file(path) as file:
                    file.seek(run["start"])
                    rows = [parsed(content) for content in unpacked(file.read(sum(run["sizes"])), run["sizes"])]
                yield pa.RecordBatch.from_pylist(rows, schema=PAGES)

    runs = packages.select("path").repartition("path").mapInArrow(locate, "path string, start long, sizes array<long>")
    return runs.repartition("path", "start").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


PAGES = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def unpacked(data: bytes, sizes: list[int]) -> Iterator[bytes]:
    """The contents of gzip members of these sizes that follow each other."""
    at = 0
    for size in sizes:
        yield zlib.decompress(data[at : at + size], 31)
        at += size


def parsed(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(fields[name][len(PAGE) + 1 : -1] or -1) if name in fields else None
    page_id = number("WARC-Record-ID") if fields["WARC-Record-ID"] != f"<{PAGE}>" else None
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page_id,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
