"""Web pages in ZIP-packaged archives, written and read in place.

A package is a ZIP file with stored members: ``archive/pages.warc.gz`` with one
compressed record after another, and ``indexes/pages.cdxj`` with the place of each.
Because members are stored, a record lies at a fixed place in the package itself.
A reader needs the ZIP directory, the index and then only the byte ranges it wants.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import attempt_file, file_system, saved, shared_folder

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
#: Shorter payloads are written again rather than referred to.
LEAST_SHARED = 100
ARCHIVE_BYTES = 512 << 20
#: Records next to each other are read together up to this many bytes.
RANGE_BYTES = 4 << 20
#: What one task reads of the packages.
TASK_BYTES = 32 << 20
DATE = "2024-03-01T00:00:00Z"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit has the response's head without its payload."""
    one_line = lambda x: " ".join((x or "").split())
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": one_line(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class Package:
    """An archive being written: records go straight to its file, their places to the index."""

    def __init__(self, path: str):
        fs, inner = file_system(path)
        fs.create_dir(os.path.dirname(inner), recursive=True)
        self.path, self.stream, self.at, self.places = path, fs.open_output_stream(inner), 0, []
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)

    def add(self, name: int | None, record: bytes) -> None:
        self.member.write(record)
        self.places.append(json.dumps({"page": name, "offset": self.at, "length": len(record)}))
        self.at += len(record)

    def close(self) -> None:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(self.places))
        self.zip.close()
        self.stream.close()


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each page (page_id, url, html) and returns the packages' paths.

    Of pages with equal html of 100 bytes or more, that with the smallest page_id is
    the response and the others revisit it; repeated rows of that page are responses
    too, as are pages whose equals have no page_id.  Null html is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    copies = digested.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = digested.drop("size").join(saved(copies, "web_archives"), "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    folder = shared_folder(pages.sparkSession, "web_archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                package = package or Package(attempt_file(folder, ".wacz"))
                package.add(page_id, _record(page_id, url, (html or "").encode("utf-8", "replace"), digest, refers_to))
                if package.at >= archive_bytes:
                    package.close()
                    done.append(package.path)
                    package = None
        if package:
            package.close()
            done.append(package.path)
        yield pa.RecordBatch.from_pydict({"path": pa.array(done, pa.string())})

    return saved(marked.mapInArrow(write, "path string"), "web_archives")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its length.

    ``file`` needs size(), seek() and read().  Reads the directory at the end of the
    file, in the ZIP64 form where the file has one, and each member's own header.
    """

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    if end + tail_at >= 20:
        signature, _, wide, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        if signature == b"PK\6\7":
            length, start = struct.unpack("<QQ", read(wide + 40, 16))
    directory, at, found = read(start, length), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, names, extras, notes = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra, k = directory[at + 46 + names:at + 46 + names + extras], 0
        while k + 4 <= len(extra):
            kind, held = struct.unpack("<HH", extra[k:k + 4])
            if kind == 1:  # numbers that are too large for their field, in this order
                wide = iter(struct.unpack(f"<{held // 8}Q", extra[k + 4:k + 4 + held // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            k += 4 + held
        if method == 0:
            own_names, own_extras = struct.unpack("<HH", read(header + 26, 4))
            found[name] = header + 30 + own_names + own_extras, packed
        at += 46 + names + extras + notes
    return found


def record_ranges(archives: DataFrame) -> DataFrame:
    """(path, offset, length) of ranges that hold whole records, from the packages' indexes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs, inner = file_system(path)
                with fs.open_input_file(inner) as file:
                    members = stored_members(file)
                    start, length = members[INDEX]
                    file.seek(start)
                    places = [json.loads(x) for x in file.read(length).splitlines()]
                begin, ranges = members[RECORDS][0], []
                for p in places:
                    if ranges and ranges[-1][0] + ranges[-1][1] == begin + p["offset"] and ranges[-1][1] < RANGE_BYTES:
                        ranges[-1][1] += p["length"]
                    else:
                        ranges.append([begin + p["offset"], p["length"]])
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(ranges), pa.string()),
                    "offset": pa.array([r[0] for r in ranges], pa.int64()),
                    "length": pa.array([r[1] for r in ranges], pa.int64())})

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(locate, "path string, offset long, length long")


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each compressed record in ``data``."""
    while data:
        unpacker = zlib.decompressobj(31)
        record = unpacker.decompress(data)
        data = unpacker.unused_data
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def read_archives(archives: DataFrame) -> DataFrame:
    """The records in the packages: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit has no payload of its own; its length and digest are those of the
    payload it refers to.  A response's digest is worked out from what was read."""
    number = lambda x: int(x) if (x := x.removeprefix("<urn:page:").removesuffix(">")) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, inner = file_system(path)
                with fs.open_input_file(inner) as file:
                    file.seek(offset)
                    data = file.read(length)
                rows = []
                for fields, block in _records(data):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "refers_to": None if whole else number(fields["WARC-Refers-To"]),
                        "payload_bytes": len(payload) if whole else int(head.rpartition(b": ")[2]),
                        "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields[
                            "WARC-Payload-Digest"].removeprefix("sha256:"),
                        "payload": payload if whole else None})
                yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    kind = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    ranges = saved(record_ranges(archives), "record_ranges")
    # With a number, since rows of a few bytes would otherwise be merged into one task.
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return ranges.repartition(tasks, "path", "offset").mapInArrow(read, kind)


ROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
