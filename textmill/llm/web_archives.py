"""Write web pages as WARC records in ZIP packages, and read single records back.

A package holds ``archive/data.warc.gz``, with every record compressed on
its own, and ``indexes/index.cdxj``, with the place of each record. Both are
stored without further compression, so a reader finds them through the ZIP
directory and fetches any record by its byte range, without unpacking.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.columns import free_names, whole_id, whole_text
from textmill.session import new_work_dir, reliable_checkpoint

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes that a task reads back, unless that leaves cores without work.
TASK_BYTES = 64 << 20
RECORDS = "id long, url string, type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def find_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``digest`` (SHA-1 in hex) and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, all refer
    to the one with the largest id, which itself refers to none. Columns of
    these two names are replaced.
    """
    pages = pages.drop("refers_to")
    payload = whole_text(payload_col)
    key, head = free_names(pages, "page_key", "head_id")
    keyed = pages.withColumns({key: whole_id(id_col), "digest": F.sha1(payload.cast("binary"))})
    equal = (
        keyed.where(F.octet_length(payload) >= min_bytes).groupBy("digest")
        .agg(F.max(key).alias(head), F.min(key).alias("low")).where(F.col(head) > F.col("low")).drop("low")
    )
    links = keyed.select(key, "digest").join(equal, "digest").where(F.col(key) < F.col(head)).distinct()
    return keyed.join(links, [key, "digest"], "left").withColumnRenamed(head, "refers_to").drop(key)


def warc_record(ident: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit has the response's header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{ident}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's fields, in the order of ``RECORDS``; raises ``ValueError`` if a payload doesn't fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.decode().split("\r\n") if line.lower().startswith("content-length:"))
    ident = lambda name: int(fields[name].removeprefix("<urn:page:")[:-1]) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (ident("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], ident("WARC-Refers-To"), digest, size, payload)


class _Package:
    """A ZIP package that is being written, record by record."""

    def __init__(self, folder: str):
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path, self.size, self.index = f"{folder}/{name}", 0, []
        self.stream = files.open_output_stream(f"{root}/{name}")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, ident: int, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.member.write(packed)
        self.index.append(json.dumps({"id": ident, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.index)


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    max_bytes: int = 64 << 20, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages under ``folder`` and return the packages: ``path`` and ``records``.

    Every task starts a new package after ``max_bytes``. A task that is run
    again writes packages of new names; only those returned belong to the
    result. ``folder`` must be on storage that all executors reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        done = []
        for batch in batches:
            for ident, url, page, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                package = package or _Package(folder)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                package.add(ident, warc_record(ident, url, page.encode(), digest, refers_to, date))
                if package.size >= max_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"]
        )

    found = find_revisits(pages, id_col, payload_col, min_revisit_bytes)
    rows = found.select(whole_id(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), whole_text(payload_col).alias("page"), "digest", "refers_to")
    return reliable_checkpoint(rows.mapInArrow(run, "path string, records long"))


def read_directory(file) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member of a ZIP file begin and how many there are.

    ``file`` needs ``size``, ``seek`` and ``read``. Only the directory and the
    members' headers are read. Compressed members are left out.
    """

    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    size = file.size()
    tail_start = max(0, size - 65557)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail_start + end - 20
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start) and locator >= 0:
        mark, _, offset, _ = struct.unpack("<4sIQI", at(locator, 20))
        if mark == b"PK\x06\x07":
            entries, length, start = struct.unpack("<QQQ", at(offset, 56)[32:56])
    directory, members, place = at(start, length), {}, 0
    for _ in range(entries):
        method, = struct.unpack("<H", directory[place + 10 : place + 12])
        packed, full, name_length, extra_length, note_length = struct.unpack("<IIHHH", directory[place + 20 : place + 34])
        header, = struct.unpack("<I", directory[place + 42 : place + 46])
        name = directory[place + 46 : place + 46 + name_length].decode()
        extra = directory[place + 46 + name_length :][:extra_length]
        while len(extra) >= 4:
            kind, many = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the ZIP64 values, of those fields that overflow, in this order
                large = iter(struct.unpack(f"<{many // 8}Q", extra[4 : 4 + many // 8 * 8]))
                full, packed, header = (next(large) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + many :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", at(header + 26, 4))
            members[name] = (header + 30 + own_name + own_extra, packed)
        place += 46 + name_length + extra_length + note_length
    return members


def _open(path: str):
    files, inner = pafs.FileSystem.from_uri(path)
    return files.open_input_file(inner)


def list_ranges(packages: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Byte ranges of the packages' records, from their indexes: ``path``, ``start`` and the records' ``lengths``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    members = read_directory(file)
                    begin, size = members[INDEX]
                    file.seek(begin)
                    entries = [json.loads(line) for line in file.read(size).splitlines()]
                held = 0
                for entry in entries:
                    if not held or held + entry["length"] > range_bytes:
                        rows.append((path, members[ARCHIVE][0] + entry["offset"], []))
                        held = 0
                    rows[-1][2].append(entry["length"])
                    held += entry["length"]
            columns = list(zip(*rows)) or [[], [], []]
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "start", "lengths"])

    return packages.select("path").mapInArrow(run, "path string, start long, lengths array<long>")


def read_records(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``; revisits have no ``payload``. No packages: no rows.

    Ranges are dealt to as many tasks as their bytes ask for, not by the size
    of the small table that names them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:
                    file.seek(start)
                    rows = [parse_record(gzip.decompress(file.read(length))) for length in lengths]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ranges = reliable_checkpoint(list_ranges(packages))
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    count, total = ranges.agg(F.count(F.lit(1)), F.sum(size)).first()
    cores = packages.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(count, cores), -(-(total or 0) // TASK_BYTES), 1)
    return ranges.repartition(tasks).mapInArrow(run, RECORDS)


def archive_and_read(spark: SparkSession, pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to packages in a new folder of the shared storage, and read their records."""
    return read_records(write_packages(pages, new_work_dir(spark, "web-archives"), **options))
