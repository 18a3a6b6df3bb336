"""WARC records in ZIP archives that are read in place.

An archive is a ZIP file whose members are stored (uncompressed): WARC files under
archive/ with records that are compressed one by one, and CDXJ indexes under indexes/
with each record's file, offset and length. The reader parses the ZIP directories,
including ZIP64 ones, to learn where the members lie, and then reads single records by
their byte range. Nothing is extracted. Archives of other writers are read as well; one
with a compressed member in these folders is refused, as no range of it can be read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.llm.storage import stored

RECORDS, INDEXES = "archive/", "indexes/"
REVISIT_BYTES = 100  # smaller payloads are always written in full
_READ_BYTES = 8 << 20
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class Member(NamedTuple):
    """A file in an archive: where its bytes begin, how many there are, and whether they are stored as they are."""

    start: int
    size: int
    stored: bool


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offsets, those of 2^32 - 1 replaced from the ZIP64 field (id 1) of the entry."""
    while len(extra) >= 4:
        kind, size = struct.unpack("<HH", extra[:4])
        if kind == 1:
            field = extra[4:4 + size]
            for k, v in enumerate(values):
                if v == 0xFFFFFFFF and len(field) >= 8:
                    values[k], field = struct.unpack("<Q", field[:8])[0], field[8:]
        extra = extra[4 + size:]
    return values


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file, from its central directory."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))  # the end record and the longest comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # where the ZIP64 end record is
        at = struct.unpack("<Q", tail[end - 12:end - 4])[0]
        count, length, start = struct.unpack("<QQQ", file.read_at(56, at)[32:56])
    directory, out, p = file.read_at(length, start), {}, 0
    for _ in range(count):
        if directory[p:p + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        method = struct.unpack("<H", directory[p + 10:p + 12])[0]
        packed, full, n, m, k = struct.unpack("<IIHHH", directory[p + 20:p + 34])
        offset = struct.unpack("<I", directory[p + 42:p + 46])[0]
        name = directory[p + 46:p + 46 + n].decode()
        full, packed, offset = _wide(directory[p + 46 + n:p + 46 + n + m], [full, packed, offset])
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, offset + 26))  # these lengths can differ in the file's own header
        out[name] = Member(offset + 30 + own_name + own_extra, packed, method == 0)
        p += 46 + n + m + k
    return out


def _record(row: dict) -> bytes:
    payload = row["payload"] if row["record_type"] == "response" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    url = (row["url"] or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {name(row['page_id'])}", f"WARC-Target-URI: {url}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if row["record_type"] == "revisit":
        head += [f"WARC-Refers-To: {name(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt of a task has its own file; only those of finished tasks are in the list of archives.
        where, root = _open(folder)
        path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        rows = (row for batch in batches for k in range(0, batch.num_rows, 256) for row in batch.slice(k, 256).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        where.create_dir(root)
        with where.open_output_stream(_open(path)[1]) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(f"{RECORDS}data.warc.gz", "w", force_zip64=True) as member:
                while first is not None:
                    data = gzip.compress(_record(first), 1, mtime=0)
                    member.write(data)
                    entry = {"url": first["url"], "filename": "data.warc.gz", "offset": str(at), "length": str(len(data)), "page_id": first["page_id"]}
                    index.append(f"{quote(first['url'] or '', safe=':/?&=')} 19700101000000 {json.dumps(entry)}")
                    at += len(data)
                    first = next(rows, None)
            archive.writestr(f"{INDEXES}index.cdxj", "\n".join(sorted(index)))
        yield pa.RecordBatch.from_pydict({"path": pa.array([path]), "records": pa.array([len(index)], pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each page (page_id, url, html) and returns the archives' paths.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of
    REVISIT_BYTES or more, the one with the smallest page_id is a response and the
    others are revisits of it. Rows that share the smallest page_id are all responses,
    and so are all rows of a payload whose page_ids are all null. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    firsts = stored(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"), "repeated")
    again = F.coalesce(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    records = rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", F.when(again, "revisit").otherwise("response").alias("record_type"), "payload_bytes", "payload_digest",
        F.when(again, F.col("first")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))
    return stored(records.mapInArrow(_write(folder), "path string, records long"), "archives")


def index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """The entries of an archive's indexes; `start` is the record's place in the archive.
    Lines that aren't entries, such as headers, are passed over."""
    found = members(file)
    packed = [name for name, m in found.items() if name.startswith((RECORDS, INDEXES)) and m.size and not m.stored]
    if packed:
        raise ValueError(f"compressed members cannot be read in place: {packed[0]}")
    for name in found:
        if not re.search(r"^indexes/.*\.cdxj?(\.gz)?$", name):
            continue
        data = file.read_at(found[name].size, found[name].start)
        for line in (gzip.decompress(data) if name.endswith(".gz") else data).decode().split("\n"):
            entry = json.loads(line[line.index("{"):]) if "{" in line else {}
            if "filename" in entry:
                yield {**entry, "start": found[RECORDS + entry["filename"].removeprefix(RECORDS)].start + int(entry["offset"])}


def _read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        where, name = _open(path)
        with where.open_input_file(name) as file:
            entries = sorted(index_entries(file), key=lambda e: e["start"])  # neighbours are read together
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([path] * len(entries), pa.string()), "page_id": pa.array([e.get("page_id") for e in entries], pa.int64()),
            "url": pa.array([e.get("url") for e in entries], pa.string()), "start": pa.array([e["start"] for e in entries], pa.int64()),
            "length": pa.array([int(e["length"]) for e in entries], pa.int64())})


def read_index(archives: DataFrame) -> DataFrame:
    """The place of every record of the archives (path): path, page_id (null in
    archives of other writers), url, start, length."""
    return archives.select("path").mapInArrow(_read_index, "path string, page_id long, url string, start long, length long")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with a blank continues the one before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parse_record(data: bytes) -> dict:
    """A record's fields, from its compressed bytes. The payload is what follows the HTTP
    header, or all of a record without one; that of a revisit is null. page_id and
    refers_to are null unless the record's names are those this module writes."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    size, kind = int(fields["content-length"]), fields["warc-type"]
    if len(rest) < size:
        raise ValueError("the record is cut off")
    http, body = {}, rest[:size]
    if fields.get("content-type", "").startswith("application/http"):
        top, _, body = body.partition(b"\r\n\r\n")
        http = _fields(top)
    number = lambda name: int(x[1]) if (x := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    again = kind == "revisit"
    length = http.get("content-length", "") if again else str(len(body))
    return {"page_id": number("warc-record-id"), "record_type": kind, "payload_bytes": int(length) if length.isdigit() else None,
            "url": fields.get("warc-target-uri", "").replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if again else hashlib.sha256(body).hexdigest(),
            "refers_to": number("warc-refers-to"), "payload": None if again else body}


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    path = file = None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))))
        while rows:
            # Neighbouring records are fetched with one read of a bounded size.
            n, (own, low, length) = 1, rows[0]
            while n < len(rows) and rows[n][0] == own and rows[n][1] == rows[n - 1][1] + rows[n - 1][2] and rows[n][1] + rows[n][2] - low <= _READ_BYTES:
                n += 1
            if own != path:
                where, name = _open(own)
                path, file = own, where.open_input_file(name)
            data = file.read_at(rows[n - 1][1] + rows[n - 1][2] - low, low)
            for k in range(0, n, 256):
                yield pa.RecordBatch.from_pylist([parse_record(data[a - low:a - low + b]) for _, a, b in rows[k:min(n, k + 256)]], schema)
            rows = rows[n:]


def read_records(places: DataFrame) -> DataFrame:
    """The records at the given places (path, start, length), all or a choice of those of read_index."""
    return places.select("path", "start", "length").mapInArrow(_read_records, RECORD_SCHEMA)
