"""Web archives in ZIP packages, written and read in place.

A package holds one archive of WARC records, each a gzip member of its own, and
an index of where each record lies.  Both are stored uncompressed in the ZIP
file, so a reader finds them through the central directory (with its ZIP64
parts for large packages) and reads single records by their byte ranges without
unpacking anything.

A payload that several pages share is stored once: the page with the largest id
carries it as a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rows import with_library
from estrela.session import cut_lineage

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
MIN_SHARED_BYTES = 1000
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
_PAGE = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time

_QUOTED_URL = "X-Quoted-Target-URI"  # for URLs that a header line can't hold as they are
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, "
                 "payload_bytes long, payload_digest string")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record holding an HTTP response, without its body for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"{_PAGE}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": _DATE,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    if url is not None:
        plain = url.isascii() and url.isprintable() and " " not in url and url != ""
        headers |= {"WARC-Target-URI": url} if plain else {_QUOTED_URL: json.dumps(url)}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _REVISIT}
    head = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, folded lines joined, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _page_number(name: str | None) -> int | None:
    """The page id in a record's name; None for names that other writers gave."""
    number = (name or "").strip("<>").removeprefix(_PAGE)
    return int(number) if re.fullmatch("-?[0-9]+", number) else None


def _sha1(digest: str | None) -> str | None:
    """A SHA-1 header field in lower-case hex; many writers give it in base 32."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes) -> dict:
    """A record's fields, as in ``RECORD_SCHEMA``.

    A revisit has no payload but its size and digest, as far as they are
    given.  The payload of a record without an HTTP message is its whole block.
    """
    headers, block = _headers(record)
    block = block[:int(headers["content-length"])]
    http, payload = _headers(block) if block.startswith(b"HTTP/") else ({}, block)
    url = json.loads(headers[_QUOTED_URL.lower()]) if _QUOTED_URL.lower() in headers else headers.get("warc-target-uri")
    revisit = headers["warc-type"] == "revisit"
    length = http.get("content-length")
    return {
        "page_id": _page_number(headers.get("warc-record-id")), "url": url, "record_type": headers["warc-type"],
        "refers_to": _page_number(headers.get("warc-refers-to")), "payload": None if revisit else payload,
        "payload_bytes": len(payload) if not revisit else None if length is None else int(length),
        "payload_digest": _sha1(headers.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest()}


class PackageWriter:
    """Writes records into one package; the index follows the archive."""

    def __init__(self, sink: BinaryIO) -> None:
        self._zip = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED, allowZip64=True)
        self._archive = self._zip.open(ARCHIVE, "w", force_zip64=True)
        self._index: list[tuple[int, int]] = []
        self.size = 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self._archive.write(member)
        self._index.append((self.size, len(member)))
        self.size += len(member)

    def close(self) -> int:
        """Finish the package; returns its number of records."""
        self._archive.close()
        lines = (json.dumps({"offset": offset, "length": length}) for offset, length in self._index)
        self._zip.writestr(INDEX, "\n".join(lines))
        self._zip.close()
        return len(self._index)


def _read(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of every stored member of a ZIP file.

    The end record names the central directory, or a ZIP64 end record does
    where the numbers are too large for it.  Compressed members are left out:
    they can't be read by range.
    """
    tail = _read(file, max(0, size - 65_557), 65_557)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail[max(0, end - 20):end]
    if locator.startswith(b"PK\x06\x07"):
        record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = _read(file, start, length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, header = _zip64_values(extra, [full, packed, header])
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", _read(file, header + 26, 4))
            members[name] = header + 30 + own_name + own_extra, full
        at += 46 + name_size + extra_size + comment_size
    return members


def _zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that are all ones replaced, in order, from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            large = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(large) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def _index_entries(file: BinaryIO, members: dict[str, tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Archive member, offset and length of every record that the indexes name, in the order in which they are stored.

    An index has a JSON object a line, after a key and a time in CDXJ files, and
    may be compressed.  An entry without a file name belongs to the only archive.
    """
    archives = [name for name in members if name.startswith("archive/")]
    entries = set()
    for name, place in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".jsonl", ".cdx", ".cdxj")):
            data = _read(file, *place)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
                entry = json.loads(line[line.find(b"{"):]) if b"{" in line else {}
                if "offset" in entry:
                    archive = f"archive/{entry['filename'].removeprefix('archive/')}" if "filename" in entry else archives[0]
                    entries.add((archive, int(entry["offset"]), int(entry["length"])))
    return sorted(entries)


def read_package(file: BinaryIO, size: int) -> Iterator[dict]:
    """The parsed records of a package, read by the ranges its indexes name.

    Neighbouring records are fetched together, up to ``READ_BYTES`` at a time.
    """
    members = stored_members(file, size)
    index = _index_entries(file, members)
    first = 0
    while first < len(index):
        archive, start, length = index[first]
        last, end = first + 1, start + length
        while last < len(index) and index[last][0] == archive and sum(index[last][1:]) - start <= READ_BYTES:
            end = sum(index[last][1:])
            last += 1
        data = _read(file, members[archive][0] + start, end - start)
        for _, offset, length in index[first:last]:
            record = data[offset - start:offset - start + length]
            yield parse_record(gzip.decompress(record) if record.startswith(b"\x1f\x8b") else record)
        first = last


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a WARC record; returns ``path`` and ``records`` of each package.

    ``folder`` is a URI or path that all executors share.  A null html is an
    empty payload.  Among equal payloads of at least ``MIN_SHARED_BYTES`` bytes
    the rows with the largest id are responses and the others revisit it; rows
    without an id revisit it too.  A task that is run again writes new files,
    and only those of the finished attempt are returned.
    """
    payload = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = cut_lineage(
        pages.where(F.octet_length(payload) >= MIN_SHARED_BYTES).groupBy(F.sha1(payload.cast("binary")).alias("digest"))
        .agg(F.max(id_col).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 and original is not null")
        .drop("n"), "payloads")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        writer, sink, path = None, None, ""

        def finished() -> pa.RecordBatch:
            records = writer.close()
            sink.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    path = f"{root}/{uuid.uuid4().hex}.wacz"
                    sink = store.open_output_stream(path)
                    writer = PackageWriter(sink)
                writer.add(warc_record(*row))
                if writer.size >= PACKAGE_BYTES:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()

    return cut_lineage(with_library(rows).mapInArrow(write, "path string, records long"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages that ``write_packages`` returned for ``folder``, as ``RECORD_SCHEMA``."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(names, types)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_file(path) as file:
                    for record in read_package(file, file.size()):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size >= READ_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(read, RECORD_SCHEMA)
