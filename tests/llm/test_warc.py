"""Web archives: an exact round trip through packages, and ZIP files of other makers."""

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from estrela.llm import warc


def made_up_record(kind, url, block, *more):
    """A record as another writer might lay it out: no blanks after colons, other capitals, a folded line."""
    lines = [f"warc-type:{kind}", "WARC-Record-ID: <urn:uuid:1-2>", f"WARC-Target-URI:\t{url}", "X-Note: a", "  b",
             f"CONTENT-LENGTH:{len(block)}", *more]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("index", ["indexes/index.cdx", "indexes/index.cdxj", "indexes/index.cdx.gz"])
def test_packages_of_other_makers(index):
    body = b"<p>\r\n\r\n</p>"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    records = {
        "a.warc.gz": [made_up_record("warcinfo", "x", b"software: none"),
                      made_up_record("response", "http://a/\\d?q=\"1\"", b"HTTP/1.1 200 OK\r\nContent-Type:text/html\r\n\r\n" + body)],
        "b.warc": [made_up_record("revisit", "http://b/:1", b"HTTP/1.1 200 OK\r\n\r\n", f"WARC-Payload-Digest:sha1:{digest}",
                                  "WARC-Refers-To:<urn:uuid:3>")]}
    data, lines = io.BytesIO(), []
    with zipfile.ZipFile(data, "w") as file:
        for name, parts in records.items():
            stored = [gzip.compress(part) if name.endswith(".gz") else part for part in parts]
            for i, part in enumerate(stored):
                offset = sum(map(len, stored[:i]))
                lines.append(f'com,a)/ 2024 {{"url": "u", "offset": "{offset}", "length": "{len(part)}", "filename": "{name}"}}')
            file.writestr(f"archive/{name}", b"".join(stored))
        text = "\n".join(reversed(lines)).encode()
        file.writestr(index, gzip.compress(text) if index.endswith(".gz") else text)
    got = [(r["page_id"], r["url"], r["record_type"], r["refers_to"], r["payload"], r["payload_bytes"], r["payload_digest"])
           for r in warc.read_package(data, len(data.getvalue()))]
    sha1 = hashlib.sha1(body).hexdigest()
    assert got[1:] == [(None, "http://a/\\d?q=\"1\"", "response", None, body, len(body), sha1),
                       (None, "http://b/:1", "revisit", None, None, None, sha1)]
    assert got[0][2] == "warcinfo" and got[0][4] == b"software: none"


@pytest.mark.parametrize("force_zip64", [False, True])
def test_members_of_other_archives(force_zip64):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        with file.open("stored", "w", force_zip64=force_zip64) as member:
            member.write(b"content")
        file.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        file.comment = b"a comment"
    members = warc.stored_members(data, len(data.getvalue()))
    assert list(members) == ["stored"]
    offset, length = members["stored"]
    assert data.getvalue()[offset:offset + length] == b"content"


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        for name in ("first", "second", "third"):
            file.writestr(name, f"content of {name}")
    raw = data.getvalue()
    assert b"PK\x06\x06" in raw
    members = warc.stored_members(data, len(raw))
    assert {name: raw[at:at + size].decode() for name, (at, size) in members.items()} == {
        name: f"content of {name}" for name in ("first", "second", "third")}


def test_not_a_zip_file():
    with pytest.raises(ValueError):
        warc.stored_members(io.BytesIO(b"nothing"), 7)
