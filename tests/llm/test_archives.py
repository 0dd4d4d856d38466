"""Pages come back from their packages as they went in."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from graphloom.llm import archives


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 3000)
    monkeypatch.setattr(archives, "READ_BYTES", 500)
    long, cut = "é<p>\r\n\r\n" * 200, "x" * 999
    pages = [None, "", long, long, cut, cut, "x" * 1000, "x" * 1000, "y" * 3_000_000, *(f"page {i} " * i for i in range(300))]
    rows = [(i, None if i % 2 else f"http://a/{i}\n", "old", html) for i, html in enumerate(pages)] + [(3, "u", "old", long)]
    frame = spark.createDataFrame(rows, "page_id long, url string, digest string, html string").repartition(3)
    packages = archives.write_pages(frame)
    assert packages.count() > 3
    got = archives.read_pages(packages).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    refers = {2: 3, 6: 7}
    for row in got:
        payload = (pages[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == refers.get(row.page_id)
        assert row.record_type == ("revisit" if row.page_id in refers else "response")
        assert row.payload == (None if row.page_id in refers else payload)
    assert archives.read_pages(archives.write_pages(frame.limit(0))).count() == 0


def test_a_damaged_payload_is_noticed():
    html = b"<p>some page</p>"
    packed = archives.record(1, "http://a/", html, hashlib.sha1(html).hexdigest(), None)
    (content,) = archives.unpacked(packed, [len(packed)])
    assert archives.parsed(content)["payload"] == html
    with pytest.raises(ValueError, match="damaged"):
        archives.parsed(content.replace(b"some", b"same"))


def test_members_of_other_zip_files():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        file.comment = b"made up for this test"
        file.writestr("a", b"12345")
        file.writestr("b", b"packed" * 9, zipfile.ZIP_DEFLATED)
        with file.open("c", "w", force_zip64=True) as member:
            member.write(b"678")
    content = buffer.getvalue()
    found = archives.members(pa.BufferReader(content))
    assert {name: content[at : at + size] for name, (at, size) in found.items()} == {"a": b"12345", "c": b"678"}
