"""Archives read back exactly what was written to them."""

import io
import zipfile

import pyarrow as pa
import pytest
from rows import as_dict

from canopy.llm import archives
from canopy.llm.staging import staging_folder


def test_round_trip_with_revisits(spark):
    pages = [(3, "http://a.example/ä b", "<p>same</p>", "x"), (1, None, "<p>same</p>", "x"), (2, "http://b.example", None, "x"),
             (4, "http://b.example", "", "x"), (5, "http://c.example", "é" * 100_000, "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    folder = staging_folder(spark, "archives")
    manifest = archives.write_archives(rows, folder, "page_id", "html", "url", "2026-01-01T00:00:00Z")
    assert sum(r.records for r in manifest.collect()) == 5
    found = as_dict(archives.read_archives(spark, folder), "record_key")
    assert {k: r.refers_to for k, r in found.items()} == {"1": None, "2": None, "3": "1", "4": "2", "5": None}
    for key, _, html, _ in pages:
        body = (html or "").encode()
        assert (found[str(key)].payload_bytes, found[str(key)].payload_digest) == (len(body), archives.payload_digest(body))
    assert found["5"].payload.decode() == "é" * 100_000
    assert found["2"].payload == b""


def test_short_payloads_stay_responses(spark):
    rows = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    folder = staging_folder(spark, "archives")
    archives.write_archives(rows, folder, "page_id", "html", "url", "2026-01-01T00:00:00Z", least_bytes=3)
    found = as_dict(archives.read_archives(spark, folder), "record_key")
    assert [found[k].record_type for k in "1234"] == ["response", "response", "response", "revisit"]


def test_no_pages(spark):
    folder = staging_folder(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "page_id", "html", "url", "2026-01-01T00:00:00Z")
    assert archives.read_archives(spark, folder).count() == 0


def test_directory_of_many_members():
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for k in range(70_000):  # more than the plain end record can count
            archive.writestr(zipfile.ZipInfo(f"m{k}"), b"%d" % k)
    members = archives.stored_members(pa.BufferReader(target.getvalue()))
    at, size = members["m69999"]
    assert len(members) == 70_000 and target.getvalue()[at:at + size] == b"69999"


def test_wide_fields_and_compressed_members():
    target = io.BytesIO()
    archives.pack([("1", b"abc"), ("2", b"de")], target)
    at, size = archives.stored_members(pa.BufferReader(target.getvalue()))[archives.RECORDS]
    assert target.getvalue()[at:at + size] == b"abcde"
    wide = b"\x01\x00\x10\x00" + (5).to_bytes(8, "little") + (2**40).to_bytes(8, "little")
    assert archives._wide(wide, [7, 0xFFFFFFFF, 0xFFFFFFFF]) == [7, 5, 2**40]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a", b"a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        archives.stored_members(pa.BufferReader(packed.getvalue()))
