import base64
import gzip
import hashlib
import json
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_same_rows
from vitalspark.llm.queries import archive_round_trip
from vitalspark.llm.warc.reader import find_packages, read_records, resolve_revisits
from vitalspark.llm.warc.records import decode_record, encode_record
from vitalspark.llm.warc.storage import ArchiveError
from vitalspark.llm.warc.writer import write_archives
from vitalspark.llm.warc.zip_directory import list_members, iter_member_lines
from vitalspark.runtime import create_local_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic record that mimics the output of a third-party WARC writer.
UNCOMPRESSED_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def write_third_party_package(path, warc_compression=zipfile.ZIP_STORED):
    location = {
        "filename": "a.warc",
        "offset": "3",
        "length": str(len(UNCOMPRESSED_RECORD)),
    }
    index = f"!meta 0 {{}}\norg,example)/ 20200101000000 {json.dumps(location)}\n"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/a.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
        package.writestr(
            "archive/a.warc", b"..." + UNCOMPRESSED_RECORD, warc_compression
        )


def test_round_trip_preserves_pages_and_writes_standard_zip_packages(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ]
    rows += [(1, None, "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n")]
    rows += [(2, "http://é/a b\r\nX: y", "")]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), "payload", "sha1"
    )
    manifest = write_archives(
        pages_df, str(tmp_path / "a b"), revisit_bytes=1, package_bytes=2000
    )
    records = resolve_revisits(read_records(manifest, range_bytes=500)).collect()
    normalized_urls = {1: "about:blank", 2: "http://é/a%20b%0D%0AX:%20y"}
    assert_same_rows(
        [(row.page_id, row.url, bytes(row.payload)) for row in records],
        [
            (page_id, normalized_urls.get(page_id, url), (html or "").encode())
            for page_id, url, html in rows
        ],
    )
    assert [row.refers_to for row in records if row.record_type == "revisit"] == [9008]

    packages = [zipfile.ZipFile(path) for path in tmp_path.glob("a b/*.zip")]
    warcs = [
        gzip.decompress(package.read("archive/data.warc.gz")) for package in packages
    ]
    assert len(warcs) > 1 and sum(
        warc.count(b"WARC-Record-ID") for warc in warcs
    ) == len(rows)


def test_deduplication_writes_max_id_as_response_and_duplicates_as_revisits(
    spark, tmp_path
):
    rows = [(page_id, "u", "é") for page_id in (1, 7, 7, None)] + [
        (2, "", None),
        (3, "", ""),
    ]
    create_local_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    text_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("é", "")
    )
    assert_same_rows(
        archive_round_trip(spark, str(tmp_path)),
        [
            *((page_id, 2, text_digest, "revisit", 7) for page_id in (1, 7, None)),
            (7, 2, text_digest, "response", None),
            (2, 0, empty_digest, "revisit", 3),
            (3, 0, empty_digest, "response", None),
        ],
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_list_members_reads_zip_and_zip64_central_directories(
    tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"first": b"x" * 100, "zwölf": b"short", "empty": b""}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06 is also how the directory's last record begins"
        for name, content in contents.items():
            package.writestr(name, content)
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == zip64
    members = list_members(pa.BufferReader(data))
    assert {
        name: data[offset : offset + length] for name, _, offset, length in members
    } == contents
    for corrupt_data in (b"", data[:-3], data[40:]):
        with pytest.raises(ArchiveError):
            list(list_members(pa.BufferReader(corrupt_data)))


def create_single_member_zip(path, name, content, compression):
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(name, content, compression)
    file = pa.BufferReader(path.read_bytes())
    return file, *list_members(file)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("name", ["a.cdx", "a.cdx.gz"])
@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_lines_are_reassembled_across_chunk_and_gzip_boundaries(
    tmp_path, method, name, chunk_bytes
):
    blocks = [b"one\r\n\n" + b"two " * 900, b"", b"goes on\nlast"]
    content = b"".join(map(gzip.compress, blocks) if name.endswith(".gz") else blocks)
    file, member = create_single_member_zip(tmp_path / "a.zip", name, content, method)
    assert (
        list(iter_member_lines(file, member, chunk_bytes))
        == b"".join(blocks).splitlines()
    )


def test_streams_large_index_and_rejects_truncated_index(tmp_path):
    content = gzip.compress((b"x" * 999 + b"\n") * 50_000, 1)
    file, member = create_single_member_zip(
        tmp_path / "a.zip", "a.cdx.gz", content, zipfile.ZIP_STORED
    )
    tracemalloc.start()
    line_count = sum(1 for _ in iter_member_lines(file, member))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert line_count == 50_000 and peak_bytes < 10_000_000
    with pytest.raises(ArchiveError, match="cut off"):
        list(iter_member_lines(file, member._replace(length=100)))


def test_reads_third_party_packages_unless_warc_is_deflated(spark, tmp_path):
    crawl_dir = tmp_path / "crawl 1"
    crawl_dir.mkdir()
    write_third_party_package(crawl_dir / "a.wacz")
    records_df = read_records(find_packages(spark, str(crawl_dir)))
    assert_same_rows(
        records_df.select("record_type", "payload"), [("resource", b"hello")]
    )
    write_third_party_package(crawl_dir / "b.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PySparkException, match="b.wacz: a.warc is not a stored member"):
        read_records(find_packages(spark, str(crawl_dir))).collect()


def test_rejects_corrupt_records():
    # These records are intentionally corrupted.
    bad_digest_record = encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"hello", 1)
    for record in (
        bad_digest_record,
        bad_digest_record[:-5],
        UNCOMPRESSED_RECORD[:-6],
        UNCOMPRESSED_RECORD[1:],
    ):
        with pytest.raises(ArchiveError):
            decode_record(record)
