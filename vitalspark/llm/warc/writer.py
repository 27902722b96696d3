"""Write pages to ZIP packages, each containing a stored WARC file and its CDXJ index."""

import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.arrow import arrow_schema, iter_record_batches, iter_rows
from vitalspark.llm.frames import with_leaders
from vitalspark.llm.text import text_or_empty
from vitalspark.llm.warc import records
from vitalspark.llm.warc.storage import resolve_uri
from vitalspark.sources.files import qualify_path

PACKAGE_BYTES = 1024**3
# Also cap the record count, because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000
_MANIFEST_SCHEMA = "path string, records long"
_WARC_NAME = "data.warc.gz"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]|\s")
_URL_PARTS_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    (nulls sort lowest) becomes the only response, and the rest, including duplicate rows, become
    revisits of it. Null HTML is written as an empty payload and a null or empty URL as
    ``about:blank``. Whitespace in URLs is percent-encoded. Other columns are ignored.

    Each task attempt writes its own files and Spark commits the manifest, so packages orphaned by
    a lost executor are never listed. The folder must not already contain a manifest.
    """
    spark = pages.sparkSession
    writer = _PackageWriter(
        qualify_path(spark, folder), datetime.now(UTC), package_bytes, gzip_level
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    flagged_payloads = with_leaders(
        payloads, "sha1", "page_id", leader="leader", size="size", leads="leads"
    )
    should_deduplicate = F.octet_length("payload") >= revisit_bytes
    captures = flagged_payloads.select(
        *payloads.columns, F.when(should_deduplicate, F.col("leads")).alias("leads")
    )
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        return iter_record_batches(
            (writer.write_package(chain([first_row], rows)) for first_row in rows),
            schema,
        )

    captures.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and record count (``records``) of each package written to a folder."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    package_bytes: int
    gzip_level: int

    def write_package(self, rows: Iterable[tuple]) -> tuple[str, int]:
        """Write rows to a new package until it is full, and return its URI and record count."""
        uri = f"{self.folder}/{uuid.uuid4().hex}.zip"
        file_system, path = resolve_uri(uri)
        file_system.create_dir(path.rpartition("/")[0])
        timestamp = f"{self.captured_at:%Y%m%d%H%M%S}"
        index, offset = [], 0
        with (
            file_system.open_output_stream(path, buffer_size=1024**2) as file,
            zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package,
        ):
            with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
                for page_id, url, payload, sha1, is_canonical in rows:
                    url = _UNSAFE_URL_CHAR_PATTERN.sub(
                        lambda match: quote(match[0]), url or "about:blank"
                    )
                    digest = f"sha1:{records.encode_base32(sha1)}"
                    length = warc.write(
                        self._record(page_id, url, payload, digest, is_canonical)
                    )
                    location = {
                        "filename": _WARC_NAME,
                        "offset": offset,
                        "length": length,
                    }
                    entry = json.dumps({"url": url, "digest": digest, **location})
                    index.append(f"{_surt_key(url)} {timestamp} {entry}\n")
                    offset += length
                    if (
                        offset >= self.package_bytes
                        or len(index) == _RECORDS_PER_PACKAGE
                    ):
                        break
            package.writestr("indexes/index.cdxj", "".join(sorted(index)))
        return uri, len(index)

    def _record(
        self,
        page_id: int | None,
        url: str,
        payload: bytes,
        digest: str,
        is_canonical: bool | None,
    ) -> bytes:
        """Encode a response, or a revisit that references its response by a digest-derived ID.

        ``is_canonical`` is None for payloads too small to deduplicate.
        """
        is_revisit = is_canonical is False
        canonical_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, self.folder + digest).urn}>"
        headers = {
            "WARC-Type": records.REVISIT if is_revisit else records.RESPONSE,
            "WARC-Record-ID": canonical_id if is_canonical else f"<{uuid.uuid4().urn}>",
            "WARC-Date": f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": canonical_id if is_revisit else None,
            "WARC-Profile": records.REVISIT_PROFILE if is_revisit else None,
            records.PAGE_ID_FIELD: page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        block = http_header if is_revisit else http_header + payload
        return records.encode_record(headers, block, self.gzip_level)


def _surt_key(url: str) -> str:
    """Return the SURT key (the URL with its host reversed) used to sort CDXJ indexes."""
    parts = _URL_PARTS_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else url.lower()
    )
