"""Locate ZIP members through the central directory and read them by byte range."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from vitalspark.llm.warc.storage import ArchiveError, read_range

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1024 * 1024
# zlib wbits values for raw DEFLATE and gzip streams.
_BARE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS

# Signature and struct format of each ZIP record type; "x" skips unused fields.
_EOCD = b"PK\x05\x06", "<4xHH4xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<16xII16xQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP member and the byte range of its data within the archive."""

    name: str
    method: int
    offset: int
    length: int


def list_members(file) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file in central directory order."""
    directory = read_range(file, *_find_central_directory(file))
    position = 0
    while position < len(directory):
        flags, method, compressed_size, file_size, *field_lengths, header_offset = (
            _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, position)
        )
        position += _record_size(_CENTRAL_DIRECTORY_HEADER)
        name_end = position + field_lengths[0]
        name = directory[position:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[name_end : name_end + field_lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        # The extra field length can differ between the local header and the central directory.
        local_lengths = _unpack_record(
            _LOCAL_HEADER, read_range(file, header_offset, _record_size(_LOCAL_HEADER))
        )
        yield ZipMember(
            name,
            method,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
            compressed_size,
        )
        position += sum(field_lengths)


def iter_member_lines(
    file, member: ZipMember, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, also gunzipping ``.gz`` members.

    Only one chunk and one line are buffered at a time, so the member need not fit in task memory.
    """
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"compression method {member.method} is not supported")
    end = member.offset + member.length
    chunk_offsets = range(member.offset, end, chunk_bytes)
    chunks = (
        read_range(file, start, min(chunk_bytes, end - start))
        for start in chunk_offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, _BARE, chunk_bytes)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, _GZIP, chunk_bytes)
    partial_line = b""
    for chunk in chunks:
        complete_lines, newline, partial_line = (partial_line + chunk).rpartition(b"\n")
        yield from (complete_lines + newline).splitlines()
    yield from partial_line.splitlines()


def _decompress_chunks(
    chunks: Iterable[bytes], wbits: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Decompress concatenated streams, since a large index consists of many gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, chunk_bytes)
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = None
            else:
                chunk = decompressor.unconsumed_tail
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("the compressed data are cut off")


def _find_central_directory(file) -> tuple[int, int]:
    """Return the offset and length of the central directory."""
    max_tail_bytes = (
        _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_BYTES
    )
    tail_start = max(file.size() - max_tail_bytes, 0)
    tail = read_range(file, tail_start, file.size() - tail_start)
    eocd_pos = len(tail) - _record_size(_EOCD) + 1
    # The archive comment may also contain the signature. The real EOCD's comment ends at EOF.
    while True:
        eocd_pos = tail.rfind(_EOCD[0], 0, max(eocd_pos + 3, 0))
        if eocd_pos < 0:
            raise ArchiveError("the file has no ZIP directory")
        *disk_numbers, length, offset, comment_length = _unpack_record(
            _EOCD, tail, eocd_pos
        )
        if eocd_pos + _record_size(_EOCD) + comment_length == len(tail):
            break
    locator_pos = eocd_pos - _record_size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (zip64_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
        *disk_numbers, length, offset = _unpack_record(
            _ZIP64_EOCD, read_range(file, zip64_offset, _record_size(_ZIP64_EOCD))
        )
    if any(disk_numbers):
        raise ArchiveError("the ZIP file spans several disks")
    return offset, length


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow markers with the 64-bit values from the ZIP64 extra field."""
    overflow_count = values.count(_SEE_ZIP64)
    position = 0
    if not overflow_count:
        return values
    while position + 4 + 8 * overflow_count <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        position += 4 + length
    raise ArchiveError("a large member lacks its ZIP64 field")


def _record_size(spec: tuple[bytes, str]) -> int:
    return struct.calcsize(spec[1])


def _unpack_record(
    spec: tuple[bytes, str], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, struct_format = spec
    if not data.startswith(signature, position) or position + _record_size(spec) > len(
        data
    ):
        raise ArchiveError("the ZIP directory is damaged")
    return struct.unpack_from(struct_format, data, position)
