"""File access from Spark tasks, on any file system supported by Arrow."""

import re

from pyarrow import fs


class ArchiveError(ValueError):
    """Raised when a package, index or record is corrupt or does not support range reads."""


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_random_access(uri: str):
    """Open a file for random access; ``read_at(length, offset)`` fetches only that byte range."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def read_range(file, offset: int, length: int) -> bytes:
    if offset < 0 or length < 0 or offset + length > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)
