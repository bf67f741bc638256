"""Byte-range reads from within a task, for local or remote files of any size.

Spark's ``binaryFile`` source only reads whole files under 2 GB. Tasks avoid that limit by using
PyArrow's file systems, which take their credentials from the executors' environment.
"""

from functools import lru_cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

# Supported Hadoop URI schemes, mapped to their PyArrow equivalents.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}

# Coalesce ranges up to this many bytes apart, since reading the gap is cheaper than a new request.
_LOCAL_GAP, _REMOTE_GAP = 1 << 12, 1 << 18

_LINE_SEARCH_BYTES = 1 << 16


def supports_range_reads(uri: str) -> bool:
    """Return whether tasks can read byte ranges from files at this URI."""
    return urlsplit(uri).scheme in SCHEMES


class FileOpener:
    """Opens files by URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._connect = lru_cache(FileSystem.from_uri)

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        parsed_uri = urlsplit(uri)
        filesystem, root = self._connect(
            f"{SCHEMES[parsed_uri.scheme]}://{parsed_uri.netloc}/"
        )
        return filesystem, root.rstrip("/") + unquote(parsed_uri.path)

    def open(self, uri: str) -> "RangeFile":
        filesystem, path = self.locate(uri)
        max_gap = _LOCAL_GAP if filesystem.type_name == "local" else _REMOTE_GAP
        return RangeFile(filesystem.open_input_file(path), max_gap)


class RangeFile:
    """A random-access file that tracks the number of bytes read."""

    def __init__(self, file: pa.NativeFile, max_gap: int = _LOCAL_GAP) -> None:
        self._file = file
        self.size = file.size()
        self.max_gap = max_gap
        self.bytes_read = 0

    @classmethod
    def of(cls, content: bytes | pa.Buffer | None) -> "RangeFile":
        """Create a ``RangeFile`` from in-memory content."""
        return cls(pa.BufferReader(content or b""))

    def read(self, start: int, size: int) -> bytes:
        """Read up to ``size`` bytes from offset ``start``, stopping at the end of the file."""
        size = min(size, self.size - start)
        data = self._file.read_at(size, start) if size > 0 else b""
        self.bytes_read += len(data)
        return data

    def read_lines(self, start: int, size: int) -> bytes:
        """Read the complete lines that start within a byte range.

        Ranges that cover the file without overlapping return each line exactly once.
        """
        first_line_start = self._line_start(start, start + size)
        if first_line_start >= start + size:
            return b""
        return self.read(
            first_line_start,
            self._line_start(start + size, self.size) - first_line_start,
        )

    def _line_start(self, offset: int, limit: int) -> int:
        """Return the first line start at or after ``offset``, capped at ``limit``."""
        if offset == 0:
            return 0
        for chunk_start in range(offset - 1, limit, _LINE_SEARCH_BYTES):
            if (
                newline_index := self.read(chunk_start, _LINE_SEARCH_BYTES).find(b"\n")
            ) >= 0:
                return min(chunk_start + newline_index + 1, limit)
        return limit
