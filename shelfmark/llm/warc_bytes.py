"""Executor-side parsing of WARC byte ranges, either uncompressed or gzipped per record."""

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/1\.\d\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_BYTES = 16 << 10


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, host, uri_path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", path).groups(
        ""
    )
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(uri_path)}"
    )


class FileSplit:
    """A file's byte range from `start` to `end`. Records starting in it may extend past `end`."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._length = min(end, self._size) - start
        self._held = self._fetch(start, self._length + _READ_BYTES)
        self._gzipped = self._fetch(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and successor offsets of each complete candidate record."""
        magic = re.compile(re.escape(_GZIP_MAGIC if self._gzipped else _PLAIN_MAGIC))
        find_end = self._member_end if self._gzipped else self._record_end
        positions = (match.start() for match in magic.finditer(self._held))
        offsets = (
            self._start + position for position in positions if position < self._length
        )
        edges = [
            (offset, successor) for offset in offsets if (successor := find_end(offset))
        ]
        return tuple(np.array(edges, np.int64).reshape(-1, 2).T)

    def records(self, offset: int, successor: int) -> Iterator[tuple[bytes, bytes]]:
        """Yield (header, block) for each record in the range. A gzip member may contain several."""
        data = self._read(offset, successor - offset)
        data = zlib.decompress(data, GZIP_WBITS) if self._gzipped else data
        position = 0
        while position < len(data):
            header = _HEADER_LINES.match(data, position)
            if not (header and (length := _CONTENT_LENGTH.search(header[0]))):
                raise ValueError(
                    f"The gzip member at byte {offset} holds more than records"
                )
            start = header.end() + len(b"\r\n")
            yield header[0], data[start : start + int(length[1])]
            position = start + int(length[1]) + len(BLANK_LINE)

    def _record_end(self, offset: int) -> int | None:
        data = self._read(offset, _READ_BYTES)
        while (header := _HEADER_LINES.match(data)) and data.find(
            b"\n", header.end()
        ) < 0:
            if offset + len(data) == self._size:
                return None
            data = self._read(offset, 2 * len(data))
        if header and data.startswith(b"\r\n", header.end()):
            if length := _CONTENT_LENGTH.search(header[0]):
                block_end = offset + header.end() + len(b"\r\n") + int(length[1])
                if self._read(block_end, len(BLANK_LINE)) == BLANK_LINE:
                    return block_end + len(BLANK_LINE)
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            data = self._read(offset, _READ_BYTES)
            try:
                prefix = (prefix + decompressor.decompress(data))[: len(_PLAIN_MAGIC)]
            except zlib.error:
                return None
            if not data or not _PLAIN_MAGIC.startswith(prefix):
                return None
            offset += len(data)
        return offset - len(decompressor.unused_data)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        position = offset - self._start
        if min(offset + n_bytes, self._size) <= self._start + len(self._held):
            return self._held[position : position + n_bytes]
        return self._fetch(offset, n_bytes)

    def _fetch(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - offset)
        return self._file.read_at(n_bytes, offset) if n_bytes > 0 else b""


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    *_, tail_indices = _iter_jump_tables(offsets, successors)
    return successors[tail_indices]


def reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> np.ndarray:
    """Return a boolean mask of the candidates reachable from `entry_offset`."""
    reachable = offsets == entry_offset
    for jump_table in _iter_jump_tables(offsets, successors):
        reachable[jump_table[reachable]] = True
    return reachable


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pointer-jumping tables for 1, 2, 4, ... hops. A chain's tail points to itself."""
    jump_table = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[jump_table] == successors, jump_table, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]
