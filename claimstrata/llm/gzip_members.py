"""Read a gzip member as a seekable stream in bounded memory, recovering as much data as can be decompressed."""

from __future__ import annotations

import io
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate
from operator import attrgetter
from typing import Any, BinaryIO, NamedTuple

# Approximate number of decompressed bytes held in memory at a time.
PAGE_BYTES = 16 * 2**20

_CHUNK_BYTES = 16 * 2**10

# Web pages compress about 5:1. A large member that exceeds this ratio is treated as a decompression bomb.
_MAX_COMPRESSION_RATIO = 100


class _Page(NamedTuple):
    """A page's start offsets in the decompressed data and in the file, with the decompressor state at that point."""

    start: int
    offset: int
    inflater: Any


class GzipMember(io.RawIOBase):
    """Reader for the member at the current file position. Decompresses once to validate, then page by page to read.

    Attributes:
        size, length: The number of bytes successfully decompressed, and the number of compressed bytes consumed.
        damage: The reason the member could not be read to a valid end, or None if it is intact.
    """

    def __init__(self, file: BinaryIO, ratio_check_threshold_bytes: int) -> None:
        self._file = file
        self._offset = file.tell()
        self._pages = []
        self._position = 0
        self.size = 0
        self.damage = None
        inflater = zlib.decompressobj(wbits=31)
        while not (inflater.eof or self.damage):
            self._pages.append(_Page(self.size, file.tell(), inflater.copy()))
            self._content, self.damage = _inflate_page(file, inflater)
            self._start, self.size = self.size, self.size + len(self._content)
            self.length = file.tell() - len(inflater.unused_data) - self._offset
            if self.size > max(
                ratio_check_threshold_bytes, _MAX_COMPRESSION_RATIO * self.length
            ):
                self.damage = "gzip member is too large"

    def content(self) -> BinaryIO:
        """Return a buffered stream of the decompressed data. Most members fit in one page, which is still in memory."""
        return (
            io.BytesIO(self._content)
            if len(self._pages) == 1
            else io.BufferedReader(self)
        )

    def length_of(self, size: int) -> int:
        """Return the number of compressed bytes needed to produce the first `size` decompressed bytes."""
        page = self._rewind_to(size - 1)
        remaining = size - page.start
        inflater = page.inflater
        while remaining:
            chunk = self._file.read(_CHUNK_BYTES)
            saved_inflater = inflater.copy()
            try:
                remaining -= len(inflater.decompress(chunk, remaining))
            except zlib.error:
                cumulative_sizes = list(
                    accumulate(map(len, _until_error(saved_inflater, chunk)))
                )
                return (
                    self._file.tell()
                    - len(chunk)
                    + bisect_left(cumulative_sizes, remaining)
                    + 1
                    - self._offset
                )
        return self._file.tell() - len(inflater.unconsumed_tail) - self._offset

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self.size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self.size:
            return 0
        if not 0 <= self._position - self._start < len(self._content):
            page = self._rewind_to(self._position)
            self._start, self._content = (
                page.start,
                _inflate_page(self._file, page.inflater)[0],
            )
        chunk = memoryview(self._content)[self._position - self._start :][: len(buffer)]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def _rewind_to(self, position: int) -> _Page:
        """Seek the file to the page containing a decompressed offset and return it with a copy of its decompressor."""
        page = self._pages[
            bisect_right(self._pages, position, key=attrgetter("start")) - 1
        ]
        self._file.seek(page.offset)
        return page._replace(inflater=page.inflater.copy())


def _inflate_page(file: BinaryIO, inflater: Any) -> tuple[bytes, str | None]:
    content = io.BytesIO()
    while not inflater.eof and content.tell() < PAGE_BYTES:
        if not (chunk := file.read(_CHUNK_BYTES)):
            return content.getvalue(), "gzip member is cut off"
        saved_inflater = inflater.copy()
        try:
            content.write(inflater.decompress(chunk))
        except zlib.error:
            content.writelines(_until_error(saved_inflater, chunk))
            return content.getvalue(), "gzip member is corrupt"
    return content.getvalue(), None


def _until_error(inflater: Any, chunk: bytes) -> Iterator[bytes]:
    """Decompress a corrupt chunk byte by byte until it fails. A single zlib call would discard the valid prefix too."""
    with suppress(zlib.error):
        for offset in range(len(chunk)):
            yield inflater.decompress(chunk[offset : offset + 1])
