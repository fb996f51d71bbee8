"""Read multi-member gzip files, isolating corrupt members so the rest of the file is readable."""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from lapworks.llm.batches import MEGABYTE
from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

# Members up to this size are buffered until their checksum has been verified.
MAX_BUFFER_BYTES = 16 * MEGABYTE

_GZIP_MAGIC = b"\x1f\x8b\x08"
# The maximum compression ratio is roughly 1000:1.
_READ_CHUNK_BYTES = MAX_BUFFER_BYTES // 1024


def iter_segments(content: bytes) -> Iterator[tuple[bool, BinaryIO]]:
    """Yield (is_readable, stream) for each segment in order. Consume each stream before advancing.

    Readable segments are decompressed, partially if the file is truncated. Unreadable segments
    contain the raw bytes up to the next member. A non-gzip file is a single readable segment.
    """
    if not content.startswith(_GZIP_MAGIC):
        yield True, io.BytesIO(content)
        return
    for is_readable, chunks in groupby(_decompress_chunks(content), itemgetter(0)):
        yield is_readable, io.BufferedReader(_ChunkStream(map(itemgetter(1), chunks)))


def _decompress_chunks(content: bytes) -> Iterator[tuple[bool, bytes]]:
    offset = 0
    while offset < len(content):
        try:
            for data, offset in _decompress_member(content, offset):
                yield True, data
        except zlib.error:
            next_member = content.find(_GZIP_MAGIC, offset + 1)
            end = len(content) if next_member < 0 else next_member
            yield False, content[offset:end]
            offset = end


def _decompress_member(content: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """Yield one member's decompressed chunks, each with its end offset in `content`."""
    decompressor = zlib.decompressobj(wbits=31)
    buffer = bytearray()
    end = start
    while not decompressor.eof and (chunk := content[end : end + _READ_CHUNK_BYTES]):
        if len(buffer) > MAX_BUFFER_BYTES:
            yield bytes(buffer), end
            buffer, start = bytearray(), end
        buffer += decompressor.decompress(chunk)
        end += len(chunk) - len(decompressor.unused_data)
    if not decompressor.eof and content.find(_GZIP_MAGIC, start + 1) >= 0:
        raise zlib.error("a member runs on into those after it")
    yield bytes(buffer), end


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
