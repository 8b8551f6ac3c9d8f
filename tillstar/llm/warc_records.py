"""Parse and serialize WARC records (ISO 28500): a version line, headers, a blank line, a block and two CRLFs."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
INPUT_BYTES, SKIP_BYTES = 2**14, 2**20
# The zlib wbits value that selects the gzip format.
GZIP_WBITS = 31
PLAIN_HEADER_BYTES = 10
# A gzip header whose extra field stores the member and record lengths. Other readers ignore this field.
SIZED_HEADER = "<16sII"
SIZED_HEADER_BYTES = struct.calcsize(SIZED_HEADER)
SIZED_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ml\x08\x00"

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[ \t]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


class GzipMemberReader(io.RawIOBase):
    """A multi-member gzip reader that distinguishes corruption from I/O errors and supports forward seeks."""

    _DEFLATED_RECORD_END = zlib.compress(RECORD_END, wbits=GZIP_WBITS)

    def __init__(self, compressed: BinaryIO):
        self._compressed = compressed
        self._member = None
        self._input = b""
        self._position = 0
        # End offsets of the current block (decompressed) and member (compressed), if the gzip header has the lengths.
        self._block_end = self._member_end = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek forward, jumping directly if the target is a known block end, otherwise decompressing and discarding."""
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        if self._member and target == self._block_end:
            self._compressed.seek(self._member_end - 1)
            if not self._compressed.read(1):
                raise CorruptArchiveError("the file ends inside a gzip member")
            self._member, self._input, self._position = (
                None,
                self._DEFLATED_RECORD_END,
                target,
            )
        while self._position < target and self.read(
            min(target - self._position, SKIP_BYTES)
        ):
            continue
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while self._member or self._start_member():
            member = self._member
            chunk = self._input or self._compressed.read(INPUT_BYTES)
            try:
                decompressed = member.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._member, self._input = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                self._position += len(decompressed)
                return len(decompressed)
            if not chunk and not member.eof:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return 0

    def _start_member(self) -> bool:
        if len(self._input) < SIZED_HEADER_BYTES:
            self._input += self._compressed.read(INPUT_BYTES)
        self._member, self._block_end = (
            zlib.decompressobj(GZIP_WBITS) if self._input else None
        ), None
        if (
            self._input.startswith(SIZED_START)
            and len(self._input) >= SIZED_HEADER_BYTES
        ):
            _, member_bytes, record_bytes = struct.unpack_from(
                SIZED_HEADER, self._input
            )
            self._block_end = self._position + record_bytes - len(RECORD_END)
            self._member_end = self._compressed.tell() - len(self._input) + member_bytes
        return self._member is not None


class Record:
    """A WARC record with ``headers`` keyed by lowercase name. The block is read only if :meth:`content` is called."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        self.headers = headers
        self._stream = stream
        self._unread = int(headers["content-length"])
        self._is_finished = False

    def content(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP head (``None`` for non-HTTP blocks) and the payload, decoding chunked transfer encoding."""
        block = self._stream.read(self._unread)
        self._unread -= len(block)
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        separator = _END_OF_HEAD.search(block)
        head, body = (
            (block[: separator.start()], block[separator.end() :])
            if separator
            else (block, b"")
        )
        return head, _decode_chunked(body) if _CHUNKED.search(head) else body

    def finish(self) -> None:
        """Advance the stream past this record, skipping any unread part of its block."""
        if self._is_finished:
            return
        self._is_finished = True
        self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.readline(2) not in (LINE_END, b"\n"):
            raise CorruptArchiveError(
                "a record does not end where its Content-Length says"
            )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records in a stream. Each record is valid only until the iterator advances."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        record = Record(_read_headers(stream), stream)
        yield record
        record.finish()


def format_record(
    headers: Mapping[str, object], http_head: bytes | None, payload: bytes | None
) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in header values."""
    block = (b"" if http_head is None else http_head + 2 * LINE_END) + (payload or b"")
    fields = (
        f"{name}: {_CONTROL.sub(_percent_encode, str(value))}"
        for name, value in headers.items()
        if value is not None
    )
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), 2 * LINE_END, block, RECORD_END])


def compress_record(record: bytes) -> bytes:
    """Compress a record into its own gzip member, as WARC tools expect, storing its length so readers can skip it."""
    deflated = zlib.compress(record, level=1, wbits=GZIP_WBITS)[PLAIN_HEADER_BYTES:]
    return (
        struct.pack(
            SIZED_HEADER, SIZED_START, SIZED_HEADER_BYTES + len(deflated), len(record)
        )
        + deflated
    )


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's headers, unfolding indented continuation lines and joining repeated fields with commas."""
    headers, name = {}, None
    for raw_line in stream:
        line = raw_line.rstrip(LINE_END).decode(errors="replace")
        if not line:
            return headers
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    raise CorruptArchiveError("the file ends inside the headers of a record")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return body
