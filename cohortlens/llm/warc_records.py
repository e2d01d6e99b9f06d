"""Read and write WARC records (ISO 28500). Headers are parsed eagerly and content blocks are read lazily."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

MAX_HEADER_BYTES = 1024**2

# Gzip header with a single extra field, "sl", that stores the member's compressed and uncompressed lengths.
_SKIP_HEADER = "<4s6s6sII"
_SKIP_HEADER_BYTES = struct.calcsize(_SKIP_HEADER)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_GZIP_MTIME_XFL_OS = b"\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 64 * 1024


class WarcError(ValueError):
    """Raised when an archive is corrupt or truncated."""


def _read_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line.

    Return the fields keyed by lowercase name and the number of bytes read. Duplicates keep the first value.
    """
    lines, bytes_read = [], 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        if not line.strip():
            break
        if line[:1] in b" \t" and lines:
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line.strip())
    fields = (line.decode(errors="replace").partition(":") for line in reversed(lines))
    return {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }, bytes_read


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. A body stored without chunk framing is returned unchanged."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return b"".join(chunks) or body
    return b"".join(chunks)


class Record:
    """A WARC record with parsed headers. Its block is readable until the reader advances to the next record."""

    def __init__(self, stream: BinaryIO, offset: int, first_line: bytes):
        if not first_line.startswith(b"WARC/"):
            raise WarcError(f"no record begins at byte {offset}")
        self._stream, self.offset = stream, offset
        self.headers, header_bytes = _read_fields(stream, MAX_HEADER_BYTES)
        if not re.fullmatch(r"[0-9]{1,18}", self.headers.get("content-length", "")):
            raise WarcError(f"the record at byte {offset} has no length")
        self._unread = int(self.headers["content-length"])
        self.size = len(first_line) + header_bytes + self._unread + len(_RECORD_END)
        self._http = None

    @property
    def was_read(self) -> bool:
        return not self._unread

    def http(self) -> tuple[int | None, dict[str, str]]:
        """Return the status code and headers of the block's HTTP message, if any."""
        if self._http is None:
            self._http = None, {}
            if (
                self.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                limit = min(self._unread, MAX_HEADER_BYTES)
                first_line = self._stream.readline(limit)
                headers, bytes_read = _read_fields(
                    self._stream, limit - len(first_line)
                )
                self._unread -= len(first_line) + bytes_read
                status_match = re.match(rb"HTTP/\S+ +(\d{3})", first_line)
                self._http = status_match and int(status_match[1]), headers
        return self._http

    def payload(self) -> bytes:
        """Return the block without HTTP headers or chunked transfer encoding. Content encoding is not decoded."""
        _, headers = self.http()
        body = b"".join(self._rest())
        return (
            _decode_chunked_body(body)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else body
        )

    def skip(self) -> None:
        if self._stream.seekable() and self._unread > 1:
            # Read the last byte instead of seeking past it, to detect a truncated archive.
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        for _ in self._rest():
            pass

    def _rest(self) -> Iterator[bytes]:
        while self._unread:
            if not (chunk := self._stream.read(min(self._unread, _CHUNK_BYTES))):
                raise WarcError(f"the record at byte {self.offset} is cut off")
            self._unread -= len(chunk)
            yield chunk


class _GzipMember(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned at the start of the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(
                max(len(buffer), 4096)
            )
            try:
                decompressed = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(
                    f"damaged compression before byte {self._file.tell()}"
                ) from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise WarcError("the last compressed record is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _next_record(stream: BinaryIO, offset: int | None = None) -> Record | None:
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.strip():
            return Record(
                stream, stream.tell() - len(line) if offset is None else offset, line
            )
    return None


def _is_compressed(file: BinaryIO) -> bool:
    file.seek(0)
    return file.read(2) == _GZIP_WITH_EXTRA[:2]


def read_records(file: BinaryIO, start: int = 0) -> Iterator[Record]:
    """Yield records from a seekable archive, beginning at byte offset ``start``.

    The archive may be uncompressed, gzipped per record or gzipped as a whole. Unread blocks are skipped by
    seeking if the archive is uncompressed or its gzip members declare their lengths. Otherwise they must be
    decompressed in small chunks and discarded.
    """
    is_compressed = _is_compressed(file)
    file_size = file.seek(0, io.SEEK_END)
    file.seek(start)
    while not is_compressed and (record := _next_record(file)):
        yield record
        record.skip()
    while is_compressed and (offset := file.tell()) < file_size:
        header = file.read(_SKIP_HEADER_BYTES).ljust(_SKIP_HEADER_BYTES)
        magic, _, field, member_bytes, record_bytes = struct.unpack(
            _SKIP_HEADER, header
        )
        has_length = (magic, field) == (
            _GZIP_WITH_EXTRA,
            _SKIP_FIELD,
        ) and 0 < member_bytes <= file_size - offset
        file.seek(offset)
        stream = io.BufferedReader(_GzipMember(file), 1024)
        while record := _next_record(stream, offset):
            yield record
            if has_length and record.size == record_bytes and not record.was_read:
                file.seek(offset + member_bytes)
                break
            record.skip()


def _first_record_offset(file: BinaryIO, start: int, stop: int) -> int | None:
    """Return the first offset in ``[start, stop)`` where record headers can be parsed, or None."""
    magic = _GZIP_WITH_EXTRA[:3] if _is_compressed(file) else b"WARC/"
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_CHUNK_BYTES, stop - chunk_start) + len(magic) - 1)
        for match in re.finditer(re.escape(magic), chunk):
            offset = chunk_start + match.start()
            with suppress(WarcError):
                if (
                    record := next(read_records(file, offset), None)
                ) and record.offset == offset:
                    return offset
    return None


def read_split(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records that start in a byte range. Splits that cover a file yield each record exactly once.

    A split starts at the first offset that parses as a record, which may be a false match inside a payload.
    The previous split checks that offset against the true record boundary and raises an error on a mismatch.
    """
    if (first_offset := start and _first_record_offset(file, start, stop)) is None:
        return
    next_offset = None
    search_stop = file.seek(0, io.SEEK_END)
    for record in read_records(file, first_offset):
        if record.offset >= stop:
            next_offset = record.offset
            search_stop = record.offset + 1
            break
        yield record
    if _first_record_offset(file, stop, search_stop) != next_offset:
        raise WarcError(
            f"the payload around byte {stop} holds records itself; read this archive without splitting"
        )


def _encode_header_fields(fields: Mapping[str, object]) -> bytes:
    """Serialise the non-null fields, followed by a blank line. Line breaks in values are percent-encoded."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "".join(
            re.sub(r"[\r\n]", lambda match: quote(match[0]), line) + "\r\n"
            for line in lines
        ).encode()
        + b"\r\n"
    )


def build_http_head(status: int, content_type: str | None) -> bytes:
    return f"HTTP/1.1 {status} \r\n".encode() + _encode_header_fields(
        {"Content-Type": content_type}
    )


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record into a gzip member that declares its own length, so readers can seek past it."""
    record = (
        b"WARC/1.1\r\n"
        + _encode_header_fields({**headers, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )
    deflater = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    body = (
        deflater.compress(record)
        + deflater.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    lengths = _SKIP_HEADER_BYTES + len(body), len(record)
    return (
        struct.pack(
            _SKIP_HEADER, _GZIP_WITH_EXTRA, _GZIP_MTIME_XFL_OS, _SKIP_FIELD, *lengths
        )
        + body
    )
