"""Executor-side helpers to read and rewrite a single WARC file. Files are addressed by URI and streamed."""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 1024 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a stream is truncated or does not contain valid WARC records."""


def open_file(uri: str) -> NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    while (version := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
    lines, fields, name = [version], {}, ""
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            value = fields[name.lower()] + text
        else:
            name, _, value = text.partition(":")
        fields[name.lower()] = value.strip(" \t\r\n")
    if not line or not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record's header breaks off or gives no length")
    return b"".join([*lines, line]), fields


def normalize_file(
    source: str, target_dir: str, level: int
) -> tuple[str, int, str | None]:
    """Recompress an archive in a single pass with one gzip member per record, and write a sidecar index.

    Returns the new archive's name, its record count, and the corruption error that stopped it early, if any.
    Both files are committed by rename, under names derived from the source name, so retries
    are idempotent.
    """
    name = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        + ARCHIVE_SUFFIX
    )
    record_count, error = _rewrite_archive(source, target_dir, name, level)
    if error:
        # The corrupt record may be partially written, so rewrite only the valid records before it.
        _rewrite_archive(source, target_dir, name, level, stop_after=record_count)
    return name, record_count, error


def _rewrite_archive(
    source: str, target_dir: str, name: str, level: int, stop_after: int | None = None
) -> tuple[int, str | None]:
    record_count = 0
    try:
        with (
            open_file(source) as compressed,
            gzip.open(compressed) as stream,
            _atomic_write(f"{target_dir}/{name}{INDEX_SUFFIX}") as index,
            _atomic_write(f"{target_dir}/{name}") as archive,
        ):
            while record_count != stop_after and (parsed_header := read_header(stream)):
                header, fields = parsed_header
                offset = archive.tell()
                _write_member(
                    archive, header, stream, int(fields["content-length"]), level
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                }
                entry |= {
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return record_count, str(error)
    return record_count, None


def _write_member(
    archive: NativeFile, header: bytes, stream: BinaryIO, block_bytes: int, level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(header))
    while block_bytes:
        chunk = stream.read(min(block_bytes, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than its header says")
        archive.write(compressor.compress(chunk))
        block_bytes -= len(chunk)
    archive.write(compressor.compress(BLANK_LINE) + compressor.flush())


@contextmanager
def _atomic_write(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file, renaming it to `uri` on success and deleting it on failure."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
