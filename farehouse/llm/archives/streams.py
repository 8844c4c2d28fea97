"""Streaming archive files inside tasks, on any file system that Arrow can reach."""

import gzip
import io
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO, TypeVar
from urllib.parse import quote

from pyarrow.fs import FileSystem

MAX_LINE_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"

Record = TypeVar("Record")


@dataclass(frozen=True)
class CorruptRecord:
    """Stands in a stream of records for a stretch of the file that could not be read."""

    problem: str


def read_file(
    uri: str, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record | CorruptRecord]:
    """The records of a plain or gzipped file. Broken compression ends it; storage errors raise."""
    files, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        files.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as raw:
        zipped = raw.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        try:
            yield from parse(gzip.GzipFile(fileobj=raw, mode="rb") if zipped else raw)
        except (gzip.BadGzipFile, zlib.error, EOFError) as error:
            yield CorruptRecord(str(error))


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Exactly the declared bytes, read in steps so that an absurd length allocates nothing."""
    parts, missing = [], length
    while missing and (part := stream.read(min(missing, _BUFFER_BYTES))):
        parts.append(part)
        missing -= len(part)
    if missing:
        raise EOFError(f"the file ends {missing} bytes before its last record does")
    return b"".join(parts)


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """Write under a hidden name, and show the file only when it is whole.

    A task that dies leaves nothing that a reader sees, and one that is repeated does no harm.
    """
    files, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(draft, path)


def gzip_member(content: bytes, level: int) -> bytes:
    """A record compressed on its own, so that a reader can start at any record."""
    return zlib.compress(content, level, wbits=16 + zlib.MAX_WBITS)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Hadoop has schemes of its own for S3, and leaves letters beyond ASCII unescaped."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )
