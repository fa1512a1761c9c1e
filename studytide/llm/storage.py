"""Files that tasks read and write as streams, on any file system that PyArrow reaches."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local := re.fullmatch(r"(?:file:/*)?(/.*)", path):
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def open_random_access(path: str) -> pa.NativeFile:
    """A file from which single byte ranges are fetched."""
    system, name = _resolve_filesystem(path)
    return system.open_input_file(name)


def open_buffered(path: str) -> io.BufferedReader:
    """A file that is read mostly from front to back."""
    return io.BufferedReader(open_random_access(path), _BUFFER_BYTES)


def map_file(path: str) -> pa.Buffer:
    """A file's bytes: mapped if it is mounted, so that only what is used gets read, and fetched whole otherwise."""
    system, name = _resolve_filesystem(path)
    with (
        pa.memory_map(name)
        if isinstance(system, fs.LocalFileSystem)
        else system.open_input_file(name)
    ) as stream:
        return stream.read_buffer()


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a retried task simply takes over from a lost one."""
    system, name = _resolve_filesystem(path)
    folder = name.rpartition("/")[0]
    pending = f"{folder}/_{uuid.uuid4().hex}.pending"
    system.create_dir(folder)
    try:
        with system.open_output_stream(
            pending, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
    except BaseException:
        system.delete_file(pending)
        raise
    system.move(pending, name)
