"""Files that tasks read and write themselves, on a mounted folder, HDFS or an object store."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Hadoop spells it."""
    uri = quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")
    return fs.FileSystem.from_uri(path if path.startswith("/") else uri)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears only once it is complete, so that a task can be run again."""
    system, target = _resolve_filesystem(path)
    folder, name = posixpath.split(target)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, target)


def open_stream(path: str) -> pa.NativeFile:
    """A file's bytes from start to end."""
    system, source = _resolve_filesystem(path)
    return system.open_input_stream(source, compression=None)


def open_memory_mapped(path: str) -> pa.NativeFile:
    """A file mapped into memory, or opened for reading where its store cannot be mapped."""
    system, source = _resolve_filesystem(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(source)
    return system.open_input_file(source)
