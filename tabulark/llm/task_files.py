"""Raw file writes and byte-range reads from Spark tasks, on any shared file system that Arrow supports.

Paths must come from `sources.files.qualify_path`, because a task cannot tell which file system Spark would use for an
unqualified path.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at `path`."""
    file_system, target = _resolve(path)
    directory, name = posixpath.split(target)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, target)


def open_for_ranges(path: str) -> pa.NativeFile:
    """Open a file for random access, so that `read_at(length, offset)` fetches only that byte range."""
    file_system, target = _resolve(path)
    return file_system.open_input_file(target)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match("[a-z][a-z0-9+.-]*:/", path):
        raise ValueError(f"{path} names no file system")
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
