"""Arrow IPC files of named arrays, which tasks write to shared storage and memory-map."""

from __future__ import annotations

import posixpath
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write one-dimensional arrays. The write is atomic, so task retries are safe."""
    file_system, location = _resolve_filesystem(path)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    temp_path = f"{location}.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(posixpath.dirname(location))
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, location)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load a file's arrays read-only. Local or mounted files are memory-mapped; remote files are downloaded."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
