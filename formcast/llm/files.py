"""Files of a shared folder, opened from inside a task."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any place."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_output_stream(location, compression=None)


def read_parquet_dir(path: str, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Some columns of the Parquet files that lie directly in a folder."""
    file_system, location = _resolve_filesystem(path)
    listed = file_system.get_file_info(pyarrow.fs.FileSelector(location))
    for name in sorted(entry.path for entry in listed if entry.extension == "parquet"):
        with file_system.open_input_file(name) as file:
            yield from pq.ParquetFile(file).iter_batches(
                columns=list(columns), use_threads=False
            )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:") or ":/" not in path:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
