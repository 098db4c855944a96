"""Write downloads directly from Spark tasks to a folder mounted on every executor.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import itertools
import sys
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's placeholder for a null or empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_bodies(
    downloads: Iterable[pa.RecordBatch], folder: str, line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Write sorted (dataset, download, body) rows in Spark's partitioned text layout and return an empty iterator.

    Each file is written to a hidden temporary path and then renamed to a fixed name, so task retries are idempotent.
    """
    rows = (row for batch in downloads for row in batch.to_pylist())
    for partition_folders, partition_rows in itertools.groupby(
        rows, _partition_folder_names
    ):
        temp_path = Path(folder, *partition_folders, f".{uuid.uuid4().hex}")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("xb") as file:
            file.writelines(
                (record["body"] or b"") + line_end for record in partition_rows
            )
        temp_path.replace(temp_path.with_name("body.csv"))
    return iter(())


def _partition_folder_names(row: dict) -> list[str]:
    return [
        f"{key}={quote(row[key] or _DEFAULT_PARTITION, safe='')}"
        for key in ("dataset", "download")
    ]
