"""Helpers for output folders, commit markers and small manifests on any file system Spark can write to."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme that Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to the folder has committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites all existing partitions and writes a `_SUCCESS` marker.

    Raises FileExistsError unless the folder is missing, empty, or the output of a previous Spark write.
    """
    spark = df.sparkSession
    is_spark_output = is_committed(spark, folder) or exists(
        spark, f"{folder}/_temporary"
    )
    if not is_spark_output and list_folder(spark, folder):
        raise FileExistsError(
            f"{folder} holds something other than earlier output, so it is not replaced"
        )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder to a path that does not exist yet."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder and its subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def hash_file_listing(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of all files at or under the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = []
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        entries.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Parse a small JSON file. Return an empty dict if it is missing or malformed, e.g. after a partial write."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
