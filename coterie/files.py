"""Directory listing and small metadata file I/O on any file system available to the session."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths Spark would read in ``directory``, excluding marker and checksum files."""
    return [
        f"{directory}/{name}"
        for name in list_names(spark, directory)
        if name[0] not in "_."
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file.

    The write is atomic on file systems that support renaming over an existing file.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = get_fs_and_path(spark, path)
    supports_atomic_rename = fs.getConf().get(
        f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"
    )
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path if supports_atomic_rename else hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if supports_atomic_rename:
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, src_path = get_fs_and_path(spark, path)
    _, dst_path = get_fs_and_path(spark, new_path)
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
