"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Callback that writes a file or folder at the given path.
Writer = Callable[[str], None]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a sibling of ``path`` that Spark skips when reading the parent folder: it starts with _ and has no =."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}_{name.replace('=', '-')}.{purpose}-{uuid.uuid4().hex[:12]}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _write_and_swap(spark: SparkSession, path: str, write: Writer) -> None:
    staging_path = _hidden_sibling_path(path, "incoming")
    write(staging_path)
    archive_output(spark, path)
    _rename(spark, staging_path, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI for non-Spark readers and writers."""
    return (
        _resolve_hadoop_path(spark, qualify_path(spark, path))[1]
        .toUri()
        .toASCIIString()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _register_temporary_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def new_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder inside ``parent`` that is deleted when the application exits."""
    return _register_temporary_path(
        spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )


def new_staging_folder(spark: SparkSession, path: str) -> str:
    """Create a hidden, uniquely named sibling folder of ``path`` that is deleted when the application exits."""
    return _register_temporary_path(spark, _hidden_sibling_path(path, "incoming"))


def move_staged_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged folder to ``target``, or copy it if ``target`` is on another file system."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_hadoop_path(
        spark, staged
    ), _resolve_hadoop_path(spark, target)
    target_fs.mkdirs(target_fs.makeQualified(target_path).getParent())
    if source_fs.getUri().equals(target_fs.getUri()):
        _rename(spark, staged, target)
    else:
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(source_fs, source_path, target_fs, target_path, False, target_fs.getConf())


def archive_output(spark: SparkSession, path: str) -> None:
    """Archive any existing output at ``path`` by renaming it to ``_<name>.replaced-<id>`` in the same folder."""
    if exists(spark, path):
        _rename(spark, path, _hidden_sibling_path(path, "replaced"))


def publish_output(spark: SparkSession, path: str, write: Writer) -> None:
    """Call ``write`` to produce the output at ``path``, archiving any existing output.

    Existing output stays in place until the new write completes. It is then renamed to
    ``_<name>.replaced-<id>``, so neither a failed rerun nor a mistyped path can destroy data.
    """
    if exists(spark, path):
        _write_and_swap(spark, path, write)
    else:
        write(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a staging path so partial writes are never visible. Any existing file is archived."""

    def write(target: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, target)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    _write_and_swap(spark, path, write)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file with the same guarantees as ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
