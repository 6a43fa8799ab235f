"""Helpers for running Python functions on size-limited Arrow batches in Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudsieve.sources import files
from fraudsieve.sources.scratch import new_scratch_folder

BATCH_BYTES = 8 * 2**20

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so they need not install it. If it is already zipped, the submitter shipped it."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose value ``i`` is the raw bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into ``[start, end)`` index ranges, each spanning at most ``size`` plus one item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most roughly ``size`` bytes of a binary column."""
    for batch in batches:
        for start, end in spans(unpack_binary_array(batch[column])[1], size):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this package so that executors can import it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches holding about ``size`` bytes of ``column``. It must return a dict of output columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in split_batches_by_bytes(batches, column, size)
        )

    return map_partitions(df, process_partition, schema)
