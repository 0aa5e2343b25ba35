"""Run vectorized code on executors over size-limited batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from guildhall.llm.corpus import select_texts
from guildhall.storage.files import OwnedFolder
from guildhall.storage.scratch import get_checkpoint_dir

# Vectorized code needs tens of bytes of memory per byte of input text.
BATCH_BYTES = 2 << 20
# An executor holds several off-heap copies of each batch that it sends to Python.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * BATCH_BYTES

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts and _PACKAGE_DIR.is_dir():
            # Avoid scratch storage: executors added later still need to fetch the archive.
            folder = OwnedFolder(spark, get_checkpoint_dir(spark), "guildhall-code")
            folder.publish_bytes("guildhall.zip", _zip_package())
            spark.sparkContext.addPyFile(f"{folder.uri}/guildhall.zip")
            _prepared_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.Array], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``func(doc_ids, texts)`` on each batch of documents. Null texts are passed as empty strings."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in split_text_batches(batches):
            yield from func(doc_ids, texts)

    return map_partitions(select_texts(docs), process_batches, schema)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Split batches into chunks with about ``BATCH_BYTES`` of ``text`` and yield each chunk's columns."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice].columns


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. A slice may exceed ``limit`` bytes by less than its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
    # Workers are reused across stages, and Arrow's pool would otherwise retain freed memory that NumPy needs.
    pa.default_memory_pool().release_unused()


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples in schema field order to a single record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
