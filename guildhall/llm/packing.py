"""Packing documents into training sequences with the harmonic bin-packing algorithm.

See Lee and Lee, "A simple on-line bin-packing algorithm" (JACM 1985). A chunk is in size class k if at
most k chunks of its length fit in a sequence, and a class-k sequence is full at exactly k such chunks.
The last class holds all shorter chunks and is packed next-fit. Each task keeps one open sequence
per class and runs independently of other tasks, so no shuffle is needed.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, substring

from guildhall.llm.corpus import read_table, select_texts
from guildhall.llm.tasks import rows_to_batch, map_partitions, split_text_batches
from guildhall.llm.tokens import TOKEN_DTYPE, shared_encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CHUNK_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_CHUNK_TYPE),
    }
)
_CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SEQUENCES_PER_BATCH = 512
_SEQUENCES_PER_TASK = 1 << 33


class Chunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Split documents into chunks and pack them into sequences by size class.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        classes: Number of size classes.
        max_slack: Maximum unused tokens in a class-k chunk's slot, which is 1/k of a sequence. A chunk
            that would leave more is split to fill a slot of the next class exactly. Set this to
            ``capacity`` to split only documents longer than a sequence, at the cost of more padding.
    """

    capacity: int = 2048
    classes: int = 12
    max_slack: int = 32

    def size_class(self, length: int) -> int:
        """Return the size class for a chunk of ``length`` tokens."""
        return min(self.capacity // length, self.classes)

    def cuts(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each chunk in a document of ``length`` tokens."""
        start = 0
        while start < length:
            size = min(length - start, self.capacity)
            k = self.size_class(size)
            if k < self.classes and self.capacity // k - size > self.max_slack:
                size = self.capacity // (k + 1)
            yield start, start + size
            start += size

    def fill(self, chunks: Iterable[Chunk]) -> Iterator[tuple[int, list[Chunk]]]:
        """Yield the size class and chunks of each sequence once it is full, then flush any partial sequences."""
        open_sequences: dict[int, list[Chunk]] = {}
        last_class_tokens = 0
        for chunk in chunks:
            k = self.size_class(len(chunk.ids))
            if k == self.classes:
                last_class_tokens += len(chunk.ids)
                if last_class_tokens > self.capacity:
                    yield k, open_sequences.pop(k)
                    last_class_tokens = len(chunk.ids)
            open_sequences.setdefault(k, []).append(chunk)
            if k < self.classes and len(open_sequences[k]) == k:
                yield k, open_sequences.pop(k)
        yield from open_sequences.items()

    def padded_length(self, length: int) -> int:
        """Return the padded sequence length: ``length`` if it is a power of two, otherwise ``capacity``."""
        return length if length.bit_count() == 1 else self.capacity


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    by_word: bool | None = None,
    packer: HarmonicPacker = HarmonicPacker(),
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them, returning one row per sequence.

    ``token_ids`` holds little-endian 32-bit ids; everything after the first ``n_tokens`` is padding.
    ``pieces`` records each chunk's source document, its slice (``start``, ``length``) and its ``offset``
    in the sequence. Sequence ids are unique and stable across task retries, but not consecutive.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Every
    row is packed, even if its id is null or duplicated. Empty input produces no sequences.

    Args:
        tokenizer_file: Tokenizer path, read on the driver. Defaults to ``DEFAULT_TOKENIZER`` in the
            directory given by the TOKENIZER_DIR environment variable.
        by_word: See ``Encoder``. Defaults to true only for the default tokenizer.
    """
    by_word = tokenizer_file is None if by_word is None else by_word
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        encoder = shared_encoder(tokenizer_broadcast.value, by_word)
        eos_suffix = np.array([eos_id], TOKEN_DTYPE)
        for doc_ids, texts in split_text_batches(batches):
            for doc_id, encoded in zip(
                doc_ids.to_pylist(), encoder.encode(texts), strict=True
            ):
                token_ids = np.concatenate([encoded, eos_suffix])
                for start, end in packer.cuts(len(token_ids)):
                    yield Chunk(doc_id, start, len(token_ids), token_ids[start:end])

    def build_row(sequence_id: int, size_class: int, chunks: list[Chunk]) -> tuple:
        *offsets, length = accumulate((len(chunk.ids) for chunk in chunks), initial=0)
        padding = np.full(packer.padded_length(length) - length, pad_id, TOKEN_DTYPE)
        token_ids = np.concatenate([*(chunk.ids for chunk in chunks), padding])
        chunk_metadata = [
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
            for chunk, offset in zip(chunks, offsets, strict=True)
        ]
        return sequence_id, size_class, length, token_ids.tobytes(), chunk_metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batched(
            enumerate(packer.fill(tokenize_and_chunk(batches)), first_id),
            _SEQUENCES_PER_BATCH,
        ):
            yield rows_to_batch(
                [build_row(seq_id, *sequence) for seq_id, sequence in batch],
                _SEQUENCES_SCHEMA,
            )

    # Sort so that packing is deterministic across task retries, regardless of input row order.
    return map_partitions(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCES_SCHEMA,
    )


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its slice of ``token_ids`` and their CRC-32."""
    byte_offset, byte_length = (
        (col(name) * TOKEN_DTYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return (
        sequences.select("sequence_id", "size_class", "token_ids", inline("pieces"))
        .withColumn("token_ids", substring("token_ids", byte_offset + 1, byte_length))
        .withColumn("ids_crc32", crc32("token_ids"))
        .select(*_CHUNK_COLUMNS, "size_class", "token_ids")
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each chunk."""
    return explode_chunks(
        pack_sequences(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")
