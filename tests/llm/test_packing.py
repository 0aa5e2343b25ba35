"""Test harmonic packing: every document must be recoverable from the packed sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from guildhall.llm.packing import (
    DEFAULT_TOKENIZER,
    HarmonicPacker,
    Chunk,
    harmonic_packing,
    pack_sequences,
)
from guildhall.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.support import (
    create_documents,
    get_physical_plan,
    generate_words,
    read_table_rows,
)


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def unpack_sequences(sequences):
    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist()
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, ids[chunk.offset :][: chunk.length])
            )
    return {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }


@pytest.fixture(scope="module")
def encoders():
    return [Encoder(tokenizer_file().read_text(), by_word) for by_word in (True, False)]


FRAGMENTS = st.sampled_from(
    [*" \t\n\r\x0b\x1c\x85\xa0 'sΣİ́e1.", "<|endoftext|>", "ll", "😀"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoders, texts):
    per_word_ids, full_text_ids = (
        [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert per_word_ids == full_text_ids


@given(
    st.lists(st.integers(1, 200), max_size=80), st.integers(1, 6), st.integers(0, 64)
)
def test_each_size_class_packs_fixed_chunk_count_per_sequence(
    lengths, num_classes, max_slack
):
    packer = HarmonicPacker(64, num_classes, max_slack)
    input_chunks = [
        Chunk(doc_id, start, length, np.arange(start, end))
        for doc_id, length in enumerate(lengths)
        for start, end in packer.cuts(length)
    ]
    sequences = list(packer.fill(input_chunks))
    packed_tokens = sorted(
        (chunk.doc_id, token)
        for _, chunks in sequences
        for chunk in chunks
        for token in chunk.ids
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    assert all(
        0 < sum(len(chunk.ids) for chunk in chunks) <= 64 for _, chunks in sequences
    )
    assert all(
        k == min(64 // len(chunk.ids), num_classes)
        for k, chunks in sequences
        for chunk in chunks
    )
    underfilled_counts = Counter(
        k for k, chunks in sequences if k < num_classes and len(chunks) != k
    )
    assert set(underfilled_counts.values()) <= {1}


def test_edge_case_and_long_documents_round_trip(spark):
    texts = {
        None: "no id",
        1: None,
        2: "",
        3: " \n",
        4: " ".join(generate_words(0, 30_000)),
        5: "Same.",
        6: "Same.",
    }
    packed_df = pack_sequences(create_documents(spark, texts.items()))
    sequences = packed_df.collect()
    assert unpack_sequences(sequences) == dict(zip(texts, token_ids(texts.values())))
    for sequence in sequences:
        length = len(sequence.token_ids) // TOKEN_DTYPE.itemsize
        assert length == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 2048
        )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_supports_whitespace_preserving_tokenizer(spark):
    text = "Two  spaces\n\nand lines "
    tokenizer_name = "byte_bpe_50k.json"
    sequences = pack_sequences(
        create_documents(spark, [(1, text)]), str(tokenizer_file(tokenizer_name))
    ).collect()
    assert unpack_sequences(sequences) == {1: token_ids([text], tokenizer_name)[0]}


def test_handles_duplicate_rows_and_empty_input(spark):
    assert unpack_sequences(
        pack_sequences(create_documents(spark, [(1, None)] * 3)).collect()
    ) == {1: [1, 1, 1]}
    assert pack_sequences(create_documents(spark, [])).collect() == []


def test_packing_is_independent_of_row_order(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 40 * doc_id))) for doc_id in range(30)
    ]
    forward, backward = (
        pack_sequences(create_documents(spark, ordering).coalesce(1)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert forward == backward


def test_manifest_covers_every_token_once_with_low_padding(spark, data_root):
    texts = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    tokens_by_doc = dict(zip(texts, token_ids(texts.values())))
    chunks = harmonic_packing(spark, str(data_root / "sf0.01")).collect()
    covered_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        doc_tokens = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered_lengths[chunk.doc_id],
            len(doc_tokens),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(doc_tokens[chunk.start :][: chunk.length], TOKEN_DTYPE)
        )
        covered_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert covered_lengths == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)
