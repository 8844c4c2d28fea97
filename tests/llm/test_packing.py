import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import tokens
from farehouse.llm.differencing import pack_windows, partition
from farehouse.llm.packing import assemble_sequences, pack_documents
from farehouse.llm.queries import VOCABULARY, packed_documents
from farehouse.llm.tokens import tokenizer_file
from farehouse.sources.datasets import read_table
from tests.llm.made_up import create_dataframe, generate_text, with_clashing_columns


def tokenize_texts(texts, vocabulary: str = VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_validated_sequence_lengths(segments) -> list[int]:
    """Assert that each sequence's segments are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for segment in segments:
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_window_count_increases_on_overflow():
    assert len(pack_windows([6, 6, 6], 10)) == 3
    assert len(pack_windows([6, 6, 4, 4], 10)) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_assigns_each_item_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 2000)
    rng = random.Random(0)
    fragments = [
        *"aAé'sİΣ1., \t\n\r\x0b\x00\x1c\x85\xa0́　😀",
        "<|endoftext|>",
        " the ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    encoder = tokens.shared_encoder(
        Path(tokenizer_file(vocabulary)).read_text("utf-8"), "<u2"
    )
    assert isinstance(encoder, tokens.WordwiseEncoder) == (vocabulary == VOCABULARY)
    actual = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == tokenize_texts(texts, vocabulary)


def test_packs_sample_documents_losslessly_with_minimal_padding(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for doc_id, ids in zip(texts, tokenize_texts(texts.values())):
        doc_tokens = np.array([*ids, 1], "<u4")
        for start in range(0, len(doc_tokens), 2048):
            segment = doc_tokens[start : start + 2048]
            expected.append(
                (doc_id, start, len(segment), zlib.crc32(segment), len(doc_tokens))
            )
    segments = packed_documents(spark, sample_dir).collect()
    assert sorted(segment[:5] for segment in segments) == sorted(expected)
    lengths = get_validated_sequence_lengths(segments)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_sequences_are_independent_of_partitioning_and_batch_size(spark):
    def pack(session, num_partitions):
        docs = create_dataframe(session, rows).repartition(num_partitions)
        segments_df = pack_documents(
            docs, tokenizer_file(VOCABULARY), 1, 128, pool_docs=40
        )
        return sorted(segments_df.collect())

    rng = random.Random(1)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(n, generate_text(rng, rng.randrange(80))) for n in range(200)]
    assert pack(spark, 1) == pack(small_batch_session, 3)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (-3, "a " * 63),
        (4, "the end " * 20_000),
    ]
    rows += [(5, "said again")] * 300
    docs = with_clashing_columns(create_dataframe(spark, rows), "id pool start length")
    segments_df = pack_documents(
        docs, tokenizer_file(VOCABULARY), 70_000, 64, pool_docs=50
    ).cache()
    segments = segments_df.collect()
    assert max(get_validated_sequence_lengths(segments)) == 64
    assert (
        len({segment.sequence_id % 7 for segment in segments if segment.doc_id == 5})
        == 7
    )

    sequences = assemble_sequences(segments_df, pad_id=9, capacity=64).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequences
    }
    for row in sequences:
        num_tokens = sum(row.piece_lengths)
        assert list(tokens_by_sequence[row.sequence_id][num_tokens:]) == [9] * (
            64 - num_tokens
        )
    actual = Counter(
        (
            segment.doc_id,
            segment.start + n,
            tokens_by_sequence[segment.sequence_id][segment.offset + n],
        )
        for segment in segments
        for n in range(segment.length)
    )
    tokenized_rows = zip(rows, tokenize_texts(text for _, text in rows))
    assert actual == Counter(
        (doc_id, *indexed_token)
        for (doc_id, _), ids in tokenized_rows
        for indexed_token in enumerate([*ids, 70_000])
    )
    segments_df.unpersist()


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            create_dataframe(spark, []), tokenizer_file(VOCABULARY), 1
        ).collect()
        == []
    )
