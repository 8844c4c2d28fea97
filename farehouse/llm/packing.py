"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Documents are tokenized once and split into pieces no longer than a sequence. A single shuffle
hash-partitions the pieces into pools of bounded size, and each pool is packed into sequences of
near-equal length.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from farehouse.llm.arrays import rebatch
from farehouse.llm.differencing import pack_windows
from farehouse.llm.frames import text_or_empty
from farehouse.llm.tokens import max_token_id, shared_encoder
from farehouse.llm.workers import map_batches, map_groups

_POOL_BYTES = 8 * 1024 * 1024
_PIECES_PER_BATCH = 10_000
_POOLED_SCHEMA = pa.schema(
    dict.fromkeys(["pool", "id", "start", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)
_PACKED_SCHEMA = pa.schema(
    dict.fromkeys(
        ["id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"token_ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_docs: int = 2000,
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, at multiples of ``capacity``. Each piece has the document id, its
    ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and
    ``offset`` in that sequence, and ``token_ids`` as little-endian uint32 values. Sequence ids are
    unique but not consecutive. Each packing pool holds about ``pool_docs`` documents, or fewer if
    they are long.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are packed separately, and
    null ids are preserved. Without duplicate rows, the result is independent of input order and
    partitioning: ties in piece length are broken by id and start. Other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1 or pool_docs < 1:
        raise ValueError("capacity and pool_docs must be positive")
    texts = docs.select(col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    num_docs, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    packer = _Packer(
        definition=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        dtype="<u2" if max(max_token_id(tokenizer_json), end_id) < 2**16 else "<u4",
        end_id=end_id,
        capacity=capacity,
        pools=math.ceil(max(num_docs / pool_docs, (total_bytes or 0) / _POOL_BYTES, 1)),
    )
    pieces = map_batches(texts, packer.cut, _POOLED_SCHEMA)
    packed = map_groups(
        pieces, ["pool"], _POOLED_SCHEMA.names[1:], packer.place, _PACKED_SCHEMA
    )
    return packed.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's ``token_ids``, padded to ``capacity``, and its ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


@dataclass(frozen=True)
class _Packer:
    """Executor-side tokenization and packing. Token ids are shuffled in the narrowest ``dtype``."""

    definition: Broadcast
    dtype: str
    end_id: int
    capacity: int
    pools: int

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(self.definition.value, self.dtype)
        end_token = np.array(self.end_id, self.dtype).tobytes()
        itemsize, occurrences = len(end_token), Counter()
        for batch in batches:
            pieces = []
            for doc_id, text_ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                token_ids = text_ids + end_token
                num_tokens = len(token_ids) // itemsize
                for start in range(0, num_tokens, self.capacity):
                    piece = token_ids[
                        start * itemsize : (start + self.capacity) * itemsize
                    ]
                    key = xxhash.xxh3_64_intdigest(
                        piece, ((doc_id or 0) + start) % 2**64
                    )
                    occurrences[key] += 1
                    pieces.append(
                        (
                            self._pool(key, occurrences[key]),
                            doc_id,
                            start,
                            num_tokens,
                            piece,
                        )
                    )
            if pieces:
                yield pa.record_batch(list(zip(*pieces)), schema=_POOLED_SCHEMA)

    def _pool(self, key: int, occurrence: int) -> int:
        """Assign a pool by hash, salting duplicates with their occurrence number to avoid skew."""
        if occurrence > 1:
            salt = f"{TaskContext.get().partitionId()} {occurrence}"
            key = xxhash.xxh3_64_intdigest(salt.encode(), key)
        return key % self.pools

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack one pool into sequences. Oversized pools are packed one batch at a time."""
        num_sequences = 0
        for batch in rebatch(batches, _PIECES_PER_BATCH):
            pieces = [
                np.frombuffer(piece, self.dtype) for piece in batch["ids"].to_pylist()
            ]
            placements = []
            for window in self._windows([len(piece) for piece in pieces]):
                offset = 0
                for row in sorted(window):
                    uint32_bytes = pieces[row].astype("<u4").tobytes()
                    placements.append(
                        (row, len(pieces[row]), num_sequences, offset, uint32_bytes)
                    )
                    offset += len(pieces[row])
                num_sequences += 1
            rows, lengths, sequence_indices, offsets, token_ids = map(
                list, zip(*placements)
            )
            pool, doc_id, start, doc_tokens = (
                batch.drop_columns("ids").take(rows).columns
            )
            sequence_id = np.array(sequence_indices) * self.pools + pool.to_numpy()
            columns = [
                doc_id,
                start,
                lengths,
                doc_tokens,
                sequence_id,
                offsets,
                token_ids,
            ]
            yield pa.record_batch(columns, schema=_PACKED_SCHEMA)

    def _windows(self, lengths: list[int]) -> list[list[int]]:
        """Return the row indices of each sequence. Full-length pieces skip bin packing."""
        full_windows = [
            [row] for row, length in enumerate(lengths) if length == self.capacity
        ]
        short_rows = [
            row for row, length in enumerate(lengths) if length < self.capacity
        ]
        windows = pack_windows([lengths[row] for row in short_rows], self.capacity)
        return full_windows + [
            [short_rows[index] for index in window] for window in windows
        ]
