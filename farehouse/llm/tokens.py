"""Encode text into token IDs using a ``tokenizers`` tokenizer file."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_BYTES_AT_ONCE = 8 * 1024 * 1024
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 750_000
_WORD_END = "\n"

# Tokenizer settings that neither operate across whitespace nor preserve it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


class Encoder:
    """Encodes each text as the bytes of a ``dtype`` token ID array, adding no special tokens."""

    def __init__(self, definition: str, dtype: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        for text in texts.cast(pa.binary()):
            yield np.array(self._ids(text.as_py()), self._dtype).tobytes()

    def _ids(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


class WordwiseEncoder(Encoder):
    """Produces the same IDs several times faster for tokenizers that encode words independently.

    The ``_REMEMBERED_WORDS`` most recently seen words are cached; only cache misses are tokenized.
    """

    def __init__(self, definition: str, dtype: str):
        super().__init__(definition, dtype)
        self._tokenizer.add_special_tokens([_WORD_END])
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_AT_ONCE
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
        ):
            yield from self._encode_block(texts[start:end]).to_pylist()

    def _encode_block(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        ids = self._recall_or_encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _recall_or_encode(self, distinct: pa.BinaryArray) -> pa.BinaryArray:
        # Build the hash table on the block's words (the smaller side) and probe it with the cache.
        positions = pc.index_in(self._words, distinct)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        id_arrays = [
            self._word_ids.filter(positions.is_valid()),
            self._encode_words(distinct.take(misses)),
        ]
        ids = pa.concat_arrays(id_arrays).take(np.argsort(np.append(hits, misses)))
        retained = pc.indices_nonzero(positions.is_null())[
            : max(_REMEMBERED_WORDS - len(distinct), 0)
        ]
        self._words = pa.concat_arrays([distinct, self._words.take(retained)])
        self._word_ids = pa.concat_arrays([ids, self._word_ids.take(retained)])
        return ids

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in batches, appending a special token to each word as a delimiter."""
        delimiter = _WORD_END.encode()
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = pc.binary_join(
            pa.ListArray.from_arrays([*batch_starts, len(words)], words), delimiter
        )
        id_stream = chain.from_iterable(
            self._ids(batch.as_py() + delimiter) for batch in batches
        )
        ids = np.fromiter(id_stream, np.uint32)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_END))
        values = np.delete(ids, word_ends).astype(self._dtype)
        offsets = (
            np.append(0, word_ends - np.arange(len(words))).astype(np.int32)
            * values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, dtype: str) -> Encoder:
    """Return the fastest encoder for a tokenizer, cached across a worker process's tasks."""
    # Each task has one core, so the tokenizer must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = WordwiseEncoder if _is_wordwise(json.loads(definition)) else Encoder
    return encoder_cls(definition, dtype)


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(token.split() == [token] for token in added_tokens)
    )
