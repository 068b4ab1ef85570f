"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
import string
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from loanhouse.llm.arrays import (
    extend,
    lengths_to_offsets,
    segment_indices,
    read_uint64,
    utf8_bytes,
)
from loanhouse.llm.tasks import get_or_build_cached

# Per-worker cache: 32 MiB of chunks, each up to 23 bytes long, plus their token ids.
_SLOT_BITS = 20
_MAX_CHUNK_BYTES = 23
_POOL_IDS = 1 << 24
_CHUNKS_PER_CALL = 100


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file. It is serialized with the tasks, so executors do not need a local copy."""

    version: str
    is_sentencepiece: bool
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Read a ``.json`` or SentencePiece ``.model`` file from ``folder``, or from ``$TOKENIZER_DIR``.

        The version is a digest of the file contents and the tokenizer library's name and version.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        library = {".json": tokenizers, ".model": sentencepiece}.get(path.suffix)
        if library is None:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        content = path.read_bytes()
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return cls(
            hashlib.sha256(library_version + content).hexdigest(),
            library is sentencepiece,
            content,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with no added special tokens, truncation or padding."""
        return get_or_build_cached(self, partial(_encoder, self))(texts)


def _encoder(tokenizer: Tokenizer):
    if tokenizer.is_sentencepiece:
        return _make_per_text_encoder(
            sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content).encode
        )

    # Disable tokenizer parallelism because each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode(text: str) -> list[int]:
        return model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    settings = json.loads(tokenizer.content)
    return (
        _ChunkEncoder(encode, settings)
        if _is_plain_byte_level(settings)
        else _make_per_text_encoder(encode)
    )


def _make_per_text_encoder(encode_fn):
    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(encode_fn(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    return encode_batch


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the default split regex and no step that alters text."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    return (
        settings.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            symbol in model["vocab"]
            for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )


class _ChunkEncoder:
    """Byte-level BPE encoder that caches the token ids of recent chunks.

    Texts are split into chunks at boundaries where the tokenizer always splits: at the start of
    whitespace, and between a letter and punctuation. No token crosses these boundaries, so a text's ids
    are exactly those of its chunks. The cache is keyed on a chunk's bytes, never on a hash alone.
    """

    def __init__(self, encode_fn, settings: dict):
        self._encode = encode_fn
        added_tokens = {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        widths = {
            token_id: len(symbols)
            for symbols, token_id in settings["model"]["vocab"].items()
        }
        widths |= {
            token_id: len(content.encode())
            for token_id, content in added_tokens.items()
        }
        self._widths = np.array(
            [widths.get(token_id, 0) for token_id in range(max(widths) + 1)]
        )

        # Lookup table of byte pairs that form a chunk boundary. Punctuation used in special tokens is excluded.
        self._splits = np.zeros((256, 256), bool)
        self._splits[0x21:, list(string.whitespace.encode())] = True
        punctuation = set(string.punctuation).difference(*added_tokens.values())
        self._splits[
            np.ix_(list(string.ascii_letters.encode()), list(map(ord, punctuation)))
        ] = True

        # A cache slot holds a chunk's bytes and length in three uint64s, and its pool offset and id count in a fourth.
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(_POOL_IDS, np.min_scalar_type(max(widths)))
        self._pooled = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        self._make_room(len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data < 0x41)
        is_boundary[candidates] = self._starts_chunk(data, candidates)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        keys = _chunk_cache_keys(data, boundaries[:-1], np.diff(boundaries))
        slots = (extend(extend(keys[2], keys[1]), keys[0]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        entries = self._slots.take(slots, axis=0).T
        starts = (entries[3] >> 8).view(np.int64)
        counts = (entries[3] & 0xFF).view(np.int64)

        misses = np.flatnonzero(
            (entries[0] != keys[0]) | (entries[1] != keys[1]) | (entries[2] != keys[2])
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        missed_chunks = chunks.take(misses).dictionary_encode()
        pool_offsets = self._learn(missed_chunks.dictionary)
        codes = missed_chunks.indices.to_numpy()
        starts[misses], counts[misses] = (
            pool_offsets[codes],
            np.diff(pool_offsets)[codes],
        )
        to_cache = misses[
            boundaries[misses + 1] - boundaries[misses] <= _MAX_CHUNK_BYTES
        ]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._slots[slots[to_cache], :3] = keys[:, to_cache].T
        self._slots[slots[to_cache], 3] = starts[to_cache] << 8 | counts[to_cache]

        return (
            self._pool[segment_indices(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _make_room(self, ids: int) -> None:
        """Clear the cache if the pool lacks capacity for ``ids`` more token ids."""
        if self._pooled + ids > len(self._pool):
            self._slots.fill(0)
            self._pool, self._pooled = (
                np.empty(max(_POOL_IDS, ids), self._pool.dtype),
                0,
            )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode ``chunks``, append their token ids to the pool, and return their pool offsets.

        Chunks are batched into each tokenizer call, and the ids are mapped back to chunks by byte length.
        """
        data, offsets = utf8_bytes(chunks)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._starts_chunk(data, offsets[1:-1])
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        text = data.tobytes()
        batches = (
            text[start:end].decode()
            for start, end in pairwise(offsets[is_batch_boundary].tolist())
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, batches)), self._pool.dtype
        )
        pool_start, self._pooled = self._pooled, self._pooled + len(ids)
        self._pool[pool_start : self._pooled] = ids
        return pool_start + np.searchsorted(
            lengths_to_offsets(self._widths[ids]), offsets
        )

    def _starts_chunk(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        current, prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in range(4)
        )
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        may_follow_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        return self._splits[prev1, current] & ~((prev1 > 0x7F) & may_follow_space)


def _chunk_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each chunk's first 23 bytes and its length into three rows of uint64s."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = read_uint64(padded, starts, lengths)
    for row in (1, 2):
        long_chunks = np.flatnonzero(lengths > 8 * row)
        keys[row, long_chunks] = read_uint64(
            padded, starts[long_chunks] + 8 * row, lengths[long_chunks] - 8 * row
        )
    keys[2] = keys[2] << 8 | np.minimum(lengths, 0xFF).view(np.uint64)
    return keys
