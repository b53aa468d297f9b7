"""Executor-side tokenization using a `tokenizers` (.json) or `sentencepiece` (.model) file."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import partial
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.simhash import hash_features
from fleetlens.llm.workers import cache_per_worker, slices_by_bytes

# Token ids are packed as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

Encode = Callable[[pa.BinaryArray], pa.BinaryArray]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Normalizers that never cross whitespace boundaries, and pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLITS = (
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

# Per-worker memory limit for cached words and their token ids.
_WORD_CACHE_BYTES = 48 * 2**20

_WORDS_PER_CALL = 256
_SEPARATOR = " \0 "


class Vocabulary:
    """A tokenizer loaded from a file, by default under `TOKENIZER_DIR`. Executors do not need access to the file.

    Texts are encoded in full, without BOS/EOS tokens, truncation or padding.
    """

    def __init__(self, file: str, tokenizer_dir: str | None = None):
        path = (
            Path(file)
            if os.path.isabs(file)
            else Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file)
        )
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in one of {', '.join(_LIBRARIES)}, unlike {path}"
            )
        self._library = _LIBRARIES[path.suffix]
        self._definition = path.read_bytes()
        self.ignores_spacing = (
            self._library == "tokenizers"
            and _supports_wordwise_encoding(json.loads(self._definition))
        )

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        return hashlib.sha256(library_version.encode() + self._definition).hexdigest()

    def normalise(self, text: Column) -> Column:
        """Collapse and trim whitespace if the tokenizer ignores it; otherwise return `text` unchanged."""
        return (
            trim(regexp_replace(text, r"[\t-\r]\s*| \s+", " "))
            if self.ignores_spacing
            else text
        )

    def encoder(self, spark: SparkSession) -> Encode:
        """Return a function that Spark tasks can call to encode UTF-8 texts as packed token ids."""
        get_encoder = cache_per_worker(
            spark, _load_encoder, self._library, self._definition, self.ignores_spacing
        )
        return lambda texts: get_encoder()(texts)


class _CachedWordEncoder:
    """Encodes each distinct word once and caches its ids, which is many times faster than encoding whole texts."""

    def __init__(self, ids_of: Callable[[str], list[int]]):
        self._ids_of = ids_of
        self._separator = ids_of(_SEPARATOR)
        self._words = self._ids = pa.array([b""])
        # Word hashes in ascending order, and the cache index of the word for each hash.
        self._hashes = hash_features([b""])
        self._numbers = np.zeros(1, np.int32)

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.concat_arrays(
            [self._encode(texts[chunk]) for chunk in slices_by_bytes(texts)]
        )

    def _encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids for distinct `words`, encoding and caching any cache misses."""
        hashes = hash_features(words.to_numpy(zero_copy_only=False))
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        slots = np.searchsorted(self._hashes, hashes)
        cache_idx = self._numbers.take(slots, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_idx), words))

        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        batches = (
            words.take(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._numbers = np.insert(self._numbers, slots[misses], cache_idx[misses])

        ids = self._ids.take(cache_idx[np.argsort(order)])
        while self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget_latest()
        return ids

    def _forget_latest(self) -> None:
        """Evict the most recently added quarter of the cache, since those words tend to be the rarest."""
        n_keep = len(self._words) * 3 // 4
        self._words, self._ids = self._words[:n_keep], self._ids[:n_keep]
        self._hashes, self._numbers = (
            self._hashes[self._numbers < n_keep],
            self._numbers[self._numbers < n_keep],
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode a batch of separator-terminated words in a single tokenizer call.

        Falls back to one call per word if the separator is not a single token or its id occurs within a word.
        """
        text = _SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        ids = np.array(self._ids_of(text.decode(errors="replace")), ID_TYPE)
        ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else []
        )
        if len(ends) != len(words):
            return _encode_each(self._ids_of, words)
        offsets = np.concatenate(
            [[0], ID_BYTES * (ends - np.arange(len(ends)))], dtype=np.int32
        )
        buffers = map(pa.py_buffer, (offsets, np.delete(ids, ends)))
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])


def _load_encoder(library: str, definition: bytes, wordwise: bool) -> Encode:
    if library == "sentencepiece":
        return partial(
            _encode_each, SentencePieceProcessor(model_proto=definition).encode
        )

    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return (
        _CachedWordEncoder(encode_text)
        if wordwise
        else partial(_encode_each, encode_text)
    )


def _encode_each(
    ids_of: Callable[[str], list[int]], texts: pa.BinaryArray
) -> pa.BinaryArray:
    encoded = (ids_of(text.as_py().decode(errors="replace")) for text in texts)
    return pa.array([np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary())


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _SPACE_DROPPING_SPLITS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
    )
