"""SimHash fingerprints (Charikar, 2002): 64-bit integers with a small Hamming distance for similar texts."""

from collections.abc import Iterable
from itertools import pairwise, repeat

import numpy as np
import xxhash

BITS = 64

_SEED = 42
_HASHES_PER_BATCH = 2**15


def hash_features(features: Iterable[bytes]) -> np.ndarray:
    """Hash each feature with XXH64, using the same seed as Spark's `xxhash64`."""
    return np.fromiter(map(xxhash.xxh64_intdigest, features, repeat(_SEED)), np.uint64)


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)


def majority_fingerprints(
    bit_counts: np.ndarray, n_features: int | np.ndarray
) -> np.ndarray:
    """Return a fingerprint per row of summed `unpack_bits` output, with the bits set in over half of the features."""
    return np.packbits(2 * bit_counts > n_features).view(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text's word shingles, lowercasing A-Z and splitting on ASCII whitespace.

    A text shorter than one shingle is treated as a single feature. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = hash_features(map(b" ".join, shingles))
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, len(hashes), _HASHES_PER_BATCH):
        bit_counts += unpack_bits(
            hashes[batch_start : batch_start + _HASHES_PER_BATCH]
        ).sum(axis=0, dtype=np.uint16)
    return int(majority_fingerprints(bit_counts, len(hashes))[0])


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def block_masks(n_blocks: int) -> np.ndarray:
    """Return masks splitting a fingerprint into blocks of near-equal width. A differing bit affects only one block."""
    if not 1 <= n_blocks <= BITS:
        raise ValueError(f"A fingerprint can't be cut into {n_blocks} blocks")
    boundaries = (BITS * block // n_blocks for block in range(n_blocks + 1))
    return np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(boundaries)], np.uint64
    ).view(np.int64)
