"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each has a pointer to the start of its bucket in the suffix
array. A bucket is refined by sorting its suffixes on the pointers of the suffixes at a given offset. Pointers are
updated in place, so each pass builds on the previous one and doubles the sorted prefix length without rereading bytes.
"""

import numpy as np

# q-gram size: the number of bytes that fit in a 64-bit integer.
_Q = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of the byte array `data` by their first `depth` bytes and return their bucket pointers.

    Among suffixes of at least `depth` bytes, equal prefixes share a pointer and smaller prefixes get smaller pointers.
    """
    q = min(_Q, depth)
    qgrams = np.ndarray(
        len(data), ">u8", np.pad(data, (0, _Q)), strides=1
    ) >> np.uint64(8 * (_Q - q))
    pointers = np.zeros(len(data) + depth, np.int64)
    _refine_buckets(pointers, np.arange(len(data)), qgrams, q, depth)
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Split the buckets of `suffixes` by `keys`, which order their first `prefix_len` bytes, and recurse on ties."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    bucket_starts = _run_starts(keys[order])
    pointers[suffixes] += bucket_starts - _run_starts(pointers[suffixes])

    tied = suffixes[np.bincount(bucket_starts)[bucket_starts] > 1]
    if prefix_len < depth and len(tied):
        offset = min(prefix_len, depth - prefix_len)
        _refine_buckets(
            pointers,
            tied,
            pointers[tied] << 32 | pointers[tied + offset],
            prefix_len + offset,
            depth,
        )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = np.arange(len(sorted_values))
    starts[1:] *= sorted_values[1:] != sorted_values[:-1]
    return np.maximum.accumulate(starts)
