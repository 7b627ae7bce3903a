"""Vectorised hashing of byte spans and sliding windows.

The hashes are deterministic across machines and runs. They are not designed to resist collision attacks.
"""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = mix64(
        lengths.astype(np.uint64) * np.uint64(_FIRST)
        ^ blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    long_spans = map(slice, starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[span]) for span in long_spans), np.uint64
    )
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of every window of ``width`` unsigned values, preserving the input dtype.

    The window size doubles at each step, so the cost is logarithmic in ``width``.
    """
    if len(values) < width:
        return values[:0]
    modulus = 1 << 8 * values.itemsize
    hashes, window_size = values, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-window_size]
            * values.dtype.type(pow(_SECOND, window_size, modulus))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = (
                hashes[:-1] * values.dtype.type(_SECOND % modulus)
                + values[window_size:]
            )
            window_size += 1
    return hashes * values.dtype.type(_GOLDEN % modulus)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket by its high 32 bits, so sorted hashes are also sorted by bucket."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32


def to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket id.

    Only the low 32 bits need to be shuffled to that bucket. The number of buckets grows with the corpus, which
    keeps the collision rate constant.
    """
    return hash_to_bucket(hashes, n_buckets) << 32 | hashes & 0xFFFFFFFF
