"""Vectorized tokenization and hashing on the byte buffers of Arrow string arrays."""

import numpy as np
import pyarrow as pa

# Word delimiters: ASCII whitespace (space, and tab through carriage return).
WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position in its group, given contiguous group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each text's start, then the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span into a uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token, in order, and the token count of each text.

    `byte_classes` maps each byte value to a class. A token is a maximal run of bytes with the same
    nonzero class.
    """
    data, offsets = to_utf8_buffers(texts)
    classes = byte_classes.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    return _hash_spans(data, starts, ends - starts), np.diff(
        starts.searchsorted(offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing its eight-byte chunk hashes, salted with the remaining length."""

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            pack_span_prefixes(data, chunk_starts, remaining)
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    span_indices, chunk_indices = expand_group_indices((lengths - 1) // 8)
    offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_chunks(starts[span_indices] + offsets, lengths[span_indices] - offsets),
    )
    return hashes
