"""Hashing and ragged-array helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_UINT64_MASK = (1 << 64) - 1
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Apply `mix64` to the low 64 bits of a Python integer."""
    value &= _UINT64_MASK
    value = (value ^ (value >> 30)) * _FIRST_MULTIPLIER & _UINT64_MASK
    value = (value ^ (value >> 27)) * _SECOND_MULTIPLIER & _UINT64_MASK
    return value ^ (value >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each length `n`: lengths (2, 3) give (0, 1, 0, 1, 2)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch the items at `offsets` into slices of total size at most `max_size`. A larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and its value offsets. The array must have no nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. This is the inverse of `binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def decoded(texts: pa.Array) -> list[str]:
    """Decode a binary array as UTF-8 strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte position, zero-padding past the end of `data`."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def mask_low_bytes(values: np.ndarray, n_bytes) -> np.ndarray:
    """Keep the low `n_bytes` bytes (at most eight) of values read from `sliding_uint64_view`."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans may have any non-zero length."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (
        mix64(mask_low_bytes(blocks[starts], lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, n_extra_blocks)
    offset = 8 * ragged_arange(n_extra_blocks) + 8
    block_hashes = mix64(
        mask_low_bytes(blocks[starts[span_idx] + offset], lengths[span_idx] - offset)
        + offset.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
