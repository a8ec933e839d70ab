"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

A block holds 128 values, and is laid out as:

* a header with the minimum value, the bit width, and the number and byte size of the exceptions;
* the low ``width`` bits of each value's delta from the minimum, as one 16-byte plane per bit;
* one exception for each value that needs more bits: its high bits, followed by 7 bits of position.
"""

from __future__ import annotations

import math

import numpy as np

from lacuna.llm.arrays import expand_runs

_POSITION_BITS = 7
BLOCK_VALUES = 1 << _POSITION_BITS

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("exception_bytes", "u1")]
)


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode one or more full blocks of values, returning the encoded bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    blocks = values.reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    headers["width"] = _bit_length(
        sorted_deltas[:, max(math.ceil(BLOCK_VALUES * percentile / 100), 1) - 1]
    )
    headers["exception_bytes"] = (
        _bit_length(sorted_deltas[:, -1]) - headers["width"] + _POSITION_BITS + 7
    ) // 8

    planes = np.empty((len(blocks), headers["width"].max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)

    high_bits = deltas >> headers["width"][:, None]
    block_idx, position = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    exceptions = np.zeros((len(blocks), headers["exceptions"].max()), "<i8")
    exceptions[expand_runs(headers["exceptions"])] = (
        high_bits[block_idx, position].astype(np.int64) << _POSITION_BITS | position
    )

    padded = np.hstack(
        [_bytes_by_block(section) for section in (headers, planes, exceptions)]
    )
    stored_mask = np.hstack(_stored_byte_masks(headers))
    return padded[stored_mask].tobytes(), np.count_nonzero(stored_mask, axis=1)


def decode_blocks(encoded: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks that start at the given byte ``offsets``."""
    buffer = np.frombuffer(encoded, np.uint8)
    headers = (
        buffer[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    section_masks = _stored_byte_masks(headers)
    stored_mask = np.hstack(section_masks)
    padded = np.zeros(stored_mask.shape, np.uint8)
    padded[stored_mask] = buffer
    _, planes, exceptions = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
    )

    deltas = np.zeros((len(headers), BLOCK_VALUES), np.uint32)
    for plane_start in reversed(range(0, planes.shape[1], _PLANE_BYTES)):
        deltas += deltas
        deltas |= np.unpackbits(
            planes[:, plane_start : plane_start + _PLANE_BYTES]
        ).reshape(deltas.shape)

    block_idx, exception_idx = expand_runs(headers["exceptions"])
    patches = (
        exceptions[block_idx[:, None], 8 * exception_idx[:, None] + np.arange(8)]
        .view("<i8")
        .ravel()
    )
    high_bits = patches >> _POSITION_BITS << headers["width"][block_idx]
    deltas[block_idx, patches % BLOCK_VALUES] |= high_bits.astype(np.uint32)
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _bytes_by_block(section: np.ndarray) -> np.ndarray:
    return np.frombuffer(section.tobytes(), np.uint8).reshape(
        len(section), section.nbytes // len(section)
    )


def _stored_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return masks of the stored header, plane and exception bytes, with each section padded to its maximum size."""
    plane_bytes = headers["width"].astype(np.int16) * _PLANE_BYTES
    exception_mask = (
        np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    )
    byte_mask = np.arange(8) < headers["exception_bytes"][:, None]
    return [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.arange(plane_bytes.max(), dtype=np.int16) < plane_bytes[:, None],
        (exception_mask[:, :, None] & byte_mask[:, None, :]).reshape(
            len(headers), 8 * exception_mask.shape[1]
        ),
    ]
