"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block contains, in order:

- a header: the minimum (4 bytes), then bit width, exception count and bytes per exception (1 byte each);
- the low `width` bits of each value's offset from the minimum, as one 16-byte plane per bit;
- the positions of the exceptions (values that need more bits), one byte each;
- the remaining high bits of the exceptions, little-endian.

All blocks in a call are laid out in a matrix padded to the maximum size, and a mask selects the
bytes in use. This avoids a Python loop over blocks.
"""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 128
HEADER_BYTES = 7


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a mask with one row of `n_columns` per count, with that many leading entries set to true."""
    return np.arange(n_columns, dtype=np.uint8) < counts[:, None]


def _used_byte_masks(
    width: np.ndarray, n_exceptions: np.ndarray, high_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return the used-byte masks for each block's header, bit planes, exception positions and high bits."""
    exception_mask = _prefix_mask(n_exceptions, n_exceptions.max())
    plane_mask = np.repeat(_prefix_mask(width, width.max()), BLOCK_SIZE // 8, axis=1)
    high_mask = (
        exception_mask[:, :, None] & _prefix_mask(high_bytes, 4)[:, None, :]
    ).reshape(len(width), -1)
    return [
        np.ones((len(width), HEADER_BYTES), bool),
        plane_mask,
        exception_mask,
        high_mask,
    ]


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more rows of `BLOCK_SIZE` values, returning the packed bytes and each block's size.

    Each block uses the smallest bit width that fits `percentile` percent of its values.
    """
    minimum = values.min(1, keepdims=True)
    offsets = values - minimum
    sorted_offsets = np.sort(offsets, axis=1)
    width = _bit_length(
        sorted_offsets[:, max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)]
    )
    high_bytes = (_bit_length(sorted_offsets[:, -1]) - width + 7) // 8
    high_bits = offsets >> width[:, None]
    n_exceptions = np.count_nonzero(high_bits, axis=1).astype(np.uint8)
    section_masks = _used_byte_masks(width, n_exceptions, high_bytes)

    exception_mask = section_masks[2]
    positions = np.zeros(exception_mask.shape, np.uint8)
    patches = np.zeros(exception_mask.shape, "<u4")
    positions[exception_mask], patches[exception_mask] = (
        np.nonzero(high_bits)[1],
        high_bits[high_bits > 0],
    )
    header = [
        minimum.astype("<u4").view(np.uint8),
        np.column_stack([width, n_exceptions, high_bytes]),
    ]
    planes = [
        np.packbits(offsets & (1 << bit) != 0).reshape(len(values), -1)
        for bit in range(width.max())
    ]
    mask = np.hstack(section_masks)
    return np.hstack([*header, *planes, positions, patches.view(np.uint8)])[
        mask
    ], mask.sum(1)


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode one or more contiguous blocks at the byte offsets `starts`, returning one row per block."""
    width, n_exceptions, high_bytes = (data[starts + offset] for offset in (4, 5, 6))
    section_masks = _used_byte_masks(width, n_exceptions, high_bytes)
    mask = np.hstack(section_masks)
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = data
    header, planes, positions, patches = np.hsplit(
        matrix, np.cumsum([section.shape[1] for section in section_masks[:3]])
    )

    values = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(width.max())):
        values <<= 1
        values |= np.unpackbits(
            planes[:, bit * BLOCK_SIZE // 8 : (bit + 1) * BLOCK_SIZE // 8]
        ).reshape(-1, BLOCK_SIZE)
    exception_mask = section_masks[2]
    block_index = np.nonzero(exception_mask)[0]
    values[block_index, positions[exception_mask]] |= (
        patches.copy().view("<u4")[exception_mask] << width[block_index]
    )
    return values + header[:, :4].copy().view("<u4")
