"""Stream VByte integer compression (Lemire, Kurz and Rupp, 2018), vectorized across rows.

Each value is stored as one to four little-endian data bytes. Its length minus one is stored separately in two bits of a
control byte, starting from the least significant bits. Rows are zero-padded to a multiple of four values, so they can
be decoded individually or in batches.
"""

import numpy as np
import pyarrow as pa

from cylmart.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    sum_rows,
    to_binary,
)

# Lookup tables indexed by control byte: which of the 16 bytes of its four values are stored, and how many.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> 2 * np.arange(4) & 3)[..., None]
).reshape(256, 16)
_DATA_LENGTHS = _BYTE_MASKS.sum(axis=1)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row and return its control bytes and data bytes."""
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -counts % 4), 0
    )
    length_codes = sum(
        (padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(
        sum_rows(_DATA_LENGTHS.take(control), control_offsets)
    )
    return to_binary(control, control_offsets), to_binary(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all rows into a flat array, given each row's value count. One table lookup locates every data byte."""
    (control, control_offsets), (data, _) = from_binary(control), from_binary(data)
    byte_positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data) or not np.array_equal(
        np.diff(control_offsets), (counts + 3) // 4
    ):
        raise ValueError("The control bytes do not fit the data bytes or the counts")
    padded = np.zeros(16 * len(control), np.uint8)
    padded[byte_positions] = data
    return np.delete(
        padded.view("<u4"),
        concat_ranges(4 * control_offsets[:-1] + counts, -counts % 4),
    )
