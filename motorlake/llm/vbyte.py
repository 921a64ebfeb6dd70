"""Stream VByte (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each, with sizes stored separately.

A control byte holds the sizes, minus one, of four integers in two bits each, the first integer in the lowest bits. The
data bytes are the integers' significant bytes, little-endian. Since sizes do not depend on data bytes, a lookup table
indexed by control byte locates all integers at once.
"""

import numpy as np

SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
SIZES_BY_CONTROL = (np.arange(256, dtype=np.uint8)[:, None] >> SHIFTS & 3) + 1
MASKS_BY_CONTROL = ((1 << 8 * SIZES_BY_CONTROL.astype(np.int64)) - 1).astype(np.uint32)
USED_BYTES_BY_CONTROL = np.arange(4) < SIZES_BY_CONTROL[:, :, None]


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    size_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        size_codes[: len(values)] += values >= 1 << bits
    control = (
        size_codes[0::4]
        | size_codes[1::4] << 2
        | size_codes[2::4] << 4
        | size_codes[3::4] << 6
    )
    byte_mask = USED_BYTES_BY_CONTROL.take(control, axis=0).ravel()[: values.nbytes]
    return control.tobytes(), values.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    control = np.frombuffer(control, np.uint8)
    sizes = SIZES_BY_CONTROL.take(control, axis=0).ravel()[:count]
    if len(control) != control_size(count) or sizes.sum(dtype=np.int64) != len(data):
        raise ValueError("The control bytes do not match the data bytes")
    starts = np.cumsum(sizes, dtype=np.int64)
    starts -= sizes
    uint32_at_offset = np.ndarray(
        len(data), "<u4", bytes(data) + bytes(3), strides=(1,)
    )
    return (
        uint32_at_offset[starts]
        & MASKS_BY_CONTROL.take(control, axis=0).ravel()[:count]
    )
