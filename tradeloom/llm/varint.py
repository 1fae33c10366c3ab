"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. A control byte describes four values, storing ``length - 1`` for
each in two bits. A single table lookup on the control byte therefore locates all stored bytes of four 32-bit integers.
"""

import numpy as np

GROUP = 4

_LENGTHS = 1 + (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP)

# Number of data bytes in a group, indexed by its control byte.
GROUP_DATA_LENGTHS = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control and data bytes. ``len(values)`` must be a multiple of ``GROUP``."""
    groups = values.astype("<u4").reshape(-1, GROUP)
    codes = (groups >= 2**8).astype(np.uint8) + (groups >= 2**16) + (groups >= 2**24)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8).take(_get_stored_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by ``encode`` into unsigned 32-bit values."""
    values = np.zeros(GROUP * len(control), "<u4")
    values.view(np.uint8)[_get_stored_byte_indices(control)] = data
    return values


def _get_stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
