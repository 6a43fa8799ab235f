"""Stream VByte (Lemire, Kurz and Rupp, 2018): integers encoded in one to four bytes, with lengths stored separately.

A control byte holds the lengths of four integers, two bits each, least significant first. It indexes a lookup
table of which of those integers' sixteen bytes are stored, so neither encoding nor decoding branches per integer.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = (np.arange(256)[:, None] >> _SHIFTS) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)
_FRAME_SIZE = 2**16


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control bytes and data bytes. The last group is zero-padded."""
    controls, data = [], []
    for start in range(0, len(values), 4 * _FRAME_SIZE):
        frame = values[start : start + 4 * _FRAME_SIZE]
        groups = np.pad(frame, (0, -len(frame) % 4)).astype("<u4").reshape(-1, 4)
        extra_bytes = (
            (groups >= 2**8).astype(np.uint8) + (groups >= 2**16) + (groups >= 2**24)
        )
        control = (
            extra_bytes[:, 0]
            | extra_bytes[:, 1] << 2
            | extra_bytes[:, 2] << 4
            | extra_bytes[:, 3] << 6
        )
        controls.append(control)
        data.append(
            np.compress(_STORED_BYTE_MASKS[control].ravel(), groups.view(np.uint8))
        )
    return b"".join(controls), b"".join(data)


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the control bytes and data bytes."""
    control = np.frombuffer(control, np.uint8)
    data = np.frombuffer(data, np.uint8)
    groups = np.zeros((len(control), 16), np.uint8)
    offset = 0
    for start in range(0, len(control), _FRAME_SIZE):
        positions = np.flatnonzero(
            _STORED_BYTE_MASKS[control[start : start + _FRAME_SIZE]]
        )
        if offset + len(positions) > len(data):
            raise ValueError("the data bytes end before the control bytes do")
        groups[start:].ravel()[positions] = data[offset : offset + len(positions)]
        offset += len(positions)
    return groups.view("<u4").ravel()[:count]
