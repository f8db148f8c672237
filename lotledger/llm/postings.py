"""Delta and varint encoding of ascending integer lists to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    counts_to_offsets,
)

_CONTINUATION_BIT = 0x80


def encode_postings(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode each list as one binary value. ``counts`` gives the list lengths in ``values``."""
    list_offsets = counts_to_offsets(counts)
    list_starts = list_offsets[:-1][counts > 0]
    deltas = np.diff(values, prepend=0)
    deltas[list_starts] = values[list_starts]
    byte_widths = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        byte_widths += deltas >= 2**bits
    byte_offsets = counts_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas >= _CONTINUATION_BIT
        data[write_positions] = (
            deltas.astype(np.uint8) | has_more.view(np.uint8) * _CONTINUATION_BIT
        )
        deltas = deltas[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    return buffers_to_strings(data, byte_offsets[list_offsets], "binary")


def decode_postings(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_postings` into flat values and list lengths."""
    data, byte_offsets = strings_to_buffers(encoded)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    byte_widths = np.diff(ends, prepend=-1)
    deltas = data[ends].astype(np.int64)
    for i in range(1, byte_widths.max(initial=0)):
        deltas = np.where(
            byte_widths > i, deltas << 7 | data[ends - i] % _CONTINUATION_BIT, deltas
        )
    list_offsets = np.searchsorted(ends, byte_offsets)
    prefix_sums = counts_to_offsets(deltas)
    counts = np.diff(list_offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[list_offsets[:-1]], counts), counts
