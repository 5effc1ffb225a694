"""Columnar compression for shuffling large volumes of small integers.

A Spark row uses eight bytes per field. Word ids and counts mostly need one or two, so tasks
exchange whole columns instead, compressed one byte plane at a time.
"""

import numpy as np
import zstandard


def pack(columns: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers in which each row holds one table column."""
    column_bytes = (
        np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(*columns.shape, 8)
    )
    widths = [
        max((int(max_value).bit_length() + 7) // 8, 1)
        for max_value in columns.max(axis=1, initial=0)
    ]
    # Short matches in this data are coincidental, and cost more as back-references than as literals.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj()
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(column_bytes, widths):
        for plane in column.T[:width]:
            parts.append(stream.compress(plane.copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress a matrix produced by ``pack``."""
    widths = packed[1 : 1 + packed[0]]
    body = packed[1 + packed[0] :]
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(body), np.uint8
    )
    planes = iter(data.reshape(sum(widths), -1))
    column_bytes = np.zeros((len(widths), len(data) // sum(widths), 8), np.uint8)
    for column, width in zip(column_bytes, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return column_bytes.view("<i8")[:, :, 0]


def pack_sorted(columns: np.ndarray) -> bytes:
    """Like ``pack``, but delta-encode the first two columns, by which the table must be sorted."""
    deltas = columns.copy()
    deltas[0, 1:] -= columns[0, :-1]
    deltas[1, 1:] -= columns[1, :-1] * (deltas[0, 1:] == 0)
    return pack(deltas)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decompress a matrix produced by ``pack_sorted``."""
    columns = unpack(packed)
    first_deltas, second_deltas = columns[:2]
    prefix_sums = np.cumsum(second_deltas)
    columns[1] = prefix_sums - np.maximum.accumulate(
        (prefix_sums - second_deltas) * (first_deltas > 0)
    )
    columns[0] = np.cumsum(first_deltas)
    return columns
