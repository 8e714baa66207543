"""Integers in compressed form, for arrays that travel inside a row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_planes(values: np.ndarray) -> bytes:
    """Integers in compressed form: their first bytes side by side, then their second bytes, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``to_planes`` compressed."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    rows = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(kind).reshape(-1)


def to_steps(ascending: np.ndarray) -> bytes:
    """A sorted array of 64-bit integers in compressed form, as differences."""
    return to_planes(np.diff(ascending, prepend=np.uint64(0)))


def from_steps(data: bytes) -> np.ndarray:
    """The array that ``to_steps`` compressed."""
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)
