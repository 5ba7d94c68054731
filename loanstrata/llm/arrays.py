"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Maximum cells per incidence matrix, which bounds the memory used for set intersections.
_MAX_MATRIX_CELLS = 1 << 22


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(fingerprints: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial fingerprint with one more well-mixed hash."""
    return fingerprints * np.uint64(0x9E3779B97F4A7C15) + hashes


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated values, including their first occurrence."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes)[codes] > 1


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with its indices, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    for indices in (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else ()
    ):
        yield int(keys[indices[0]]), indices


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into parent row indices and values."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def intersection_sizes(
    left: pa.Array | pa.ChunkedArray, right: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    (left_rows, left_values), (right_rows, right_values) = flatten_lists(
        left
    ), flatten_lists(right)
    codes, uniques = pd.factorize(np.concatenate([left_values, right_values]))
    left_codes, right_codes = np.split(codes, [len(left_values)])
    is_shared = (
        np.minimum(
            *(
                np.bincount(side, minlength=len(uniques))
                for side in (left_codes, right_codes)
            )
        )
        > 0
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    n_columns = int(is_shared.sum())

    def build_incidence_matrix(
        size: int, rows: np.ndarray, columns: np.ndarray, width: int
    ) -> np.ndarray:
        matrix = np.zeros((size, width), np.float32)
        in_bounds = (columns >= 0) & (columns < width)
        matrix[rows[in_bounds], columns[in_bounds]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    step = _MAX_MATRIX_CELLS // max(len(left), len(right), 1)
    for start in range(0, n_columns, step):
        width = min(step, n_columns - start)
        left_matrix = build_incidence_matrix(
            len(left), left_rows, code_to_column[left_codes] - start, width
        )
        right_matrix = build_incidence_matrix(
            len(right), right_rows, code_to_column[right_codes] - start, width
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def pack(values: np.ndarray) -> bytes:
    """Compress a numeric array for a shuffle, grouping bytes by significance so that unused ones compress away."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type[np.generic]) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
