"""Whitespace tokenization helpers for classifiers that run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_BYTES = 1 << 10


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: each token's source ``row`` and its ``index`` into the ``distinct`` tokens."""

    row: np.ndarray
    index: np.ndarray
    distinct: pa.Array


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts on whitespace. Null texts have no tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(non_empty).dictionary_encode()
    return Tokens(
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 22) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` to bound the memory used by tokens."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def sum_by_row(
    rows: np.ndarray, index: np.ndarray, values: np.ndarray, row_count: int
) -> np.ndarray:
    """For each vector in ``values``, sum ``vector[index]`` grouped by ``rows``."""
    return np.array(
        [np.bincount(rows, vector[index], row_count) for vector in values], float
    )
