"""Arrow columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_rows(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of vectors that are neither null nor hold a null or non-finite component, and these as a matrix.

    Shorter vectors are filled up with zeros to ``width`` (the longest, if not given).
    """
    lengths = np.array([len(x) if x.is_valid else 0 for x in column] if column.null_count else np.diff(column.offsets))
    valid = ~np.asarray(column.is_null()) if column.null_count else np.ones(len(column), dtype=bool)
    flat = column.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    owner = np.repeat(np.arange(len(column)), lengths)
    valid[owner[~np.isfinite(values)]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), max(int(lengths.max(initial=0)), width or 0)))
    out[owner, place] = values
    return np.flatnonzero(valid), out[valid]
