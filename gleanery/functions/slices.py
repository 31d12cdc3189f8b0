"""Parse an Arrow batch of documents in slices to limit memory usage."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parsing needs about ten times the slice size in working memory.
_MAX_SLICE_BYTES = 1 << 20


def parse_in_slices(
    parse: Callable[[pa.Array], pa.Array], documents: pa.Array
) -> pa.Array:
    """Apply ``parse`` slice by slice and concatenate. Each slice is at most 1 MiB, excluding its last document."""
    sizes = pc.binary_length(documents).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _MAX_SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(documents)]
    return pa.concat_arrays(
        [parse(documents[start:end]) for start, end in pairwise(boundaries)]
    )
