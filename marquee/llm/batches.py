"""Arrow batches cut to a bounded number of text bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes of a slice at most; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 22


def sliced(batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose text or list ``columns`` hold ``limit`` bytes (or items) at most."""
    for batch in batches:
        held = np.zeros(len(batch) + 1, np.int64)
        for name in columns:
            column = batch[name]
            measure = pc.list_value_length if pa.types.is_list(column.type) or pa.types.is_large_list(column.type) else pc.binary_length
            held[1:] += measure(column).fill_null(0).to_numpy(zero_copy_only=False)
        held = np.cumsum(held)
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(held, held[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
