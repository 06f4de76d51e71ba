"""Slice Arrow batches by byte size, since a Spark batch takes many times more memory as Python objects."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_BYTES = 2 << 20


def slice_batches[Rows: (pa.Array, pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield all rows in order as zero-copy slices of at most ``max_bytes``, unless a single row is larger."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        else:
            yield batch
