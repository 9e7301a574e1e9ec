"""Run a function over the text of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Functions over texts hold arrays of about 100 to 200 times this size, in each of an executor's Python workers.
CHUNK_BYTES = 1 << 18


def text_buffers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets, from 0; a null is an empty text."""
    text = text.cast(pa.large_binary())
    if text.null_count:
        text = text.fill_null(b"")
    if not len(text):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2], np.uint8) if text.buffers()[2] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of ``column``; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    ends = text_buffers(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    table: DataFrame, column: str, added: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``table`` with the columns of the DDL ``added``, computed from ``column``.

    ``start`` runs once in each task and returns the function that takes a chunk of
    texts and gives one array per added column. Columns of the same name are replaced.
    """
    new = StructType.fromDDL(added)
    taken = {n.lower() for n in new.names}
    old = [f for f in table.schema if f.name.lower() not in taken]
    names = [f.name for f in old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in chunks(batch, column):
                made = function(part.column(column))
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, names=names + new.names)

    return table.mapInArrow(run, StructType(old + list(new)))
