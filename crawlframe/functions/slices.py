"""Row functions over Arrow batches, applied to a small slice of rows at a time.

Spark hands a Python worker up to 10,000 rows at once. What a function makes of
a page or a sitemap takes many times its size as Python objects, so a worker
holds those of one slice only and passes each slice on before it reads the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.types import DataType

# A slice ends with the row that brings its text to this size, or at this number of rows.
SLICE_BYTES = 1024 * 1024
SLICE_ROWS = 1_000


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive slices of a string or binary column."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(column).to_pylist(), 1):
        size += length or 0
        if size >= SLICE_BYTES or end - start >= SLICE_ROWS or end == len(column):
            yield start, end - start
            start, size = end, 0


def map_rows(function: Callable, result: DataType, batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """``function`` of each row of ``batches``, in order; the last column holds the long values that slices are cut by."""
    from pyspark.sql.pandas.types import to_arrow_type

    arrow_type = to_arrow_type(result)
    for columns in batches:
        for start, length in _slices(columns[-1]):
            rows = zip(*(column.slice(start, length).to_pylist() for column in columns), strict=True)
            yield pa.array([function(*row) for row in rows], type=arrow_type)
        del columns  # before the next batch is read


# Ship this module's code inside the UDFs, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
