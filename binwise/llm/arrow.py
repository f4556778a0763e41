"""Adding computed columns to text rows in Arrow batches.

The rows keep their partitions: nothing is shuffled, and a task holds one slice
of a batch as Python strings at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows turned into Python strings at once.
SLICE_ROWS = 1000

TextFunction = Callable[[list], list[list]]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if the table has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name = "_" + name
    return name


def add_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                     make: Callable[[], TextFunction]) -> DataFrame:
    """``df`` plus ``fields``, computed from the texts of ``text_col``.

    ``make`` runs once per task and returns the function that maps a list of
    texts (None for null) to one list of values per field.  An input column
    that has the name of a new field is replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in names or c == text_col]
    base = df.select(*[df[c] for c in kept])
    drop_text = text_col.lower() in names
    out = T.StructType([f for f in base.schema.fields if not (drop_text and f.name == text_col)] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                at = part.schema.get_field_index(text_col)
                new = function(part.column(at).to_pylist())
                arrays = [c for i, c in enumerate(part.columns) if not (drop_text and i == at)]
                arrays += [pa.array(values, type=_arrow(f.dataType)) for f, values in zip(fields, new)]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return base.mapInArrow(run, out)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
