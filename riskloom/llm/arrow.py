"""Add columns computed in Python from one column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows turned into Python objects at once.
ROWS_AT_ONCE = 256


def add_columns(df: DataFrame, source: str, new: str, make: Callable[[], Callable[[list], list[tuple]]],
                keep: list[str] | None = None, as_bytes: bool = False) -> DataFrame:
    """``df`` (or its columns ``keep``) with the columns that the DDL ``new`` names.

    ``make`` runs once in each task and returns a function from the values of
    ``source`` to one tuple of new values per row.  New columns replace input
    columns of the same name, whatever their case.
    """
    fields = StructType.fromDDL(new).fields
    taken = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([df.schema[c] for c in kept] + fields)
    types = to_arrow_schema(StructType(fields)).types

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = part.column(source)
                rows = compute((values.cast(pa.large_binary()) if as_bytes else values).to_pylist())
                made = [pa.array(list(column), type=t) for column, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], schema.names)

    return df.select(*dict.fromkeys([*kept, source])).mapInArrow(run, schema)
