"""Helpers shared by the document operators: stored intermediates and Arrow passes over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from speechlens.session import new_work_dir

# Texts are turned into Python strings this many rows at a time, so that an
# Arrow batch of long documents is never held twice.
ROWS_AT_ONCE = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and continue from the written copy.

    Branches that read the same intermediate then do not repeat the work
    before it, and a lost executor costs a reread instead of a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame,
    schema: str,
    start: Callable[[], Callable[[pa.RecordBatch], dict[str, Any]]],
    rows_at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """Run a Python function over blocks of rows, partition by partition, without a shuffle.

    ``start`` runs once per task and returns the function that turns a block
    into the output columns (a list or array each).
    """
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                out = function(batch.slice(at, rows_at_once))
                columns = [c if isinstance(c := out[f.name], pa.Array) else pa.array(c, f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, fields)


def add_columns(df: DataFrame, new: str, start: Callable[[], Callable[[pa.RecordBatch], dict[str, Any]]]) -> DataFrame:
    """``map_rows`` that keeps every row with its columns and adds those of the schema ``new``.

    A column of ``df`` with the name of a new one is replaced.
    """
    names = {f.name for f in _parse_datatype_string(new)}
    kept = [f for f in df.schema if f.name not in names]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [new])

    def begin():
        function = start()
        return lambda rows: {f.name: rows[f.name] for f in kept} | function(rows)

    return map_rows(df, fields, begin)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``. A null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
