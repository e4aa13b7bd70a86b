"""Running per-row Python over Arrow batches without touching the key column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

#: Rows sent to a Python worker at once. Spark's default of 10,000 takes much memory where texts are long.
ROWS_PER_BATCH = 1_000

#: Rows turned into Python objects at once, so that a batch of very long texts stays small.
SLICE = 256


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def record_batch(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    """A batch of ``rows`` with one value per field."""
    columns = zip(*rows) if rows else ([] for _ in fields)
    arrays = [pa.array(list(c), ARROW_TYPES[kind]) for c, kind in zip(columns, fields.values())]
    return pa.RecordBatch.from_arrays(arrays, list(fields))


def map_column(
    df: DataFrame, keys: list[str], column: str, build: Callable[[], Callable[[list], list[tuple]]], fields: dict[str, str]
) -> DataFrame:
    """One output row per row of ``df``: its ``keys`` as they are, then what the function from ``build`` makes of ``column``.

    That function takes some hundred values and gives a tuple for each. ``build`` runs once per task, so it can load a model. Other columns of ``df`` are never read.
    """
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in keys}
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    def run(batches):
        convert = build()
        for batch in slices(batches):
            made = record_batch(convert(batch.column(len(keys)).to_pylist()), fields)
            yield pa.RecordBatch.from_arrays(batch.columns[: len(keys)] + made.columns, keys + list(fields))

    return df.select(*keys, F.col(column).alias("_value")).mapInArrow(run, ddl({k: kinds[k] for k in keys} | fields))
