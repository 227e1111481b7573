"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eddy.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Used for results that several later steps read: they are computed once,
    and a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    return [n + "_" * next(i for i in range(len(taken) + 1) if n.lower() + "_" * i not in taken) for n in names]


def whole_text(name: str = "text") -> Column:
    """The text column, null read as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, rows: int = 256) -> DataFrame:
    """Call ``fn`` with the columns of a few rows at a time, as lists, and return the tuples it yields.

    Working in small slices keeps the Python objects of very long texts few
    at any moment.
    """
    fields = StructType.fromDDL(schema).fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = list(fn(*(c.to_pylist() for c in batch.slice(start, rows).columns)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), types)], names=names)

    return df.mapInArrow(run, schema)
