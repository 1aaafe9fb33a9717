"""Helpers shared by the corpus operators: intermediate tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of one column handed to a Python function at once.
SLICE_BYTES = 4_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the files are compressed
    and later reads take only the columns they need. The folder comes from
    ``spark.checkpoint.dir``, or from the context where a session sets it there.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_dealt(rows: DataFrame, other: DataFrame, key: str, by: str, parts: int = 32) -> DataFrame:
    """``rows`` joined with ``other``, which has each ``key`` once, where one key may have many of the rows.

    A key's rows are dealt to ``parts`` by a hash of ``by``, and its row of
    ``other`` is repeated for the parts that occur, so no task gets them all.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    return dealt.join(dealt.select(key, "_part").distinct().join(other, key), [key, "_part"]).drop("_part")


def slices(batch: pa.RecordBatch, column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch in which ``column`` takes about ``limit`` bytes; a longer value is a part of its own."""
    rows, first = batch.num_rows, 0
    each = max(1, int(rows * limit / max(1, batch.column(column).nbytes)))
    while first < rows:
        n = min(each, rows - first)
        while n > 1 and batch.column(column).slice(first, n).nbytes > 2 * limit:
            n //= 2
        yield batch.slice(first, n)
        first += n


def replace_column(
    df: DataFrame, old: str, new: StructField, compute: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """``df`` with column ``old`` replaced by ``new``, computed from it batch by batch in Python.

    ``compute`` runs once per task and returns the function for its batches.
    An existing column named like ``new`` is replaced as well.
    """
    rest = [f for f in df.schema.fields if f.name not in (old, new.name)]
    names = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = compute()
        for batch in batches:
            for part in slices(batch, old):
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, values(part.column(old))], names=[*names, new.name])

    source = df.select(*dict.fromkeys([*(f"`{n}`" for n in names), f"`{old}`"]))
    return source.mapInArrow(run, StructType([*rest, new]))
