"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quire.session import new_work_dir, ship_package_code

ship_package_code()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once below ``spark.checkpoint.dir`` and read from there.

    Later steps then depend on files that every executor can read, not on
    shuffle files of executors that may be lost, and the planner knows the
    table's size.
    """
    path = f"{new_work_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fetched(rows: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table of bounded size, on the driver."""
    found = rows.toArrow()
    return {name: found[name].to_numpy() for name in found.column_names}


#: Leading bits of a value that its place in a bit table stands for.
TABLE_BITS = 26


def bit_table(values: DataFrame, column: str) -> np.ndarray:
    """A bit for each beginning of the 64-bit values in a column: 8 MB, however many values there are."""
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - TABLE_BITS}) & 63 as int))")
    words = fetched(values.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")))
    bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    bits[words["at"]] = words["bits"]
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a bit table's column may hold each value; true for all that it does hold."""
    slot = values >> np.uint64(64 - TABLE_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def nullable(schema: StructType) -> StructType:
    """The schema with every column nullable, as rows that Python makes may need."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema])
