"""Reading declared input tables and storing results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class StoredDiffers(RuntimeError):
    """A table read back after writing isn't what was written."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or typed differently; extra columns are fine."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, declared: T.StructType | None = None,
               optional: Collection[str] = ()) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema; ``optional`` columns may be absent.

    The file footer is checked against the declaration before any data is read (nothing is
    inferred), then the scan is issued with the declared schema so only the requested
    columns are read and filters push down to Parquet.
    """
    declared = declared or schemas.TABLES[name]
    path = table_path(data_dir, name)
    actual = spark.read.parquet(path).schema
    declared = T.StructType([f for f in declared.fields if f.name in actual.names or f.name not in optional])
    check_schema(actual, declared, name)
    return spark.read.schema(declared).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to a new folder (never the folder a job reads from)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_checked(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df``, read it back and compare; fails with ``StoredDiffers`` when they differ.

    The number of rows and a digest that doesn't depend on their order are observed while they are written, so
    ``df`` is computed once.
    """
    digest = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("digest")]
    written = Observation("written")
    write_table(df.observe(written, *digest), path, partition_by)
    back = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    found = back.agg(*digest).first().asDict()
    if found != written.get:
        raise StoredDiffers(f"{path}: wrote {written.get}, read {found}")
    return back
