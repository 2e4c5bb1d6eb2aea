"""Scan source tables with their declared schemas.

Sources are Parquet folders (one ``<name>.parquet`` per table under a source
directory) or a relational store read over JDBC in parallel key ranges. Both
paths end in :func:`conform`, which selects the declared columns and casts
them, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column."""


TableReader = Callable[[str], DataFrame]


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types.

    A missing column raises :class:`SchemaMismatch`; a value that cannot be
    cast raises when the rows are read (ANSI casts).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared column(s) {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet source folder ``source``."""
    schema = SOURCE_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(source, name)), schema, name)


def parquet_reader(spark: SparkSession, source: str) -> TableReader:
    """A reader of named tables from one Parquet source folder."""
    return lambda name: read_table(spark, source, name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC with the declared schema of ``name``.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` parallel range queries between the bounds; filters and
    column selections on the result are pushed into the remote SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned JDBC reads need lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), SOURCE_SCHEMAS[name], name)


def jdbc_reader(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
    properties: Mapping[str, str] | None = None,
) -> TableReader:
    """A reader of named tables from a relational store.

    ``tables`` maps logical names to remote table names; ``partitioning`` maps
    logical names to ``(column, lower, upper, partitions)`` for parallel reads.
    """
    partitioning = partitioning or {}

    def read(name: str) -> DataFrame:
        column, lower, upper, parts = partitioning.get(name, (None, None, None, 1))
        return read_jdbc_table(
            spark, url, tables[name], name, column, lower, upper, parts, properties
        )

    return read
