"""Copy the source tables into day-partitioned snapshot tables, incrementally and restartably.

Tables with a load time take only rows loaded after the high-water mark of
the loads already committed. Each run writes its rows under a load id
derived from that mark, with dynamic partition overwrite, and commits the
load (table, load id, new mark) only afterwards. A run that stops part-way
leaves an uncommitted load id; the rerun derives the same id and rewrites
those partitions, so no row is copied twice. Tables without a load time are
copied whole and replace the previous copy. Readers count committed loads
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.functions.dates import calendar_day
from regulus.operators.upsert import read_or_empty, table_exists
from regulus.session import run_folder
from regulus.sources.tables import TableReader, parquet_reader

# Partition day of each source table (None: unpartitioned).
PARTITION_DAY = {
    "casino_kpi": lambda: F.col("summary_date"),
    "sportsbook_kpi": lambda: calendar_day("summary_date"),
    "cashier": lambda: F.col("summary_date"),
    "bet": lambda: calendar_day("created"),
    "player_dim": lambda: calendar_day("registration_date"),
    "bet_slip": None,
    "player_profile": None,
}
EXTRACTED = tuple(PARTITION_DAY)

LOADS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("high_water", T.TimestampType()),
    ]
)


def _snapshot_rows(name: str, df: DataFrame) -> DataFrame:
    day = PARTITION_DAY[name]
    out = df
    if name == "sportsbook_kpi":
        out = out.withColumn("summary_day", calendar_day("summary_date"))
    part = day() if day is not None else F.lit(None).cast("date")
    return out.withColumn("partition_date", part)


def extract_table(spark: SparkSession, reader: TableReader, name: str, target: str) -> None:
    source = reader(name)
    path = f"{target}/{name}"
    loads_path = f"{target}/_loads"
    if "loaded_at" not in source.columns:
        rows = _snapshot_rows(name, source).hint("rebalance", "partition_date")
        # The whole table is replaced: a row whose day changed must not stay in its old partition.
        whole = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        whole.partitionBy("partition_date").parquet(path)
        return
    committed = read_or_empty(spark, loads_path, LOADS).where(F.col("table_name") == name)
    mark = committed.agg(F.max("high_water")).first()[0]
    new = source if mark is None else source.where(F.col("loaded_at") > F.lit(mark))
    high = new.agg(F.max("loaded_at")).first()[0]
    if high is None:
        return
    load_id = "initial" if mark is None else mark.strftime("%Y%m%dT%H%M%S%f")
    rows = _snapshot_rows(name, new).withColumn("load_id", F.lit(load_id))
    (
        rows.where(F.col("loaded_at") <= F.lit(high))
        .hint("rebalance", "partition_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("partition_date", "load_id")
        .parquet(path)
    )
    spark.createDataFrame([(name, load_id, high)], LOADS).write.mode("append").parquet(loads_path)


def committed_snapshot(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The snapshot of ``name``: every committed load (or the whole copy for tables without loads)."""
    snap = spark.read.parquet(f"{target}/{name}")
    if "load_id" not in snap.columns:
        return snap
    loads = read_or_empty(spark, f"{target}/_loads", LOADS).where(F.col("table_name") == name)
    return snap.join(F.broadcast(loads.select("load_id").distinct()), "load_id", "left_semi")


def snapshot_counts(spark: SparkSession, target: str) -> DataFrame:
    frames = []
    for name in EXTRACTED:
        if not table_exists(spark, f"{target}/{name}"):
            continue
        frames.append(
            committed_snapshot(spark, target, name)
            .groupBy("partition_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "partition_date", "rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_extract(spark: SparkSession, reader: TableReader, target: str) -> DataFrame:
    """Copy the seven source tables into ``target``; returns rows per table and partition day."""
    for name in EXTRACTED:
        extract_table(spark, reader, name, target)
    return snapshot_counts(spark, target)


def source_snapshot_extract(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Extract the Parquet source folder into day-partitioned snapshots under ``target``.

    For a relational store, pass a reader from
    :func:`regulus.sources.tables.jdbc_reader` to :func:`snapshot_extract`.
    """
    target = target or f"{run_folder(spark, 'source_snapshot_extract')}/snapshots"
    return snapshot_extract(spark, parquet_reader(spark, source), target)
