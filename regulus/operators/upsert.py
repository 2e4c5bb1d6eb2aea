"""Tables that are updated by key, one version after the other.

A table is a folder. Its rows lie in parts: one per value of a partition column,
or a fixed number of key buckets. An update reads and rewrites only the parts it
touches, into a new data folder. Then a small version file names the folder of
every part. Readers take the newest version file, which appears whole or not at
all. So a writer that stops part-way leaves the table as it was, and one that
runs beside another fails instead of undoing the other's work.

Running totals need no such rewriting: what each batch adds becomes a part of its own,
and readers total the parts by key.

Data folders of earlier versions stay until the table's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.operators.files import list_names, read_bytes, write_bytes
from regulus.session import shared_folder

PART = "_part"
#: Parts of a table without a partition column. The number is fixed when the table is first written.
BUCKETS = 16
#: Batches that a table of running totals keeps apart. The next one is merged with them into one part.
BATCHES = 16


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _newest(path: str) -> tuple[int, dict]:
    """Number and content of the newest version; 0 for a table that was never written."""
    numbers = [int(name[:-5]) for name in list_names(f"{path}/_versions") if name.endswith(".json")]
    if not numbers:
        return 0, {"schema": None, "buckets": None, "parts": {}}
    return max(numbers), json.loads(read_bytes(f"{path}/_versions/{max(numbers):08d}.json"))


def _read_parts(spark: SparkSession, path: str, version: dict, parts: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(version["schema"])
    folders = [f"{path}/{version['parts'][part]}" for part in parts if part in version["parts"]]
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return _totalled(rows, version["totals"]) if version.get("totals") and len(folders) > 1 else rows


def _totalled(rows: DataFrame, totals: dict[str, str]) -> DataFrame:
    """One row per key, in the types the columns have. The columns without a total are the key."""
    keys = [name for name in rows.columns if name not in totals]
    found = [F.expr(f"{how}(`{name}`)").cast(rows.schema[name].dataType).alias(name) for name, how in totals.items()]
    return rows.groupBy(*keys).agg(*found).select(*rows.columns)


def read_current(spark: SparkSession, path: str, partitions: list | None = None) -> DataFrame | None:
    """The newest version of a table, or None before its first. ``partitions`` limits it to these partition values."""
    number, version = _newest(path)
    if not number:
        return None
    parts = list(version["parts"]) if partitions is None else [_part_name(value) for value in partitions]
    return _read_parts(spark, path, version, parts)


def _part_name(value) -> str:
    return "none" if value is None else str(value)


def _same_key(keys: list[str]):
    return reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys])


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    partition_col: str | None = None,
    combine: list[Column] | None = None,
    batch: tuple[str, int] | None = None,
) -> DataFrame:
    """Replace rows of the table at ``path`` whose ``keys`` appear in ``updates``; add the rest.

    With ``combine``, old and new rows of a key become one row of these
    aggregates instead. Keys compare null-safely (a null key is a key like any
    other). ``partition_col`` is a date or a number; its values name the parts.
    ``batch``, the id of a stream and the number of its batch, makes sums safe to
    repeat: a batch that the table has already changes nothing, and a stream that
    starts anew starts the table anew. Returns the table as it is after the merge.
    """
    shared_folder(spark)
    columns = updates.columns
    number, version = _newest(path)
    last = version.get("batch")
    if batch and last:
        if last[0] != batch[0]:
            version = version | {"parts": {}}
        elif batch[1] <= last[1]:
            return _read_parts(spark, path, version, list(version["parts"]))
    buckets = version["buckets"] or BUCKETS
    if partition_col is not None:
        part = F.coalesce(F.col(partition_col).cast("string"), F.lit("none"))
    else:
        part = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
    # Read several times below, and perhaps derived from the table itself.
    updates = updates.withColumn(PART, part).checkpoint()
    # One value per day or bucket.
    touched = [row[0] for row in updates.select(PART).distinct().collect()]
    merged = updates
    if any(name in version["parts"] for name in touched):
        current = _read_parts(spark, path, version, touched).select(*columns).withColumn(PART, part)
        if combine is None:
            current = current.alias("o").join(updates.alias("u"), _same_key(keys), "left_anti").select("o.*")
        merged = current.unionByName(updates)
    if combine is not None:
        merged = merged.groupBy(PART, *keys).agg(*combine).select(*columns, PART)
    data = f"_data/{uuid.uuid4().hex}"
    if touched:
        merged.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/{data}")
    version = {
        "schema": merged.drop(PART).schema.jsonValue(),
        "buckets": buckets,
        "parts": version["parts"] | {name: f"{data}/{PART}={name}" for name in touched},
        "batch": batch or last,
    }
    write_bytes(f"{path}/_versions/{number + 1:08d}.json", json.dumps(version).encode())
    return _read_parts(spark, path, version, list(version["parts"]))


def add_totals(spark: SparkSession, path: str, added: DataFrame, totals: dict[str, str], batch: tuple[str, int]) -> None:
    """Add a batch's rows to the table of running totals at ``path``.

    ``totals`` names the aggregate of each column that is one (``sum``, ``max``); the
    others are the key, which ``added`` has once at most. A batch costs what it adds,
    however large the table is. ``batch`` is as in :func:`upsert`.
    """
    number, version = _newest(path)
    last, parts = version.get("batch"), version["parts"]
    if last and last[0] != batch[0]:
        parts = {}
    elif last and batch[1] <= last[1]:
        return
    if len(parts) >= BATCHES:
        added = _totalled(_read_parts(spark, path, version | {"totals": None}, list(parts)).unionByName(added), totals)
        parts = {}
    data = f"_data/{uuid.uuid4().hex}"
    added.write.parquet(f"{path}/{data}")
    version = {"schema": added.schema.jsonValue(), "buckets": None, "parts": parts | {str(batch[1]): data}, "totals": totals, "batch": batch}
    write_bytes(f"{path}/_versions/{number + 1:08d}.json", json.dumps(version).encode())
