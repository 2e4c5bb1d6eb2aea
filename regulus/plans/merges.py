"""Incremental maintenance of report tables: merge new loads instead of recomputing history.

Casino summary: the pending load batches (distinct ``loaded_at`` values not
yet merged) are applied in one merge. It finds the (day, game) groups the
loads touch, recomputes exactly those from all their rows, and upserts them.
The values are absolute, so neither a replayed load nor one that arrives out
of order can spoil them; merged loads and the days each changed are recorded.

Balance snapshot: one closing snapshot per day holds, per (player, method),
deposits and withdrawals through that day, and the load time up to which rows
were counted. The next call starts from the stored snapshot of the day before
its first day and reads only ledger rows that are dated or loaded later. Every
such row is tagged with the one merge that takes it in, and the per-day deltas
are summed in a single aggregation. Each day's merge then reads only the
previous snapshot and its own delta, and rerunning a day rewrites the same
snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.functions.dates import as_date, day_range
from regulus.functions.money import zero_if_null
from regulus.operators.upsert import read_current, read_or_empty, table_exists, upsert
from regulus.plans import defaults
from regulus.plans.casino import SUMMARY_COLUMNS, summarize_casino
from regulus.plans.ledger import PAIR
from regulus.schemas import BALANCE, MONEY_SUM
from regulus.session import run_folder
from regulus.sources.tables import read_table

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("merge_step", T.IntegerType()),
    ]
)
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("summary_date", T.DateType()),
    ]
)


def pending_loads(spark: SparkSession, casino_kpi: DataFrame, root: str) -> DataFrame:
    """Load batches of the source not yet recorded as merged."""
    loads = casino_kpi.select("loaded_at").distinct()
    merged = read_or_empty(spark, f"{root}/merged_loads", LOADS_SCHEMA).select("loaded_at")
    return loads.join(merged, "loaded_at", "left_anti")


def merge_casino_loads(
    spark: SparkSession, casino_kpi: DataFrame, root: str, loads: list[dt.datetime], step: int
) -> None:
    """Merge the loads with these load times into the summary table under ``root``."""
    batch = casino_kpi.where(F.col("loaded_at").isin(loads))
    dated = batch.where(F.col("summary_date").isNotNull())
    touched = dated.select("summary_date", "game_name").distinct()
    # The touched days (one row per calendar day) become a literal filter, so
    # the scan skips row groups, or partitions, of days the loads left alone.
    days = [r.summary_date for r in touched.select("summary_date").distinct().collect()]
    rows = casino_kpi.where(F.col("summary_date").isin(days)).alias("r").join(
        touched.alias("t"),
        (F.col("r.summary_date") == F.col("t.summary_date"))
        & F.col("r.game_name").eqNullSafe(F.col("t.game_name")),
        "left_semi",
    )
    upsert(
        spark,
        f"{root}/casino_summary",
        summarize_casino(rows).select(*SUMMARY_COLUMNS),
        ["summary_date", "game_name"],
        partition_col="summary_date",
    )
    dated.select("loaded_at", "summary_date").distinct().write.mode("append").parquet(f"{root}/changed_days")
    merged = batch.select("loaded_at").distinct().withColumn("merge_step", F.lit(step).cast("int"))
    merged.write.mode("append").parquet(f"{root}/merged_loads")


def casino_summary_incremental_merge(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Bring the per-day, per-game casino summary up to date with all pending loads; returns the table."""
    root = root or run_folder(spark, "casino_summary_merge")
    casino_kpi = read_table(spark, source, "casino_kpi")
    # One row per nightly load.
    loads = [r.loaded_at for r in pending_loads(spark, casino_kpi, root).collect()]
    if loads:
        done = read_or_empty(spark, f"{root}/merged_loads", LOADS_SCHEMA).agg(F.max("merge_step")).first()[0] or 0
        merge_casino_loads(spark, casino_kpi, root, loads, done + 1)
    table = read_current(spark, f"{root}/casino_summary")
    return (summarize_casino(casino_kpi.limit(0)) if table is None else table).select(*SUMMARY_COLUMNS)


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("deposits", MONEY_SUM),
        T.StructField("withdrawals", MONEY_SUM),
        T.StructField("counted_to", T.LongType()),
    ]
)


def cutoff_of(day: dt.date) -> dt.datetime:
    """Load time by which a day's rows count in that day's merge: the end of the next day, UTC."""
    return dt.datetime.combine(day + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)


def snapshot_path(root: str, day: dt.date) -> str:
    return f"{root}/balance_snapshot/as_of={day.isoformat()}"


DAY_MICROS = 86_400_000_000

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("_dep", MONEY_SUM),
        T.StructField("_wd", MONEY_SUM),
        T.StructField("merge_day", T.DateType()),
    ]
)


def merge_day_of(first: dt.date, last: dt.date, counted_to: int | None = None) -> Column:
    """The day from ``first`` to ``last`` whose merge takes a ledger row in.

    Day d's merge takes rows dated d loaded by d's cut-off, and late rows of
    earlier days loaded after the previous cut-off and by d's; the first
    merge also takes rows dated before ``first``, and the last takes every
    row loaded so far (a row without a load time included). So a row goes
    to the earliest day, not before its own date or ``first``, whose
    cut-off it meets. Cut-offs are UTC midnights: a row loaded at ``l``
    meets day d's when d >= ceil(l / 1 day) - 2, counted in days since
    1970-01-01. Rows dated after ``last`` belong to no merge (null). Rows
    loaded up to ``counted_to`` (microseconds since 1970) meet every cut-off,
    because the snapshot that the first merge starts from counted such rows.
    """
    dated = F.col("summary_date")
    micros = F.unix_micros(F.col("loaded_at"))
    rest = F.pmod(micros, F.lit(DAY_MICROS))
    whole_days = ((micros - rest) / F.lit(DAY_MICROS)).cast("int")
    ceil_days = whole_days + F.when(rest > 0, 1).otherwise(0)
    in_time_for = F.date_from_unix_date(ceil_days - 2)
    if counted_to is not None:
        in_time_for = F.when(micros <= counted_to, F.lit(first)).otherwise(in_time_for)
    earliest = F.greatest(dated, F.lit(first), in_time_for)
    return (
        F.when(dated > F.lit(last), F.lit(None).cast("date"))
        .when(F.col("loaded_at").isNull() | (earliest > F.lit(last)), F.lit(last))
        .otherwise(earliest)
    )


def balance_deltas(
    cashier: DataFrame, first: dt.date, last: dt.date, path: str, counted_to: int | None = None
) -> None:
    """Per merge day and (player, method): the deposits and withdrawals that merge adds.

    One pass over the ledger tags each row with its merge day and sums them
    in one aggregation (partial sums before the shuffle collapse busy
    accounts); the result is written partitioned by merge day, so each
    day's merge reads only its own partition.
    """
    tagged = cashier.where(F.col("summary_date") <= F.lit(last)).withColumn(
        "merge_day", merge_day_of(first, last, counted_to)
    )
    deltas = tagged.groupBy("merge_day", *PAIR).agg(
        F.sum(zero_if_null("deposit_amt")).cast(MONEY_SUM).alias("_dep"),
        F.sum(zero_if_null("withdrawal_amt")).cast(MONEY_SUM).alias("_wd"),
    )
    deltas.select(*[f.name for f in DELTA_SCHEMA.fields]).write.mode("overwrite").partitionBy("merge_day").parquet(path)


def merge_balance_day(
    spark: SparkSession,
    deltas_path: str,
    root: str,
    day: dt.date,
    previous_day: dt.date | None,
    counted_to: int | None,
) -> DataFrame:
    """Write the closing snapshot for ``day`` from the one for the previous day and the day's delta.

    The merge is an upsert by (player, method): a keyed full outer join of
    the previous snapshot with the day's per-pair totals. Rerunning a day
    rewrites the same snapshot, so a replay never counts a row twice.
    """
    delta = (
        spark.read.schema(DELTA_SCHEMA)
        .parquet(deltas_path)
        .where(F.col("merge_day") == F.lit(day))
        .drop("merge_day")
    )
    if previous_day is None:
        previous = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    else:
        previous = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path(root, previous_day))
    same = F.col("p.profile_id").eqNullSafe(F.col("d.profile_id")) & F.col("p.payment_method").eqNullSafe(
        F.col("d.payment_method")
    )
    merged = previous.alias("p").join(delta.alias("d"), same, "full").select(
        *[F.coalesce(F.col(f"p.{k}"), F.col(f"d.{k}")).alias(k) for k in PAIR],
        (F.coalesce(F.col("p.deposits"), F.lit(0)) + F.coalesce(F.col("d._dep"), F.lit(0))).cast(MONEY_SUM).alias("deposits"),
        (F.coalesce(F.col("p.withdrawals"), F.lit(0)) + F.coalesce(F.col("d._wd"), F.lit(0))).cast(MONEY_SUM).alias("withdrawals"),
        F.lit(counted_to).cast("bigint").alias("counted_to"),
    )
    path = snapshot_path(root, day)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def stored_mark(spark: SparkSession, root: str, day: dt.date) -> int | None:
    """Load time, in microseconds since 1970, up to which the day's stored snapshot counts; null without one."""
    path = snapshot_path(root, day)
    if not table_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).agg(F.max("counted_to")).first()[0]


def balance_snapshot_merge(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.REPORT_DATE - dt.timedelta(days=5),
    last: dt.date | str = defaults.REPORT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Daily closing balances per pair, merged day by day from ``first`` to ``last``.

    The first merge starts from the snapshot that an earlier call left under
    ``root`` for the day before ``first``, and reads only rows dated or loaded
    after it. Without one it takes in everything dated before ``first``. The
    last merge takes every row loaded so far, so the final snapshot equals the
    balances as of ``last``. Each day's snapshot stays under
    ``balance_snapshot/as_of=<day>``.
    """
    start, end = as_date(first), as_date(last)
    root = root or run_folder(spark, "balance_snapshot_merge")
    cashier = read_table(spark, source, "cashier").where(F.col("summary_date").isNotNull())
    deltas_path = f"{root}/balance_deltas/{start.isoformat()}_{end.isoformat()}"
    newest = cashier.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    before = start - dt.timedelta(days=1)
    mark = stored_mark(spark, root, before)
    previous_day = None
    if mark is not None:
        previous_day = before
        loaded_later = F.col("loaded_at") > F.timestamp_micros(F.lit(mark))
        cashier = cashier.where((F.col("summary_date") > F.lit(before)) | loaded_later)
    balance_deltas(cashier, start, end, deltas_path, mark)
    snap = None
    for day in day_range(start, end):
        cutoff = int(cutoff_of(day).timestamp()) * 1_000_000
        counted_to = newest if day == end or newest is None else min(max(cutoff, mark or cutoff), newest)
        snap = merge_balance_day(spark, deltas_path, root, day, previous_day, counted_to)
        previous_day = day
    return snap.select(
        *PAIR,
        "deposits",
        "withdrawals",
        (F.col("deposits") - F.col("withdrawals")).cast(BALANCE).alias("balance"),
    )
