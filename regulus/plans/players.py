"""Player tables that are kept current: the player dimension, and each player's first choices."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import as_date, calendar_day
from regulus.operators.firsts import first_state
from regulus.operators.upsert import read_current, upsert
from regulus.plans import defaults
from regulus.session import run_folder
from regulus.sources.tables import read_table

DIMENSION_COLUMNS = ("profile_id", "registration_date", "first_deposit_date", "last_activity_date")


def player_days(cashier: DataFrame, casino_kpi: DataFrame, sportsbook_kpi: DataFrame, upto: dt.date) -> DataFrame:
    """Per player, the first day with a deposit and the last with any activity, from rows dated up to a day."""

    def days(rows: DataFrame, deposited) -> DataFrame:
        dated = rows.where(F.col("profile_id").isNotNull()).withColumn("_day", calendar_day("summary_date"))
        # Per table first: busy accounts shrink before anything is shuffled.
        return dated.where(F.col("_day") <= F.lit(upto)).groupBy("profile_id").agg(
            F.min(F.when(deposited, F.col("_day"))).alias("_first"), F.max("_day").alias("_last")
        )

    played = days(casino_kpi, F.lit(False)).unionByName(days(sportsbook_kpi, F.lit(False)))
    return (
        days(cashier, F.col("deposit_amt") > 0)
        .unionByName(played)
        .groupBy("profile_id")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )


def refreshed(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """The dimension with newer dates and missing players taken in, and what ``change`` each row had."""
    stored = dimension.select(*DIMENSION_COLUMNS, F.lit(True).alias("_stored"))
    first, last = F.least("first_deposit_date", "_first"), F.greatest("last_activity_date", "_last")
    same = first.eqNullSafe(F.col("first_deposit_date")) & last.eqNullSafe(F.col("last_activity_date"))
    return stored.join(days, "profile_id", "full").select(
        "profile_id",
        "registration_date",
        first.alias("first_deposit_date"),
        last.alias("last_activity_date"),
        F.when(F.col("_stored").isNull(), "new").when(same, "same").otherwise("changed").alias("change"),
    )


def player_dimension_refresh(
    spark: SparkSession, source: str, upto: dt.date | str = defaults.REPORT_DATE, table: str | None = None
) -> DataFrame:
    """Bring the player dimension up to date with ledger and play through a day.

    ``table`` is the maintained dimension; its first refresh starts from the
    source's. Dates only ever widen, so older ones than the ledger reaches are
    kept and a second refresh changes nothing. Returns every player with what changed.
    """
    work = run_folder(spark, "player_dimension_refresh")
    table = table or f"{work}/player_dim"
    dimension = read_current(spark, table)
    if dimension is None:
        dimension = upsert(spark, table, read_table(spark, source, "player_dim").select(*DIMENSION_COLUMNS), ["profile_id"])
    days = player_days(*[read_table(spark, source, name) for name in ("cashier", "casino_kpi", "sportsbook_kpi")], as_date(upto))
    refreshed(dimension, days).write.parquet(f"{work}/refreshed")
    result = spark.read.parquet(f"{work}/refreshed")
    upsert(spark, table, result.where("change != 'same'").select(*DIMENSION_COLUMNS), ["profile_id"])
    return result


FIRST_CHOICES = {
    # state: (source table, order column and its type, value column, names of the two result columns)
    "game": ("casino_kpi", "summary_date", "date", "game_name", "first_game", "first_game_date"),
    "method": ("cashier", "summary_date", "date", "payment_method", "first_method", "first_method_date"),
    "bet": ("bet", "created", "timestamp_ntz", "bet_type", "first_bet_type", "first_bet_time"),
}


def merge_first_choices(spark: SparkSession, table: str, batch: dict[str, DataFrame]) -> DataFrame:
    """Take new rows of any of the three sources (by table name) into the stored first choices."""
    none = {state: F.lit(None).cast(f"struct<at:{kind},value:string>").alias(state) for state, (_, _, kind, *_) in FIRST_CHOICES.items()}
    states = []
    for state, (name, order, _, value, _, _) in FIRST_CHOICES.items():
        if name in batch:
            players = batch[name].where(F.col("profile_id").isNotNull()).groupBy("profile_id")
            first = players.agg(first_state(order, value).alias("_first"))
            states.append(first.select("profile_id", *[F.col("_first").alias(s) if s == state else none[s] for s in none]))
    earliest = [F.min(state).alias(state) for state in FIRST_CHOICES]
    together = reduce(DataFrame.unionByName, states).groupBy("profile_id").agg(*earliest)
    return upsert(spark, table, together, ["profile_id"], combine=earliest)


def first_choices_per_player(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Each player's first casino game, payment method and bet type, merged into a stored table."""
    table = table or f"{run_folder(spark, 'first_choices')}/first_choices"
    merged = merge_first_choices(spark, table, {name: read_table(spark, source, name) for name, *_ in FIRST_CHOICES.values()})
    columns = []
    for state, (*_, value, at) in FIRST_CHOICES.items():
        columns += [F.col(f"{state}.value").alias(value), F.col(f"{state}.at").alias(at)]
    return merged.select("profile_id", *columns)
