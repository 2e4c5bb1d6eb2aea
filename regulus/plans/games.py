"""Casino analytics: game lists, top games, monthly rollups and approximate statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from regulus.functions.dates import calendar_day
from regulus.schemas import MONEY_SUM
from regulus.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketches: two standard
# deviations (1 in 20 estimates) stay well inside a 5% error bound.
APPROX_RSD = 0.01
# Accuracy of the quantile sketch; the rank error is about 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def games_per_day(casino_kpi: DataFrame) -> DataFrame:
    names = casino_kpi.where(F.col("summary_date").isNotNull()).select("summary_date", "game_name").distinct()
    # collect_list skips null names; a day with only null names keeps an empty list.
    out = names.groupBy("summary_date").agg(F.array_sort(F.collect_list("game_name")).alias("_games"))
    return out.select(
        "summary_date",
        F.size("_games").cast("bigint").alias("game_count"),
        F.array_join("_games", ", ").alias("games"),
    )


def game_list_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Per day, the distinct games played, in code point order, joined with ', '."""
    return games_per_day(read_table(spark, source, "casino_kpi"))


def top_games(casino_kpi: DataFrame, top: int = 10) -> DataFrame:
    stakes = (
        casino_kpi.where(F.col("summary_date").isNotNull() & F.col("game_name").isNotNull())
        .groupBy("summary_date", "game_name")
        .agg(F.sum("total_bet_amt").alias("stake_amt"))
        .where(F.col("stake_amt").isNotNull())
    )
    w = Window.partitionBy("summary_date").orderBy(F.col("stake_amt").desc(), F.col("game_name").asc())
    ranked = stakes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "summary_date", F.col("rank").cast("int"), "game_name", F.col("stake_amt").cast(MONEY_SUM)
    )


def top_games_by_stake(spark: SparkSession, source: str) -> DataFrame:
    """The ten casino games with the highest stakes on each day (a top-k report)."""
    return top_games(read_table(spark, source, "casino_kpi"))


def monthly_totals(casino_kpi: DataFrame) -> DataFrame:
    rows = casino_kpi.where(F.col("summary_date").isNotNull()).withColumn(
        "month", F.trunc("summary_date", "month")
    )
    totals = [
        F.count_distinct("profile_id").alias("players"),
        F.sum("total_bet_amt").cast(MONEY_SUM).alias("stake_amt"),
        F.sum("total_payout").cast(MONEY_SUM).alias("base_win_amt"),
        F.sum("withheld_tax_amt").cast(MONEY_SUM).alias("tax_amt"),
        F.sum("ggr").cast(MONEY_SUM).alias("revenue_amt"),
    ]
    level = F.when(F.grouping("game_name") == 0, "game").otherwise("month")
    per_month = rows.groupingSets([["month", "game_name"], ["month"]], "month", "game_name").agg(level.alias("level"), *totals)
    # Without grouping keys, an empty table has a grand total too.
    none = {"level": F.lit("all"), "month": F.lit(None).cast("date"), "game_name": F.lit(None).cast("string")}
    columns = ["level", "month", "game_name", "players", "stake_amt", "base_win_amt", "tax_amt", "revenue_amt"]
    return per_month.select(columns).unionByName(rows.agg(*totals).withColumns(none).select(columns))


def monthly_game_totals(spark: SparkSession, source: str) -> DataFrame:
    """Casino totals per month and game, with month subtotals and a grand total."""
    return monthly_totals(read_table(spark, source, "casino_kpi"))


def approx_players_by_game_month(casino_kpi: DataFrame) -> DataFrame:
    rows = casino_kpi.where(F.col("summary_date").isNotNull())
    return rows.groupBy(F.trunc("summary_date", "month").alias("month"), "game_name").agg(
        F.approx_count_distinct("profile_id", APPROX_RSD).cast("double").alias("players")
    )


def approx_distinct_players_by_game_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct players per game and calendar month (HyperLogLog++)."""
    return approx_players_by_game_month(read_table(spark, source, "casino_kpi"))


def approx_stake_quantiles(casino_kpi: DataFrame) -> DataFrame:
    rows = casino_kpi.where(F.col("total_bet_amt").isNotNull())
    q = F.percentile_approx(
        F.col("total_bet_amt").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    out = rows.groupBy("game_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "game_name", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_stake_quantiles_by_game(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row casino stake per game."""
    return approx_stake_quantiles(read_table(spark, source, "casino_kpi"))


def active_players(casino_kpi: DataFrame, sportsbook_kpi: DataFrame, cashier: DataFrame) -> DataFrame:
    days = (
        casino_kpi.select(F.col("summary_date").alias("activity_day"), "profile_id")
        .unionByName(
            sportsbook_kpi.select(calendar_day("summary_date").alias("activity_day"), "profile_id")
        )
        .unionByName(cashier.select(F.col("summary_date").alias("activity_day"), "profile_id"))
        .where(F.col("activity_day").isNotNull())
    )
    return days.groupBy("activity_day").agg(
        F.approx_count_distinct("profile_id", APPROX_RSD).cast("double").alias("active_players")
    )


def approx_daily_active_players(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct active players per day across casino, sportsbook and payments."""
    return active_players(
        read_table(spark, source, "casino_kpi"),
        read_table(spark, source, "sportsbook_kpi"),
        read_table(spark, source, "cashier"),
    )


def gaming_totals(
    casino_kpi: DataFrame, sportsbook_kpi: DataFrame, cashier: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    zero = F.lit(None).cast("decimal(18,2)")
    measures = ["casino_stake", "casino_win", "sports_stake", "sports_win", "deposits", "withdrawals"]

    def frame(df: DataFrame, day: F.Column, **cols: str) -> DataFrame:
        rows = df.where(day.between(F.lit(first), F.lit(last)) & F.col("profile_id").isNotNull())
        return rows.select(
            "profile_id", *[(F.col(cols[m]) if m in cols else zero).alias(m) for m in measures]
        )

    rows = (
        frame(casino_kpi, F.col("summary_date"), casino_stake="total_bet_amt", casino_win="total_payout")
        .unionByName(
            frame(sportsbook_kpi, calendar_day("summary_date"), sports_stake="total_to", sports_win="total_payout")
        )
        .unionByName(
            frame(cashier, F.col("summary_date"), deposits="deposit_amt", withdrawals="withdrawal_amt")
        )
    )
    return rows.groupBy("profile_id").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY_SUM).alias(m) for m in measures]
    )


def player_gaming_totals(
    spark: SparkSession,
    source: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """Per player over a range: casino and sportsbook stakes and wins, deposits, withdrawals."""
    from regulus.functions.dates import as_date
    from regulus.plans import defaults

    return gaming_totals(
        read_table(spark, source, "casino_kpi"),
        read_table(spark, source, "sportsbook_kpi"),
        read_table(spark, source, "cashier"),
        as_date(first or defaults.PERIOD_START),
        as_date(last or defaults.PERIOD_END),
    )
