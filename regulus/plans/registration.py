"""Player registration report and registration analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import as_date, between_days, calendar_day
from regulus.functions.text import phone_country
from regulus.plans import defaults
from regulus.sources.tables import read_table

REGISTRATION_COLUMNS = ("player_id", "trans_date_time", "phone_number", "phone_country")


def registrations_between(
    player_dim: DataFrame, player_profile: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Players registered from ``first`` to ``last`` with their stored phone number.

    The day filter is a half-open timestamp range, pushed into the scan. The
    profile side is unique per player, so the left join keeps one row per
    registration and players without a profile keep null phone columns.
    """
    new_players = player_dim.where(between_days("registration_date", first, last)).select(
        "profile_id", "registration_date"
    )
    phones = player_profile.select("profile_id", "msisdn")
    joined = new_players.join(phones, "profile_id", "left")
    return joined.select(
        F.col("profile_id").alias("player_id"),
        F.col("registration_date").alias("trans_date_time"),
        F.col("msisdn").alias("phone_number"),
        phone_country(F.col("msisdn")).alias("phone_country"),
    )


def player_registration_table(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Registration report table for one day, without delivering documents."""
    day = as_date(report_date)
    return registrations_between(
        read_table(spark, source, "player_dim"), read_table(spark, source, "player_profile"), day, day
    )


def registrations_by_day(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.PERIOD_START,
    last: dt.date | str = defaults.PERIOD_END,
) -> DataFrame:
    """New registrations per day and phone country prefix over a range."""
    rows = registrations_between(
        read_table(spark, source, "player_dim"),
        read_table(spark, source, "player_profile"),
        as_date(first),
        as_date(last),
    )
    return rows.groupBy(
        calendar_day("trans_date_time").alias("registration_day"), "phone_country"
    ).agg(F.count(F.lit(1)).alias("players"))


def first_deposit_lags(player_dim: DataFrame, cashier: DataFrame) -> DataFrame:
    players = player_dim.where(F.col("registration_date").isNotNull()).select(
        "profile_id",
        F.trunc(calendar_day("registration_date"), "month").alias("month"),
        calendar_day("registration_date").alias("reg_day"),
    )
    firsts = (
        cashier.where(F.col("deposit_amt") > 0)
        .groupBy("profile_id")
        .agg(F.min("summary_date").alias("first_deposit"))
    )
    joined = players.join(firsts, "profile_id", "left")
    lag = F.datediff("first_deposit", "reg_day")

    def within(days: int) -> F.Column:
        return F.count(F.when(lag.between(0, days), True))

    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("registrations"),
        within(1).alias("within_1d"),
        within(7).alias("within_7d"),
        within(30).alias("within_30d"),
        F.count(F.when(F.col("first_deposit").isNull(), True)).alias("never"),
    )


def registration_to_first_deposit(spark: SparkSession, source: str) -> DataFrame:
    """Per registration month, players making a first deposit within 1, 7 and 30 days."""
    return first_deposit_lags(read_table(spark, source, "player_dim"), read_table(spark, source, "cashier"))


def duplicate_phones(player_profile: DataFrame) -> DataFrame:
    from regulus.functions.text import phone_key

    keyed = player_profile.select("profile_id", phone_key(F.col("msisdn")).alias("phone_key")).where(
        F.col("phone_key").isNotNull() & (F.length("phone_key") > 0)
    )
    ids = keyed.groupBy("phone_key").agg(
        F.count_distinct("profile_id").alias("player_count"),
        F.array_sort(F.collect_set("profile_id")).alias("profile_ids"),
    )
    return ids.where(F.col("player_count") >= 2)


def duplicate_phone_players(spark: SparkSession, source: str) -> DataFrame:
    """Phone numbers held by more than one player: a multi-account signal.

    Each key collects only its own distinct players. A number shared by a
    very large crowd is itself the finding, and its list is the result.
    """
    return duplicate_phones(read_table(spark, source, "player_profile"))
