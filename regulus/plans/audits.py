"""Source data audits: load counts, consistency breaks, late and future-dated rows.

Each audit is one aggregation per table, unioned; the per-table amount
column is the measure the corresponding report would move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import calendar_day, utc_day
from regulus.schemas import KEY_COLUMNS, MONEY_SUM, SOURCE_SCHEMAS
from regulus.session import run_folder
from regulus.sources.tables import read_table

# Per daily table: the money measure the audits total up.
AUDITED_AMOUNT = {
    "casino_kpi": "total_bet_amt",
    "sportsbook_kpi": "total_to",
    "cashier": "deposit_amt",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        keys = KEY_COLUMNS[name]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        # Exact repeats: group on every column (nulls equal), count groups. File contents go by their digest.
        kinds = dict(df.dtypes)
        short = df.select(*[F.sha2(c, 256).alias(c) if kinds[c] == "binary" else F.col(c) for c in df.columns])
        grouped = short.groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_n"), F.max(null_key).alias("_null_key")
        )
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("null_key_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "null_key_rows")
        )
    return _union(frames)


def source_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Row counts, exact repeats and rows missing a key column per source table.

    Tables are read with their declared schemas; a missing or uncastable
    column fails the job. The audit is written under the shared folder and
    returned as written.
    """
    path = run_folder(spark, "source_load_audit")
    load_audit({name: read_table(spark, source, name) for name in SOURCE_SCHEMAS}).write.parquet(path)
    return spark.read.parquet(path)


def _with_day(name: str, df: DataFrame) -> DataFrame:
    day = calendar_day("summary_date") if name == "sportsbook_kpi" else F.col("summary_date")
    return df.withColumn("_day", day).where(F.col("_day").isNotNull())


def late_rows(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        rows = _with_day(name, df)
        late = utc_day("loaded_at") > F.date_add("_day", 1)
        amount = F.col(AUDITED_AMOUNT[name])
        frames.append(
            rows.groupBy(F.col("_day").alias("summary_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(late, True)).alias("late_rows"),
                F.coalesce(F.sum(F.when(late, amount)), F.lit(0)).cast(MONEY_SUM).alias("late_amount"),
            ).select(F.lit(name).alias("table_name"), "summary_date", "rows", "late_rows", "late_amount")
        )
    return _union(frames)


def late_row_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per table and day, rows that arrived after that day's report would have run."""
    return late_rows({name: read_table(spark, source, name) for name in AUDITED_AMOUNT})


def future_rows(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        rows = _with_day(name, df).where(F.col("_day") > utc_day("loaded_at"))
        frames.append(
            rows.groupBy(F.col("_day").alias("summary_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(AUDITED_AMOUNT[name]), F.lit(0)).cast(MONEY_SUM).alias("amount"),
            ).select(F.lit(name).alias("table_name"), "summary_date", "rows", "amount")
        )
    return _union(frames)


def future_dated_rows(spark: SparkSession, source: str) -> DataFrame:
    """Rows dated after the day they were loaded, which later balances still count."""
    return future_rows({name: read_table(spark, source, name) for name in AUDITED_AMOUNT})


def consistency(casino_kpi: DataFrame, sportsbook_kpi: DataFrame) -> DataFrame:
    def all_set(*cols: str) -> F.Column:
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])

    def any_null(*cols: str) -> F.Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])

    casino_money = ("total_bet_amt", "total_payout", "withheld_tax_amt", "cancelled_bet_amt", "ggr")
    casino = _with_day("casino_kpi", casino_kpi).groupBy(F.col("_day").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(
            F.when(
                all_set("ggr", "total_bet_amt", "total_payout", "cancelled_bet_amt")
                & (F.col("ggr") != F.col("total_bet_amt") - F.col("total_payout") - F.col("cancelled_bet_amt")),
                True,
            )
        ).alias("ggr_breaks"),
        F.lit(0).cast("bigint").alias("split_breaks"),
        F.count(F.when(any_null(*casino_money), True)).alias("null_measure_rows"),
    )
    sports_money = (
        "total_to", "free_to", "cancelled_to", "total_payout", "withheld_tax",
        "cash_to", "cash_payout", "total_bonus_to", "bonus_payout", "ggr",
    )
    split_break = all_set("cash_to", "total_bonus_to", "cash_payout", "bonus_payout") & (
        (F.col("total_to") != F.col("cash_to") + F.col("total_bonus_to"))
        | (F.col("total_payout") != F.col("cash_payout") + F.col("bonus_payout"))
    )
    sports = _with_day("sportsbook_kpi", sportsbook_kpi).groupBy(
        F.col("_day").alias("summary_date")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(
            F.when(
                all_set("ggr", "total_to", "total_payout", "cancelled_to")
                & (F.col("ggr") != F.col("total_to") - F.col("total_payout") - F.col("cancelled_to")),
                True,
            )
        ).alias("ggr_breaks"),
        F.count(F.when(split_break, True)).alias("split_breaks"),
        F.count(F.when(any_null(*sports_money), True)).alias("null_measure_rows"),
    )
    cols = ["table_name", "summary_date", "rows", "ggr_breaks", "split_breaks", "null_measure_rows"]
    return casino.withColumn("table_name", F.lit("casino_kpi")).select(cols).unionByName(
        sports.withColumn("table_name", F.lit("sportsbook_kpi")).select(cols)
    )


def kpi_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Per table and day, summary rows whose stored revenue or cash-bonus split disagrees."""
    return consistency(read_table(spark, source, "casino_kpi"), read_table(spark, source, "sportsbook_kpi"))


def spelling_variants(values: dict[str, DataFrame]) -> DataFrame:
    """Raw spellings sharing a normal form with another raw spelling of the same source.

    Rows are first reduced to (raw value, row count); the Python normaliser
    then runs once per distinct spelling, not once per row.
    """
    from regulus.functions.text import spelling_normal_form

    frames = []
    for name, col in values.items():
        frames.append(
            col.where(F.col("raw_value").isNotNull())
            .groupBy("raw_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(name))
        )
    from regulus.session import ship_package

    ship_package(frames[0].sparkSession)
    raw = _union(frames).withColumn("normal_form", spelling_normal_form(F.col("raw_value")))
    shared = raw.groupBy("source", "normal_form").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        raw.join(shared.where(F.col("_spellings") >= 2), ["source", "normal_form"], "inner")
        .select("source", "raw_value", "normal_form", "rows")
    )


def text_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Game names and payment methods spelt several ways, with their normal forms."""
    return spelling_variants(
        {
            "casino_kpi.game_name": read_table(spark, source, "casino_kpi").select(
                F.col("game_name").alias("raw_value")
            ),
            "cashier.payment_method": read_table(spark, source, "cashier").select(
                F.col("payment_method").alias("raw_value")
            ),
        }
    )


def normalized_game_summary_between(casino_kpi: DataFrame, first, last) -> DataFrame:
    """Casino totals per day and normal form of the game name, with the spellings merged.

    The normaliser runs once per distinct raw name; the name table is then
    joined back to the rows on the raw name (null names stay a group of
    their own), and the usual two-step summary runs on the normal form.
    """
    from regulus.functions.text import spelling_normal_form
    from regulus.plans.casino import casino_player_totals, casino_game_totals
    from regulus.session import ship_package

    ship_package(casino_kpi.sparkSession)
    rows = casino_kpi.where(F.col("summary_date").between(F.lit(first), F.lit(last)))
    names = rows.select("game_name").where(F.col("game_name").isNotNull()).distinct()
    forms = names.select("game_name", spelling_normal_form(F.col("game_name")).alias("normal_form"))
    keyed = rows.join(forms, "game_name", "left").withColumn("spellings_of", F.col("game_name"))
    per_player = casino_player_totals(keyed.withColumn("game_name", F.col("normal_form")))
    summary = casino_game_totals(per_player).withColumnRenamed("game_name", "normal_form")
    spellings = (
        keyed.groupBy(F.col("summary_date").alias("_day"), F.col("normal_form").alias("_form"))
        .agg(F.count_distinct("spellings_of").alias("spellings"))
    )
    same = (F.col("summary_date") == F.col("_day")) & F.col("normal_form").eqNullSafe(F.col("_form"))
    return summary.join(spellings, same, "left").select(
        "summary_date", "normal_form", "spellings", *[c for c in summary.columns if c not in ("summary_date", "normal_form")]
    )


def normalized_game_summary(spark: SparkSession, source: str, first=None, last=None) -> DataFrame:
    """Casino report totals per day with game-name spellings merged by their normal form."""
    from regulus.functions.dates import as_date
    from regulus.plans import defaults

    return normalized_game_summary_between(
        read_table(spark, source, "casino_kpi"),
        as_date(first or defaults.PERIOD_START),
        as_date(last or defaults.PERIOD_END),
    )
