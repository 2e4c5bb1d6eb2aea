"""Laws between jobs, estimate bounds, spelling normal forms, plan shape, merges and streams."""

import datetime as dt
import os
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from regulus.functions.text import _normal_form
from regulus.operators.upsert import read_current
from regulus.plans import audits, casino, fixed_odds, games, ledger, merges, registration
from regulus.plans.bets import bet_legs_by_day
from regulus.sources.tables import read_table
from regulus.streaming import summaries

from helpers import duck, rows_of

D = dt.date(2024, 1, 15)


def test_balance_laws(spark, small_source):
    today = {(r.profile_id, r.payment_method): r for r in ledger.player_activity_table(spark, small_source, D).collect()}
    nxt = {(r.profile_id, r.payment_method): r for r in ledger.player_activity_table(spark, small_source, D + dt.timedelta(days=1)).collect()}
    for key, row in today.items():
        assert row.closing_balance == row.opening_balance + row.deposit_amt - row.withdrawal_amt
        assert nxt[key].opening_balance == row.closing_balance
    as_of = {(r.profile_id, r.payment_method): r.balance for r in ledger.player_balances_as_of(spark, small_source, D).collect()}
    for key, balance in as_of.items():
        assert today[key].closing_balance == balance
    series = ledger.daily_balance_series(spark, small_source, D, D + dt.timedelta(days=1)).where(F.col("balance_date") == D)
    for r in series.collect():
        t = today[(r.profile_id, r.payment_method)]
        assert (r.opening_balance, r.closing_balance, r.deposit_amt, r.withdrawal_amt) == (
            t.opening_balance, t.closing_balance, t.deposit_amt, t.withdrawal_amt)


def test_range_equals_daily_runs(spark, small_source):
    days = [D - dt.timedelta(days=1), D]
    rng = casino.casino_summary_range(spark, small_source, days[0], days[1])
    for day in days:
        assert rows_of(rng.where(F.col("summary_date") == day).collect()) == rows_of(
            casino.casino_summary_table(spark, small_source, day).collect())
    legs = {r.bet_day: r.legs for r in bet_legs_by_day(read_table(spark, small_source, "bet"), read_table(spark, small_source, "bet_slip")).collect()}
    fo = fixed_odds.fixed_odds_summary_range(spark, small_source)
    for r in fo.collect():
        if r.summary_date in legs:
            assert r.games_played_cnt == legs[r.summary_date]


def test_estimates_within_bounds(spark, small_source):
    con = duck(small_source)
    exact = dict(con.execute(
        "SELECT activity_day, count(DISTINCT profile_id) FROM ("
        " SELECT summary_date AS activity_day, profile_id FROM casino_kpi UNION ALL"
        " SELECT CAST(summary_date AS DATE), profile_id FROM sportsbook_kpi UNION ALL"
        " SELECT summary_date, profile_id FROM cashier) WHERE activity_day IS NOT NULL GROUP BY 1").fetchall())
    got = {r.activity_day: r.active_players for r in games.approx_daily_active_players(spark, small_source).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within >= 0.95 * len(exact)
    values = {}
    for name, amt in con.execute("SELECT game_name, total_bet_amt FROM casino_kpi WHERE total_bet_amt IS NOT NULL").fetchall():
        values.setdefault(name, []).append(float(amt))
    for r in games.approx_stake_quantiles_by_game(spark, small_source).collect():
        vals = sorted(values[r.game_name])
        n = len(vals)
        assert r.rows == n
        for q, got_q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, int((q - 0.01) * n)) if (q - 0.01) * n >= 1 else 1
            hi = min(n, -int(-((q + 0.01) * n) // 1))
            assert vals[lo - 1] <= got_q <= vals[hi - 1]


def test_spelling_normal_form_and_variants(spark):
    assert _normal_form("  Dice\t\tRoll ") == "dice roll"
    assert _normal_form("Café") == unicodedata.normalize("NFKC", "Café").lower()
    assert _normal_form("a\u0001b") == "a b"
    # Made-up spellings for the test.
    names = ["Dice", "dice ", "DICE", "Roulette", None, "", " "]
    df = spark.createDataFrame([(n,) for n in names], "raw_value string")
    out = {(r.raw_value, r.normal_form, r.rows) for r in audits.spelling_variants({"s": df}).collect()}
    assert out == {("Dice", "dice", 1), ("dice ", "dice", 1), ("DICE", "dice", 1), ("", "", 1), (" ", "", 1)}


def test_plans_push_filters_and_stay_in_the_jvm(spark, small_source):
    plans = {
        "casino": casino.casino_summary_table(spark, small_source)._jdf.queryExecution().executedPlan().toString(),
        "registration": registration.player_registration_table(spark, small_source)._jdf.queryExecution().executedPlan().toString(),
        "fixed_odds": fixed_odds.fixed_odds_summary_table(spark, small_source)._jdf.queryExecution().executedPlan().toString(),
        "activity": ledger.player_activity_table(spark, small_source)._jdf.queryExecution().executedPlan().toString(),
    }
    assert "PushedFilters: [IsNotNull(summary_date), GreaterThanOrEqual(summary_date,2024-01-15)" in plans["casino"]
    assert "GreaterThanOrEqual(registration_date" in plans["registration"]
    assert "GreaterThanOrEqual(created" in plans["fixed_odds"]
    for plan in plans.values():
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_merge_replay_changes_nothing(spark, small_source, tmp_path):
    root = str(tmp_path / "merge")
    first = rows_of(merges.casino_summary_incremental_merge(spark, small_source, root=root).collect())
    again = rows_of(merges.casino_summary_incremental_merge(spark, small_source, root=root).collect())
    assert first == again
    whole = casino.casino_summary_range(spark, small_source, dt.date(1900, 1, 1), dt.date(2999, 1, 1))
    assert first == rows_of(whole.collect())
    changed = spark.read.parquet(f"{root}/changed_days")
    assert changed.count() > 0
    snap_root = str(tmp_path / "snap")
    snap = merges.balance_snapshot_merge(spark, small_source, D - dt.timedelta(days=2), D, root=snap_root)
    expect = rows_of(ledger.player_balances_as_of(spark, small_source, D).collect())
    assert rows_of(snap.collect()) == expect


def test_stream_restart_counts_no_row_twice(spark, small_source, tmp_path):
    root = str(tmp_path / "stream")
    rows = read_table(spark, small_source, "cashier")
    early = rows.where(F.col("loaded_at") < F.lit(dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)))
    late = rows.where(F.col("loaded_at") >= F.lit(dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)))
    early.write.parquet(f"{root}/landing/part=1")
    summaries.run_to_end(summaries.ledger_balance_stream(spark, f"{root}/landing", f"{root}/t", f"{root}/ck"))
    late.write.parquet(f"{root}/landing/part=2")
    summaries.run_to_end(summaries.ledger_balance_stream(spark, f"{root}/landing", f"{root}/t", f"{root}/ck"))
    summaries.run_to_end(summaries.ledger_balance_stream(spark, f"{root}/landing", f"{root}/t", f"{root}/ck"))
    got = read_current(spark, f"{root}/t/ledger_balances").select("profile_id", "payment_method", "balance")
    last = rows.agg(F.max("summary_date")).first()[0]
    expect = ledger.player_balances_as_of(spark, small_source, last).select("profile_id", "payment_method", "balance")
    assert rows_of(got.collect()) == rows_of(expect.collect())


def test_normalized_summary_keeps_day_totals(spark, small_source):
    merged = audits.normalized_game_summary(spark, small_source).groupBy("summary_date").agg(
        F.sum("stake_amt").alias("s"), F.sum("games_played_cnt").alias("g"), F.sum("spellings").alias("n"))
    raw = casino.casino_summary_range(spark, small_source).groupBy("summary_date").agg(
        F.sum("stake_amt").alias("s"), F.sum("games_played_cnt").alias("g"),
        F.count("game_name").alias("n"))
    assert rows_of(merged.select("summary_date", "s", "g").collect()) == rows_of(raw.select("summary_date", "s", "g").collect())
    named = {r.summary_date: r.n for r in merged.collect()}
    assert all(named[r.summary_date] == r.n for r in raw.collect())


def test_extract_rerun_changes_nothing(spark, small_source, tmp_path):
    from regulus.plans import extract

    target = str(tmp_path / "snap")
    first = rows_of(extract.source_snapshot_extract(spark, small_source, target).collect())
    again = rows_of(extract.source_snapshot_extract(spark, small_source, target).collect())
    assert first == again
    con = duck(small_source)
    assert sum(r[2] for r in first if r[0] == "cashier") == con.execute("SELECT count(*) FROM cashier").fetchone()[0]


def test_merge_day_matches_day_by_day_rule(spark):
    # Made-up ledger rows: loads exactly at a cut-off, just after it, without a load time,
    # dated before the first merged day and after the last.
    first, last = dt.date(2024, 1, 10), dt.date(2024, 1, 13)
    utc = dt.timezone.utc
    rows = []
    for dated in [dt.date(2024, 1, 1), first, dt.date(2024, 1, 11), last, dt.date(2024, 1, 14)]:
        for loaded in [
            None,
            dt.datetime(2023, 12, 31, 5, 0, tzinfo=utc),
            dt.datetime.combine(dated + dt.timedelta(days=2), dt.time(), tzinfo=utc),
            dt.datetime.combine(dated + dt.timedelta(days=2), dt.time(0, 0, 0, 1), tzinfo=utc),
            dt.datetime(2024, 1, 12, 23, 59, 59, tzinfo=utc),
            dt.datetime(2024, 1, 13, 0, 0, tzinfo=utc),
            dt.datetime(2024, 2, 1, 9, 30, tzinfo=utc),
        ]:
            rows.append((dated, loaded))
    frame = spark.createDataFrame(rows, "summary_date date, loaded_at timestamp")
    got = [r.m for r in frame.select(merges.merge_day_of(first, last).alias("m")).collect()]

    def by_rule(dated, loaded):
        # Apply each day's merge condition in turn, as separate daily merges would;
        # the last merge takes every row dated up to it that no earlier merge took.
        previous = None
        day = first
        while day <= last:
            if day == last:
                return day if dated <= last else None
            cutoff = merges.cutoff_of(day)
            in_time = loaded is not None and loaded <= cutoff
            after_previous = previous is None or (loaded is not None and loaded > previous)
            if (dated == day and in_time) or (dated < day and after_previous and in_time):
                return day
            previous, day = cutoff, day + dt.timedelta(days=1)
        return None

    assert got == [by_rule(d, l) for d, l in rows]


def _source_with(spark, small_source, folder, name, rows) -> str:
    """A source folder like the small one, in which one table holds ``rows``."""
    os.makedirs(folder)
    for entry in os.listdir(small_source):
        if entry != f"{name}.parquet":
            os.symlink(f"{small_source}/{entry}", f"{folder}/{entry}")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_casino_load_that_arrives_out_of_order(spark, small_source, tmp_path):
    rows = spark.read.parquet(f"{small_source}/casino_kpi.parquet")
    # Every third load stays away from the first merge, although later ones are there.
    held_back = F.pmod(F.xxhash64("loaded_at"), F.lit(3)) == 0
    partial = _source_with(spark, small_source, str(tmp_path / "partial"), "casino_kpi", rows.where(~held_back))
    root = str(tmp_path / "merge")
    merges.casino_summary_incremental_merge(spark, partial, root=root)
    merged = merges.casino_summary_incremental_merge(spark, small_source, root=root)
    whole = casino.casino_summary_range(spark, small_source, dt.date(1900, 1, 1), dt.date(2999, 1, 1))
    assert rows_of(merged.collect()) == rows_of(whole.collect())


def test_balance_snapshots_continue_across_calls(spark, small_source, tmp_path):
    rows = spark.read.parquet(f"{small_source}/cashier.parquet")
    early = rows.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 1, 13, tzinfo=dt.timezone.utc)))
    assert 0 < early.count() < rows.count()
    before = _source_with(spark, small_source, str(tmp_path / "before"), "cashier", early)
    root, day = str(tmp_path / "snap"), dt.timedelta(days=1)

    def check(source, first, last):
        snap = merges.balance_snapshot_merge(spark, source, first, last, root=root)
        assert rows_of(snap.collect()) == rows_of(ledger.player_balances_as_of(spark, source, last).collect())

    check(before, D - 5 * day, D - 3 * day)
    # Rows dated up to D-3 arrive late, and the next call must take them in once.
    check(small_source, D - 2 * day, D)
    # A back-dated run starts from an older snapshot; the day after it continues from the new one.
    check(small_source, D - 3 * day, D - 3 * day)
    check(small_source, D - 2 * day, D - 2 * day)


def test_activity_of_a_range_equals_daily_runs(spark, small_source):
    cashier, players = (read_table(spark, small_source, name) for name in ("cashier", "player_dim"))
    first = D - dt.timedelta(days=2)
    together = ledger.activity_between(cashier, players, first, D)
    for day in (first, D):
        alone = ledger.activity_between(cashier, players, day, day)
        same_day = together.where(F.col("report_date") == F.lit(day)).select(*alone.columns)
        assert rows_of(same_day.collect()) == rows_of(alone.collect())


def test_ledger_is_read_once_and_summed_before_its_shuffle(spark, small_source):
    series = ledger.daily_balance_series(spark, small_source)
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "partial_sum" in plan[plan.rindex("Exchange hashpartitioning"):]


def test_flows_per_normal_form_of_the_method(spark):
    # Made-up rows: one method in three spellings, an empty and a null one.
    day = dt.date(2024, 1, 15)
    spelt = [(1, "Bank Transfer"), (1, "bank  transfer "), (2, "bank\ttransfer"), (2, "bank_transfer"), (None, ""), (3, None)]
    rows = [(player, day, method, Decimal("2.00"), None) for player, method in spelt]
    frame = spark.createDataFrame(
        rows, "profile_id long, summary_date date, payment_method string, deposit_amt decimal(18,2), withdrawal_amt decimal(18,2)"
    )
    got = {r.method: (r.spellings, r.rows, r.players, r.net) for r in ledger.method_normal_form_flows(frame).collect()}
    assert got == {
        "bank transfer": (3, 3, 2, 6), "bank_transfer": (1, 1, 1, 2), "": (1, 1, 0, 2), None: (0, 1, 1, 2),
    }
