"""Hand-computed report cases: repeated players, null conditions, both ends of a day, orphans."""

import datetime as dt
from decimal import Decimal as Dec

from regulus.plans.casino import casino_summary_for_day
from regulus.plans.fixed_odds import fixed_odds_summary_between
from regulus.plans.ledger import player_activity
from regulus.plans.registration import registrations_between
from regulus.schemas import BET, BET_SLIP, CASHIER, CASINO_KPI, PLAYER_DIM, PLAYER_PROFILE, SPORTSBOOK_KPI

D = dt.date(2024, 1, 15)
T0 = dt.datetime(2024, 1, 16, 2, tzinfo=dt.timezone.utc)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(list(r) + [None] * (len(names) - len(r))) for r in rows]
    return spark.createDataFrame(full, schema)


def test_casino_summary(spark):
    kpi = frame(spark, CASINO_KPI, [
        (D, 1, "Dice", 0, 2, Dec("100.00"), Dec("40.00"), Dec("4.00"), Dec("0.00"), Dec("60.00"), T0),
        (D, 1, "Dice", 1, 1, Dec("10.00"), Dec("0.00"), Dec("0.00"), Dec("0.00"), Dec("10.00"), T0),
        (D, 2, "Dice", None, 3, Dec("30.00"), Dec("50.00"), Dec("5.00"), Dec("5.00"), Dec("-25.00"), T0),
        (D, 2, "Hi & Lo", 0, 1, Dec("20.00"), None, None, Dec("0.00"), Dec("20.00"), T0),
        (D - dt.timedelta(days=1), 3, "Dice", 1, 9, Dec("999.00"), Dec("0"), Dec("0"), Dec("0"), Dec("999"), T0),
    ])
    got = {r.game_name: r for r in casino_summary_for_day(kpi, D).collect()}
    assert set(got) == {"Dice", "Hi & Lo"}
    dice, hilo = got["Dice"], got["Hi & Lo"]
    assert (dice.player_cnt, dice.free_player_cnt, dice.games_played_cnt) == (2, 1, 6)
    assert (dice.stake_amt, dice.base_win_amt, dice.tax_player_income_amt) == (Dec("140.00"), Dec("90.00"), Dec("9.00"))
    assert (dice.refund_amt, dice.revenue_amt) == (Dec("5.00"), Dec("45.00"))
    assert (hilo.player_cnt, hilo.free_player_cnt, hilo.games_played_cnt) == (1, 0, 1)
    assert hilo.base_win_amt is None and hilo.tax_player_income_amt is None
    assert (hilo.stake_amt, hilo.refund_amt, hilo.revenue_amt) == (Dec("20.00"), Dec("0.00"), Dec("20.00"))


def test_fixed_odds_summary(spark):
    def row(day, pid, qty, to, free, canc, pay, tax, cash, cpay, bonus, bpay, ggr):
        return (dt.datetime.combine(day, dt.time()), pid, qty, *[Dec(x) for x in (to, free, canc, pay, tax, cash, cpay, bonus, bpay, ggr)], T0)

    kpi = frame(spark, SPORTSBOOK_KPI, [
        row(D, 1, 2, "100", "0", "10", "60", "6", "80", "48", "20", "12", "30"),
        row(D, 2, 1, "50", "5", "0", "0", "0", "50", "0", "0", "0", "50"),
        row(D + dt.timedelta(days=1), 1, 1, "7", "0", "0", "0", "0", "7", "0", "0", "0", "7"),
    ])
    bets = frame(spark, BET, [
        (10, 1, dt.datetime(2024, 1, 15, 0, 0)),
        (11, 1, dt.datetime(2024, 1, 15, 23, 59, 59, 999999)),
        (12, 1, dt.datetime(2024, 1, 15, 12, 0)),
        (13, 1, dt.datetime(2024, 1, 14, 23, 59, 59)),
    ])
    slips = frame(spark, BET_SLIP, [(1, 10, 3), (2, 10, 2), (3, 11, 1), (4, 13, 9), (5, 99, 4)])
    got = {r.summary_date: r for r in fixed_odds_summary_between(kpi, bets, slips, D, D + dt.timedelta(days=1)).collect()}
    first, second = got[D], got[D + dt.timedelta(days=1)]
    assert (first.player_cnt, first.bets_placed_cnt, first.games_played_cnt) == (2, 3, 6)
    assert (first.stake_amt, first.free_stake_amt, first.refund_amt) == (Dec("150"), Dec("5"), Dec("10"))
    assert (first.cash_wager_amt, first.cash_win_amt, first.bonus_wager_amt, first.bonus_win_amt) == (
        Dec("130"), Dec("48"), Dec("20"), Dec("12"))
    assert first.revenue_amt == Dec("80")
    assert (second.player_cnt, second.bets_placed_cnt, second.games_played_cnt) == (1, 1, None)


def _ledger(spark):
    cashier = frame(spark, CASHIER, [
        (1, dt.date(2024, 1, 10), "mobile", Dec("100"), Dec("30"), T0),
        (1, D, "mobile", Dec("50"), Dec("20"), T0),
        (1, dt.date(2024, 1, 16), "mobile", Dec("999"), Dec("0"), T0),
        (1, D, "card", Dec("40"), Dec("0"), T0),
        (2, dt.date(2024, 1, 12), "mobile", Dec("80"), None, T0),
        (9, dt.date(2024, 1, 14), "bank", Dec("10"), Dec("25"), T0),
    ])
    dim = frame(spark, PLAYER_DIM, [
        (1, dt.datetime(2024, 1, 1, 9)),
        (2, dt.datetime(2024, 1, 11, 10)),
        (3, dt.datetime(2024, 1, 15, 0, 0)),
        (4, dt.datetime(2024, 1, 15, 23, 59, 59)),
        (5, dt.datetime(2024, 1, 16, 0, 0)),
    ])
    return cashier, dim


def test_player_activity_both_null_modes(spark):
    cashier, dim = _ledger(spark)
    zero = {(r.profile_id, r.payment_method): r for r in player_activity(cashier, dim, D).collect()}
    assert set(zero) == {(1, "card"), (1, "mobile"), (2, "mobile"), (9, "bank")}
    assert (zero[1, "card"].opening_balance, zero[1, "card"].closing_balance) == (Dec("0"), Dec("40"))
    assert (zero[1, "mobile"].opening_balance, zero[1, "mobile"].closing_balance) == (Dec("70"), Dec("100"))
    assert (zero[1, "mobile"].deposit_amt, zero[1, "mobile"].withdrawal_amt) == (Dec("50"), Dec("20"))
    assert (zero[2, "mobile"].opening_balance, zero[2, "mobile"].activity_date) == (Dec("80"), dt.date(2024, 1, 11))
    assert zero[9, "bank"].closing_balance == Dec("-15") and zero[9, "bank"].activity_date is None
    assert zero[1, "card"].activity_date == D
    ref = {(r.profile_id, r.payment_method): r for r in player_activity(cashier, dim, D, nulls="propagate").collect()}
    assert (ref[2, "mobile"].opening_balance, ref[2, "mobile"].closing_balance) == (Dec("0"), Dec("0"))
    assert ref[9, "bank"].closing_balance == Dec("-15")
    for key, row in zero.items():
        assert row.closing_balance == row.opening_balance + row.deposit_amt - row.withdrawal_amt, key


def test_registration_both_ends_of_day(spark):
    _, dim = _ledger(spark)
    profile = frame(spark, PLAYER_PROFILE, [(1, "900000000001"), (3, "901000000003"), (5, "902000000005")])
    got = sorted(registrations_between(dim, profile, D, D).collect())
    assert [tuple(r) for r in got] == [
        (3, dt.datetime(2024, 1, 15, 0, 0), "901000000003", "901"),
        (4, dt.datetime(2024, 1, 15, 23, 59, 59), None, None),
    ]


def test_empty_inputs_give_empty_tables(spark):
    kpi = frame(spark, CASINO_KPI, [])
    assert casino_summary_for_day(kpi, D).count() == 0
