"""Account owners by date, reversals with their purchases, and recurring payments, on invented rows."""

from __future__ import annotations

import datetime as dt
import random

from builders import frame
from mainbank.plans.account_owners import owner_at_posting
from mainbank.plans.terminal_payments import recurring_payments, reversal_matches


def _owners(spark, postings, register):
    rows = [{"tx_id": i, "tx_date": day, "account_no": account} for i, (day, account) in enumerate(postings)]
    loads = [dict(zip(("account_no", "load_date", "customer_id", "closed_on"), row)) for row in register]
    found = owner_at_posting(frame(spark, "account_tx", rows + rows[:1]), frame(spark, "account_register", loads)).collect()
    return sorted((r.tx_id, r.customer_id or 0, r.status) for r in found)


def test_owner_follows_the_accounts_own_loads(spark):
    register = [("7", "2024-01-10", 1, None), ("07", "2024-02-10", 2, None), ("07", "2024-02-10", 3, None), ("8", "2024-03-10", 4, None)]
    postings = [("2024-01-01", "0007"), ("2024-02-09", "7"), ("2024-02-10", "7"), ("2024-03-20", "7"), ("2024-03-20", "9"), ("2024-03-20", "x"), ("2024-03-20", None)]
    assert _owners(spark, postings, register) == [
        (0, 1, "owned"), (1, 1, "owned"), (2, 2, "owned"), (2, 3, "owned"), (3, 2, "owned"), (3, 3, "owned"),
        (4, 0, "unknown"), (5, 0, "unknown"), (6, 0, "unknown"),
    ]


def test_the_last_load_decides_whether_an_account_is_closed(spark):
    register = [("1", "2024-01-10", 5, "2024-01-05"), ("1", "2024-02-10", 5, None), ("2", "2024-02-10", 6, "2024-02-01"), ("3", "2024-02-10", None, None)]
    postings = [("2024-01-20", "1"), ("2024-02-01", "2"), ("2024-02-02", "2"), ("2024-02-02", "3")]
    assert _owners(spark, postings, register) == [(0, 5, "owned"), (1, 6, "owned"), (2, 0, "closed"), (3, 0, "unknown")]


def _terminal(spark, rows):
    start = dt.datetime(2024, 1, 30)
    return frame(spark, "terminal_tx", [
        {"tx_id": i, "tx_time": start + dt.timedelta(hours=hours), "customer_id": customer, "merchant_code": "s", "last_step": step, "amount": 10}
        for i, hours, customer, step in rows
    ])


def test_reversals_cancel_the_latest_open_purchase(spark):
    rows = [(1, 0, 1, "RV"), (2, 1, 1, "OK"), (3, 2, 1, "OK"), (4, 3, 1, "RV"), (4, 3, 1, "RV"), (5, 4, 1, "ER"), (6, 72, 1, "RV"), (7, 73, 1, "RV"), (8, 74, 1, "OK"), (9, 80, None, "OK"), (10, 81, None, "RV")]
    found = reversal_matches(_terminal(spark, rows)).collect()
    assert {(r.reversal_id, r.purchase_id) for r in found} == {(1, None), (4, 3), (6, 2), (7, None), (10, None)} and len(found) == 5
    six = next(r for r in found if r.reversal_id == 6)
    assert (six.purchase_month, six.reversal_month) == (dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_reversals_of_many_like_purchases_equal_a_stack(spark):
    pick = random.Random(5)
    rows = [(i, pick.randrange(200), pick.randrange(3), pick.choice(["OK", "OK", "RV"])) for i in range(400)]
    open_purchases, expected = {}, set()
    for i, _, customer, step in sorted(rows, key=lambda r: (r[1], r[0])):
        stack = open_purchases.setdefault(customer, [])
        if step == "OK":
            stack.append(i)
        else:
            expected.add((i, stack.pop() if stack else None))
    assert {(r.reversal_id, r.purchase_id) for r in reversal_matches(_terminal(spark, rows)).collect()} == expected


def test_recurring_payments(spark):
    month, day = 24 * 30, 24
    monthly = [(i, i * month, 1, "OK") for i in range(5)] + [(9, 0, 1, "OK"), (10, 2 * month + day, 1, "OK"), (11, 2 * month + day + 1, 1, "RV")]
    daily = [(20 + i, i * day, 2, "OK") for i in range(6)]
    stopped = [(30 + i, i * 8 * day, 3, "OK") for i in range(4)]
    irregular = [(40 + i, days * day, 4, "OK") for i, days in enumerate((0, 10, 40, 45, 90))]
    found = {r.customer_id: r for r in recurring_payments(_terminal(spark, monthly + daily + stopped + irregular)).collect()}
    assert set(found) == {1, 3}
    assert (found[1].payments, found[1].gap_days, found[1].is_running) == (6, 30.0, True)
    assert (found[3].first_date, found[3].last_date, found[3].is_running) == (dt.date(2024, 1, 30), dt.date(2024, 2, 23), False)


def test_empty_feeds_give_no_rows(spark):
    assert recurring_payments(frame(spark, "terminal_tx", [])).collect() == []
    assert owner_at_posting(frame(spark, "account_tx", []), frame(spark, "account_register", [])).collect() == []
