"""Sources that a run finds, and orders of product take-up, on invented rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from builders import frame, inputs
from mainbank.plans.adoption import adoption_sequences
from mainbank.plans.readiness import source_readiness

JANUARY, MARCH = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def test_each_source_is_judged_by_what_the_run_reads(spark):
    days = [JANUARY + dt.timedelta(days=i) for i in range(91)]
    on_time, late = "2024-04-03T23:59:59", "2024-04-04T00:00:00"
    data = inputs(
        spark,
        holdings=[{"load_date": d, "customer_id": 1} for d in ("2024-03-10", "2024-03-20", "2024-03-20", "2024-04-01")],
        contracts=[{"account_no": "1", "load_date": d} for d in ("2023-12-31", "2024-03-02")],
        system_debt=[{"snapshot_month": "2024-02-01"}], own_debt=[{"snapshot_month": "2024-03-01"}], income=[{"snapshot_month": "2024-03-01"}],
        debit_tx=[{"tx_id": i, "tx_date": d, "loaded_at": on_time} for i, d in enumerate(days)],
        card_tx=[{"tx_id": i, "tx_date": d, "loaded_at": late if i == 90 else on_time} for i, d in enumerate(days)],
        online_tx=[{"tx_id": 1, "tx_date": "2024-03-05", "loaded_at": late}],
    )
    found = {r.table_name: tuple(r)[2:] for r in source_readiness(data, MARCH, MARCH).collect()}
    assert found == {
        "holdings": (dt.date(2024, 3, 20), 2, 0, True), "contracts": (None, 0, 0, False),
        "system_debt": (dt.date(2024, 2, 1), 1, 0, True), "own_debt": (None, 0, 0, False), "income": (MARCH, 1, 0, True),
        "debit_tx": (dt.date(2024, 3, 31), 91, 0, True), "card_tx": (dt.date(2024, 3, 30), 90, 1, False),
        "online_tx": (None, 0, 91, False), "account_tx": (None, 0, 91, False),
    }
    assert source_readiness(data, JANUARY, MARCH).count() == 27


def test_sequences_equal_a_count_over_all_orders(spark):
    pick, products = random.Random(3), ("checking", "mortgage", "savings", "transit_card")
    loads = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
    rows = [{"customer_id": c, "load_date": d, **{p: pick.choice([None, 0, 0, 1, 2]) for p in products}} for c in range(60) for d in loads if pick.random() < 0.9]
    customers = {r["customer_id"] for r in rows}
    expected = Counter()
    for customer in customers:
        own = [r for r in rows if r["customer_id"] == customer]
        start = min(r["load_date"] for r in own)
        first = {p: min((r["load_date"] for r in own if (r[p] or 0) >= 1), default=start) for p in products}
        for length in (2, 3, 4):
            for order in permutations(products, length):
                if start < first[order[0]] and all(first[a] < first[b] for a, b in zip(order, order[1:])):
                    expected[" > ".join(order)] += 1
    found = {r.sequence: r.customers for r in adoption_sequences(frame(spark, "holdings", rows + rows[:9]), 0.05).collect()}
    assert found and found == {s: n for s, n in expected.items() if n >= 0.05 * len(customers)}


def test_no_holdings_give_no_sequences(spark):
    assert adoption_sequences(frame(spark, "holdings", [])).collect() == []
