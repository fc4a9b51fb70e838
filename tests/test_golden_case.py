"""Four invented customers worked out by hand, one in each tier.

Customer 9 has events but no holdings row: they are not scored, yet they
set all three normalisation minimums.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import TxIds, collect_by, inputs
from mainbank.plans.scoring import published_rows
from mainbank.schemas import FLAG_COLUMNS, POLICY_COLUMNS

RUN_DATE = dt.date(2024, 4, 4)
LOADED = "2024-04-01 08:00:00"
MONTHS = ("2024-01", "2024-02", "2024-03")


def _holdings() -> list[dict]:
    everything = {c: 1 for c in (*FLAG_COLUMNS, *POLICY_COLUMNS, "active_autopays")}
    zero = {c: 0 for c in (*FLAG_COLUMNS, *POLICY_COLUMNS, "active_autopays")}
    base = {"load_date": "2024-03-15"}
    return [
        {**base, **everything, "customer_id": 1},
        {**base, **zero, "customer_id": 2, "checking": 1, "primary_card": 1, "card_autopay": 1},
        {**base, **zero, "customer_id": 3, "sight_account": 1, "salary_deposit": 1,
         "full_protection": 1, "unemployment_cover": None, "credit_life_cover": 1},
        {**base, **zero, "customer_id": 4, "checking": 1, "sight_account": 1, "primary_card": 1,
         "salary_deposit": 1, "term_deposit": 1, "mutual_funds": 1, "transit_card": 1},
    ]


def _postings(tx: TxIds) -> list[dict]:
    counts = {1: (25, 25, 25), 2: (12, 13, 0), 9: (0, 4, 0)}
    rows = []
    for customer, per_month in counts.items():
        for month, n in zip(MONTHS, per_month):
            rows += [
                {"tx_id": tx(), "tx_date": f"{month}-10", "account_no": f"{customer:010d}", "tx_code": "046",
                 "memo": "pago", "is_reversal": "N", "amount": 1000, "loaded_at": LOADED}
                for _ in range(n)
            ]
    return rows


def _purchases(tx: TxIds, customer: int, month: str, count: int, categories: int, spend: int) -> list[dict]:
    """`count` purchases in `categories` categories adding up to exactly `spend`."""
    each = spend // count
    return [
        {"tx_id": tx(), "tx_date": f"{month}-05", "customer_id": customer,
         "category_code": str(1 + i % categories), "last_step": "OK",
         "amount": each + (spend - each * count if i == count - 1 else 0), "loaded_at": LOADED}
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def scored(spark):
    tx = TxIds()
    debit = []
    for month in MONTHS:
        debit += _purchases(tx, 1, month, 15, 5, 600_000)
    debit += _purchases(tx, 2, "2024-01", 8, 4, 300_000) + _purchases(tx, 2, "2024-03", 6, 2, 100_000)
    debit += _purchases(tx, 9, "2024-02", 2, 1, 10_000)
    data = inputs(
        spark,
        holdings=_holdings(),
        system_debt=[
            {"snapshot_month": "2024-02-01", "customer_id": 1, "consumer_debt": 1000},
            {"snapshot_month": "2024-02-01", "customer_id": 2, "consumer_debt": 2000},
            {"snapshot_month": "2024-02-01", "customer_id": 3, "consumer_debt": 9},
        ],
        own_debt=[
            {"snapshot_month": "2024-02-01", "customer_id": c, "company": company, "amount": amount,
             "debtor_type": 1, "credit_type": 2}
            for c, company, amount in (
                (1, "BANCO", 900_000), (1, "CMR", 300_000), (2, "BANCO", 500_000), (2, "CMR", 9), (3, "BANCO", 50_000),
            )
        ],
        contracts=[
            {"account_no": str(c), "load_date": "2024-03-01", "customer_id": c} for c in (1, 2, 9)
        ],
        account_tx=_postings(tx),
        debit_tx=debit,
        categories=[{"category_code": i, "category": f"CATEGORY {i}"} for i in range(1, 6)],
        merchants=[{"category_code": 1, "merchant_name": "Corner Shop"}],
        income=[
            {"snapshot_month": "2024-03-01", "customer_id": 1, "income": 100_000},
            {"snapshot_month": "2024-03-01", "customer_id": 2, "income": 800_000},
            {"snapshot_month": "2024-03-01", "customer_id": 4, "income": 20_000_000},
        ],
    )
    rows = published_rows(data, RUN_DATE)
    out = {int(k): v for k, v in collect_by(rows, "customer_id").items()}
    return out


EXPECTED = {
    "insurance": (1, 0, 0, 0),
    "system_debt": (1_000_000, 2_000_000, 0, 0),
    "bank_debt": (900_000, 500_000, 50_000, 0),
    "card_debt": (300_000, 0, 0, 0),
    "share_of_debt": (1, 0.25, 0, 0),
    "account_tx_avg": (20, 12, 0, 0),
    "account_tx_norm": (1, 0.5, 0, 0),
    "payment_tx_avg": (12, 7, 0, 0),
    "payment_tx_norm": (1, 0.5, 0, 0),
    "category_avg": (5, 3, 0, 0),
    "category_norm": (1, 0.5, 0, 0),
    "spend_avg": (600_000, 200_000, 0, 0),
    "income": (150_000, 800_000, 0, 15_000_000),
    "share_of_wallet": (1, 0.25, 0, 0),
    "holdings_score": (1000, 320, 260, 670),
    "debt_score": (1000, 250, 0, 0),
    "usage_score": (1000, 500, 0, 0),
    "payments_score": (600, 300, 0, 0),
    "primacy_score": (1000, 360, 100, 250),
    "tier": ("MUY ALTA", "ALTA", "BAJA", "MEDIA"),
}


def test_only_customers_with_holdings_are_scored(scored):
    assert sorted(scored) == [1, 2, 3, 4]


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_golden_values(scored, column):
    for customer, want in zip((1, 2, 3, 4), EXPECTED[column]):
        got = scored[customer][column]
        if isinstance(want, str):
            assert got == want, (customer, column)
        else:
            assert float(got) == pytest.approx(want, abs=1e-9), (customer, column, got)


def test_period_is_the_month_before_the_run(scored):
    assert {r["period"] for r in scored.values()} == {dt.date(2024, 3, 1)}
