"""Analyses of published tiers, on invented customers."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import TxIds, collect_by, inputs
from mainbank.plans import history, monthly, reports, tiers
from mainbank.schemas import PUBLISHED_SCHEMA
from mainbank.sources.tables import Inputs


def published(spark, *rows: dict):
    """Published rows in which every column left out is 0; the score and tier follow from the given ones."""
    names = [f.name for f in PUBLISHED_SCHEMA.fields]
    filled = [{**{n: 0 for n in names}, **r, "period": dt.date.fromisoformat(r["period"])} for r in rows]
    text = ", ".join(f"{n} {'date' if n == 'period' else 'string' if n == 'tier' else 'double'}" for n in names)
    data = [tuple(r[n] if n in ("period", "tier") else float(r[n]) for n in names) for r in filled]
    return spark.createDataFrame(data, text)


def row(period: str, customer: int, tier: str, score: float, **columns) -> dict:
    return {"period": period, "customer_id": customer, "tier": tier, "primacy_score": score, **columns}


def test_a_spell_ends_with_the_tier_or_with_a_missing_customer_but_not_with_an_unpublished_month(spark):
    rows = published(
        spark,
        row("2023-11-01", 1, "BAJA", 50), row("2024-01-01", 1, "BAJA", 50), row("2024-02-01", 1, "MEDIA", 150), row("2024-03-01", 1, "BAJA", 50),
        row("2023-11-01", 2, "ALTA", 300), row("2024-02-01", 2, "ALTA", 300), row("2024-02-01", 2, "BAJA", 10), row("2024-03-01", 2, "ALTA", 300),
    )
    found = {(r.customer_id, r.tier, str(r.first_period), str(r.last_period), r.periods, r.is_current) for r in tiers.tier_spells(rows).collect()}
    assert found == {
        (1, "BAJA", "2023-11-01", "2024-01-01", 2, False), (1, "MEDIA", "2024-02-01", "2024-02-01", 1, False), (1, "BAJA", "2024-03-01", "2024-03-01", 1, True),
        (2, "ALTA", "2023-11-01", "2023-11-01", 1, False), (2, "ALTA", "2024-02-01", "2024-03-01", 2, True),
    }


def test_survival_counts_running_and_vanished_spells_for_as_long_as_they_were_seen(spark):
    months = ("2023-12-01", "2024-01-01", "2024-02-01", "2024-04-01")  # March was never published
    held = {
        1: ("BAJA", "MEDIA", "BAJA", "BAJA"),  # MEDIA is left after one period; the last spell still runs
        2: (None, "MEDIA", "MEDIA", "ALTA"),  # left after two
        3: (None, "MEDIA", None, "MEDIA"),  # vanished after one, then running
        4: ("MEDIA",) * 4,  # its start is unknown
        5: (None, "MEDIA", "MEDIA", "MEDIA"),
    }
    rows = [row(month, customer, tier, 100) for customer, tiers_held in held.items() for month, tier in zip(months, tiers_held) if tier]
    found = {(r.tier, r.periods): (r.at_risk, r.left_tier, round(r.survival, 9)) for r in tiers.tier_survival(published(spark, *rows)).collect()}
    assert found == {
        ("MEDIA", 1): (5, 1, 0.8), ("MEDIA", 2): (2, 1, 0.4), ("MEDIA", 3): (1, 0, 0.4),
        ("BAJA", 1): (1, 0, 1.0), ("BAJA", 2): (1, 0, 1.0), ("ALTA", 1): (1, 0, 1.0),
    }


def test_points_of_a_tier_change_add_up_to_both_scores(spark):
    rows = published(
        spark,
        row("2024-01-01", 1, "BAJA", 90, checking=1, term_deposit=2), row("2024-02-01", 1, "MEDIA", 130, checking=1, account_tx_norm=1.0),
        row("2024-01-01", 2, "BAJA", 50, checking=1), row("2024-02-01", 2, "BAJA", 50, checking=1),
    )
    found = tiers.tier_change_drivers(rows, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).collect()
    assert len(found) == 8 and {(r.customer_id, r.from_tier, r.to_tier) for r in found} == {(1, "BAJA", "MEDIA")}
    assert sum(r.from_points for r in found) == 90 and sum(r.to_points for r in found) == 130


def test_a_weight_matters_only_to_customers_near_a_limit(spark):
    rows = published(spark, row("2024-01-01", 1, "BAJA", 100, checking=2), row("2024-01-01", 2, "BAJA", 50, checking=1))
    found = {(r.term, r.change_pct): r.customers for r in tiers.score_sensitivity(rows).collect()}
    assert len(found) == 16 and found.pop(("core_products", 10)) == 1 and set(found.values()) == {0}


def test_offers_name_lacking_products_that_reach_the_next_tier(spark):
    rows = published(spark, row("2024-01-01", 1, "BAJA", 85, checking=1, mortgage=2), row("2024-01-01", 2, "MUY ALTA", 500))
    found = tiers.upgrade_offers(rows).collect()
    assert {r["product"] for r in found} == {
        "sight_account", "primary_card", "salary_deposit", "term_deposit", "mutual_funds", "additional_card", "insurance", "account_autopay", "card_autopay"
    }
    assert {(r.customer_id, r.from_tier, r.to_tier) for r in found} == {(1, "BAJA", "MEDIA")}


def test_forecast_reads_no_later_period_and_covers_everyone_above_the_lowest_tier(spark):
    months = ("2024-01-01", "2024-02-01", "2024-03-01")
    # Odd customers are just above the limit in January and drop in February.
    rows = [row(m, c, *(("BAJA", 95) if c % 2 and m == months[1] else ("MEDIA", 101 + 100 * (c % 2 == 0)))) for m in months[:2] for c in range(40)]
    now = [row(months[2], 1, "MEDIA", 101), row(months[2], 2, "MEDIA", 201), row(months[2], 3, "BAJA", 5)]
    later = [row("2024-04-01", 2, "BAJA", 5)]
    found = collect_by(tiers.drop_forecast(published(spark, *rows, *now, *later), dt.date(2024, 3, 1)), "customer_id")
    assert set(found) == {1, 2} and found[1]["drop_probability"] > 0.8 and found[2]["drop_probability"] < 0.2
    alone = tiers.drop_forecast(published(spark, *now), dt.date(2024, 3, 1)).collect()
    assert {r.drop_probability for r in alone} == {0.0}


def test_salary_in_every_month_without_a_recorded_deposit(spark):
    tx = TxIds()

    def paid(account: str, month: int, memo: str = "Pago sueldo") -> dict:
        return {"tx_id": tx(), "tx_date": f"2024-0{month}-28", "account_no": account, "tx_code": "0139", "memo": memo, "is_reversal": "N", "amount": 10}

    rows = [paid("0001", m) for m in (1, 2, 3)] + [paid("2", m) for m in (1, 3)] + [paid("3", m) for m in (1, 2, 3)]
    data = inputs(
        spark, account_tx=rows + rows[:1],
        contracts=[{"account_no": str(c), "load_date": "2024-03-01", "customer_id": c} for c in (1, 1, 2, 3)],
        holdings=[{"load_date": "2024-03-15", "customer_id": c, "salary_deposit": s} for c, s in ((1, None), (1, 0), (2, 0), (3, 1))],
    )
    assert [tuple(r) for r in reports.unrecorded_salary_accounts(data, dt.date(2024, 4, 4)).collect()] == [(1, 3, 30, dt.date(2024, 3, 28))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_results_equal_runs_over_the_rows_loaded_by_then(spark, data_root, folder):
    data, period = Inputs.read(spark, f"{data_root}/{folder}"), dt.date(2024, 3, 1)
    early = monthly.loaded_before(data, dt.date(2024, 4, 4))
    together = history.history_features(data, period, period, as_first_run=True)
    alone = history.history_features(early, period, period)
    for name in ("usage", "payments"):
        assert sorted(map(str, getattr(together, name).collect())) == sorted(map(str, getattr(alone, name).collect()))
