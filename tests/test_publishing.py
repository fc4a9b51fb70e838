"""Publishing one period of the primacy table: reruns, failures and bounded reads."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from builders import TxIds, frame, inputs
from mainbank.config import DEFAULT_CONFIG
from mainbank.plans import monthly
from mainbank.plans.scoring import DegenerateRangeError
from mainbank.schemas import PUBLISHED_NAMES
from mainbank.sources.published import PublishedTable, read_published_periods, table_exists


def _month_rows(month: str, customers: dict[int, tuple[int, int]], tx: TxIds) -> dict[str, list[dict]]:
    """Rows of one month: each customer gets (postings, purchases) in that month."""
    out: dict[str, list[dict]] = {"holdings": [], "contracts": [], "account_tx": [], "debit_tx": []}
    for c, (postings, purchases) in customers.items():
        out["holdings"].append({"load_date": f"{month}-10", "customer_id": c, "checking": 1, "savings": c % 2})
        out["contracts"].append({"account_no": str(c), "load_date": f"{month}-01", "customer_id": c})
        out["account_tx"] += [
            {"tx_id": tx(), "tx_date": f"{month}-12", "account_no": f"{c:010d}", "tx_code": "9", "memo": "x",
             "is_reversal": "N", "amount": 10, "loaded_at": f"{month}-13 00:00:00"}
            for _ in range(postings)
        ]
        out["debit_tx"] += [
            {"tx_id": tx(), "tx_date": f"{month}-15", "customer_id": c, "category_code": str(1 + i % 3),
             "last_step": "OK", "amount": 1000 * c, "loaded_at": f"{month}-16 00:00:00"}
            for i in range(purchases)
        ]
    return out


def _inputs(spark, months: dict[str, dict[int, tuple[int, int]]]):
    tx = TxIds()
    tables: dict[str, list[dict]] = {"holdings": [], "contracts": [], "account_tx": [], "debit_tx": []}
    for month, customers in months.items():
        for name, rows in _month_rows(month, customers, tx).items():
            tables[name] += rows
    tables["categories"] = [{"category_code": i, "category": f"C{i}"} for i in (1, 2, 3)]
    return inputs(spark, **tables)


FEB_MAR = {"2024-02": {1: (3, 2), 2: (6, 4)}, "2024-03": {1: (2, 1), 2: (8, 5), 3: (4, 3)}}


@pytest.fixture()
def table(tmp_path):
    return PublishedTable.at(str(tmp_path / "primacy"))


def _period(spark, table, period):
    rows = read_published_periods(spark, table, period, period).collect()
    return sorted(tuple(r) for r in rows)


def test_off_the_run_day_nothing_is_read_or_written(spark, table):
    out = monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 4, 5), table)
    assert out.count() == 0 and not table_exists(spark, table)


def test_run_creates_a_described_partitioned_table(spark, table):
    out = monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 4, 4), table)
    assert tuple(out.columns) == PUBLISHED_NAMES
    assert {r["period"] for r in out.collect()} == {dt.date(2024, 3, 1)}
    assert out.count() == 3
    cols = {c.name: c for c in spark.catalog.listColumns(table.name)}
    assert cols["period"].isPartition
    assert all(c.description for c in cols.values())


def test_rerun_gives_the_same_table_and_keeps_other_periods(spark, table):
    data = _inputs(spark, FEB_MAR)
    monthly.monthly_run(spark, data, dt.date(2024, 3, 4), table)
    monthly.monthly_run(spark, data, dt.date(2024, 4, 4), table)
    feb, mar = _period(spark, table, dt.date(2024, 2, 1)), _period(spark, table, dt.date(2024, 3, 1))
    monthly.monthly_run(spark, data, dt.date(2024, 4, 4), table)
    assert _period(spark, table, dt.date(2024, 3, 1)) == mar
    assert _period(spark, table, dt.date(2024, 2, 1)) == feb
    assert len(feb) == 2 and len(mar) == 3


def test_empty_result_empties_only_its_period(spark, table):
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 3, 4), table)
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 4, 4), table)
    feb = _period(spark, table, dt.date(2024, 2, 1))
    # The same events, but no holdings load in March: nobody is scored for March.
    no_march_load = _inputs(spark, FEB_MAR)
    no_march_load = no_march_load.replace(holdings=no_march_load.holdings.where("load_date < DATE'2024-03-01'"))
    out = monthly.monthly_run(spark, no_march_load, dt.date(2024, 4, 4), table)
    assert out.count() == 0
    assert _period(spark, table, dt.date(2024, 2, 1)) == feb


def test_failed_run_leaves_the_period_as_it_was(spark, table):
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 4, 4), table)
    before = _period(spark, table, dt.date(2024, 3, 1))
    # Every customer with the same usage: the normalisation range is zero.
    flat = _inputs(spark, {"2024-03": {1: (5, 2), 2: (5, 4)}})
    with pytest.raises(DegenerateRangeError):
        monthly.monthly_run(spark, flat, dt.date(2024, 4, 4), table)
    assert _period(spark, table, dt.date(2024, 3, 1)) == before


def test_reads_need_both_bounds(spark, table):
    with pytest.raises(ValueError):
        read_published_periods(spark, table, None, dt.date(2024, 3, 1))
    with pytest.raises(ValueError):
        read_published_periods(spark, table, dt.date(2024, 3, 1), None)


def test_a_restart_skips_only_runs_over_the_same_inputs_and_configuration(spark, table):
    runs = [dt.date(2024, 3, 4), dt.date(2024, 4, 4)]
    backfill = monthly.backfill_in_one_pass
    first = sorted(map(tuple, backfill(spark, _inputs(spark, FEB_MAR), runs, table, input_version="load 1").collect()))
    assert len(first) == 5 and len(monthly.finished_runs(spark, table)) == 2
    # The inputs now say something else, as after a rewritten file; with the same version nothing is redone.
    other = _inputs(spark, {"2024-02": {1: (3, 2), 2: (6, 4)}, "2024-03": {7: (2, 1), 8: (8, 5)}})
    assert sorted(map(tuple, backfill(spark, other, runs, table, input_version="load 1").collect())) == first
    again = backfill(spark, other, runs, table, input_version="load 2").collect()
    assert {r["customer_id"] for r in again if r["period"] == dt.date(2024, 3, 1)} == {7, 8}
    changed = replace(DEFAULT_CONFIG, scorecard=replace(DEFAULT_CONFIG.scorecard, debt_weight=1))
    assert monthly.run_version("load 2", changed) != monthly.run_version("load 2", DEFAULT_CONFIG)
    backfill(spark, other, runs, table, changed, input_version="load 2")
    assert len(monthly.finished_runs(spark, table)) == 6


def test_a_new_session_sees_the_periods_in_the_tables_folder(spark, table):
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 3, 4), table)
    feb = _period(spark, table, dt.date(2024, 2, 1))
    # A catalog in memory forgets the table when its application ends; the files stay.
    spark.sql(f"DROP TABLE `{table.name}`")
    assert _period(spark, table, dt.date(2024, 2, 1)) == feb and feb
    spark.sql(f"DROP TABLE `{table.name}`")
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), dt.date(2024, 4, 4), table)
    assert _period(spark, table, dt.date(2024, 2, 1)) == feb
    assert _period(spark, table, dt.date(2024, 3, 1))


def test_restatement_sees_late_rows_only_in_the_rerun(spark, tmp_path):
    data = _inputs(spark, FEB_MAR)
    tx = TxIds()
    tx.n = 10_000
    # Customer 3 gets many more purchases, loaded long after the run date.
    late = [
        {"tx_id": tx(), "tx_date": "2024-03-20", "customer_id": 3, "category_code": "2", "last_step": "OK",
         "amount": 50_000, "loaded_at": "2024-05-20 00:00:00"}
        for _ in range(9)
    ]
    data = data.replace(debit_tx=data.debit_tx.unionByName(frame(spark, "debit_tx", late)))
    table = PublishedTable.at(str(tmp_path / "restated"))
    changed = monthly.restatement(spark, data, dt.date(2024, 4, 4), table, str(tmp_path / "first"))
    rows = {r["customer_id"]: r for r in changed.collect()}
    assert 3 in rows
    assert rows[3]["final_score"] > rows[3]["first_score"]


def test_one_pass_backfill_equals_one_run_per_period(spark, tmp_path):
    data = _inputs(spark, {**FEB_MAR, "2024-04": {2: (1, 1), 3: (9, 6), 4: (2, 2)}})
    runs = [dt.date(2024, 3, 4), dt.date(2024, 4, 4), dt.date(2024, 5, 4), dt.date(2024, 5, 5)]
    one_by_one = PublishedTable.at(str(tmp_path / "one_by_one"))
    together = PublishedTable.at(str(tmp_path / "together"))
    for run in runs:
        monthly.monthly_run(spark, data, run, one_by_one)
    first, last = dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    a = sorted(map(tuple, read_published_periods(spark, one_by_one, first, last).collect()))
    b = sorted(map(tuple, monthly.backfill_in_one_pass(spark, data, runs, together).collect()))
    assert a == b and len(a) == 8


def test_one_pass_history_empties_periods_without_a_load_and_keeps_others(spark, table):
    data = _inputs(spark, FEB_MAR)
    monthly.monthly_run(spark, data, dt.date(2024, 3, 4), table)
    feb = _period(spark, table, dt.date(2024, 2, 1))
    # January has no holdings load: its partition ends empty; February is left alone.
    out = monthly.publish_history(spark, data, dt.date(2024, 3, 1), dt.date(2024, 3, 1), table)
    assert {r["period"] for r in out.collect()} == {dt.date(2024, 3, 1)}
    monthly.publish_history(spark, data, dt.date(2024, 1, 1), dt.date(2024, 1, 1), table)
    assert _period(spark, table, dt.date(2024, 1, 1)) == []
    assert _period(spark, table, dt.date(2024, 2, 1)) == feb


def test_a_period_with_a_zero_range_fails_alone(spark, table):
    monthly.publish_history(spark, _inputs(spark, FEB_MAR), dt.date(2024, 2, 1), dt.date(2024, 3, 1), table)
    before = _period(spark, table, dt.date(2024, 2, 1))
    # In February every customer has the same usage; over both months they differ.
    mixed = _inputs(spark, {"2024-02": {1: (5, 2), 2: (5, 4)}, "2024-03": {1: (5, 2), 2: (9, 4), 3: (7, 1)}})
    with pytest.raises(DegenerateRangeError, match="2024-02-01"):
        monthly.publish_history(spark, mixed, dt.date(2024, 2, 1), dt.date(2024, 3, 1), table)
    assert _period(spark, table, dt.date(2024, 2, 1)) == before
    assert len(_period(spark, table, dt.date(2024, 3, 1))) == 3


def test_off_the_run_day_a_new_session_returns_what_the_folder_holds(spark, table):
    monthly.monthly_run(spark, _inputs(spark, FEB_MAR), "2024-04-04", table)
    before = _period(spark, table, "2024-03-01")
    spark.sql(f"DROP TABLE {table.name}")
    found = monthly.monthly_run(spark, _inputs(spark, {}), "2024-04-05", table)
    assert sorted(tuple(r) for r in found.collect()) == before != []
