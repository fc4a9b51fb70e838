"""Scoring rules that are easy to get wrong, each on a few invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import TxIds, frame, inputs
from mainbank.functions.scalars import bucket_by_thresholds
from mainbank.plans import features as fx
from mainbank.plans import scoring as sc

RUN = dt.date(2024, 4, 4)
LOADED = "2024-04-01 00:00:00"


def _posting(tx, account="0000000001", date="2024-01-10", code="046", memo="pago", rev="N"):
    return {"tx_id": tx(), "tx_date": date, "account_no": account, "tx_code": code, "memo": memo,
            "is_reversal": rev, "amount": 100, "loaded_at": LOADED}


def _usage(spark, postings, contracts, run=RUN):
    out = fx.account_usage_feature(frame(spark, "account_tx", postings), frame(spark, "contracts", contracts), run)
    return {r["customer_id"]: r["account_tx_avg"] for r in out.collect()}


OWNER = [{"account_no": "1", "load_date": "2024-03-01", "customer_id": 7}]


def test_average_is_over_active_months_only(spark):
    tx = TxIds()
    assert _usage(spark, [_posting(tx) for _ in range(9)], OWNER) == {7: 9.0}


def test_usage_average_is_floored_and_capped(spark):
    tx = TxIds()
    rows = [_posting(tx, date="2024-01-10") for _ in range(3)] + [_posting(tx, date="2024-02-10") for _ in range(4)]
    assert _usage(spark, rows, OWNER) == {7: 3.0}
    rows = [_posting(tx, date="2024-03-10") for _ in range(30)]
    assert _usage(spark, rows, OWNER) == {7: 20.0}


def test_account_reversals_are_dropped_not_subtracted(spark):
    tx = TxIds()
    rows = [_posting(tx), _posting(tx), _posting(tx, rev="S"), _posting(tx, rev="n"), _posting(tx, rev=None)]
    assert _usage(spark, rows, OWNER) == {7: 2.0}


def test_codes_match_by_numeric_value_and_junk_never_qualifies(spark):
    tx = TxIds()
    rows = [_posting(tx, code=c) for c in ("046", "46", "46.0", "N/A", "", None, "S/C", "47")]
    assert _usage(spark, rows, OWNER) == {7: 3.0}


def test_keyword_code_is_accent_sensitive_and_needs_a_memo(spark):
    tx = TxIds()
    memos = ["PAGO PENSIÓN", "suspension de servicio", "Sueldo marzo", "compra", None, "anticipo"]
    rows = [_posting(tx, code="139", memo=m) for m in memos]
    # Kept: the accented PENSIÓN and the plain purchase; SUSPENSION contains ENSION.
    assert _usage(spark, rows, OWNER) == {7: 2.0}


def test_unpadded_and_padded_account_numbers_meet(spark):
    tx = TxIds()
    rows = [_posting(tx, account="0000000001"), _posting(tx, account="1"), _posting(tx, account="0099999999")]
    assert _usage(spark, rows, OWNER) == {7: 2.0}


def test_repeated_contract_rows_multiply_postings(spark):
    tx = TxIds()
    twice = OWNER + OWNER + [{"account_no": "1", "load_date": "2024-03-01", "customer_id": 8}]
    assert _usage(spark, [_posting(tx) for _ in range(3)], twice) == {7: 6.0, 8: 3.0}


def test_contract_load_is_the_latest_up_to_the_first_day_of_the_period(spark):
    contracts = [
        {"account_no": "1", "load_date": "2024-02-15", "customer_id": 1},
        {"account_no": "1", "load_date": "2024-03-01", "customer_id": 2},
        {"account_no": "1", "load_date": "2024-03-15", "customer_id": 3},
    ]
    snap = fx.contract_snapshot(frame(spark, "contracts", contracts), RUN)
    assert [r["customer_id"] for r in snap.collect()] == [2]


def test_stale_contract_load_zeroes_usage(spark):
    tx = TxIds()
    # Period May 2024: the window's latest load is 2024-03-01, older than P - 60 days.
    contracts = [{"account_no": "1", "load_date": "2024-03-01", "customer_id": 7}]
    rows = [_posting(tx, date="2024-05-10")]
    assert _usage(spark, rows, contracts, run=dt.date(2024, 6, 4)) == {}


def test_debt_threshold_applies_to_the_sum_before_scaling(spark):
    rows = [
        {"snapshot_month": "2024-02-01", "customer_id": 1, "consumer_debt": 9},
        {"snapshot_month": "2024-02-01", "customer_id": 2, "consumer_debt": 10},
        {"snapshot_month": "2024-02-01", "customer_id": 3, "consumer_debt": 6},
        {"snapshot_month": "2024-02-01", "customer_id": 3, "consumer_debt": 6},
        {"snapshot_month": "2024-02-01", "customer_id": 4, "consumer_debt": -50},
        {"snapshot_month": "2024-03-01", "customer_id": 5, "consumer_debt": 100},
    ]
    out = fx.system_debt_feature(frame(spark, "system_debt", rows), RUN)
    assert {r["customer_id"]: r["system_debt"] for r in out.collect()} == {1: 0, 2: 10_000, 3: 12_000, 4: 0}


def test_own_debt_keeps_direct_consumer_rows_and_exact_company_names(spark):
    base = {"snapshot_month": "2024-02-01", "customer_id": 1, "debtor_type": 1, "credit_type": 2}
    rows = [
        {**base, "company": "BANCO", "amount": 500},
        {**base, "company": "Banco", "amount": 1000},
        {**base, "company": "CMR ", "amount": 1000},
        {**base, "company": "CMR", "amount": 9},
        {**base, "company": "BANCO", "amount": 70, "debtor_type": 2},
        {**base, "company": "BANCO", "amount": 70, "credit_type": None},
    ]
    out = fx.own_debt_feature(frame(spark, "own_debt", rows), RUN).collect()
    assert [(r["bank_debt"], r["card_debt"]) for r in out] == [(500, 0)]


def test_income_is_clamped_and_missing_income_stays_missing(spark):
    rows = [
        {"snapshot_month": "2024-03-01", "customer_id": c, "income": v}
        for c, v in ((1, 0), (2, -5), (3, None), (4, 99_000_000), (5, 500_000))
    ]
    out = fx.income_feature(frame(spark, "income", rows), RUN)
    assert {r["customer_id"]: r["income"] for r in out.collect()} == {
        1: 150_000.0, 2: 150_000.0, 3: None, 4: 15_000_000.0, 5: 500_000.0,
    }


def _debit(tx, customer=1, code="1", step="OK", amount=100, date="2024-02-10"):
    return {"tx_id": tx(), "tx_date": date, "customer_id": customer, "category_code": code,
            "last_step": step, "amount": amount, "loaded_at": LOADED}


CATEGORIES = [{"category_code": 1, "category": "ONE"}, {"category_code": 12, "category": "TWELVE"}]


def _debit_spend(spark, rows, merchants=()):
    signed = fx.debit_spend_rows(
        frame(spark, "debit_tx", rows), frame(spark, "categories", CATEGORIES), frame(spark, "merchants", list(merchants))
    )
    return {(r["customer_id"], r["category"]): (r["amount"], r["tx_count"]) for r in fx.net_spend(signed).collect()}


def test_debit_reversals_are_subtracted_and_other_steps_dropped(spark):
    tx = TxIds()
    rows = [_debit(tx, amount=300), _debit(tx, step="RV", amount=100), _debit(tx, step="ER"), _debit(tx, step=None)]
    assert _debit_spend(spark, rows) == {(1, "ONE"): (200, 0)}


def test_debit_lookup_compares_trimmed_text(spark):
    tx = TxIds()
    rows = [_debit(tx, code=" 1"), _debit(tx, code="1\t"), _debit(tx, code="01")]
    assert _debit_spend(spark, rows) == {(1, "ONE"): (200, 2), (1, None): (100, 1)}


def test_debit_override_compares_numbers_while_the_lookup_compares_text(spark):
    tx = TxIds()
    merchants = [{"category_code": 12, "merchant_name": "easy"}, {"category_code": 12, "merchant_name": "Other"}]
    rows = [_debit(tx, code="0012"), _debit(tx, code="12")]
    # '0012' misses the text lookup but still gets the override by value.
    assert _debit_spend(spark, rows, merchants) == {(1, "MEJORAMIENTO HOGAR"): (200, 2)}


def _card(tx, code=1, sign="+", merchant="12345678", invoice="COMPRAS", amount=100):
    return {"tx_id": tx(), "tx_date": "2024-02-10", "customer_id": 1, "category_code": code, "sign": sign,
            "merchant_code": merchant, "invoice_type": invoice, "amount": amount, "loaded_at": LOADED}


def _card_spend(spark, rows, merchants=()):
    signed = fx.card_spend_rows(
        frame(spark, "card_tx", rows), frame(spark, "categories", CATEGORIES), frame(spark, "merchants", list(merchants))
    )
    return {r["category"]: (r["amount"], r["tx_count"]) for r in fx.net_spend(signed).collect()}


def test_card_sign_other_than_minus_is_positive(spark):
    tx = TxIds()
    rows = [_card(tx, sign="-"), _card(tx, sign=None), _card(tx, sign="+"), _card(tx, sign="x")]
    assert _card_spend(spark, rows) == {"ONE": (200, 2)}


def test_card_filters_merchants_and_invoice_types(spark):
    tx = TxIds()
    rows = [
        _card(tx), _card(tx, invoice="COMPRAS "), _card(tx, invoice=" compras"), _card(tx, invoice="PAGO"),
        _card(tx, merchant="N/A"), _card(tx, merchant=None), _card(tx, merchant="10005002"),
    ]
    assert _card_spend(spark, rows) == {"ONE": (200, 2)}


def test_override_relabels_every_merchant_of_the_code_and_groups_by_label(spark):
    tx = TxIds()
    merchants = [
        {"category_code": 1, "merchant_name": "EASY"}, {"category_code": 1, "merchant_name": "Other"},
        {"category_code": 12, "merchant_name": "Easy "}, {"category_code": 12, "merchant_name": "Easy Express"},
    ]
    rows = [_card(tx, code=1), _card(tx, code=12), _card(tx, code=99)]
    assert _card_spend(spark, rows, merchants) == {"MEJORAMIENTO HOGAR": (100, 1), "TWELVE": (100, 1), None: (100, 1)}


def test_online_signs_and_categories(spark):
    tx = TxIds()
    base = {"tx_date": "2024-02-10", "customer_id": 12345678, "merchant_code": "001", "response_code": "000",
            "loaded_at": LOADED}
    rows = [
        {**base, "tx_id": tx(), "merchant_name": "Tienda Central", "message_type": "0210", "amount": 500},
        {**base, "tx_id": tx(), "merchant_name": "Tienda Central", "message_type": "0430", "amount": 200},
        {**base, "tx_id": tx(), "merchant_name": "Tienda Central", "message_type": "5210", "amount": 900, "void_amount": "50"},
        {**base, "tx_id": tx(), "merchant_name": "tienda central", "message_type": "0210", "amount": 10},
        {**base, "tx_id": tx(), "merchant_name": "Viajes", "message_type": "0200", "amount": 10},
        {**base, "tx_id": tx(), "merchant_name": "Viajes", "message_type": "0210", "amount": 10, "response_code": "051"},
        {**base, "tx_id": tx(), "merchant_name": "Viajes", "message_type": "0210", "amount": 10, "merchant_code": "008"},
    ]
    out = fx.net_spend(fx.online_spend_rows(frame(spark, "online_tx", rows))).collect()
    got = {(r["customer_id"], r["category"]): (r["amount"], r["tx_count"]) for r in out}
    assert got == {(12345678, "TIENDAS POR DEPARTAMENTO"): (250, -1), (12345678, "OTROS"): (10, 1)}


def test_zero_net_category_counts_and_null_category_adds_only_money(spark):
    month = dt.date(2024, 2, 1)
    rows = spark.createDataFrame(
        [(month, 1, "A", 100, 1), (month, 1, "A", -100, -1), (month, 1, None, 50, 1)],
        "month date, customer_id bigint, category string, amount bigint, tx_count int",
    )
    out = fx.payments_feature(rows).collect()[0]
    assert (out["category_avg"], out["spend_avg"], out["payment_tx_avg"]) == (1.0, 50.0, 1.0)


def test_payment_count_is_capped_but_not_rounded(spark):
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, "A", 10, 13), (dt.date(2024, 2, 1), 1, "A", 10, 20),
         (dt.date(2024, 1, 1), 2, "A", 10, 3), (dt.date(2024, 2, 1), 2, "A", 10, 4)],
        "month date, customer_id bigint, category string, amount bigint, tx_count int",
    )
    got = {r["customer_id"]: r["payment_tx_avg"] for r in fx.payments_feature(rows).collect()}
    assert got == {1: 12.0, 2: 3.5}


def test_tiers_are_right_closed(spark):
    scores = [-40.0, 0.0, 100.0, 100.0001, 250.0, 250.5, 400.0, 400.01, 1000.0]
    df = spark.createDataFrame([(s,) for s in scores], "primacy_score double")
    got = [r["tier"] for r in df.select(sc.tier().alias("tier")).collect()]
    assert got == ["BAJA", "BAJA", "BAJA", "MEDIA", "MEDIA", "ALTA", "ALTA", "MUY ALTA", "MUY ALTA"]


def test_bucket_labels_must_outnumber_cuts_by_one(spark):
    with pytest.raises(AssertionError):
        bucket_by_thresholds(F.lit(1.0), [1.0, 2.0], ["a", "b"])


def test_flags_are_not_capped_and_autopay_uses_active_autopays_only(spark):
    zero = {c: 0 for c in ("primary_card", "transit_card", "card_autopay", "additional_card", "sight_account",
                           "mortgage", "term_deposit", "savings", "mutual_funds", "checking", "salary_deposit")}
    rows = [{"load_date": "2024-03-20", "customer_id": 1, **zero, "checking": 2, "active_autopays": 1,
             "full_protection": 0, "unemployment_cover": 0, "credit_life_cover": 0}]
    h = fx.holdings_features(frame(spark, "holdings", rows), RUN)
    out = h.select(sc.holdings_score().alias("s"), "account_autopay", "insurance").collect()[0]
    assert (out["s"], out["account_autopay"], out["insurance"]) == (320.0, 1, 0)


def test_share_of_wallet_is_capped_at_one_and_may_be_negative(spark):
    df = spark.createDataFrame(
        [(900_000.0, 150_000.0), (-30_000.0, 150_000.0), (5.0, 0.0)], "spend_avg double, income double"
    )
    assert [r[0] for r in df.select(fx.share_of_wallet()).collect()] == [1.0, -0.2, 0.0]


def test_share_of_debt_stays_within_zero_and_one(spark):
    df = spark.createDataFrame(
        [(5, 10, 10), (1, 1, 8), (0, 0, 0), (-20, 0, 10), (3, 0, 0)], "bank_debt long, card_debt long, system_debt long"
    )
    assert [r[0] for r in df.select(fx.share_of_debt()).collect()] == [1.0, 0.25, 0.0, 0.0, 0.0]


def test_zero_normalisation_range_fails_before_scoring(spark):
    tx = TxIds()
    data = inputs(
        spark,
        holdings=[{"load_date": "2024-03-05", "customer_id": 7}],
        contracts=OWNER,
        account_tx=[_posting(tx) for _ in range(3)],
    )
    with pytest.raises(sc.DegenerateRangeError):
        sc.matrix_for(data, RUN)


def test_missing_features_are_zero_not_normalised(spark):
    tx = TxIds()
    contracts = OWNER + [{"account_no": "2", "load_date": "2024-03-01", "customer_id": 8}]
    data = inputs(
        spark,
        holdings=[{"load_date": "2024-03-05", "customer_id": c} for c in (7, 8, 9)],
        contracts=contracts,
        account_tx=[_posting(tx) for _ in range(10)] + [_posting(tx, account="2") for _ in range(4)],
    )
    matrix = sc.matrix_for(data, RUN)
    got = {r["customer_id"]: r["account_tx_norm"] for r in matrix.collect()}
    assert got == {7: 1.0, 8: 0.0, 9: 0.0}


def test_no_holdings_load_in_the_month_scores_nobody(spark):
    data = inputs(spark, holdings=[{"load_date": "2024-02-28", "customer_id": 1}])
    assert fx.holdings_features(data.holdings, RUN).count() == 0


def test_conflicting_rows_give_several_rows_and_copies_collapse(spark):
    rows = [
        {"load_date": "2024-03-05", "customer_id": 1, "checking": 1},
        {"load_date": "2024-03-05", "customer_id": 1, "checking": 1},
        {"load_date": "2024-03-05", "customer_id": 1, "checking": 0},
    ]
    income = [{"snapshot_month": "2024-03-01", "customer_id": 1, "income": v} for v in (200_000, 200_000, 300_000)]
    tx = TxIds()
    data = inputs(
        spark, holdings=rows, income=income,
        contracts=[{"account_no": "1", "load_date": "2024-03-01", "customer_id": 1},
                   {"account_no": "2", "load_date": "2024-03-01", "customer_id": 2}],
        account_tx=[_posting(tx) for _ in range(5)] + [_posting(tx, account="2")],
    )
    matrix = sc.matrix_for(data, RUN)
    got = sorted((r["checking"], r["income"]) for r in matrix.collect())
    assert got == [(0, 200_000.0), (0, 300_000.0), (1, 200_000.0), (1, 300_000.0)]


def test_refund_only_gives_negative_count_and_wallet_share(spark):
    rows = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 1, "A", -30_000, -1)],
        "month date, customer_id bigint, category string, amount bigint, tx_count int",
    )
    pay = fx.payments_feature(rows).collect()[0]
    assert (pay["payment_tx_avg"], pay["spend_avg"]) == (-1.0, -30_000.0)
    share = spark.createDataFrame([(pay["spend_avg"], 300_000.0)], "spend_avg double, income double")
    assert share.select(fx.share_of_wallet()).collect()[0][0] == pytest.approx(-0.1)


def test_unmatched_categories_count_no_breadth_but_keep_money(spark):
    tx = TxIds()
    rows = [_debit(tx, code="77"), _debit(tx, code=None, amount=50)]
    signed = fx.debit_spend_rows(
        frame(spark, "debit_tx", rows), frame(spark, "categories", CATEGORIES), frame(spark, "merchants", [])
    )
    out = fx.payments_feature(signed).collect()[0]
    assert (out["category_avg"], out["spend_avg"], out["payment_tx_avg"]) == (0.0, 150.0, 2.0)


def test_unknown_online_payer_is_not_scored_but_sets_the_bounds(spark):
    tx = TxIds()
    base = {"tx_date": "2024-02-10", "merchant_code": "002", "merchant_name": "Hogar Total", "response_code": "000",
            "message_type": "0210", "amount": 100, "loaded_at": LOADED}
    online = [{**base, "tx_id": tx(), "customer_id": 555}]
    online += [
        {**base, "tx_id": tx(), "customer_id": 7, "merchant_name": name}
        for name in ("Hogar Total", "Viajes", "Hogar Total", "Viajes", "Hogar Total")
    ]
    data = inputs(
        spark,
        holdings=[{"load_date": "2024-03-05", "customer_id": c} for c in (7, 8)],
        contracts=OWNER + [{"account_no": "2", "load_date": "2024-03-01", "customer_id": 8}],
        account_tx=[_posting(tx) for _ in range(6)] + [_posting(tx, account="2") for _ in range(2)],
        online_tx=online,
    )
    matrix = sc.matrix_for(data, RUN)
    got = {r["customer_id"]: r["payment_tx_norm"] for r in matrix.collect()}
    # Bounds 1..5 come from the unknown payer (1) and customer 7 (5).
    assert got == {7: 1.0, 8: 0.0}


def test_a_flag_of_two_scores_twice_in_both_scores(spark):
    flags = ("primary_card", "transit_card", "card_autopay", "additional_card", "sight_account", "mortgage",
             "term_deposit", "savings", "mutual_funds", "checking", "salary_deposit")
    row = {c: 0 for c in flags} | {"checking": 2, "insurance": 0, "account_autopay": 0, "share_of_debt": 0.0,
                                   "account_tx_norm": 0.0, "share_of_wallet": 0.0, "payment_tx_norm": 0.0,
                                   "category_norm": 0.0}
    df = spark.createDataFrame([row])
    out = df.select(sc.holdings_score().alias("h"), sc.primacy_score().alias("t")).collect()[0]
    assert (out["h"], out["t"]) == (260.0, 100.0)


def test_a_january_run_scores_december():
    from mainbank.functions.dates import reporting_period, run_date_for, trailing_window

    assert reporting_period("2024-01-04") == dt.date(2023, 12, 1)
    assert run_date_for(dt.date(2023, 12, 1)) == dt.date(2024, 1, 4)
    assert trailing_window(dt.date(2024, 2, 1)) == (dt.date(2023, 12, 1), dt.date(2024, 2, 29))
