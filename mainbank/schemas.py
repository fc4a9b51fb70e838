"""Declared schemas of the job's inputs and of the published primacy table."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DateType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
MONEY_DECIMAL = T.DecimalType(38, 9)

FLAG_COLUMNS: tuple[str, ...] = (
    "primary_card", "transit_card", "card_autopay", "additional_card", "sight_account",
    "mortgage", "term_deposit", "savings", "mutual_funds", "checking", "salary_deposit",
)
POLICY_COLUMNS: tuple[str, ...] = ("full_protection", "unemployment_cover", "credit_life_cover")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "holdings": _struct(
        ("load_date", _D), ("customer_id", _L),
        *((c, _I) for c in FLAG_COLUMNS),
        *((c, _I) for c in POLICY_COLUMNS), ("active_autopays", _I),
    ),
    "contracts": _struct(("account_no", _S), ("load_date", _D), ("customer_id", _L)),
    "system_debt": _struct(("snapshot_month", _D), ("customer_id", _L), ("consumer_debt", _L)),
    "own_debt": _struct(
        ("snapshot_month", _D), ("customer_id", _L), ("company", _S), ("amount", _L),
        ("debtor_type", _I), ("credit_type", _I),
    ),
    "income": _struct(("snapshot_month", _D), ("customer_id", _L), ("income", _L)),
    "account_tx": _struct(
        ("tx_id", _L), ("tx_date", _D), ("account_no", _S), ("tx_code", _S), ("memo", _S),
        ("is_reversal", _S), ("amount", _L), ("loaded_at", _TS),
    ),
    "debit_tx": _struct(
        ("tx_id", _L), ("tx_date", _D), ("customer_id", _L), ("category_code", _S),
        ("last_step", _S), ("amount", _L), ("loaded_at", _TS),
    ),
    "card_tx": _struct(
        ("tx_id", _L), ("tx_date", _D), ("customer_id", _L), ("category_code", _L),
        ("sign", _S), ("merchant_code", _S), ("invoice_type", _S), ("amount", _L),
        ("loaded_at", _TS),
    ),
    "online_tx": _struct(
        ("tx_id", _L), ("tx_date", _D), ("customer_id", _L), ("merchant_code", _S),
        ("merchant_name", _S), ("message_type", _S), ("response_code", _S), ("amount", _L),
        ("void_amount", _S), ("loaded_at", _TS),
    ),
    "categories": _struct(("category_code", _L), ("category", _S)),
    "merchants": _struct(("category_code", _L), ("merchant_name", _S)),
}

# Feeds that the scorecard does not read.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "account_register": _struct(("account_no", _S), ("load_date", _D), ("customer_id", _L), ("closed_on", _D)),
    "terminal_tx": _struct(
        ("tx_id", _L), ("tx_time", _TS), ("customer_id", _L), ("merchant_code", _S), ("last_step", _S), ("amount", _L),
        ("loaded_at", _TS),
    ),
}

EVENT_TABLES: tuple[str, ...] = ("account_tx", "debit_tx", "card_tx", "online_tx")
SNAPSHOT_TABLES: tuple[str, ...] = ("holdings", "contracts", "system_debt", "own_debt", "income")
LOOKUP_TABLES: tuple[str, ...] = ("categories", "merchants")

# Published primacy table: (name, type, description), in published order.
PUBLISHED_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("period", _D, "Reporting month, stored as its first day; the partition key."),
    ("customer_id", MONEY_DECIMAL, "Customer identity-document number."),
    ("primary_card", MONEY_DECIMAL, "Holds the group's credit card as primary cardholder."),
    ("transit_card", MONEY_DECIMAL, "Holds a transit card."),
    ("card_autopay", MONEY_DECIMAL, "Has automatic payments on the credit card."),
    ("additional_card", MONEY_DECIMAL, "Holds an additional credit card."),
    ("sight_account", MONEY_DECIMAL, "Holds a sight account."),
    ("mortgage", MONEY_DECIMAL, "Holds a mortgage."),
    ("term_deposit", MONEY_DECIMAL, "Holds a term deposit."),
    ("savings", MONEY_DECIMAL, "Holds a savings account."),
    ("mutual_funds", MONEY_DECIMAL, "Holds mutual funds."),
    ("checking", MONEY_DECIMAL, "Holds a checking account."),
    ("salary_deposit", MONEY_DECIMAL, "Receives salary deposits."),
    ("account_autopay", MONEY_DECIMAL, "1 when active account autopays are at least 1."),
    ("insurance", MONEY_DECIMAL, "1 when the three policy counts add up to at least 1."),
    ("system_debt", MONEY_DECIMAL, "System-wide consumer debt in pesos one month before the period; 0 below materiality."),
    ("bank_debt", MONEY_DECIMAL, "Consumer debt with the bank one month before the period; 0 below materiality."),
    ("card_debt", MONEY_DECIMAL, "Consumer debt with the card company one month before the period; 0 below materiality."),
    ("share_of_debt", T.DoubleType(), "(bank_debt + card_debt) / system_debt within 0..1; 0 without system debt."),
    ("account_tx_avg", T.DoubleType(), "Qualifying account postings per active month over three months, floored, at most 20."),
    ("payment_tx_avg", T.DoubleType(), "Net payment count per active month over three months, at most 12."),
    ("spend_avg", T.DoubleType(), "Net payment spend per active month over three months."),
    ("category_avg", T.DoubleType(), "Distinct spend categories per active month over three months."),
    ("income", T.DoubleType(), "Monthly income clamped to 150,000..15,000,000; 0 when unknown."),
    ("share_of_wallet", T.DoubleType(), "spend_avg / income, at most 1 and possibly negative; 0 without income."),
    ("account_tx_norm", T.DoubleType(), "Min-max normalised account_tx_avg."),
    ("payment_tx_norm", T.DoubleType(), "Min-max normalised payment_tx_avg."),
    ("category_norm", T.DoubleType(), "Min-max normalised category_avg."),
    ("holdings_score", T.DoubleType(), "Core products x130 + secondary x60 + minor x30."),
    ("debt_score", T.DoubleType(), "share_of_debt x1000."),
    ("usage_score", T.DoubleType(), "account_tx_norm x1000."),
    ("payments_score", T.DoubleType(), "payment_tx_norm x200 + category_norm x400."),
    ("primacy_score", T.DoubleType(), "Core x50 + secondary x20 + minor x10 + share_of_debt x160 + account_tx_norm x80 + share_of_wallet x160 + payment_tx_norm x80 + category_norm x160."),
    ("tier", _S, "BAJA up to 100, MEDIA up to 250, ALTA up to 400, else MUY ALTA."),
)
PUBLISHED_TABLE_COMMENT = "Monthly customer primacy: product holdings, debt and payment features, scores and tier."

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField(n, t, True, {"comment": c}) for n, t, c in PUBLISHED_COLUMNS]
)
PUBLISHED_NAMES: tuple[str, ...] = tuple(n for n, _, _ in PUBLISHED_COLUMNS)
