"""Plain SQL statements of what single building blocks and snapshot features return.

They are for DuckDB over the same
Parquet tables registered as views under their table names, and serve as
executable specifications in the tests. Run date 2024-04-04: the period is
March 2024, debt is read at February 2024 and events from January to March.
"""

from __future__ import annotations

from mainbank.config import CARD_EXCLUDED_MERCHANT_CODES, USAGE_TX_CODES

WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13)"

USAGE_CODES_SQL = ",".join(map(str, USAGE_TX_CODES))
EXCLUDED_MERCHANTS_SQL = ",".join(map(str, CARD_EXCLUDED_MERCHANT_CODES))


INCOME_FEATURE_SQL = """
SELECT customer_id,
       CAST(CASE WHEN income <= 150000 THEN 150000 WHEN income >= 15000000 THEN 15000000 ELSE income END AS DOUBLE) AS income
FROM income WHERE snapshot_month = DATE '2024-03-01'
"""

EASY_CODES_SQL = "SELECT DISTINCT category_code FROM merchants WHERE upper(merchant_name) = 'EASY'"


ONLINE_CATEGORY_SQL = """CASE merchant_name WHEN 'Tienda Central' THEN 'TIENDAS POR DEPARTAMENTO'
            WHEN 'Hogar Total' THEN 'MEJORAMIENTO HOGAR' WHEN 'Mercado Diario' THEN 'SUPERMERCADOS'
            WHEN 'Viajes' THEN 'VIAJES' WHEN 'Seguros' THEN 'SEGUROS' ELSE 'OTROS' END"""


_DEC = "DECIMAL(38,9)"


# ------------------------------------------------------ single operators

LATEST_CONTRACTS_SQL = """
SELECT * FROM contracts
WHERE load_date >= DATE '2024-03-01' - 60
  AND load_date = (SELECT max(load_date) FROM contracts WHERE load_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-01')
"""
LAGGED_OWN_DEBT_SQL = "SELECT * FROM own_debt WHERE snapshot_month = DATE '2024-02-01'"
TRAILING_CARD_SQL = "SELECT * FROM card_tx WHERE tx_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
DIRECT_CONSUMER_DEBT_SQL = (
    "SELECT * FROM own_debt WHERE snapshot_month = DATE '2024-02-01' AND debtor_type = 1 AND credit_type = 2"
)
ALLOWLISTED_POSTINGS_SQL = f"SELECT * FROM account_tx WHERE TRY_CAST(tx_code AS DECIMAL(38,9)) IN ({USAGE_CODES_SQL})"
DENYLIST_CARD_SQL = (
    f"SELECT * FROM card_tx WHERE TRY_CAST(merchant_code AS DECIMAL(38,9)) NOT IN ({EXCLUDED_MERCHANTS_SQL})"
)
NULL_DEFAULTS_SQL = """
SELECT load_date, customer_id, coalesce(primary_card, 0) AS primary_card, coalesce(transit_card, 0) AS transit_card,
       coalesce(card_autopay, 0) AS card_autopay, coalesce(additional_card, 0) AS additional_card,
       coalesce(sight_account, 0) AS sight_account, coalesce(mortgage, 0) AS mortgage,
       coalesce(term_deposit, 0) AS term_deposit, coalesce(savings, 0) AS savings,
       coalesce(mutual_funds, 0) AS mutual_funds, coalesce(checking, 0) AS checking,
       coalesce(salary_deposit, 0) AS salary_deposit
FROM holdings
"""
VALUE_MAP_SQL = f"SELECT tx_id, {ONLINE_CATEGORY_SQL} AS category FROM online_tx"
NUMERIC_KEY_JOIN_SQL = f"""
SELECT t.tx_id, t.account_no, c.customer_id
FROM account_tx t JOIN ({LATEST_CONTRACTS_SQL}) c
  ON TRY_CAST(t.account_no AS DECIMAL(38,9)) = TRY_CAST(c.account_no AS DECIMAL(38,9))
"""
TEXT_KEY_JOIN_SQL = f"""
SELECT d.tx_id, d.category_code, c.category
FROM debit_tx d LEFT JOIN categories c ON trim(d.category_code, ' ' || chr(9)) = CAST(c.category_code AS VARCHAR)
"""
LOOKUP_JOIN_SQL = """
SELECT a.tx_id, a.category_code, c.category
FROM card_tx a LEFT JOIN categories c ON a.category_code = c.category_code
"""
MEMBERSHIP_OVERRIDE_SQL = f"""
SELECT tx_id, CASE WHEN category_code IN ({EASY_CODES_SQL}) THEN 'MEJORAMIENTO HOGAR' END AS override FROM card_tx
"""
SUM_BY_KEY_SQL = """
SELECT snapshot_month, customer_id, CAST(coalesce(sum(consumer_debt), 0) AS BIGINT) AS total_debt, count(*) AS row_count
FROM system_debt GROUP BY ALL
"""
MONTHLY_SUM_COUNT_SQL = """
SELECT account_no, CAST(date_trunc('month', tx_date) AS DATE) AS month, count(*) AS postings,
       CAST(sum(amount) AS BIGINT) AS total
FROM account_tx GROUP BY ALL
"""
COUNT_DISTINCT_SQL = """
SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, customer_id,
       count(DISTINCT category_code) AS categories, count(*) AS rows
FROM card_tx GROUP BY ALL
"""
ACTIVE_MONTH_AVG_SQL = """
SELECT customer_id, count(*) AS active_months, CAST(avg(n) AS DOUBLE) AS avg_monthly
FROM (SELECT customer_id, date_trunc('month', tx_date) AS m, count(*) AS n FROM debit_tx GROUP BY ALL)
GROUP BY customer_id
"""
DISTINCT_HOLDINGS_SQL = """
SELECT DISTINCT * FROM holdings
WHERE load_date >= DATE '2024-04-04' - 60
  AND load_date = (SELECT max(load_date) FROM holdings WHERE load_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
"""
MONTH_BUCKET_SQL = "SELECT tx_id, tx_date, CAST(date_trunc('month', tx_date) AS DATE) AS month FROM card_tx"
SAFE_CAST_SQL = "SELECT tx_id, tx_code, TRY_CAST(tx_code AS DECIMAL(38,9)) AS code_num FROM account_tx"
STRICT_CAST_SQL = "SELECT account_no, CAST(account_no AS DECIMAL(38,0)) AS account_num FROM contracts"
TRIM_SQL = f"SELECT tx_id, category_code, trim(category_code, {WHITESPACE_SQL}) AS trimmed FROM debit_tx"
EASY_CODES_LIST_SQL = EASY_CODES_SQL
CLAMP_SQL = """
SELECT snapshot_month, customer_id,
       CAST(CASE WHEN income <= 150000 THEN 150000 WHEN income >= 15000000 THEN 15000000 ELSE income END AS DOUBLE) AS income
FROM income
"""
