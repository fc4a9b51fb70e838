"""Plain SQL statements of what the report jobs return.

Written for DuckDB over the same Parquet tables registered as views under
their table names; the tests compare each report job with its statement.
Run date 2024-04-04 where a report has one.
"""

from __future__ import annotations

from mainbank.jobs.expected_sql import EXCLUDED_MERCHANTS_SQL

_EVENT_TABLES = ("account_tx", "debit_tx", "card_tx", "online_tx")
_FLAGS = (
    "primary_card", "transit_card", "card_autopay", "additional_card", "sight_account", "mortgage",
    "term_deposit", "savings", "mutual_funds", "checking", "salary_deposit",
)


def _events(cols: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(date_trunc('month', tx_date) AS DATE) AS month, {cols} FROM {t}"
        for t in _EVENT_TABLES
    )


LATE_ARRIVALS_SQL = f"""
SELECT table_name, month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE loaded_at >= CAST(month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM ({_events("loaded_at")})
GROUP BY table_name, month
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT table_name, month, count(*) AS rows, count(DISTINCT tx_id) AS distinct_tx,
       count(*) - count(DISTINCT tx_id) AS repeated
FROM ({_events("tx_id")})
GROUP BY table_name, month
"""


TOP_ACCOUNTS_SQL = """
SELECT month, account_no, postings, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT month, account_no, postings, rank() OVER (PARTITION BY month ORDER BY postings DESC) AS rnk
  FROM (SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, account_no, count(*) AS postings
        FROM account_tx WHERE account_no IS NOT NULL GROUP BY ALL))
WHERE rnk <= 5
"""

PRODUCT_PENETRATION_SQL = "SELECT load_date, count(DISTINCT customer_id) AS customers, " + ", ".join(
    f"count(DISTINCT CASE WHEN {f} >= 1 THEN customer_id END) AS {f}" for f in _FLAGS
) + " FROM holdings GROUP BY load_date"

SOURCE_VALIDATION_SQL = f"""
SELECT 'account_tx' AS table_name, 'bad_code' AS "check",
       count(*) FILTER (WHERE TRY_CAST(tx_code AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM account_tx
UNION ALL SELECT 'account_tx', 'bad_account', count(*) FILTER (WHERE TRY_CAST(account_no AS DECIMAL(38,9)) IS NULL) FROM account_tx
UNION ALL SELECT 'account_tx', 'repeated_delivery', count(*) - count(DISTINCT tx_id) FROM account_tx
UNION ALL SELECT 'online_tx', 'bad_void',
       count(*) FILTER (WHERE message_type = '5210' AND TRY_CAST(void_amount AS DECIMAL(38,9)) IS NULL) FROM online_tx
UNION ALL SELECT 'online_tx', 'unknown_payer',
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM holdings)) FROM online_tx
UNION ALL SELECT 'online_tx', 'repeated_delivery', count(*) - count(DISTINCT tx_id) FROM online_tx
UNION ALL SELECT 'debit_tx', 'unmatched_category',
       count(*) FILTER (WHERE category_code IS NULL OR trim(category_code, ' ' || chr(9)) NOT IN
                        (SELECT CAST(category_code AS VARCHAR) FROM categories)) FROM debit_tx
UNION ALL SELECT 'debit_tx', 'repeated_delivery', count(*) - count(DISTINCT tx_id) FROM debit_tx
UNION ALL SELECT 'card_tx', 'unmatched_category',
       count(*) FILTER (WHERE category_code IS NULL OR category_code NOT IN (SELECT category_code FROM categories)) FROM card_tx
UNION ALL SELECT 'card_tx', 'excluded_merchant',
       count(*) FILTER (WHERE TRY_CAST(merchant_code AS DECIMAL(38,9)) IS NULL
                        OR TRY_CAST(merchant_code AS DECIMAL(38,9)) IN ({EXCLUDED_MERCHANTS_SQL})) FROM card_tx
UNION ALL SELECT 'card_tx', 'repeated_delivery', count(*) - count(DISTINCT tx_id) FROM card_tx
UNION ALL SELECT 'holdings', 'conflicting',
       (SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM holdings)
                                            GROUP BY load_date, customer_id))
UNION ALL SELECT 'income', 'conflicting',
       (SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM income)
                                            GROUP BY snapshot_month, customer_id))
"""


DEBT_CONCENTRATION_SQL = """
SELECT snapshot_month, company, rows, debtors, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY snapshot_month) = 0 THEN NULL
            ELSE amount / sum(amount) OVER (PARTITION BY snapshot_month) END AS share
FROM (SELECT snapshot_month, company, count(*) AS rows, count(DISTINCT customer_id) AS debtors,
             CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
      FROM own_debt WHERE debtor_type = 1 AND credit_type = 2 GROUP BY ALL)
"""
