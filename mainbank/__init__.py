"""Monthly customer-primacy features and scorecard on Spark.

From product holdings, debt reports, account postings, card and online
payments and income, the library measures how far the bank is each
customer's main bank, scores and tiers every customer, and publishes the
result as a monthly partition that can be rerun safely.
"""
