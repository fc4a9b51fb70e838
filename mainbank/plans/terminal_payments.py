"""Card payments as terminals report them: which purchase a reversal cancels, and which payments recur."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.functions.dates import month_bucket

PURCHASE, REVERSAL = "OK", "RV"
#: A purchase and its reversal agree in these.
KEY = ("customer_id", "merchant_code", "amount")

MIN_DATES = 4
MIN_GAP_DAYS = 7
GAP_TOLERANCE_DAYS = 3
REGULAR_SHARE = 0.75


def matched_payments(terminal: DataFrame) -> DataFrame:
    """Purchases and reversals, each with `other_id` and `other_time` of its counterpart, or nulls.

    A reversal cancels the latest purchase before it with the same customer, merchant and amount that no
    earlier reversal has cancelled. So both nest like brackets: the number of open purchases gives each row
    a depth, and within one depth purchases and their reversals take turns. Repeated deliveries count once,
    and a null in the key matches nothing.
    """
    rows = terminal.filter(F.col("last_step").isin(PURCHASE, REVERSAL)).dropDuplicates(["tx_id"]).select("tx_id", "tx_time", "last_step", *KEY)
    complete = F.lit(True)
    for column in KEY:
        complete &= F.col(column).isNotNull()

    order = Window.partitionBy(*KEY).orderBy("tx_time", "tx_id")
    purchase = F.col("last_step") == PURCHASE
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    nested = rows.filter(complete).withColumn("sum", F.sum(F.when(purchase, 1).otherwise(-1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # A reversal without an open purchase leaves the depth at 0, which the lowest sum so far accounts for.
    lowest = F.least(F.lit(0), F.coalesce(F.min("sum").over(before), F.lit(0)))
    depth = F.when(purchase, F.col("sum")).otherwise(F.col("sum") + 1) - lowest
    turns = Window.partitionBy(*KEY, "depth").orderBy("tx_time", "tx_id")
    other = lambda c: F.when(F.col("depth") > 0, F.when(purchase, F.lead(c).over(turns)).otherwise(F.lag(c).over(turns)))
    paired = nested.withColumn("depth", depth).select(*rows.columns, other("tx_id").alias("other_id"), other("tx_time").alias("other_time"))
    alone = rows.filter(~complete).withColumn("other_id", F.lit(None).cast("long")).withColumn("other_time", F.lit(None).cast(rows.schema["tx_time"].dataType))
    return paired.unionByName(alone)


def reversal_matches(terminal: DataFrame) -> DataFrame:
    """Each reversal with the purchase it cancels, if there is one, and the months of both."""
    return matched_payments(terminal).filter(F.col("last_step") == REVERSAL).select(
        F.col("tx_id").alias("reversal_id"), F.col("other_id").alias("purchase_id"), "customer_id", "amount",
        month_bucket("tx_time").alias("reversal_month"), month_bucket("other_time").alias("purchase_month"),
    )


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)) / 2


def recurring_payments(terminal: DataFrame) -> DataFrame:
    """Payments of one amount that a customer makes to a merchant at regular intervals.

    Only purchases that stand count. A series needs MIN_DATES different dates and a median gap of at least
    MIN_GAP_DAYS, from which REGULAR_SHARE of its gaps differ by no more than GAP_TOLERANCE_DAYS. It is
    running if its next payment is not overdue at the end of the table.

    Payments are counted per day first, so what is collected for a series is bounded by the days covered.
    """
    standing = matched_payments(terminal).filter((F.col("last_step") == PURCHASE) & F.col("other_id").isNull()).dropna(subset=list(KEY))
    days = standing.groupBy(*KEY, F.to_date("tx_time").alias("day")).agg(F.count("*").alias("payments"))
    series = days.groupBy(*KEY).agg(F.sum("payments").alias("payments"), F.sort_array(F.collect_list("day")).alias("days")).filter(F.size("days") >= MIN_DATES)
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1), lambda later, day: F.datediff(later, day))
    series = series.withColumn("gaps", gaps).withColumn("gap_days", _median(F.col("gaps")))
    regular = F.size(F.filter("gaps", lambda gap: F.abs(gap - F.col("gap_days")) <= GAP_TOLERANCE_DAYS))
    last_day = F.lit(terminal.agg(F.max(F.to_date("tx_time"))).first()[0]).cast("date")
    last = F.element_at("days", -1)
    return series.filter((F.col("gap_days") >= MIN_GAP_DAYS) & (regular >= F.size("gaps") * REGULAR_SHARE)).select(
        *KEY, "payments", "gap_days", F.get("days", F.lit(0)).alias("first_date"), last.alias("last_date"),
        (F.datediff(last_day, last) <= F.col("gap_days") + GAP_TOLERANCE_DAYS).alias("is_running"),
    )
