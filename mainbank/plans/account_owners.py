"""Who owned an account on the day of a posting, from a register that is loaded in full now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.functions.scalars import numeric_value
from mainbank.operators.joins import join_salted

OWNED, CLOSED, UNKNOWN = "owned", "closed", "unknown"


def register_history(register: DataFrame) -> DataFrame:
    """(account, loads, closed_on): one row per account number.

    loads holds the owners of each load that lists the account, in order of the load's date, so its
    length is bounded by the number of loads. The closing date is that of the last load.
    """
    by_load = register.groupBy(numeric_value("account_no").alias("account"), "load_date").agg(
        F.collect_set("customer_id").alias("owners"), F.min("closed_on").alias("closed_on")
    )
    loads = F.sort_array(F.collect_list(F.struct("load_date", "owners"))).alias("loads")
    return by_load.filter("account is not null").groupBy("account").agg(loads, F.max_by("closed_on", "load_date").alias("closed_on"))


def owner_at_posting(postings: DataFrame, register: DataFrame) -> DataFrame:
    """(tx_id, customer_id, status) for each owner of each posting's account on its date.

    The owners are those of the account's latest load up to that date, else of its first load. A posting
    after the account was closed has the status "closed" and no customer; one whose account is not listed,
    has no owner or is no number is "unknown". Repeated deliveries of a posting count once.

    Both sides meet on the account alone: the load is picked from the account's own list, so no range of
    dates is joined. The postings of a busy account are dealt over several tasks.
    """
    given = postings.select("tx_id", "tx_date", numeric_value("account_no").alias("account")).dropDuplicates(["tx_id"])
    met = join_salted(given, register_history(register), "account", "tx_id", how="left")
    before = F.filter("loads", lambda load: load["load_date"] <= F.col("tx_date"))
    load = F.when(F.size(before) > 0, F.element_at(before, -1)).otherwise(F.get("loads", F.lit(0)))
    closed = F.coalesce(F.col("tx_date") > F.col("closed_on"), F.lit(False))
    owners = F.when(~F.col("closed"), load["owners"])
    found = met.withColumn("closed", closed).select("tx_id", "closed", F.explode_outer(owners).alias("customer_id"))
    status = F.when(F.col("closed"), CLOSED).when(F.col("customer_id").isNull(), UNKNOWN).otherwise(OWNED)
    return found.select("tx_id", "customer_id", status.alias("status"))
