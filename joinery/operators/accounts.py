"""Customers that are one debtor: accounts joined by shared emails and tax numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.components import connected_components
from joinery.functions.frames import conform, cut
from joinery.operators.integrity import email_key
from joinery.operators.orders import customer_balances
from joinery.operators.procedures import Outcome
from joinery.sources.tables import Tables

ACCOUNT_COLUMNS = (
    "account_id bigint, customers_count bigint, orders_count bigint, ordered_total decimal(38,2), "
    "paid_amount decimal(38,2), outstanding_amount decimal(38,2)"
)


def shared_marks(t: Tables) -> DataFrame:
    """(customer_id, mark) for every email and tax number of a known customer."""
    people, companies = t["individual_customers"], t["company_customers"]
    emails = people.select("customer_id", "email").unionByName(companies.select("customer_id", "email"))
    marks = emails.select("customer_id", email_key(F.col("email")).alias("key")).where("key <> ''").select(
        "customer_id", F.concat(F.lit("email "), "key").alias("mark"))
    numbers = companies.where("nip IS NOT NULL").select(
        "customer_id", F.concat(F.lit("nip "), F.col("nip").cast("string")).alias("mark"))
    return marks.unionByName(numbers).join(t["customers"], "customer_id", "left_semi")


def customer_accounts(t: Tables) -> Outcome:
    """Accounts with their customers, orders and debt; the table gives each customer's account.

    Customers with one email or tax number are each tied to the lowest of them, so a mark that very many
    share costs one link a customer.
    """
    marks = cut(shared_marks(t))
    lowest = marks.groupBy("mark").agg(F.min("customer_id").alias("lowest"))
    groups = connected_components(marks.join(lowest, "mark"), "customer_id", "lowest")
    members = cut(t["customers"].select("customer_id")
                  .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                  .select("customer_id", F.coalesce("component", "customer_id").alias("account_id")))
    sums = [F.sum(c).alias(c) for c in ("orders_count", "ordered_total", "paid_amount", "outstanding_amount")]
    accounts = members.join(customer_balances(t), "customer_id").groupBy("account_id").agg(
        F.count("*").alias("customers_count"), *sums)
    return Outcome(report=conform(accounts, ACCOUNT_COLUMNS), tables={"customer_accounts": members})
