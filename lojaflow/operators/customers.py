"""A customer register from party records that share a tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.functions.columns import sum0
from lojaflow.operators.sales import current_movements


def unified_customers(parties: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per customer: the party records of one tax id, with the orders and spending of all of them.

    The tax id is the company id (cnpj) if it has a digit, else the personal one (cpf), by its digits 0-9; ids of the two
    kinds never match. A party without either is a customer of its own. Orders are counted per party before the parties
    are merged, so a party with very many orders is no burden for one task.
    """
    company, personal = (F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "") for c in ("cnpj", "cpf"))
    kind = F.when(company != "", "cnpj").when(personal != "", "cpf")
    known = parties.select("party_id", kind.alias("kind"), F.when(company != "", company).when(personal != "", personal).alias("tax_id"))
    own = F.when(F.col("kind").isNull(), F.col("party_id")).alias("own")
    orders = current_movements(movements, ["party_id", "net", "moved_at"]).where("party_id is not null").groupBy("party_id").agg(
        F.count("*").alias("orders"), F.sum("net").alias("net"), F.min("moved_at").alias("first_order"), F.max("moved_at").alias("last_order"))
    return known.join(orders, "party_id", "left").groupBy("kind", "tax_id", own).agg(
        F.min("party_id").alias("customer_id"), F.array_sort(F.collect_list("party_id")).alias("party_ids"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), sum0("net"), F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    ).select("customer_id", "party_ids", "tax_id", "orders", "net", "first_order", "last_order")
