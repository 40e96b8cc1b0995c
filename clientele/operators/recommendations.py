"""Product recommendations from what is ordered together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir

#: Purchases of the customers, and pairs of products, that one task compares.
PURCHASES = 500_000
PAIRS = 4_000_000

SCORES = "customer_id string, score long, number long"


def recommend_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, most: int = 10, purchases: int = PURCHASES, pairs: int = PAIRS
) -> DataFrame:
    """Up to ``most`` active products per customer that they haven't bought, best first.

    A product scores the number of orders, over all customers, that hold it
    together with each product the customer has bought. With a busy catalog
    nearly every product has been ordered with every other, so a row for each
    customer, purchase and partner would be far more than all orders. Instead
    customers and offered products are dealt into blocks. A task adds up the
    scores of one block of customers for one block of products and returns each
    customer's best; the best of all blocks are ranked at the end.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    valid = orders.where(~F.col("is_cancelled_or_returned")).select("order_id", "customer_id")
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    lines = lines.join(valid, "order_id").checkpoint()
    # Products are numbered in the order of their ids, which decides between equal scores.
    numbers = lines.select("product_id").distinct().orderBy("product_id").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = lines.join(numbers, "product_id").select("order_id", "customer_id", "number")
    offered = products.where("is_active").select("product_id").join(numbers, "product_id").select(F.col("number").alias("other"))
    other = numbered.select("order_id", F.col("number").alias("other")).join(offered, "other", "left_semi")
    together = numbered.join(other, "order_id").where("number != other").groupBy("number", "other").agg(F.count("*").alias("orders")).checkpoint()
    bought = numbered.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set("number").alias("numbers")).checkpoint()

    customer_blocks = 1 + (bought.agg(F.sum(F.size("numbers"))).first()[0] or 0) // purchases
    product_blocks = 1 + together.count() // pairs
    partners = (
        together.groupBy("number", F.pmod(F.xxhash64("other"), F.lit(product_blocks)).alias("product_block"))
        .agg(F.collect_list(F.struct("other", "orders")).alias("partners"))
        .select("product_block", "number", F.col("partners.other").alias("others"), F.col("partners.orders").alias("orders"))
        .withColumn("customer_block", F.explode(F.sequence(F.lit(0), F.lit(customer_blocks - 1)).cast("array<long>")))
    )
    customers = bought.withColumn("customer_block", F.pmod(F.xxhash64("customer_id"), F.lit(customer_blocks))).withColumn(
        "product_block", F.explode(F.sequence(F.lit(0), F.lit(product_blocks - 1)).cast("array<long>"))
    )
    blocks = ["customer_block", "product_block"]
    best = customers.groupBy(*blocks).cogroup(partners.groupBy(*blocks)).applyInArrow(_best_of_block(most), SCORES)
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "number"))
    ranked = best.withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= most)
    return ranked.join(numbers, "number").select("customer_id", "recommendation_rank", "product_id", "score")


def _best_of_block(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For every customer of a block, the ``most`` best products of a block that they haven't bought."""

    def best(customers: pa.Table, partners: pa.Table) -> pa.Table:
        customers, partners = customers.combine_chunks(), partners.combine_chunks()
        known = partners["number"].to_numpy()
        order = np.argsort(known)
        known = known[order]
        lists = partners["others"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy()) if len(lists) else np.zeros(0, int)
        starts = np.concatenate([[0], ends])[:-1] if len(lists) else ends
        offered, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        orders = partners["orders"].combine_chunks().flatten().to_numpy()

        who, scores, numbers = [], [], []
        sets = customers["numbers"].combine_chunks()
        all_bought = sets.flatten().to_numpy()
        last = np.cumsum(sets.value_lengths().to_numpy())
        width = len(offered)
        for row, (first, end) in enumerate(zip(np.concatenate([[0], last]), last, strict=False)):
            if not width:
                break
            bought = all_bought[first:end]
            at = np.minimum(np.searchsorted(known, bought), len(known) - 1)
            total = np.zeros(width, dtype=np.int64)
            for i in order[at[known[at] == bought]]:
                total[place[starts[i] : ends[i]]] += orders[starts[i] : ends[i]]  # a partner is listed once
            own = np.minimum(np.searchsorted(offered, bought), width - 1)
            total[own[offered[own] == bought]] = 0
            found = np.flatnonzero(total)
            keys = total[found] * width + (width - 1 - found)  # higher scores first, then lower numbers
            if len(keys) > most:
                found = found[np.argpartition(keys, len(keys) - most)[-most:]]
            who.append(np.full(len(found), row))
            scores.append(total[found])
            numbers.append(offered[found])
        rows = np.concatenate(who) if who else np.zeros(0, dtype=np.int64)
        taken = customers["customer_id"].take(pa.array(rows))
        columns = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in (scores, numbers)]
        return pa.table([taken, *map(pa.array, columns)], names=["customer_id", "score", "number"])

    return best
