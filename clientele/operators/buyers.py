"""How buyers come back: monthly cohorts, and grades of recency, frequency and spend."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.columns import as_money
from clientele.operators.orders import valid_orders

#: Bits of a value that one histogram tells apart, and the bits of the largest value.
STEP_BITS = 12
VALUE_BITS = 60

GRADES = 5


def dated_orders(orders: DataFrame) -> DataFrame:
    return valid_orders(orders).where(F.col("order_date").isNotNull())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who ordered again, how often and for how much.

    Cancelled, returned and undated orders don't count. Orders are added up per
    customer and month first, so a customer with very many is a few rows.
    """
    month = F.to_date(F.date_trunc("month", "order_date")).alias("month")
    active = dated_orders(orders).groupBy("customer_id", month).agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    rows = active.withColumn("cohort_month", first).groupBy("cohort_month", months.cast("int").alias("months_since_first"))
    rows = rows.agg(
        F.count("*").alias("customers"), F.sum("orders").cast("bigint").alias("orders"), as_money(F.sum("revenue")).alias("revenue")
    )
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    rows = rows.withColumn("cohort_size", size).withColumn("retention_rate", F.col("customers") / F.col("cohort_size"))
    return rows.select("cohort_month", "months_since_first", "cohort_size", "customers", "retention_rate", "orders", "revenue")


def smallest_values(df: DataFrame, columns: Sequence[str], places: Sequence[int]) -> dict[str, list[int]]:
    """The exact value at each of ``places`` (from 1) of every whole-numbered column in ascending order.

    Histograms narrow the values down, a few bits at a time. Each needs one pass
    with map-side counting, and only the counts beside a wanted place reach the
    driver, so no table is sorted however many rows it has.
    """
    at = {(c, place): (None, place) for c in columns for place in places}  # leading bits, and the place among values with them
    for shift in range(VALUE_BITS - STEP_BITS, -1, -STEP_BITS):
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.shiftright(c, shift).alias("part")) for c in columns)))
        wanted = F.lit(False)
        for c, bits in {(c, bits) for (c, _), (bits, _) in at.items()}:
            near = F.lit(True) if bits is None else F.shiftright("cell.part", STEP_BITS) == bits
            wanted = wanted | ((F.col("cell.name") == c) & near)
        counts = defaultdict(dict)
        for row in df.select(cells.alias("cell")).where(wanted).groupBy("cell.name", "cell.part").count().collect():
            counts[row["name"]][row["part"]] = row["count"]
        for (c, place), (bits, left) in at.items():
            for part in sorted(p for p in counts[c] if bits is None or p >> STEP_BITS == bits):
                if left <= counts[c][part]:
                    at[c, place] = part, left
                    break
                left -= counts[c][part]
    return {c: [at[c, place][0] for place in places] for c in columns}


def rfm_grades(orders: DataFrame) -> DataFrame:
    """Buyers by grade of recency and frequency, with their spend and its mean grade.

    A grade from 1 to 5 tells how many fifths of all buyers have a lower value;
    equal values get equal grades. Without buyers there are no rows.
    """
    buyers = dated_orders(orders).groupBy("customer_id").agg(
        F.unix_date(F.to_date(F.max("order_date"))).cast("bigint").alias("recency"),
        F.count("*").alias("frequency"),
        as_money(F.sum("net_revenue")).alias("spend"),
    )
    buyers = buyers.withColumn("cents", (F.col("spend") * 100).cast("bigint")).checkpoint()
    count, columns = buyers.count(), ["recency", "frequency", "cents"]
    # A value has the next grade as soon as it is above the one at this place.
    places = [-(-grade * count // GRADES) for grade in range(1, GRADES)] if count else []
    limits = smallest_values(buyers, columns, places)
    grade = {c: sum((F.when(F.col(c) > limit, 1).otherwise(0) for limit in limits[c]), F.lit(1)).cast("int") for c in columns}
    graded = buyers.select(
        grade["recency"].alias("recency_score"), grade["frequency"].alias("frequency_score"), grade["cents"].alias("_monetary"), "spend"
    )
    return graded.groupBy("recency_score", "frequency_score").agg(
        F.count("*").alias("customers"), as_money(F.sum("spend")).alias("total_revenue"), F.avg("_monetary").alias("avg_monetary_score")
    )
