"""Which customers a load concerns, and the records needed to compute them anew.

A record is all deliveries of one cleaned key. A later delivery can move a record
from one customer to another. So a load touches the customers that any delivery
of its records names, and a customer's figures need whole records: those that
any of their deliveries gives to the customer.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import clean_id, ntz
from clientele.sources.raw import RAW_KEYS, RawTables

#: Feeds whose rows name a customer.
CUSTOMER_FEEDS = ("raw_customers", "raw_orders", "raw_transactions", "raw_clickstream", "raw_campaigns")


def _values(df: DataFrame, column: str, name: str) -> DataFrame:
    """The different cleaned ids in a column."""
    return df.select(clean_id(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def _matching(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows whose cleaned id is among ``values``, a table of one column."""
    wanted = values.toDF("_wanted")
    return df.join(wanted, clean_id(df[column]) == wanted["_wanted"], "left_semi")


def late_records(raw: DataFrame, key: str, since: datetime) -> DataFrame:
    """All deliveries of the records that have one loaded after ``since``."""
    late = raw.where(F.col("_loaded_at") > ntz(since))
    return _matching(raw, key, _values(late, key, "_key"))


def records_naming(raw: DataFrame, key: str, **wanted: DataFrame) -> DataFrame:
    """All deliveries of the records that have one with a wanted value in any of the named columns."""
    keys = [_values(_matching(raw, column, values), key, "_key") for column, values in wanted.items()]
    return _matching(raw, key, reduce(DataFrame.unionByName, keys))


def touched_customers(raw: RawTables, since: datetime, feeds: tuple[str, ...] = CUSTOMER_FEEDS, lines: bool = True) -> DataFrame:
    """``customer_id`` of everyone whom a record delivered after ``since`` names.

    With ``lines``, a late order line names the customers of its order. Rows
    without a key name nobody.
    """
    found = [_values(late_records(raw.table(name), RAW_KEYS[name], since), "customer_id", "customer_id") for name in feeds]
    if lines:
        orders = _values(late_records(raw.order_items, "order_item_id", since), "order_id", "_order")
        found.append(_values(_matching(raw.orders, "order_id", orders), "customer_id", "customer_id"))
    return reduce(DataFrame.unionByName, found).distinct()
