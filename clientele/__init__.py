"""clientele: a customer-360 analytics library on Spark DataFrames.

Raw shop feeds (customers, orders, order lines, payments, clickstream,
campaign responses, products) become cleaned views, per-customer summaries,
a wide customer profile with value, churn and personalization scores, feature
tables for segmentation, fraud and personalization, a metric catalog, KPI
exports, a type-2 customer history and data-quality checks.
"""

__version__ = "0.1.0"
