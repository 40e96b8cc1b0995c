"""Expected results of the jobs, written as DuckDB SQL over the raw tables.

Each constant states, independently of the Spark code, what one job returns;
tests run it in DuckDB over the same Parquet tables (registered as views under
their table names) and compare. Shared steps are common table expressions
assembled from the ``*_CTE`` pieces below. The reporting clock is
2026-01-01 06:00:00 (today 2026-01-01), the default of the jobs.
"""

from __future__ import annotations

from clientele.sources.raw import column_names


def _latest(table: str, key: str, required: list[str], where: str = "TRUE") -> str:
    """Newest delivery per trimmed, lower-cased key among rows passing ``where``, then
    the required-field filter.

    Deliveries loaded at the same instant go by source file (latest first), then
    by the remaining columns in declared order, ascending with nulls last.
    """
    need = " AND ".join(f"{c} IS NOT NULL" for c in required)
    rest = ", ".join(f"{c} ASC NULLS LAST" for c in column_names(table))
    return f"""(
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, lower(trim({key})) AS _key,
               row_number() OVER (PARTITION BY lower(trim({key}))
                                  ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST,
                                           {rest}) AS _rn
        FROM {table} WHERE {key} IS NOT NULL AND ({where}))
    WHERE _rn = 1 AND {need})"""


def _title(c: str) -> str:
    """Upper-case letters after a non-letter, lower-case the rest (after trimming)."""
    return f"""CASE WHEN {c} IS NULL THEN NULL ELSE list_aggr(list_transform(
        range(1, length(trim({c})) + 1),
        lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(trim({c}), i - 1, 1), '^\\p{{L}}$')
                  THEN upper(substr(trim({c}), i, 1)) ELSE lower(substr(trim({c}), i, 1)) END),
        'string_agg', '') END"""


STG_CUSTOMERS_CTE = f"""stg_customers AS (
    SELECT _key AS customer_id, lower(trim(email)) AS email, lower(trim(gender)) AS gender,
           lower(trim(acquisition_channel)) AS acquisition_channel,
           lower(trim(loyalty_tier)) AS loyalty_tier,
           CAST(CASE lower(trim(loyalty_tier)) WHEN 'platinum' THEN 4 WHEN 'gold' THEN 3
                WHEN 'silver' THEN 2 ELSE 1 END AS INTEGER) AS loyalty_tier_rank,
           upper(trim(region)) AS region, upper(trim(state)) AS state,
           {_title('city')} AS city,
           coalesce(is_active, true) AS is_active,
           CAST(2026 - year(date_of_birth) AS INTEGER) AS age_years,
           CASE WHEN 2026 - year(date_of_birth) < 25 THEN 'Gen Z (18-24)'
                WHEN 2026 - year(date_of_birth) < 35 THEN 'Millennial (25-34)'
                WHEN 2026 - year(date_of_birth) < 45 THEN 'Xennial (35-44)'
                WHEN 2026 - year(date_of_birth) < 55 THEN 'Gen X (45-54)'
                ELSE 'Boomer+ (55+)' END AS age_band,
           CAST(date_diff('day', signup_date, DATE '2026-01-01') AS INTEGER) AS tenure_days,
           CASE WHEN date_diff('day', signup_date, DATE '2026-01-01') <= 30 THEN 'new'
                WHEN date_diff('day', signup_date, DATE '2026-01-01') <= 180 THEN 'developing'
                WHEN date_diff('day', signup_date, DATE '2026-01-01') <= 365 THEN 'established'
                ELSE 'loyal' END AS tenure_band,
           _loaded_at
    FROM {_latest('raw_customers', 'customer_id', ['customer_id', 'email'])})"""

STG_ORDERS_CTE = f"""stg_orders AS (
    SELECT _key AS order_id, lower(trim(customer_id)) AS customer_id, order_date,
           lower(trim(order_status)) AS order_status,
           coalesce(discount_amount, 0) AS discount_amount,
           coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS net_revenue,
           coalesce(discount_amount, 0) > 0 AS is_discounted,
           promo_code IS NOT NULL AS has_promo,
           coalesce(lower(trim(order_status)) IN ('cancelled', 'returned'), false) AS is_cancelled_or_returned,
           coalesce(lower(trim(order_status)) = 'returned', false) AS is_returned,
           CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week,
           CAST(hour(order_date) AS INTEGER) AS order_hour,
           lower(trim(channel)) AS channel, lower(trim(payment_method)) AS payment_method
    FROM {_latest('raw_orders', 'order_id', ['order_id', 'customer_id'])})"""

STG_ORDER_ITEMS_CTE = f"""stg_order_items AS (
    SELECT _key AS order_item_id, lower(trim(order_id)) AS order_id,
           lower(trim(product_id)) AS product_id, lower(trim(category)) AS category,
           coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0) AS unit_price,
           coalesce(unit_price, 0) * coalesce(quantity, 0) AS gross_line_total,
           coalesce(line_total, 0) - coalesce(discount_amount, 0) AS net_line_total,
           coalesce(discount_amount, 0) > 0 AS is_discounted,
           coalesce(quantity, 0) > 3 AS is_bulk_purchase
    FROM {_latest('raw_order_items', 'order_item_id', ['order_item_id', 'order_id', 'product_id'])})"""

STG_PRODUCTS_CTE = f"""stg_products AS (
    SELECT _key AS product_id, lower(trim(category)) AS category,
           lower(trim(price_band)) AS price_band,
           CAST(CASE lower(trim(price_band)) WHEN 'luxury' THEN 4 WHEN 'premium' THEN 3
                WHEN 'mid' THEN 2 ELSE 1 END AS INTEGER) AS price_band_rank,
           coalesce(base_price, 0) - coalesce(cost_price, 0) AS gross_margin,
           CASE WHEN coalesce(base_price, 0) > 0
                THEN CAST(round((coalesce(base_price, 0) - coalesce(cost_price, 0)) * 100
                                / coalesce(base_price, 0), 2) AS DOUBLE)
                ELSE 0.0 END AS margin_pct,
           coalesce(is_active, true) AS is_active
    FROM {_latest('raw_products', 'product_id', ['product_id', 'product_name'])})"""

STG_TRANSACTIONS_CTE = f"""stg_transactions AS (
    SELECT _key AS transaction_id, lower(trim(customer_id)) AS customer_id, transaction_date,
           coalesce(amount, 0) AS amount, lower(trim(payment_status)) AS payment_status,
           coalesce(lower(trim(payment_status)) = 'failed', false) AS is_failed,
           coalesce(lower(trim(payment_status)) = 'chargeback', false) AS is_chargeback,
           coalesce(lower(trim(payment_status)) = 'refunded', false) AS is_refunded,
           coalesce(lower(trim(payment_status)) = 'authorized', false) AS is_authorized,
           coalesce(hour(transaction_date) BETWEEN 0 AND 5, false) AS is_night_transaction,
           coalesce(amount, 0) > 300 AS is_high_value,
           trim(card_bin) AS card_bin, lower(trim(device_id)) AS device_id,
           upper(trim(geo_country)) AS geo_country, lower(trim(geo_city)) AS geo_city_key,
           coalesce(is_international, false) AS is_international,
           lower(trim(payment_method)) AS payment_method
    FROM {_latest('raw_transactions', 'transaction_id', ['transaction_id', 'customer_id'])})"""

STG_EVENTS_CTE = f"""stg_events AS (
    SELECT _key AS event_id, lower(trim(session_id)) AS session_id,
           lower(trim(customer_id)) AS customer_id,
           coalesce(nullif(lower(trim(customer_id)), ''), lower(trim(anonymous_id))) AS resolved_user_id,
           CASE WHEN customer_id IS NOT NULL THEN 'authenticated' ELSE 'anonymous' END AS identity_type,
           lower(trim(anonymous_id)) AS anonymous_id,
           lower(trim(event_type)) AS event_type, event_timestamp,
           CAST(event_timestamp AS DATE) AS event_date,
           CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
           CAST(dayofweek(event_timestamp) AS INTEGER) AS event_day_of_week,
           dayofweek(event_timestamp) IN (0, 6) AS is_weekend,
           CASE WHEN hour(event_timestamp) BETWEEN 6 AND 11 THEN 'morning'
                WHEN hour(event_timestamp) BETWEEN 12 AND 17 THEN 'afternoon'
                WHEN hour(event_timestamp) BETWEEN 18 AND 22 THEN 'evening'
                ELSE 'night' END AS time_of_day,
           coalesce(dwell_time_seconds, 0) AS dwell_time_seconds,
           lower(trim(category)) AS category,
           lower(trim(device_type)) AS device_type, lower(trim(channel)) AS channel,
           coalesce(lower(trim(event_type)) = 'product_view', false) AS is_product_view,
           coalesce(lower(trim(event_type)) = 'add_to_cart', false) AS is_add_to_cart,
           coalesce(lower(trim(event_type)) = 'purchase', false) AS is_purchase,
           coalesce(lower(trim(event_type)) = 'search', false) AS is_search,
           coalesce(lower(trim(event_type)) = 'checkout_start', false) AS is_checkout_start
    FROM {_latest('raw_clickstream', 'event_id', ['event_id', 'event_timestamp'])})"""

STG_CAMPAIGNS_CTE = f"""stg_campaigns AS (
    SELECT _key AS campaign_response_id, lower(trim(customer_id)) AS customer_id,
           lower(trim(campaign_id)) AS campaign_id, lower(trim(campaign_type)) AS campaign_type,
           opened_at IS NOT NULL AS is_opened, clicked_at IS NOT NULL AS is_clicked,
           converted_at IS NOT NULL AS is_converted, unsubscribed_at IS NOT NULL AS is_unsubscribed,
           date_diff('hour', sent_at, opened_at) AS hours_to_open,
           date_diff('hour', sent_at, clicked_at) AS hours_to_click,
           date_diff('hour', sent_at, converted_at) AS hours_to_convert,
           CASE WHEN converted_at IS NOT NULL THEN 'converted'
                WHEN clicked_at IS NOT NULL THEN 'clicked'
                WHEN opened_at IS NOT NULL THEN 'opened'
                WHEN unsubscribed_at IS NOT NULL THEN 'unsubscribed'
                ELSE 'sent_only' END AS engagement_level,
           coalesce(conversion_amount, 0) AS conversion_amount
    FROM {_latest('raw_campaigns', 'campaign_response_id', ['campaign_response_id', 'customer_id', 'sent_at'])})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN_CUSTOMERS_SQL = _with(STG_CUSTOMERS_CTE) + """
SELECT customer_id, email, gender, acquisition_channel, loyalty_tier, loyalty_tier_rank, region,
       state, is_active, age_years, age_band, tenure_days, tenure_band
FROM stg_customers"""

CLEAN_ORDERS_SQL = _with(STG_ORDERS_CTE) + """
SELECT order_id, customer_id, order_date, order_status, net_revenue, is_discounted, has_promo,
       is_cancelled_or_returned, is_returned, order_day_of_week, order_hour, channel, payment_method
FROM stg_orders"""

CLEAN_ORDER_ITEMS_SQL = _with(STG_ORDER_ITEMS_CTE) + "SELECT * FROM stg_order_items"

CLEAN_PRODUCTS_SQL = _with(STG_PRODUCTS_CTE) + "SELECT * FROM stg_products"

CLEAN_TRANSACTIONS_SQL = _with(STG_TRANSACTIONS_CTE) + """
SELECT transaction_id, customer_id, transaction_date, amount, payment_status, is_failed,
       is_chargeback, is_refunded, is_authorized, is_night_transaction, is_high_value, card_bin,
       device_id, geo_country, is_international
FROM stg_transactions"""

CLEAN_CLICKSTREAM_SQL = _with(STG_EVENTS_CTE) + """
SELECT event_id, session_id, customer_id, event_type, event_timestamp, event_date, event_hour,
       event_day_of_week, is_weekend, time_of_day, dwell_time_seconds, category, is_product_view,
       is_add_to_cart, is_purchase, is_search, is_checkout_start
FROM stg_events"""

CLEAN_CAMPAIGNS_SQL = _with(STG_CAMPAIGNS_CTE) + "SELECT * FROM stg_campaigns"

RESOLVE_EVENT_IDENTITY_SQL = _with(STG_EVENTS_CTE) + """
SELECT event_id, resolved_user_id, identity_type FROM stg_events"""

LATEST_EVENT_DELIVERY_SQL = """
SELECT lower(trim(event_id)) AS event_id, max(_loaded_at) AS _loaded_at, count(*) AS deliveries
FROM raw_clickstream GROUP BY 1"""

CUSTOMER_DIMENSION_SQL = _with(STG_CUSTOMERS_CTE) + """
SELECT customer_id, md5(customer_id) AS customer_sk, loyalty_tier, is_active,
       _loaded_at AS last_updated_at
FROM stg_customers"""

RAW_TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
    SELECT 'raw_campaigns' AS table_name, count(*) AS row_count FROM raw_campaigns
    UNION ALL SELECT 'raw_clickstream', count(*) FROM raw_clickstream
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions)
ORDER BY table_name"""

# Valid orders joined to their lines: one row per line, one row for an order without lines.
ORDER_LINES_CTE = """order_lines AS (
    SELECT o.*, i.category AS line_category
    FROM stg_orders o LEFT JOIN stg_order_items i ON o.order_id = i.order_id
    WHERE NOT o.is_cancelled_or_returned)"""


def _mode(table: str, key: str, value: str, out: str) -> str:
    """Most frequent non-null value per key over ``table``; ties to the smallest value."""
    return f"""(SELECT {key}, {value} AS {out} FROM (
        SELECT {key}, {value}, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {value}) AS _r
        FROM {table} WHERE {value} IS NOT NULL GROUP BY {key}, {value}) WHERE _r = 1)"""


ORDER_SUMMARY_CTE = f"""order_summary AS (
    SELECT s.*, coalesce(c.n, 0) AS distinct_categories_purchased, m.preferred_channel,
           p.preferred_payment_method
    FROM (
        SELECT customer_id,
               count(DISTINCT order_id) AS total_orders,
               count(DISTINCT order_id) FILTER (WHERE order_date >= TIMESTAMP '2025-10-03 00:00:00') AS orders_last_90d,
               count(DISTINCT order_id) FILTER (WHERE order_date >= TIMESTAMP '2025-12-02 00:00:00') AS orders_last_30d,
               CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
               CAST(coalesce(sum(net_revenue) FILTER (WHERE order_date >= TIMESTAMP '2025-10-03 00:00:00'), 0) AS DECIMAL(38,2)) AS revenue_last_90d,
               CAST(coalesce(sum(net_revenue) FILTER (WHERE order_date >= TIMESTAMP '2025-12-02 00:00:00'), 0) AS DECIMAL(38,2)) AS revenue_last_30d,
               CAST(sum(net_revenue) AS DOUBLE) / count(*) AS avg_order_value,
               max(order_date) AS last_order_date,
               CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2026-01-01') AS INTEGER) AS recency_days,
               count(*) FILTER (WHERE is_discounted) / count(*) AS discount_ratio,
               count(DISTINCT order_id) FILTER (WHERE has_promo) AS promo_orders,
               max(net_revenue) AS max_order_value, min(net_revenue) AS min_order_value,
               min(order_date) AS first_order_date,
               CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount_amount,
               count(*) FILTER (WHERE is_discounted) AS discounted_orders,
               CAST(round(CAST(avg(order_hour) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_order_hour,
               count(*) FILTER (WHERE order_day_of_week IN (0, 6)) AS weekend_orders,
               count(*) FILTER (WHERE order_day_of_week IN (0, 6)) / count(*) AS weekend_order_ratio,
               CAST(0 AS BIGINT) AS returned_orders, 0.0 AS return_rate
        FROM order_lines GROUP BY customer_id) s
    LEFT JOIN (SELECT customer_id, count(DISTINCT line_category) AS n FROM order_lines GROUP BY 1) c
           ON s.customer_id = c.customer_id
    LEFT JOIN {_mode('order_lines', 'customer_id', 'channel', 'preferred_channel')} m
           ON s.customer_id = m.customer_id
    LEFT JOIN {_mode('order_lines', 'customer_id', 'payment_method', 'preferred_payment_method')} p
           ON s.customer_id = p.customer_id)"""

_ORDER_BASE = (STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, ORDER_LINES_CTE, ORDER_SUMMARY_CTE)

CUSTOMER_ORDER_SUMMARY_SQL = _with(*_ORDER_BASE) + """
SELECT customer_id, total_orders, orders_last_90d, total_revenue, revenue_last_90d, avg_order_value,
       last_order_date, recency_days, distinct_categories_purchased, discount_ratio, preferred_channel
FROM order_summary"""

CUSTOMER_ORDER_HABITS_SQL = _with(*_ORDER_BASE) + """
SELECT customer_id, promo_orders, max_order_value, min_order_value, first_order_date,
       total_discount_amount, discounted_orders, avg_order_hour, weekend_orders, weekend_order_ratio,
       returned_orders, return_rate, preferred_payment_method
FROM order_summary"""

CUSTOMER_ORDER_SUMMARY_BY_ORDER_SQL = _with(STG_ORDERS_CTE) + """
SELECT customer_id,
       count(*) FILTER (WHERE NOT is_cancelled_or_returned) AS total_orders,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE NOT is_cancelled_or_returned), 0) AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN count(*) FILTER (WHERE NOT is_cancelled_or_returned) > 0
            THEN CAST(coalesce(sum(net_revenue) FILTER (WHERE NOT is_cancelled_or_returned), 0) AS DOUBLE)
                 / count(*) FILTER (WHERE NOT is_cancelled_or_returned) END AS avg_order_value,
       count(*) AS all_orders,
       count(*) FILTER (WHERE is_returned) AS returned_orders,
       count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
FROM stg_orders GROUP BY customer_id"""

CATEGORY_PURCHASES_CTE = """category_purchases AS (
    SELECT o.customer_id, i.category,
           count(DISTINCT o.order_id) AS orders_in_category,
           CAST(sum(i.net_line_total) AS DECIMAL(38,2)) AS spend_in_category,
           CAST(sum(i.quantity) AS BIGINT) AS units_in_category,
           CAST(sum(i.unit_price) AS DOUBLE) / count(*) AS avg_unit_price_in_category,
           count(*) FILTER (WHERE i.is_discounted) AS discounted_items_in_category
    FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
    WHERE NOT o.is_cancelled_or_returned AND i.category IS NOT NULL
    GROUP BY o.customer_id, i.category)"""

CATEGORY_BROWSING_CTE = """category_browsing AS (
    SELECT customer_id, category, count(*) AS browse_count FROM stg_events
    WHERE is_product_view AND customer_id IS NOT NULL AND category IS NOT NULL
    GROUP BY customer_id, category)"""

CATEGORY_AFFINITY_CTE = """category_affinity AS (
    SELECT p.*, b.browse_count,
           CASE WHEN sum(p.spend_in_category) OVER (PARTITION BY p.customer_id) > 0
                THEN CAST(p.spend_in_category AS DOUBLE)
                     / CAST(sum(p.spend_in_category) OVER (PARTITION BY p.customer_id) AS DOUBLE)
                ELSE 0.0 END AS category_spend_share,
           CASE WHEN b.browse_count IS NOT NULL THEN least(b.browse_count / 50.0, 1.0) ELSE 0.0 END AS browse_score
    FROM category_purchases p LEFT JOIN category_browsing b
      ON p.customer_id = b.customer_id AND p.category = b.category),
affinity AS (
    SELECT *, 0.7 * category_spend_share + 0.3 * browse_score AS affinity_score,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY 0.7 * category_spend_share + 0.3 * browse_score DESC, category) AS category_rank
    FROM category_affinity)"""

TOP_CATEGORIES_CTE = """top_categories AS (
    SELECT customer_id,
           max(category) FILTER (WHERE category_rank = 1) AS top_category_1,
           max(category) FILTER (WHERE category_rank = 2) AS top_category_2,
           max(category) FILTER (WHERE category_rank = 3) AS top_category_3,
           max(affinity_score) FILTER (WHERE category_rank = 1) AS top_category_1_score,
           max(affinity_score) FILTER (WHERE category_rank = 2) AS top_category_2_score,
           max(affinity_score) FILTER (WHERE category_rank = 3) AS top_category_3_score,
           max(spend_in_category) FILTER (WHERE category_rank = 1) AS top_category_1_spend,
           max(spend_in_category) FILTER (WHERE category_rank = 2) AS top_category_2_spend
    FROM affinity GROUP BY customer_id)"""

CATEGORY_DIVERSITY_CTE = """category_diversity AS (
    SELECT customer_id, count(*) AS distinct_categories_purchased,
           0.0 - coalesce(sum(category_spend_share * ln(category_spend_share))
                          FILTER (WHERE category_spend_share > 0), 0.0) + 0.0 AS category_entropy,
           CASE WHEN sum(units_in_category) <> 0
                THEN sum(discounted_items_in_category) / sum(units_in_category) END AS overall_discount_item_ratio,
           avg(avg_unit_price_in_category) AS avg_price_point
    FROM affinity GROUP BY customer_id)"""

_AFFINITY_BASE = (
    STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_EVENTS_CTE, CATEGORY_PURCHASES_CTE,
    CATEGORY_BROWSING_CTE, CATEGORY_AFFINITY_CTE,
)

CATEGORY_BROWSING_SQL = _with(STG_EVENTS_CTE, CATEGORY_BROWSING_CTE) + "SELECT * FROM category_browsing"

CATEGORY_PURCHASES_SQL = _with(STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, CATEGORY_PURCHASES_CTE) + (
    "SELECT * FROM category_purchases"
)

CATEGORY_AFFINITY_SQL = _with(*_AFFINITY_BASE) + """
SELECT customer_id, category, spend_in_category, category_spend_share, browse_score, affinity_score
FROM affinity"""

TOP_CATEGORIES_SQL = _with(*_AFFINITY_BASE, TOP_CATEGORIES_CTE) + "SELECT * FROM top_categories"

CATEGORY_DIVERSITY_SQL = _with(*_AFFINITY_BASE, CATEGORY_DIVERSITY_CTE) + "SELECT * FROM category_diversity"

ORDER_FACTS_SQL = _with(STG_CUSTOMERS_CTE, STG_ORDERS_CTE) + """
SELECT o.order_id, md5(o.order_id) AS order_sk, o.customer_id, md5(c.customer_id) AS customer_sk,
       o.order_status, o.net_revenue
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id"""

REVENUE_FLOOR_CHECK_SQL = _with(STG_ORDERS_CTE) + """
SELECT order_id, customer_id, net_revenue FROM stg_orders
WHERE NOT is_cancelled_or_returned AND net_revenue < -500.00"""

REVENUE_RECENCY_BY_TIER_SQL = _with(*_ORDER_BASE, STG_CUSTOMERS_CTE) + """
SELECT c.loyalty_tier, count(*) AS customers,
       CAST(coalesce(sum(o.total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(coalesce(o.recency_days, 999)) AS DOUBLE) / count(*) AS avg_recency_days
FROM stg_customers c LEFT JOIN order_summary o ON c.customer_id = o.customer_id
GROUP BY c.loyalty_tier"""

PAYMENT_SUMMARY_CTE = f"""payment_summary AS (
    SELECT s.*, m.preferred_payment_method FROM (
        SELECT customer_id, count(*) AS total_transactions,
               CAST(sum(amount) AS DECIMAL(38,2)) AS total_txn_amount,
               CAST(sum(amount) AS DOUBLE) / count(*) AS avg_txn_amount,
               max(amount) AS max_txn_amount,
               count(*) FILTER (WHERE is_failed) AS failed_txn_count,
               count(*) FILTER (WHERE is_chargeback) AS chargeback_count,
               count(*) FILTER (WHERE is_refunded) AS refund_count,
               count(*) FILTER (WHERE is_authorized) AS authorized_txn_count,
               count(*) FILTER (WHERE is_high_value) AS high_value_txn_count,
               count(*) FILTER (WHERE is_night_transaction) AS night_txn_count,
               count(*) FILTER (WHERE is_international) AS international_txn_count,
               count(*) FILTER (WHERE is_failed AND transaction_date >= TIMESTAMP '2025-12-02 06:00:00') AS failed_txn_count_30d,
               count(*) FILTER (WHERE is_failed) / count(*) AS failed_txn_rate,
               count(*) FILTER (WHERE is_chargeback) / count(*) AS chargeback_rate,
               count(*) FILTER (WHERE is_refunded) / count(*) AS refund_rate,
               count(*) FILTER (WHERE is_night_transaction) / count(*) AS night_activity_ratio,
               count(DISTINCT card_bin) FILTER (WHERE transaction_date >= TIMESTAMP '2025-12-02 06:00:00') AS unique_cards_30d,
               count(DISTINCT device_id) FILTER (WHERE transaction_date >= TIMESTAMP '2025-12-02 06:00:00') AS unique_devices_30d,
               count(DISTINCT geo_country) FILTER (WHERE transaction_date >= TIMESTAMP '2025-12-02 06:00:00') AS unique_countries_30d,
               max(transaction_date) AS last_transaction_date
        FROM stg_transactions GROUP BY customer_id) s
    LEFT JOIN {_mode('stg_transactions', 'customer_id', 'payment_method', 'preferred_payment_method')} m
           ON s.customer_id = m.customer_id)"""

DEVICE_SHARING_CTE = """device_sharing AS (
    SELECT device_id, count(DISTINCT customer_id) AS customers_per_device, count(*) AS txns_per_device
    FROM stg_transactions
    WHERE device_id IS NOT NULL AND transaction_date >= TIMESTAMP '2025-12-02 06:00:00'
    GROUP BY device_id)"""

RAPID_REPEATS_CTE = """rapid_repeats AS (
    SELECT customer_id, count(*) FILTER (WHERE gap < 60) AS rapid_repeat_txn_count FROM (
        SELECT customer_id,
               date_diff('second', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date),
                         transaction_date) AS gap
        FROM stg_transactions WHERE transaction_date >= TIMESTAMP '2025-12-02 06:00:00')
    GROUP BY customer_id)"""

GEO_VELOCITY_CTE = """geo_velocity AS (
    SELECT customer_id, count(DISTINCT geo_country) AS unique_countries_7d,
           count(DISTINCT geo_city_key) AS unique_cities_7d
    FROM stg_transactions WHERE transaction_date >= TIMESTAMP '2025-12-25 06:00:00'
    GROUP BY customer_id)"""

FRAUD_SIGNALS_CTE = """fraud_signals AS (
    SELECT p.customer_id,
           coalesce(d.max_customers_per_device, 1) AS max_customers_per_device,
           coalesce(r.rapid_repeat_txn_count, 0) AS rapid_repeat_txn_count,
           coalesce(g.unique_countries_7d, 0) AS unique_countries_7d,
           p.failed_txn_rate > 0.3 AS high_failure_rate_flag,
           p.chargeback_count > 0 AS has_chargeback_flag,
           coalesce(d.max_customers_per_device, 1) > 5 AS high_risk_device_flag,
           p.unique_cards_30d > 3 AS multiple_cards_flag,
           coalesce(g.unique_countries_7d, 0) > 2 AS geo_velocity_flag,
           coalesce(r.rapid_repeat_txn_count, 0) > 2 AS rapid_txn_flag,
           p.night_activity_ratio > 0.7 AS high_night_activity_flag
    FROM payment_summary p
    LEFT JOIN (SELECT t.customer_id, max(s.customers_per_device) AS max_customers_per_device
               FROM (SELECT DISTINCT customer_id, device_id FROM stg_transactions WHERE device_id IS NOT NULL) t
               JOIN device_sharing s ON t.device_id = s.device_id GROUP BY t.customer_id) d
           ON p.customer_id = d.customer_id
    LEFT JOIN rapid_repeats r ON p.customer_id = r.customer_id
    LEFT JOIN geo_velocity g ON p.customer_id = g.customer_id),
fraud_risk AS (
    SELECT customer_id,
           CAST(high_failure_rate_flag AS INTEGER) + CAST(has_chargeback_flag AS INTEGER)
           + CAST(high_risk_device_flag AS INTEGER) + CAST(multiple_cards_flag AS INTEGER)
           + CAST(geo_velocity_flag AS INTEGER) + CAST(rapid_txn_flag AS INTEGER)
           + CAST(high_night_activity_flag AS INTEGER) AS fraud_signal_count
    FROM fraud_signals)"""

_PAYMENT_BASE = (
    STG_TRANSACTIONS_CTE, PAYMENT_SUMMARY_CTE, DEVICE_SHARING_CTE, RAPID_REPEATS_CTE,
    GEO_VELOCITY_CTE, FRAUD_SIGNALS_CTE,
)

CUSTOMER_PAYMENT_SUMMARY_SQL = _with(STG_TRANSACTIONS_CTE, PAYMENT_SUMMARY_CTE) + """
SELECT customer_id, total_transactions, total_txn_amount, failed_txn_count, chargeback_count,
       refund_count, failed_txn_rate, chargeback_rate, refund_rate, night_activity_ratio,
       unique_cards_30d, unique_devices_30d, unique_countries_30d, last_transaction_date
FROM payment_summary"""

CUSTOMER_PAYMENT_HABITS_SQL = _with(STG_TRANSACTIONS_CTE, PAYMENT_SUMMARY_CTE) + """
SELECT customer_id, avg_txn_amount, max_txn_amount, authorized_txn_count, high_value_txn_count,
       night_txn_count, international_txn_count, failed_txn_count_30d, preferred_payment_method
FROM payment_summary"""

DEVICE_SHARING_SQL = _with(STG_TRANSACTIONS_CTE, DEVICE_SHARING_CTE) + "SELECT * FROM device_sharing"

RAPID_REPEAT_PAYMENTS_SQL = _with(STG_TRANSACTIONS_CTE, RAPID_REPEATS_CTE) + "SELECT * FROM rapid_repeats"

GEO_VELOCITY_SQL = _with(STG_TRANSACTIONS_CTE, GEO_VELOCITY_CTE) + "SELECT * FROM geo_velocity"

FRAUD_SIGNALS_SQL = _with(*_PAYMENT_BASE) + "SELECT * FROM fraud_signals"

FRAUD_RISK_TIER_SQL = _with(*_PAYMENT_BASE) + """
SELECT customer_id, CAST(fraud_signal_count AS INTEGER) AS fraud_signal_count,
       CASE WHEN fraud_signal_count >= 4 THEN 'HIGH' WHEN fraud_signal_count >= 2 THEN 'MEDIUM'
            WHEN fraud_signal_count >= 1 THEN 'LOW' ELSE 'NORMAL' END AS risk_tier
FROM fraud_risk"""

PAYMENT_FACTS_SQL = _with(STG_CUSTOMERS_CTE, STG_TRANSACTIONS_CTE) + """
SELECT t.transaction_id, md5(t.transaction_id) AS transaction_sk, t.customer_id,
       md5(c.customer_id) AS customer_sk, t.amount, t.payment_status
FROM stg_transactions t LEFT JOIN stg_customers c ON t.customer_id = c.customer_id"""

SESSION_ROLLUP_CTE = f"""session_events AS (SELECT * FROM stg_events WHERE customer_id IS NOT NULL),
session_rollup AS (
    SELECT s.*, dv.device_type, ch.channel, tc.top_category, td.time_of_day FROM (
        SELECT customer_id, session_id, min(event_timestamp) AS session_start,
               max(event_timestamp) AS session_end,
               date_diff('second', min(event_timestamp), max(event_timestamp)) AS session_duration_seconds,
               count(*) AS events_in_session, CAST(sum(dwell_time_seconds) AS BIGINT) AS total_dwell_seconds,
               count(*) FILTER (WHERE is_product_view) AS product_views,
               count(*) FILTER (WHERE is_add_to_cart) AS add_to_cart_events,
               count(*) FILTER (WHERE is_purchase) AS purchase_events,
               count(*) FILTER (WHERE is_search) AS search_events,
               count(*) FILTER (WHERE is_checkout_start) AS checkout_starts,
               min(event_hour) AS session_start_hour, bool_or(is_weekend) AS is_weekend_session,
               count(*) FILTER (WHERE is_add_to_cart) > 0 AND count(*) FILTER (WHERE is_purchase) = 0 AS is_cart_abandoned
        FROM session_events GROUP BY customer_id, session_id) s
    LEFT JOIN {_mode('session_events', 'customer_id, session_id', 'device_type', 'device_type')} dv
           ON s.customer_id = dv.customer_id AND s.session_id IS NOT DISTINCT FROM dv.session_id
    LEFT JOIN {_mode('session_events', 'customer_id, session_id', 'channel', 'channel')} ch
           ON s.customer_id = ch.customer_id AND s.session_id IS NOT DISTINCT FROM ch.session_id
    LEFT JOIN {_mode('session_events', 'customer_id, session_id', 'category', 'top_category')} tc
           ON s.customer_id = tc.customer_id AND s.session_id IS NOT DISTINCT FROM tc.session_id
    LEFT JOIN {_mode('session_events', 'customer_id, session_id', 'time_of_day', 'time_of_day')} td
           ON s.customer_id = td.customer_id AND s.session_id IS NOT DISTINCT FROM td.session_id)"""

SESSION_SUMMARY_CTE = f"""session_summary AS (
    SELECT s.*, dv.preferred_device, ch.preferred_channel, td.time_of_day_preference,
           tc.most_browsed_category FROM (
        SELECT customer_id, count(session_id) AS total_sessions,
               count(session_id) FILTER (WHERE session_start >= TIMESTAMP '2025-12-02 00:00:00') AS sessions_last_30d,
               count(session_id) FILTER (WHERE session_start >= TIMESTAMP '2025-12-25 00:00:00') AS sessions_last_7d,
               CAST(sum(session_duration_seconds) AS DOUBLE) / count(*) AS avg_session_duration_seconds,
               max(session_duration_seconds) AS max_session_duration_seconds,
               CAST(sum(events_in_session) AS DOUBLE) / count(*) AS avg_events_per_session,
               CAST(sum(product_views) AS DOUBLE) / count(*) AS avg_product_views_per_session,
               CAST(sum(total_dwell_seconds) AS DOUBLE) / count(*) AS avg_dwell_seconds_per_session,
               CAST(sum(product_views) AS BIGINT) AS total_product_views,
               CAST(sum(search_events) AS BIGINT) AS total_searches,
               CAST(sum(add_to_cart_events) AS BIGINT) AS total_add_to_cart,
               count(*) FILTER (WHERE is_cart_abandoned) AS total_cart_abandons,
               CAST(sum(purchase_events) AS BIGINT) AS total_purchases_from_sessions,
               CASE WHEN count(session_id) > 0 THEN count(*) FILTER (WHERE is_cart_abandoned) / count(session_id) ELSE 0.0 END AS cart_abandon_rate,
               CASE WHEN sum(add_to_cart_events) > 0 THEN sum(purchase_events) / sum(add_to_cart_events) ELSE 0.0 END AS cart_to_purchase_rate,
               CASE WHEN count(*) FILTER (WHERE is_weekend_session) * 2 > count(*) THEN 'weekend' ELSE 'weekday' END AS weekday_preference,
               max(session_start) AS last_session_date,
               CAST(date_diff('day', CAST(max(session_start) AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since_last_session
        FROM session_rollup GROUP BY customer_id) s
    LEFT JOIN {_mode('session_rollup', 'customer_id', 'device_type', 'preferred_device')} dv ON s.customer_id = dv.customer_id
    LEFT JOIN {_mode('session_rollup', 'customer_id', 'channel', 'preferred_channel')} ch ON s.customer_id = ch.customer_id
    LEFT JOIN {_mode('session_rollup', 'customer_id', 'time_of_day', 'time_of_day_preference')} td ON s.customer_id = td.customer_id
    LEFT JOIN {_mode('session_rollup', 'customer_id', 'top_category', 'most_browsed_category')} tc ON s.customer_id = tc.customer_id)"""

SESSION_ROLLUP_SQL = _with(STG_EVENTS_CTE, SESSION_ROLLUP_CTE) + """
SELECT customer_id, session_id, session_start, session_end, session_duration_seconds,
       events_in_session, total_dwell_seconds, product_views, add_to_cart_events, purchase_events,
       search_events, checkout_starts, session_start_hour, is_weekend_session, is_cart_abandoned
FROM session_rollup"""

SESSION_SUMMARY_SQL = _with(STG_EVENTS_CTE, SESSION_ROLLUP_CTE, SESSION_SUMMARY_CTE) + """
SELECT customer_id, total_sessions, sessions_last_30d, sessions_last_7d, avg_session_duration_seconds,
       avg_events_per_session, total_add_to_cart, total_cart_abandons, total_purchases_from_sessions,
       cart_abandon_rate, cart_to_purchase_rate, last_session_date, days_since_last_session
FROM session_summary"""

SESSION_PREFERENCES_SQL = _with(STG_EVENTS_CTE, SESSION_ROLLUP_CTE, SESSION_SUMMARY_CTE) + """
SELECT customer_id, max_session_duration_seconds, avg_product_views_per_session,
       avg_dwell_seconds_per_session, total_product_views, total_searches, preferred_device,
       preferred_channel, time_of_day_preference, most_browsed_category, weekday_preference
FROM session_summary"""

CAMPAIGN_SUMMARY_CTE = f"""campaign_summary AS (
    SELECT s.*, m.preferred_campaign_type FROM (
        SELECT customer_id, count(*) AS total_campaigns_received,
               count(*) FILTER (WHERE is_opened) AS campaigns_opened,
               count(*) FILTER (WHERE is_clicked) AS campaigns_clicked,
               count(*) FILTER (WHERE is_converted) AS campaigns_converted,
               count(*) FILTER (WHERE is_unsubscribed) AS campaigns_unsubscribed,
               count(*) FILTER (WHERE is_opened) / count(*) AS email_open_rate,
               count(*) FILTER (WHERE is_clicked) / count(*) AS email_click_rate,
               count(*) FILTER (WHERE is_converted) / count(*) AS email_conversion_rate,
               CAST(sum(conversion_amount) AS DECIMAL(38,2)) AS total_campaign_revenue
        FROM stg_campaigns GROUP BY customer_id) s
    LEFT JOIN {_mode('stg_campaigns', 'customer_id', 'campaign_type', 'preferred_campaign_type')} m
           ON s.customer_id = m.customer_id)"""

CAMPAIGN_SUMMARY_SQL = _with(STG_CAMPAIGNS_CTE, CAMPAIGN_SUMMARY_CTE) + "SELECT * FROM campaign_summary"

CAMPAIGN_FACTS_SQL = _with(STG_CUSTOMERS_CTE, STG_CAMPAIGNS_CTE) + """
SELECT r.campaign_response_id, md5(r.campaign_response_id) AS campaign_response_sk, r.customer_id,
       md5(c.customer_id) AS customer_sk, r.engagement_level
FROM stg_campaigns r LEFT JOIN stg_customers c ON r.customer_id = c.customer_id"""

CAMPAIGN_PERFORMANCE_SQL = _with(STG_CAMPAIGNS_CTE) + """
SELECT campaign_id, count(*) AS sends,
       count(*) FILTER (WHERE is_opened) AS opens, count(*) FILTER (WHERE is_clicked) AS clicks,
       count(*) FILTER (WHERE is_converted) AS conversions,
       count(*) FILTER (WHERE is_unsubscribed) AS unsubscribes,
       count(*) FILTER (WHERE is_opened) / count(*) AS open_rate,
       count(*) FILTER (WHERE is_clicked) / count(*) AS click_rate,
       count(*) FILTER (WHERE is_converted) / count(*) AS conversion_rate,
       CAST(sum(conversion_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(median(hours_to_open) AS DOUBLE) AS median_hours_to_open
FROM stg_campaigns GROUP BY campaign_id"""

# The profile: one row per clean customer with every summary joined and defaults applied.
PROFILE_CTE = """profile AS (
    SELECT c.customer_id, c.loyalty_tier, c.loyalty_tier_rank, c.is_active, c.region,
           c.acquisition_channel, c.age_band,
           coalesce(o.recency_days, 999) AS recency_days,
           coalesce(o.total_orders, 0) AS total_orders,
           coalesce(o.total_revenue, 0) AS total_revenue,
           coalesce(o.avg_order_value, 0) AS avg_order_value,
           coalesce(o.orders_last_90d, 0) AS orders_last_90d,
           coalesce(o.revenue_last_90d, 0) AS revenue_last_90d,
           coalesce(o.revenue_last_30d, 0) AS revenue_last_30d,
           coalesce(o.discount_ratio, 0) AS discount_ratio,
           o.last_order_date,
           coalesce(s.total_sessions, 0) AS total_sessions,
           coalesce(s.sessions_last_30d, 0) AS sessions_last_30d,
           coalesce(s.sessions_last_7d, 0) AS sessions_last_7d,
           coalesce(s.cart_abandon_rate, 0) AS cart_abandon_rate,
           s.time_of_day_preference,
           t.top_category_1, coalesce(t.top_category_1_score, 0) AS top_category_1_score,
           coalesce(d.category_entropy, 0) AS category_entropy,
           coalesce(d.avg_price_point, 0) AS avg_price_point,
           coalesce(m.total_campaigns_received, 0) AS total_campaigns_received,
           coalesce(m.email_open_rate, 0) AS email_open_rate,
           coalesce(m.email_click_rate, 0) AS email_click_rate,
           m.preferred_campaign_type,
           coalesce(p.failed_txn_rate, 0) AS failed_txn_rate,
           coalesce(p.chargeback_rate, 0) AS chargeback_rate,
           coalesce(r.fraud_signal_count, 0) AS fraud_signal_count,
           CASE WHEN r.fraud_signal_count >= 4 THEN 'HIGH' WHEN r.fraud_signal_count >= 2 THEN 'MEDIUM'
                WHEN r.fraud_signal_count >= 1 THEN 'LOW' ELSE 'NORMAL' END AS risk_tier
    FROM stg_customers c
    LEFT JOIN order_summary o ON c.customer_id = o.customer_id
    LEFT JOIN session_summary s ON c.customer_id = s.customer_id
    LEFT JOIN top_categories t ON c.customer_id = t.customer_id
    LEFT JOIN category_diversity d ON c.customer_id = d.customer_id
    LEFT JOIN campaign_summary m ON c.customer_id = m.customer_id
    LEFT JOIN payment_summary p ON c.customer_id = p.customer_id
    LEFT JOIN fraud_risk r ON c.customer_id = r.customer_id),
scored AS (
    SELECT *,
           greatest(0.0, least(100.0,
               25.0 * CASE WHEN recency_days <= 7 THEN 1.0 WHEN recency_days <= 30 THEN 0.8
                           WHEN recency_days <= 90 THEN 0.5 WHEN recency_days <= 180 THEN 0.2 ELSE 0.0 END
               + 25.0 * least(orders_last_90d / 10.0, 1.0)
               + 30.0 * least(CAST(revenue_last_90d AS DOUBLE) / 5000.0, 1.0)
               + 10.0 * email_click_rate
               + 10.0 * least(sessions_last_30d / 20.0, 1.0))) AS customer_value_score,
           greatest(0.0, least(100.0,
               30.0 * CASE WHEN recency_days > 180 THEN 1.0 WHEN recency_days > 90 THEN 0.6
                           WHEN recency_days > 30 THEN 0.2 ELSE 0.0 END
               + 20.0 * (1.0 - least(orders_last_90d / 5.0, 1.0))
               + 20.0 * discount_ratio
               + 15.0 * least(failed_txn_rate, 1.0)
               + 15.0 * least(cart_abandon_rate, 1.0))) AS churn_risk_score,
           CAST((CASE WHEN top_category_1 IS NOT NULL THEN 30 ELSE 0 END)
                + (CASE WHEN total_sessions > 5 THEN 25 WHEN total_sessions > 0 THEN 10 ELSE 0 END)
                + (CASE WHEN total_campaigns_received > 3 THEN 25 WHEN total_campaigns_received > 0 THEN 10 ELSE 0 END)
                + (CASE WHEN total_orders > 5 THEN 20 WHEN total_orders > 0 THEN 10 ELSE 0 END) AS INTEGER) AS personalization_score
    FROM profile)"""

_PROFILE_BASE = (
    STG_CUSTOMERS_CTE, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_TRANSACTIONS_CTE, STG_EVENTS_CTE,
    STG_CAMPAIGNS_CTE, ORDER_LINES_CTE, ORDER_SUMMARY_CTE, CATEGORY_PURCHASES_CTE,
    CATEGORY_BROWSING_CTE, CATEGORY_AFFINITY_CTE, TOP_CATEGORIES_CTE, CATEGORY_DIVERSITY_CTE,
    PAYMENT_SUMMARY_CTE, DEVICE_SHARING_CTE, RAPID_REPEATS_CTE, GEO_VELOCITY_CTE, FRAUD_SIGNALS_CTE,
    SESSION_ROLLUP_CTE, SESSION_SUMMARY_CTE, CAMPAIGN_SUMMARY_CTE, PROFILE_CTE,
)

CUSTOMER_VALUE_SCORE_SQL = _with(*_PROFILE_BASE) + "SELECT customer_id, customer_value_score FROM scored"

CHURN_RISK_SCORE_SQL = _with(*_PROFILE_BASE) + "SELECT customer_id, churn_risk_score FROM scored"

PERSONALIZATION_SCORE_SQL = _with(*_PROFILE_BASE) + "SELECT customer_id, personalization_score FROM scored"

BEHAVIOR_TIERS_SQL = _with(*_PROFILE_BASE) + """
SELECT customer_id,
       CASE WHEN avg_price_point >= 200 THEN 'premium' WHEN avg_price_point >= 100 THEN 'mid'
            WHEN avg_price_point >= 50 THEN 'value' ELSE 'budget' END AS price_segment,
       CASE WHEN discount_ratio >= 0.7 THEN 'high' WHEN discount_ratio >= 0.4 THEN 'medium'
            WHEN discount_ratio >= 0.1 THEN 'low' ELSE 'none' END AS discount_sensitivity,
       CASE WHEN email_click_rate >= 0.3 THEN 'highly_engaged' WHEN email_click_rate >= 0.1 THEN 'engaged'
            WHEN email_click_rate >= 0.05 THEN 'low_engaged' ELSE 'unengaged' END AS email_engagement_tier,
       CASE WHEN orders_last_90d >= 10 THEN 'very_frequent' WHEN orders_last_90d >= 5 THEN 'frequent'
            WHEN orders_last_90d >= 2 THEN 'occasional' WHEN orders_last_90d >= 1 THEN 'rare'
            ELSE 'inactive' END AS purchase_frequency_tier
FROM scored"""

NEXT_BEST_ACTION_SQL = _with(*_PROFILE_BASE) + """
SELECT customer_id,
       CASE WHEN preferred_campaign_type IS NOT NULL THEN preferred_campaign_type
            WHEN email_click_rate >= 0.1 THEN 'email' WHEN sessions_last_7d >= 5 THEN 'push'
            ELSE 'email' END AS recommended_channel,
       CASE time_of_day_preference WHEN 'morning' THEN '07:00-10:00' WHEN 'afternoon' THEN '12:00-15:00'
            WHEN 'evening' THEN '18:00-21:00' ELSE '10:00-12:00' END AS recommended_send_time,
       CASE WHEN discount_ratio >= 0.7 THEN 'discount_offer'
            WHEN top_category_1_score >= 0.5 THEN 'category_recommendation'
            WHEN cart_abandon_rate >= 0.6 THEN 'cart_recovery'
            WHEN churn_risk_score >= 70 THEN 'winback_offer'
            WHEN customer_value_score >= 75 THEN 'loyalty_reward'
            ELSE 'new_arrival' END AS recommended_offer_type
FROM scored"""


def _norm(col: str, invert: bool = False) -> str:
    lo, hi = f"min({col}) OVER ()", f"max({col}) OVER ()"
    scaled = f"(CAST({col} AS DOUBLE) - {lo}) / ({hi} - {lo})"
    value = f"1.0 - {scaled}" if invert else scaled
    return f"CASE WHEN {hi} > {lo} THEN {value} ELSE 0.0 END"


SEGMENTATION_FEATURES_SQL = _with(*_PROFILE_BASE) + f"""
SELECT customer_id,
       {_norm('total_orders')} AS frequency_norm,
       {_norm('total_revenue')} AS monetary_norm,
       {_norm('avg_order_value')} AS avg_order_value_norm,
       {_norm('email_click_rate')} AS email_engagement_norm,
       {_norm('sessions_last_30d')} AS session_activity_norm,
       {_norm('category_entropy')} AS category_diversity_norm,
       {_norm('recency_days', True)} AS recency_norm,
       {_norm('cart_abandon_rate', True)} AS conversion_propensity_norm,
       {_norm('discount_ratio', True)} AS price_sensitivity_norm,
       loyalty_tier_rank / 4.0 AS loyalty_norm
FROM scored WHERE is_active"""

_AVG = "CAST(sum(CAST({0} AS DECIMAL(38,12))) AS DOUBLE) / count({0})"

PROFILE_METRICS_SQL = _with(*_PROFILE_BASE) + f"""
SELECT count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (WHERE is_active) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE risk_tier = 'HIGH') AS high_risk_customer_count,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(revenue_last_30d) AS DECIMAL(38,2)) AS revenue_last_30d,
       CAST(sum(revenue_last_90d) AS DECIMAL(38,2)) AS revenue_last_90d,
       {_AVG.format('avg_order_value')} AS avg_order_value,
       {_AVG.format('customer_value_score')} AS avg_customer_value_score,
       {_AVG.format('churn_risk_score')} AS avg_churn_risk_score,
       {_AVG.format('personalization_score')} AS avg_personalization_score,
       {_AVG.format('recency_days')} AS avg_recency_days,
       {_AVG.format('cart_abandon_rate')} AS avg_cart_abandon_rate,
       {_AVG.format('email_open_rate')} AS avg_email_open_rate,
       {_AVG.format('email_click_rate')} AS avg_email_click_rate,
       {_AVG.format('failed_txn_rate')} AS avg_failed_txn_rate,
       {_AVG.format('chargeback_rate')} AS avg_chargeback_rate
FROM scored"""

RATIO_METRICS_BY_TIER_SQL = _with(*_PROFILE_BASE) + """
SELECT loyalty_tier, count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE risk_tier = 'HIGH') AS high_risk_customers,
       CASE WHEN count(*) FILTER (WHERE is_active) > 0
            THEN count(*) FILTER (WHERE risk_tier = 'HIGH') / count(*) FILTER (WHERE is_active) END AS churn_rate,
       CASE WHEN count(*) FILTER (WHERE is_active) > 0
            THEN CAST(sum(total_revenue) AS DOUBLE) / count(*) FILTER (WHERE is_active) END AS revenue_per_active_customer
FROM scored GROUP BY loyalty_tier"""

METRICS_BY_DIMENSION_SQL = _with(*_PROFILE_BASE) + f"""
SELECT region, acquisition_channel, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (WHERE is_active) AS active_customers,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       {_AVG.format('customer_value_score')} AS avg_customer_value_score,
       {_AVG.format('churn_risk_score')} AS avg_churn_risk_score
FROM scored GROUP BY region, acquisition_channel"""

METRICS_BY_LAST_ORDER_DAY_SQL = _with(*_PROFILE_BASE) + f"""
SELECT CAST(last_order_date AS DATE) AS metric_day, count(*) AS total_customers,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       {_AVG.format('customer_value_score')} AS avg_customer_value_score
FROM scored GROUP BY 1"""

LOYALTY_TIER_SCORECARD_SQL = _with(*_PROFILE_BASE) + f"""
SELECT loyalty_tier, count(*) AS customers,
       CAST(round(CAST({_AVG.format('customer_value_score')} AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_value_score,
       CAST(round(CAST({_AVG.format('churn_risk_score')} AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_churn_score,
       CAST(round(100 * CAST(count(*) FILTER (WHERE risk_tier = 'HIGH') AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS churn_rate_pct,
       CAST(round(sum(total_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM scored GROUP BY loyalty_tier ORDER BY avg_value_score DESC, loyalty_tier"""

_REQUIRED = [
    ("raw_customers", "customer_id"), ("raw_customers", "email"),
    ("raw_orders", "order_id"), ("raw_orders", "customer_id"),
    ("raw_order_items", "order_item_id"), ("raw_order_items", "order_id"),
    ("raw_order_items", "product_id"), ("raw_transactions", "transaction_id"),
    ("raw_transactions", "customer_id"), ("raw_clickstream", "event_id"),
    ("raw_clickstream", "event_timestamp"), ("raw_campaigns", "campaign_response_id"),
    ("raw_campaigns", "customer_id"), ("raw_campaigns", "sent_at"),
    ("raw_products", "product_id"), ("raw_products", "product_name"),
]

REQUIRED_FIELD_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in _REQUIRED
)

DQ_FAILURE_LOG_SQL = f"""
SELECT table_name AS model_name, 'DQ' AS layer, 'not_null_' || column_name AS step, 'FAILED' AS status,
       null_rows AS rows_failed,
       'not_null_' || column_name || ' failed with ' || CAST(null_rows AS VARCHAR) || ' rows' AS error_message,
       TIMESTAMP '2026-01-01 06:00:00' AS created_at
FROM ({REQUIRED_FIELD_CHECK_SQL}) WHERE null_rows > 0"""

_KEYS = [
    ("raw_campaigns", "campaign_response_id"), ("raw_clickstream", "event_id"),
    ("raw_customers", "customer_id"), ("raw_order_items", "order_item_id"),
    ("raw_orders", "order_id"), ("raw_products", "product_id"), ("raw_transactions", "transaction_id"),
]

DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in _KEYS
)

_ACCEPTED = [
    ("loyalty_tier", "stg_customers", "'bronze','silver','gold','platinum'", "error"),
    ("acquisition_channel", "stg_customers", "'organic','paid_search','referral','social','email','direct'", "warn"),
    ("order_status", "stg_orders", "'pending','confirmed','shipped','delivered','cancelled','returned'", "error"),
    ("channel", "stg_orders", "'web','mobile_app','in_store'", "warn"),
    ("payment_method", "stg_orders", "'credit_card','debit_card','paypal','wallet','bnpl'", "warn"),
    ("payment_status", "stg_transactions", "'authorized','failed','refunded','chargeback','pending'", "error"),
    ("device_type", "stg_transactions_devices", "'mobile','desktop','tablet'", "warn"),
    ("event_type", "stg_events",
     "'page_view','product_view','add_to_cart','remove_from_cart','checkout_start','checkout_complete',"
     "'purchase','search','login','logout'", "warn"),
    ("campaign_type", "stg_campaigns", "'email','push','sms','display','paid_social'", "error"),
    ("category", "stg_order_items", "'electronics','apparel','home','sports','beauty','accessories'", "warn"),
    ("price_band", "stg_products", "'budget','mid','premium','luxury'", "warn"),
]

STG_TRANSACTION_DEVICES_CTE = f"""stg_transactions_devices AS (
    SELECT lower(trim(device_type)) AS device_type
    FROM {_latest('raw_transactions', 'transaction_id', ['transaction_id', 'customer_id'])})"""

ACCEPTED_VALUES_CHECK_SQL = _with(
    STG_CUSTOMERS_CTE, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_PRODUCTS_CTE, STG_TRANSACTIONS_CTE,
    STG_TRANSACTION_DEVICES_CTE, STG_EVENTS_CTE, STG_CAMPAIGNS_CTE,
) + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, {col} AS bad_value, count(*) AS rows, '{sev}' AS severity "
    f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({values}) GROUP BY {col}"
    for col, table, values, sev in _ACCEPTED
)

ORPHAN_CUSTOMER_CHECK_SQL = _with(STG_CUSTOMERS_CTE, STG_ORDERS_CTE, STG_TRANSACTIONS_CTE, STG_CAMPAIGNS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS child_table, x.customer_id, count(*) AS rows FROM {table} x "
    f"WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM stg_customers) "
    f"GROUP BY x.customer_id"
    for label, table in (("orders", "stg_orders"), ("transactions", "stg_transactions"), ("campaigns", "stg_campaigns"))
)

_FRESH = [
    ("raw_campaigns", 25, 49), ("raw_clickstream", 2, 6), ("raw_customers", 25, 49),
    ("raw_order_items", 25, 49), ("raw_orders", 25, 49), ("raw_products", 25, 49),
    ("raw_transactions", 2, 6),
]

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 06:00:00' - max(_loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN epoch_us(TIMESTAMP '2026-01-01 06:00:00' - max(_loaded_at)) / 3.6e9 > {e} THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 06:00:00' - max(_loaded_at)) / 3.6e9 > {w} THEN 'warn'
            ELSE 'pass' END AS status
FROM {t}"""
    for t, w, e in _FRESH
)

_AUDITED = [
    ("stg_customers", "stg_customers"), ("stg_orders", "stg_orders"),
    ("stg_order_items", "stg_order_items"), ("stg_products", "stg_products"),
    ("stg_transactions", "stg_transactions"), ("stg_events", "stg_events"),
    ("stg_campaigns", "stg_campaigns"),
]

# A build appending to an empty audit log numbers its records 1 to 7 in step order.
BUILD_AUDIT_LOG_SQL = _with(
    STG_CUSTOMERS_CTE, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_PRODUCTS_CTE, STG_TRANSACTIONS_CTE,
    STG_EVENTS_CTE, STG_CAMPAIGNS_CTE,
) + "\nUNION ALL\n".join(
    f"""SELECT CAST({i} AS BIGINT) AS audit_id, 'STAGING' AS layer, '{step}' AS step, 'SUCCESS' AS status,
       count(*) AS rows_loaded, CAST(NULL AS BIGINT) AS rows_failed,
       TIMESTAMP '2026-01-01 06:00:00' AS started_at, TIMESTAMP '2026-01-01 06:00:00' AS completed_at,
       CAST(NULL AS BIGINT) AS duration_seconds, CAST(NULL AS VARCHAR) AS error_message,
       TIMESTAMP '2026-01-01 06:00:00' AS created_at
FROM {cte}"""
    for i, (step, cte) in enumerate(_AUDITED, start=1)
)

FRAUD_FEATURES_SQL = _with(*_PROFILE_BASE) + """
SELECT c.customer_id,
       CAST(coalesce(p.failed_txn_rate, 0) AS DOUBLE) AS failed_txn_rate_norm,
       CAST(coalesce(p.chargeback_rate, 0) AS DOUBLE) AS chargeback_rate_norm,
       CAST(coalesce(p.night_activity_ratio, 0) AS DOUBLE) AS night_activity_norm,
       least(coalesce(p.unique_cards_30d, 0) / 10.0, 1.0) AS card_velocity_norm,
       least(coalesce(p.unique_devices_30d, 0) / 5.0, 1.0) AS device_velocity_norm,
       least(coalesce(p.unique_countries_30d, 0) / 5.0, 1.0) AS geo_velocity_norm,
       least(coalesce(f.rapid_repeat_txn_count, 0) / 10.0, 1.0) AS rapid_txn_norm,
       least(coalesce(f.max_customers_per_device, 1) / 20.0, 1.0) AS device_sharing_norm,
       coalesce(r.fraud_signal_count, 0) / 7.0 AS fraud_signal_norm,
       coalesce(p.international_txn_count, 0) > 0 AS has_international_txn,
       CASE WHEN r.fraud_signal_count >= 4 THEN 'HIGH' WHEN r.fraud_signal_count >= 2 THEN 'MEDIUM'
            WHEN r.fraud_signal_count >= 1 THEN 'LOW' ELSE 'NORMAL' END AS risk_tier
FROM stg_customers c
LEFT JOIN payment_summary p ON c.customer_id = p.customer_id
LEFT JOIN fraud_signals f ON c.customer_id = f.customer_id
LEFT JOIN fraud_risk r ON c.customer_id = r.customer_id"""

_TRACKED = ["loyalty_tier", "is_active", "acquisition_channel", "region", "city", "state"]
_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM c.{c}" for c in _TRACKED)
_OUT = ", ".join(_TRACKED)

CUSTOMER_HISTORY_SNAPSHOT_SQL = _with(STG_CUSTOMERS_CTE) + f"""
, joined AS (
    SELECT o.customer_id AS o_id, c.customer_id AS c_id,
           {", ".join(f"o.{x} AS o_{x}, c.{x} AS c_{x}" for x in _TRACKED)},
           o.valid_from AS o_valid_from, o.valid_to AS o_valid_to,
           NOT ({_SAME}) AS changed
    FROM (SELECT * FROM customer_snapshots WHERE valid_to IS NULL) o
    FULL OUTER JOIN stg_customers c ON o.customer_id = c.customer_id)
SELECT customer_id, {_OUT}, valid_from, valid_to FROM customer_snapshots WHERE valid_to IS NOT NULL
UNION ALL
SELECT o_id, {", ".join(f"o_{x}" for x in _TRACKED)}, o_valid_from,
       CASE WHEN c_id IS NULL OR changed THEN TIMESTAMP '2026-01-01 06:00:00' ELSE o_valid_to END
FROM joined WHERE o_id IS NOT NULL
UNION ALL
SELECT c_id, {", ".join(f"c_{x}" for x in _TRACKED)}, TIMESTAMP '2026-01-01 06:00:00', CAST(NULL AS TIMESTAMP)
FROM joined WHERE c_id IS NOT NULL AND (o_id IS NULL OR changed)"""

#: Job name -> SQL of its expected result.
CUSTOMER_HISTORY_CURRENT_SQL = """
SELECT * EXCLUDE (valid_to) FROM customer_snapshots WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC NULLS LAST, scd_id DESC NULLS LAST) = 1"""

LOYALTY_TIER_MIGRATION_SQL = """
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, from_tier, to_tier, count(*) AS moves,
       count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, valid_from, loyalty_tier AS to_tier, lag(loyalty_tier) OVER w AS from_tier, row_number() OVER w AS n
      FROM customer_snapshots WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, scd_id NULLS FIRST))
WHERE n > 1 AND from_tier IS DISTINCT FROM to_tier GROUP BY ALL"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = _with(STG_ORDERS_CTE) + """
SELECT o.order_id, o.customer_id, o.order_date, o.net_revenue, s.scd_id, s.loyalty_tier, s.region, s.acquisition_channel, s.is_active
FROM stg_orders o LEFT JOIN customer_snapshots s ON s.customer_id = o.customer_id AND s.valid_from <= o.order_date
     AND (s.valid_to IS NULL OR s.valid_to > o.order_date)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.valid_from DESC NULLS LAST, s.scd_id DESC NULLS LAST) = 1"""

PRODUCT_RECOMMENDATIONS_SQL = _with(STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_PRODUCTS_CTE).rstrip() + """,
lines AS (SELECT DISTINCT order_id, customer_id, product_id FROM stg_orders JOIN stg_order_items USING (order_id)
          WHERE NOT is_cancelled_or_returned AND product_id IS NOT NULL),
together AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS n FROM lines a JOIN lines b USING (order_id)
             WHERE a.product_id <> b.product_id GROUP BY ALL),
bought AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY sum(n) DESC, q) AS INT) AS recommendation_rank,
       q AS product_id, CAST(sum(n) AS BIGINT) AS score
FROM bought JOIN together ON p = product_id
WHERE q IN (SELECT product_id FROM stg_products WHERE is_active) AND (customer_id, q) NOT IN (SELECT (customer_id, product_id) FROM bought)
GROUP BY customer_id, q QUALIFY recommendation_rank <= 10"""

SEGMENT_CATALOG_CHECK_SQL = """
SELECT catalog_id, segment_id, count(*) AS row_count FROM segment_catalog GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT c.catalog_id, i.segment_id, 0 FROM (SELECT DISTINCT catalog_id FROM segment_catalog) c, range(6) i(segment_id)
WHERE NOT EXISTS (SELECT 1 FROM segment_catalog s WHERE s.catalog_id IS NOT DISTINCT FROM c.catalog_id AND s.segment_id = i.segment_id)"""

PURCHASE_COHORT_RETENTION_SQL = f"""
WITH {STG_ORDERS_CTE},
paid AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, net_revenue
    FROM stg_orders WHERE NOT is_cancelled_or_returned AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since_first, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS retention_rate,
       count(*) AS orders, sum(net_revenue) AS revenue
FROM paid JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""

RFM_HEATMAP_SQL = f"""
WITH {STG_ORDERS_CTE},
buyers AS (
    SELECT customer_id, CAST(max(order_date) AS DATE) AS recency, count(*) AS frequency, sum(net_revenue) AS spend
    FROM stg_orders WHERE NOT is_cancelled_or_returned AND order_date IS NOT NULL GROUP BY 1),
graded AS (
    SELECT spend,
           1 + 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER () AS r,
           1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f,
           1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m
    FROM buyers)
SELECT CAST(r AS INTEGER) AS recency_score, CAST(f AS INTEGER) AS frequency_score, count(*) AS customers,
       sum(spend) AS total_revenue, avg(m) AS avg_monetary_score
FROM graded GROUP BY 1, 2
"""

ORACLES: dict[str, str] = {
    "purchase_cohort_retention": PURCHASE_COHORT_RETENTION_SQL,
    "rfm_heatmap": RFM_HEATMAP_SQL,
    "customer_history_current": CUSTOMER_HISTORY_CURRENT_SQL,
    "loyalty_tier_migration": LOYALTY_TIER_MIGRATION_SQL,
    "orders_with_customer_as_of": ORDERS_WITH_CUSTOMER_AS_OF_SQL,
    "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
    "segment_catalog_check": SEGMENT_CATALOG_CHECK_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_clickstream": CLEAN_CLICKSTREAM_SQL,
    "clean_campaigns": CLEAN_CAMPAIGNS_SQL,
    "resolve_event_identity": RESOLVE_EVENT_IDENTITY_SQL,
    "latest_event_delivery": LATEST_EVENT_DELIVERY_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "raw_table_row_counts": RAW_TABLE_ROW_COUNTS_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "customer_order_habits": CUSTOMER_ORDER_HABITS_SQL,
    "customer_order_summary_by_order": CUSTOMER_ORDER_SUMMARY_BY_ORDER_SQL,
    "category_browsing": CATEGORY_BROWSING_SQL,
    "category_purchases": CATEGORY_PURCHASES_SQL,
    "category_affinity": CATEGORY_AFFINITY_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "category_diversity": CATEGORY_DIVERSITY_SQL,
    "order_facts": ORDER_FACTS_SQL,
    "revenue_floor_check": REVENUE_FLOOR_CHECK_SQL,
    "revenue_recency_by_tier": REVENUE_RECENCY_BY_TIER_SQL,
    "customer_payment_summary": CUSTOMER_PAYMENT_SUMMARY_SQL,
    "customer_payment_habits": CUSTOMER_PAYMENT_HABITS_SQL,
    "device_sharing": DEVICE_SHARING_SQL,
    "rapid_repeat_payments": RAPID_REPEAT_PAYMENTS_SQL,
    "geo_velocity": GEO_VELOCITY_SQL,
    "fraud_signals": FRAUD_SIGNALS_SQL,
    "fraud_risk_tier": FRAUD_RISK_TIER_SQL,
    "payment_facts": PAYMENT_FACTS_SQL,
    "session_rollup": SESSION_ROLLUP_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "session_preferences": SESSION_PREFERENCES_SQL,
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
    "campaign_facts": CAMPAIGN_FACTS_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "customer_value_score": CUSTOMER_VALUE_SCORE_SQL,
    "churn_risk_score": CHURN_RISK_SCORE_SQL,
    "personalization_score": PERSONALIZATION_SCORE_SQL,
    "behavior_tiers": BEHAVIOR_TIERS_SQL,
    "next_best_action": NEXT_BEST_ACTION_SQL,
    "segmentation_features": SEGMENTATION_FEATURES_SQL,
    "profile_metrics": PROFILE_METRICS_SQL,
    "ratio_metrics_by_tier": RATIO_METRICS_BY_TIER_SQL,
    "metrics_by_dimension": METRICS_BY_DIMENSION_SQL,
    "metrics_by_last_order_day": METRICS_BY_LAST_ORDER_DAY_SQL,
    "loyalty_tier_scorecard": LOYALTY_TIER_SCORECARD_SQL,
    "required_field_check": REQUIRED_FIELD_CHECK_SQL,
    "dq_failure_log": DQ_FAILURE_LOG_SQL,
    "duplicate_key_check": DUPLICATE_KEY_CHECK_SQL,
    "accepted_values_check": ACCEPTED_VALUES_CHECK_SQL,
    "orphan_customer_check": ORPHAN_CUSTOMER_CHECK_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "customer_history_snapshot": CUSTOMER_HISTORY_SNAPSHOT_SQL,
    "fraud_features": FRAUD_FEATURES_SQL,
    "build_audit_log": BUILD_AUDIT_LOG_SQL,
}
