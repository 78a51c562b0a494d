"""Reference SQL (DuckDB dialect) stating what the queries return, for testing them.

Each constant is a complete query over the input tables registered as views under their
names (delivery_feed, courier_pages, dm_orders, dm_restaurants, dm_timestamps,
fct_product_sales, bonus_ranks, api_requests, stored_settlement_report). They are written independently of the Spark plans, in
plain relational terms, and every output column is cast to the declared type.
"""

# Timestamp text accepted in payloads: date, 'T' or space, time, optional fraction of up
# to six digits, optional zone suffix that is ignored.
_TS = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$'"


def _ts(text: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, {_TS}) THEN try_cast(regexp_extract({text}, {_TS}, 1) || ' ' || "
            f"regexp_extract({text}, {_TS}, 2) || regexp_extract({text}, {_TS}, 3) AS TIMESTAMP) END")


def _str(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _num(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN try_cast(json_extract_string(j, '$.{field}') AS DECIMAL(38,10)) END")


# Distinct landed records with the nine typed payload fields.
TYPED_RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT ON (slice_id, page_offset, page_pos) slice_id, run_ts, window_from, page_offset, page_pos, data
  FROM delivery_feed
),
parsed AS (
  SELECT *, CASE WHEN json_valid(data) AND regexp_matches(data, '^\\s*\\{{') THEN data::JSON END AS j FROM records
),
texts AS (
  SELECT *, {_str('order_ts')} AS order_ts_text, {_str('delivery_ts')} AS delivery_ts_text,
         {_num('sum')} AS raw_sum, {_num('tip_sum')} AS raw_tip_sum
  FROM parsed
),
typed AS (
  SELECT slice_id, run_ts, window_from, page_offset, page_pos, data, j IS NULL AS corrupt,
         {_str('order_id')} AS order_id,
         {_ts('order_ts_text')} AS order_ts,
         {_str('delivery_id')} AS delivery_id,
         {_str('courier_id')} AS courier_id,
         {_str('address')} AS address,
         {_ts('delivery_ts_text')} AS delivery_ts,
         CASE WHEN json_type(j, '$.rate') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
              THEN try_cast(json_extract_string(j, '$.rate') AS INTEGER) END AS rate,
         CASE WHEN abs(raw_sum) < 1e12 THEN CAST(raw_sum AS DECIMAL(14,2)) END AS sum,
         CASE WHEN abs(raw_tip_sum) < 1e12 THEN CAST(raw_tip_sum AS DECIMAL(14,2)) END AS tip_sum,
         raw_sum, raw_tip_sum
  FROM texts
)"""

# Courier objects of parseable pages, first listing per courier and the dimension.
COURIERS_CTE = """
pages_ok AS (
  SELECT fetch_id, fetched_at, page_offset, body::JSON AS b FROM courier_pages
  WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
items AS (
  SELECT fetch_id, fetched_at, page_offset, i AS pos, json_extract(b, '$[' || i || ']') AS obj
  FROM (SELECT *, unnest(range(CAST(json_array_length(b) AS BIGINT))) AS i FROM pages_ok)
),
objects AS (
  SELECT fetch_id, fetched_at, page_offset, pos, json_extract_string(obj, '$._id') AS _id,
         CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN json_extract_string(obj, '$.name') END AS name
  FROM items WHERE json_type(obj) = 'OBJECT'
),
first_seen AS (
  SELECT _id, min(fetched_at) AS first_seen FROM objects WHERE _id IS NOT NULL GROUP BY _id
),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS id, _id, name FROM (
    SELECT _id, arg_max(name, (fetched_at, page_offset, pos)) AS name
    FROM objects WHERE _id IS NOT NULL AND name IS NOT NULL GROUP BY _id)
)"""

# Current deliveries and the delivery fact (one row per order).
FACT_CTE = """
valid AS (
  SELECT t.* FROM typed t JOIN first_seen f ON t.courier_id = f._id AND f.first_seen <= t.run_ts
  WHERE NOT t.corrupt AND t.order_id IS NOT NULL AND t.order_ts IS NOT NULL AND t.delivery_id IS NOT NULL
    AND t.courier_id IS NOT NULL AND t.address IS NOT NULL AND t.delivery_ts IS NOT NULL AND t.rate IS NOT NULL
    AND t.sum IS NOT NULL AND t.tip_sum IS NOT NULL AND t.sum >= 0 AND t.tip_sum >= 0
),
current_deliveries AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run_ts DESC, slice_id DESC, page_offset DESC, page_pos DESC) = 1
),
per_order AS (
  SELECT c.* FROM current_deliveries c WHERE c.courier_id IN (SELECT _id FROM dim)
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY c.delivery_ts DESC, c.delivery_id DESC) = 1
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY p.order_id) AS INTEGER) AS id, p.order_id, p.order_ts, p.delivery_id,
         d.id AS courier_id, p.courier_id AS courier_key, p.address, p.delivery_ts, p.rate, p.sum, p.tip_sum
  FROM per_order p JOIN dim d ON p.courier_id = d._id
),
groups AS (
  SELECT f.courier_id, f.courier_key, d.name AS courier_name,
         CAST(year(f.order_ts) AS INTEGER) AS settlement_year, CAST(month(f.order_ts) AS INTEGER) AS settlement_month,
         count(*) AS n_orders, sum(f.sum) AS total, sum(f.tip_sum) AS tips,
         CAST(sum(f.rate) AS BIGINT) AS rs, count(f.rate) AS rn
  FROM fact f JOIN dim d ON f.courier_id = d.id
  GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BAND = "CASE WHEN 10 * rs >= 49 * rn THEN 4 WHEN 2 * rs >= 9 * rn THEN 3 WHEN rs >= 4 * rn THEN 2 ELSE 1 END"
_REWARD = ("CASE WHEN 10 * rs >= 49 * rn THEN greatest(total * 0.10, 200) WHEN 2 * rs >= 9 * rn THEN greatest(total * 0.08, 175) "
           "WHEN rs >= 4 * rn THEN greatest(total * 0.07, 150) ELSE greatest(total * 0.05, 100) END")
_RATE_AVG = "CAST(CAST((200 * rs + rn) // (2 * rn) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(3,2))"

COURIER_LEDGER_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f"""
SELECT CAST(courier_id AS INTEGER) AS courier_id, courier_key, courier_name, settlement_year, settlement_month,
       CAST(n_orders AS INTEGER) AS orders_count, CAST(total AS DECIMAL(10,2)) AS orders_total_sum,
       {_RATE_AVG} AS rate_avg, CAST(total * 0.25 AS DECIMAL(10,2)) AS order_processing_fee,
       CAST(total AS DECIMAL(10,2)) AS courier_order_sum, CAST(tips AS DECIMAL(10,2)) AS courier_tips_sum,
       CAST({_REWARD} AS DECIMAL(10,2)) AS courier_reward_sum
FROM groups"""

LOAD_FACT_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT id, order_id, order_ts, delivery_id, CAST(courier_id AS INTEGER) AS courier_id, courier_key, address,
       delivery_ts, CAST(rate AS INTEGER) AS rate, sum, tip_sum
FROM fact"""

LOAD_DIM_COURIERS_SQL = _with(COURIERS_CTE) + "\nSELECT id, _id, name FROM dim"

PROJECT_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       run_ts, order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum, corrupt
FROM typed"""

GROUP_COURIER_MONTH_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT courier_key, settlement_year, settlement_month, CAST(n_orders AS INTEGER) AS deliveries FROM groups"""

AVG_RATING_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f"""
SELECT courier_key, settlement_year, settlement_month, {_RATE_AVG} AS rate_avg, CAST(rn AS INTEGER) AS rated FROM groups"""

PROCESSING_FEE_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT courier_key, settlement_year, settlement_month, CAST(total AS DECIMAL(10,2)) AS orders_total_sum,
       CAST(total * 0.25 AS DECIMAL(10,2)) AS order_processing_fee FROM groups"""

TIERED_REWARD_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f"""
SELECT courier_key, settlement_year, settlement_month, CAST({_BAND} AS INTEGER) AS band,
       CAST({_REWARD} AS DECIMAL(10,2)) AS courier_reward_sum FROM groups"""

FILTER_LOOKBACK_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       run_ts, delivery_id, delivery_ts
FROM typed WHERE delivery_ts BETWEEN window_from AND run_ts"""

# Sale lines of closed orders with restaurant and date.
CLOSED_LINES_CTE = """
lines AS (
  SELECT s.id, s.order_id, o.order_status, o.restaurant_id, r.restaurant_name, t.date AS settlement_date,
         s.total_sum, s.bonus_payment, s.bonus_grant
  FROM fct_product_sales s
  JOIN dm_orders o ON s.order_id = o.id
  JOIN dm_restaurants r ON o.restaurant_id = r.id
  JOIN dm_timestamps t ON o.timestamp_id = t.id
),
closed AS (SELECT * FROM lines WHERE order_status = 'CLOSED')"""

SETTLEMENT_REPORT_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date, restaurant_name,
       CAST(count(DISTINCT order_id) AS INTEGER) AS orders_count,
       CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM closed GROUP BY restaurant_id, settlement_date, restaurant_name"""

COUNT_DISTINCT_ORDERS_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date, CAST(count(DISTINCT order_id) AS INTEGER) AS orders_count
FROM closed GROUP BY restaurant_id, settlement_date"""

SUM_MONEY_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date,
       CAST(sum(total_sum) AS DECIMAL(24,2)) AS total_sum, CAST(sum(bonus_payment) AS DECIMAL(24,2)) AS bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(24,2)) AS bonus_grant_sum
FROM closed GROUP BY restaurant_id, settlement_date"""

RESTAURANT_REWARD_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM closed GROUP BY restaurant_id, settlement_date"""

GROUP_RESTAURANT_DAY_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date, restaurant_name, CAST(count(*) AS INTEGER) AS lines
FROM closed GROUP BY restaurant_id, settlement_date, restaurant_name"""

JOIN_SALES_SNOWFLAKE_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(id AS BIGINT) AS id, CAST(order_id AS BIGINT) AS order_id, order_status, CAST(restaurant_id AS BIGINT) AS restaurant_id,
       restaurant_name, settlement_date, total_sum, bonus_payment, bonus_grant
FROM lines"""

FILTER_CLOSED_ORDERS_SQL = "SELECT id, order_key, restaurant_id, timestamp_id, order_status FROM dm_orders WHERE order_status = 'CLOSED'"

RESTAURANT_MONTHLY_SETTLEMENT_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, CAST(year(settlement_date) AS INTEGER) AS settlement_year,
       CAST(month(settlement_date) AS INTEGER) AS settlement_month,
       CAST(count(DISTINCT order_id) AS INTEGER) AS orders_count,
       CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM closed WHERE settlement_date IS NOT NULL GROUP BY ALL"""

SETTLEMENT_ROLLUP_SQL = _with(CLOSED_LINES_CTE) + """
SELECT CASE grouping(restaurant_id, settlement_date) WHEN 0 THEN 'restaurant_day' WHEN 1 THEN 'restaurant'
            WHEN 2 THEN 'day' ELSE 'total' END AS level,
       CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count, CAST(sum(total_sum) AS DECIMAL(24,2)) AS orders_total_sum
FROM closed GROUP BY GROUPING SETS ((restaurant_id, settlement_date), (restaurant_id), (settlement_date), ())"""

HOURLY_DEMAND_PROFILE_SQL = """
SELECT CAST(isodow(t.ts) AS INTEGER) AS weekday, CAST(hour(t.ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.order_status = 'CLOSED') AS BIGINT) AS closed
FROM dm_orders o JOIN dm_timestamps t ON o.timestamp_id = t.id GROUP BY ALL"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'dm_orders' AS "table", 'fk:restaurant_id' AS rule, CAST(id AS VARCHAR) AS key FROM dm_orders o
WHERE restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm_restaurants r WHERE r.id = o.restaurant_id)
UNION ALL
SELECT 'dm_orders', 'fk:timestamp_id', CAST(id AS VARCHAR) FROM dm_orders o
WHERE timestamp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm_timestamps t WHERE t.id = o.timestamp_id)
UNION ALL
SELECT 'fct_product_sales', 'fk:order_id', CAST(id AS VARCHAR) FROM fct_product_sales s
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm_orders o WHERE o.id = s.order_id)"""

CONFORM_SCHEMA_SQL = """
SELECT CAST(id AS INTEGER) AS id, name, CAST(bonus_percent AS DECIMAL(19,5)) AS bonus_percent,
       CAST(min_payment_threshold AS DECIMAL(19,5)) AS min_payment_threshold FROM bonus_ranks"""

FORMAT_TIMESTAMP_SQL = """
SELECT run_ts, strftime(min(window_from), '%Y-%m-%d %H:%M:%S') AS from_text, strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS to_text
FROM delivery_feed GROUP BY run_ts"""

RETRIED_PAGES_SQL = """
SELECT CAST(slice_id AS BIGINT) AS slice_id, run_ts, CAST(page_offset AS INTEGER) AS page_offset,
       CAST(max(copies) AS INTEGER) AS copies, CAST(count(*) AS INTEGER) AS records
FROM (SELECT slice_id, run_ts, page_offset, page_pos, count(*) AS copies FROM delivery_feed GROUP BY ALL)
GROUP BY ALL HAVING max(copies) > 1"""

SCAN_TABLE_SQL = """
SELECT CAST(slice_id AS BIGINT) AS slice_id, run_ts, window_from, CAST(page_offset AS INTEGER) AS page_offset,
       CAST(page_pos AS INTEGER) AS page_pos, delivery_id, data FROM delivery_feed"""

SOURCE_DELIVERIES_PAGED_SQL = """
SELECT DISTINCT ON (slice_id, page_offset, page_pos) run_ts, CAST(slice_id AS BIGINT) AS slice_id,
       CAST(page_offset + page_pos AS BIGINT) AS seq, delivery_id, data
FROM delivery_feed"""

DEDUP_LAST_WRITE_SQL = """
SELECT delivery_id, run_ts, CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset,
       CAST(page_pos AS INTEGER) AS page_pos, data
FROM delivery_feed WHERE delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run_ts DESC, slice_id DESC, page_offset DESC, page_pos DESC) = 1"""

EXTRACT_YEAR_MONTH_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       CAST(year(order_ts) AS INTEGER) AS settlement_year, CAST(month(order_ts) AS INTEGER) AS settlement_month
FROM typed WHERE order_ts IS NOT NULL"""

FILTER_JSON_TIME_RANGE_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       delivery_id, delivery_ts
FROM typed WHERE delivery_ts BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-02-28 23:59:59'"""

JOIN_COURIER_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT f.order_id, CAST(f.courier_id AS INTEGER) AS courier_id, d.name AS courier_name, f.order_ts, CAST(f.rate AS INTEGER) AS rate,
       f.sum, f.tip_sum
FROM fact f JOIN dim d ON f.courier_id = d.id"""

CHECK_RATING_RANGE_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT 'dm_deliveries' AS "table", 'rate_1_5' AS rule, order_id AS key FROM fact WHERE rate < 1 OR rate > 5"""

LOOKUP_COURIER_KEY_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE) + """
SELECT CAST(t.slice_id AS BIGINT) AS slice_id, CAST(t.page_offset AS INTEGER) AS page_offset, CAST(t.page_pos AS INTEGER) AS page_pos,
       t.delivery_id, t.courier_id AS courier_key, d.id AS courier_id
FROM typed t JOIN dim d ON t.courier_id = d._id WHERE NOT t.corrupt"""

SEMI_JOIN_KNOWN_COURIERS_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE) + """
SELECT CAST(t.slice_id AS BIGINT) AS slice_id, CAST(t.page_offset AS INTEGER) AS page_offset, CAST(t.page_pos AS INTEGER) AS page_pos,
       t.delivery_id, t.courier_id
FROM typed t JOIN first_seen f ON t.courier_id = f._id AND f.first_seen <= t.run_ts WHERE NOT t.corrupt"""

RESTAURANT_COURIER_MONTH_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT CAST(o.restaurant_id AS BIGINT) AS restaurant_id, f.courier_key, CAST(year(f.order_ts) AS INTEGER) AS settlement_year,
       CAST(month(f.order_ts) AS INTEGER) AS settlement_month, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(f.sum) AS DECIMAL(24,2)) AS delivered_sum
FROM fact f JOIN dm_orders o ON o.order_key = f.order_id GROUP BY ALL"""

LEDGER_FACT_RECONCILIATION_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """,
f AS (SELECT CAST(year(order_ts) AS INTEGER) AS y, CAST(month(order_ts) AS INTEGER) AS m, count(*) AS n,
             sum(sum) AS s, sum(tip_sum) AS t FROM fact GROUP BY ALL),
l AS (SELECT settlement_year AS y, settlement_month AS m, sum(n_orders) AS n, sum(CAST(total AS DECIMAL(10,2))) AS s,
             sum(CAST(tips AS DECIMAL(10,2))) AS t FROM groups GROUP BY ALL)
SELECT coalesce(f.y, l.y) AS settlement_year, coalesce(f.m, l.m) AS settlement_month,
       CAST(f.n AS BIGINT) AS fact_orders, CAST(l.n AS BIGINT) AS ledger_orders,
       CAST(f.s AS DECIMAL(24,2)) AS fact_sum, CAST(l.s AS DECIMAL(24,2)) AS ledger_sum,
       CAST(f.t AS DECIMAL(24,2)) AS fact_tips, CAST(l.t AS DECIMAL(24,2)) AS ledger_tips,
       (f.n IS NOT DISTINCT FROM l.n AND f.s IS NOT DISTINCT FROM l.s AND f.t IS NOT DISTINCT FROM l.t) AS balanced
FROM f FULL JOIN l ON f.y = l.y AND f.m = l.m"""

BAND_EDGE_AUDIT_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f""",
banded AS (
  SELECT courier_key, settlement_year, settlement_month, {_RATE_AVG} AS rate_avg, CAST({_BAND} AS INTEGER) AS band FROM groups
)
SELECT courier_key, settlement_year, settlement_month, rate_avg,
       CAST(CASE WHEN rate_avg >= 4.9 THEN 4 WHEN rate_avg >= 4.5 THEN 3 WHEN rate_avg >= 4 THEN 2 ELSE 1 END AS INTEGER) AS shown_band,
       band
FROM banded
WHERE CASE WHEN rate_avg >= 4.9 THEN 4 WHEN rate_avg >= 4.5 THEN 3 WHEN rate_avg >= 4 THEN 2 ELSE 1 END <> band"""

TOP_COURIERS_BY_REWARD_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f""",
ledger AS (
  SELECT courier_key, courier_name, settlement_year, settlement_month,
         CAST({_REWARD} AS DECIMAL(10,2)) AS courier_reward_sum, CAST(total AS DECIMAL(10,2)) AS orders_total_sum
  FROM groups
)
SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, courier_key, courier_name, courier_reward_sum,
       orders_total_sum
FROM (SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                                   ORDER BY courier_reward_sum DESC, orders_total_sum DESC, courier_key) AS rank FROM ledger)
WHERE rank <= 10"""

COURIER_ACTIVITY_MONTHLY_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """,
active AS (SELECT DISTINCT courier_key, year(order_ts) * 12 + month(order_ts) - 1 AS ym FROM fact),
months AS (SELECT unnest(range(min(ym), max(ym) + 1)) AS ym FROM active),
firsts AS (SELECT courier_key, min(ym) AS ym FROM active GROUP BY courier_key)
SELECT CAST(ym // 12 AS INTEGER) AS settlement_year, CAST(ym % 12 + 1 AS INTEGER) AS settlement_month,
       CAST((SELECT count(*) FROM active a WHERE a.ym = months.ym) AS INTEGER) AS active,
       CAST((SELECT count(*) FROM firsts f WHERE f.ym = months.ym) AS INTEGER) AS new,
       CAST((SELECT count(*) FROM active p WHERE p.ym = months.ym - 1
             AND NOT EXISTS (SELECT 1 FROM active c WHERE c.ym = months.ym AND c.courier_key = p.courier_key)) AS INTEGER) AS lapsed
FROM months"""

LATE_ARRIVALS_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT delivery_id, delivery_ts, run_ts AS first_run_ts,
       CAST(floor((epoch_us(run_ts) - epoch_us(delivery_ts)) / 86400000000) AS INTEGER) AS days_late
FROM (SELECT * FROM typed WHERE NOT corrupt AND delivery_id IS NOT NULL AND delivery_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run_ts, slice_id, page_offset, page_pos) = 1)
WHERE delivery_ts < window_from"""

KEY_COLLISIONS_SQL = _with(TYPED_RECORDS_CTE) + """,
pairs AS (SELECT DISTINCT delivery_id, order_id FROM typed WHERE NOT corrupt AND delivery_id IS NOT NULL AND order_id IS NOT NULL)
SELECT 'delivery_many_orders' AS kind, delivery_id AS id, list_sort(list(order_id)) AS others FROM pairs
GROUP BY delivery_id HAVING count(*) > 1
UNION ALL
SELECT 'order_many_deliveries', order_id, list_sort(list(delivery_id)) FROM pairs GROUP BY order_id HAVING count(*) > 1"""

RUN_COVERAGE_SQL = """
WITH rec AS (SELECT DISTINCT ON (slice_id, page_offset, page_pos) * FROM delivery_feed),
per_day AS (SELECT CAST(run_ts AS DATE) AS run_date, count(*) AS records, count(DISTINCT delivery_id) AS deliveries,
                   count(DISTINCT (slice_id, page_offset)) AS pages FROM rec GROUP BY 1),
days AS (SELECT CAST(unnest(range(min(run_date), max(run_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS run_date FROM per_day)
SELECT d.run_date, p.records IS NOT NULL AS has_run, CAST(coalesce(p.records, 0) AS BIGINT) AS records,
       CAST(coalesce(p.deliveries, 0) AS BIGINT) AS deliveries, CAST(coalesce(p.pages, 0) AS BIGINT) AS pages
FROM days d LEFT JOIN per_day p USING (run_date)"""

COURIER_NAME_HISTORY_SQL = _with(COURIERS_CTE) + """,
obs AS (SELECT _id, fetched_at, arg_max(name, (page_offset, pos)) AS name FROM objects
        WHERE _id IS NOT NULL AND name IS NOT NULL GROUP BY _id, fetched_at),
flagged AS (SELECT *, lag(name) OVER (PARTITION BY _id ORDER BY fetched_at) AS prev FROM obs),
starts AS (SELECT _id, name, fetched_at AS valid_from FROM flagged WHERE prev IS NULL OR prev <> name)
SELECT _id, name, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY _id ORDER BY valid_from) IS NULL AS is_current
FROM starts"""

WITHDRAWN_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE) + """,
last AS (SELECT delivery_id, delivery_ts, run_ts AS last_run_ts FROM typed
         WHERE NOT corrupt AND delivery_id IS NOT NULL AND delivery_ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run_ts DESC, slice_id DESC, page_offset DESC, page_pos DESC) = 1),
runs AS (SELECT run_ts, min(window_from) AS window_from FROM delivery_feed GROUP BY run_ts)
SELECT l.delivery_id, l.delivery_ts, l.last_run_ts, CAST(count(*) AS INTEGER) AS missed_runs
FROM last l JOIN runs r ON r.run_ts > l.last_run_ts AND r.window_from <= l.delivery_ts
GROUP BY ALL"""

ORDER_DELIVERY_RECONCILIATION_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """,
line_totals AS (SELECT order_id, sum(total_sum) AS total FROM fct_product_sales GROUP BY order_id),
per_key AS (SELECT o.order_key, arg_min_null(o.order_status, o.id) AS order_status, sum(l.total) AS sales_total, count(*) AS n
            FROM dm_orders o LEFT JOIN line_totals l ON l.order_id = o.id GROUP BY o.order_key)
SELECT f.order_id, p.order_status, f.sum AS delivery_sum, CAST(p.sales_total AS DECIMAL(24,2)) AS sales_total,
       CAST(f.sum - p.sales_total AS DECIMAL(25,2)) AS difference,
       CASE WHEN p.n IS NULL THEN 'no_order' WHEN p.sales_total IS NULL THEN 'no_lines'
            WHEN p.sales_total = f.sum THEN 'match' ELSE 'mismatch' END AS status
FROM fact f LEFT JOIN per_key p ON p.order_key = f.order_id"""

QUARANTINE_BAD_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE) + """,
checked AS (
  SELECT t.*, f.first_seen IS NOT NULL AND f.first_seen <= t.run_ts AS known
  FROM typed t LEFT JOIN first_seen f ON t.courier_id = f._id
),
reasons AS (
  SELECT slice_id, page_offset, page_pos, run_ts, data,
         CASE WHEN corrupt THEN ['corrupt'] ELSE list_sort(list_distinct(list_filter([
           CASE WHEN order_id IS NULL THEN 'missing:order_id' END, CASE WHEN order_ts IS NULL THEN 'missing:order_ts' END,
           CASE WHEN delivery_id IS NULL THEN 'missing:delivery_id' END, CASE WHEN courier_id IS NULL THEN 'missing:courier_id' END,
           CASE WHEN address IS NULL THEN 'missing:address' END, CASE WHEN delivery_ts IS NULL THEN 'missing:delivery_ts' END,
           CASE WHEN rate IS NULL THEN 'missing:rate' END, CASE WHEN sum IS NULL THEN 'missing:sum' END,
           CASE WHEN tip_sum IS NULL THEN 'missing:tip_sum' END,
           CASE WHEN sum < 0 THEN 'negative:sum' END, CASE WHEN tip_sum < 0 THEN 'negative:tip_sum' END,
           CASE WHEN courier_id IS NOT NULL AND NOT known THEN 'unknown_courier' END,
           CASE WHEN rate < 1 OR rate > 5 THEN 'rate_out_of_range' END], lambda x: x IS NOT NULL))) END AS reasons
  FROM checked
)
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       run_ts, data, reasons
FROM reasons WHERE len(reasons) > 0"""

PAYLOAD_SCHEMA_DRIFT_SQL = _with(TYPED_RECORDS_CTE) + """,
keyed AS (SELECT CAST(year(run_ts) AS INTEGER) AS landing_year, CAST(month(run_ts) AS INTEGER) AS landing_month,
                 list_distinct(json_keys(j)) AS keys FROM parsed WHERE j IS NOT NULL),
declared AS (SELECT ['order_id', 'order_ts', 'delivery_id', 'courier_id', 'address', 'delivery_ts', 'rate', 'sum', 'tip_sum'] AS d),
marks AS (
  SELECT landing_year, landing_month, unnest(list_filter(keys, lambda k: NOT list_contains(d, k))) AS field, 'extra' AS kind
  FROM keyed, declared
  UNION ALL
  SELECT landing_year, landing_month, unnest(list_filter(d, lambda k: NOT list_contains(keys, k))) AS field, 'absent' AS kind
  FROM keyed, declared
)
SELECT landing_year, landing_month, field, kind, CAST(count(*) AS BIGINT) AS records FROM marks GROUP BY ALL"""

SOURCE_COURIERS_SQL = _with(COURIERS_CTE) + """
SELECT CAST(page_offset + pos AS BIGINT) AS seq, _id, name FROM objects
WHERE fetched_at = (SELECT max(fetched_at) FROM courier_pages)"""

PROJECT_COURIERS_SQL = _with(COURIERS_CTE) + """
SELECT CAST(fetch_id AS BIGINT) AS fetch_id, CAST(pos AS INTEGER) AS pos, _id, name FROM objects"""

ASSIGN_SURROGATE_KEYS_SQL = _with(COURIERS_CTE) + """,
existing AS (SELECT _id, row_number() OVER (ORDER BY _id) AS id FROM
             (SELECT DISTINCT _id FROM objects WHERE _id IS NOT NULL AND fetched_at < TIMESTAMP '2025-01-01')),
fresh AS (SELECT _id, (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY _id) AS id FROM
          (SELECT DISTINCT _id FROM objects WHERE _id IS NOT NULL EXCEPT SELECT _id FROM existing))
SELECT _id, CAST(id AS INTEGER) AS id FROM existing UNION ALL SELECT _id, CAST(id AS INTEGER) FROM fresh"""

HEAVY_HITTER_COURIERS_SQL = _with(TYPED_RECORDS_CTE) + """,
per AS (SELECT courier_id, count(*) AS c FROM typed WHERE NOT corrupt AND courier_id IS NOT NULL GROUP BY courier_id),
total AS (SELECT sum(c) AS n FROM per)
SELECT courier_id, CAST(c AS DOUBLE) AS records_estimate, CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS share_estimate
FROM per, total WHERE c >= 0.01 * n"""

RECORD_VERSION_CHANGES_SQL = _with(TYPED_RECORDS_CTE) + """,
ok AS (SELECT * FROM typed WHERE NOT corrupt AND delivery_id IS NOT NULL),
versions AS (SELECT DISTINCT delivery_id, order_id, order_ts, courier_id, address, delivery_ts, rate, sum, tip_sum FROM ok),
counts AS (
  SELECT delivery_id, count(*) AS versions,
         count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '~')) AS n_order_id,
         count(DISTINCT coalesce(CAST(order_ts AS VARCHAR), '~')) AS n_order_ts,
         count(DISTINCT coalesce(CAST(courier_id AS VARCHAR), '~')) AS n_courier_id,
         count(DISTINCT coalesce(CAST(address AS VARCHAR), '~')) AS n_address,
         count(DISTINCT coalesce(CAST(delivery_ts AS VARCHAR), '~')) AS n_delivery_ts,
         count(DISTINCT coalesce(CAST(rate AS VARCHAR), '~')) AS n_rate,
         count(DISTINCT coalesce(CAST(sum AS VARCHAR), '~')) AS n_sum,
         count(DISTINCT coalesce(CAST(tip_sum AS VARCHAR), '~')) AS n_tip_sum
  FROM versions GROUP BY delivery_id HAVING count(*) > 1
),
runs AS (SELECT delivery_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts FROM ok GROUP BY delivery_id)
SELECT c.delivery_id, CAST(c.versions AS INTEGER) AS versions,
       list_filter(['address', 'courier_id', 'delivery_ts', 'order_id', 'order_ts', 'rate', 'sum', 'tip_sum'], lambda f:
         (f = 'address' AND n_address > 1) OR (f = 'courier_id' AND n_courier_id > 1) OR (f = 'delivery_ts' AND n_delivery_ts > 1)
         OR (f = 'order_id' AND n_order_id > 1) OR (f = 'order_ts' AND n_order_ts > 1) OR (f = 'rate' AND n_rate > 1)
         OR (f = 'sum' AND n_sum > 1) OR (f = 'tip_sum' AND n_tip_sum > 1)) AS changed_fields,
       r.first_run_ts, r.last_run_ts
FROM counts c JOIN runs r USING (delivery_id)"""

TIP_SHARE_BY_BAND_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + f""",
rows AS (SELECT settlement_year, settlement_month, CAST({_BAND} AS INTEGER) AS band,
                CAST(tips AS DECIMAL(10,2)) AS tips, CAST(total AS DECIMAL(10,2)) AS total FROM groups)
SELECT settlement_year, settlement_month, band, CAST(count(*) AS INTEGER) AS couriers,
       CAST(sum(tips) AS DECIMAL(20,2)) AS tips_sum, CAST(sum(total) AS DECIMAL(20,2)) AS orders_sum,
       CASE WHEN sum(total) <> 0 THEN CAST(sum(tips) AS DOUBLE) / CAST(sum(total) AS DOUBLE) END AS tip_share
FROM rows GROUP BY ALL"""

# Staged deliveries after every run's upserts (no window delete).
STAGED_DELIVERIES_CTE = """
stageable AS (
  SELECT t.* FROM typed t JOIN first_seen f ON t.courier_id = f._id AND f.first_seen <= t.run_ts
  WHERE NOT t.corrupt AND t.delivery_id IS NOT NULL
),
staged AS (
  SELECT s.*, min(run_ts) OVER (PARTITION BY delivery_id) AS first_run FROM stageable s
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run_ts DESC, slice_id DESC, page_offset DESC, page_pos DESC) = 1
)"""

UPSERT_STG_DELIVERIES_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, STAGED_DELIVERIES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY first_run, delivery_id) AS INTEGER) AS id, delivery_id, data FROM staged"""

CHECK_NOT_NULL_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, STAGED_DELIVERIES_CTE) + """,
fields AS (SELECT delivery_id, unnest([
  CASE WHEN order_id IS NULL THEN 'not_null:order_id' END, CASE WHEN order_ts IS NULL THEN 'not_null:order_ts' END,
  CASE WHEN delivery_id IS NULL THEN 'not_null:delivery_id' END, CASE WHEN courier_id IS NULL THEN 'not_null:courier_id' END,
  CASE WHEN address IS NULL THEN 'not_null:address' END, CASE WHEN delivery_ts IS NULL THEN 'not_null:delivery_ts' END,
  CASE WHEN rate IS NULL THEN 'not_null:rate' END, CASE WHEN sum IS NULL THEN 'not_null:sum' END,
  CASE WHEN tip_sum IS NULL THEN 'not_null:tip_sum' END]) AS rule FROM staged),
last_objects AS (SELECT _id, arg_max(name, (fetched_at, page_offset, pos)) AS name, count(*) AS n FROM (
  SELECT _id, fetched_at, page_offset, pos, coalesce(name, chr(0)) AS name FROM objects WHERE _id IS NOT NULL) GROUP BY _id)
SELECT 'deliveries' AS "table", rule, delivery_id AS key FROM fields WHERE rule IS NOT NULL
UNION ALL
SELECT 'couriers', 'not_null:name', _id FROM last_objects WHERE name = chr(0)"""

INCREMENTAL_LEDGER_REFRESH_SQL = COURIER_LEDGER_SQL

WRITE_TABLE_SQL = LOAD_FACT_DELIVERIES_SQL

JSON_GET_TEXT_SQL = _with(TYPED_RECORDS_CTE) + """
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       json_extract_string(j, '$.delivery_ts') AS delivery_ts_text
FROM parsed"""

PARSE_TIMESTAMP_SQL = _with(TYPED_RECORDS_CTE) + f"""
SELECT CAST(slice_id AS BIGINT) AS slice_id, CAST(page_offset AS INTEGER) AS page_offset, CAST(page_pos AS INTEGER) AS page_pos,
       order_ts_text, {_ts('order_ts_text')} AS order_ts, delivery_ts_text, {_ts('delivery_ts_text')} AS delivery_ts
FROM texts"""

ORDERED_PAGE_SQL = _with(TYPED_RECORDS_CTE) + """,
per_run AS (SELECT * FROM typed WHERE delivery_ts IS NOT NULL AND delivery_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY run_ts, delivery_id ORDER BY slice_id DESC, page_offset DESC, page_pos DESC) = 1),
ranked AS (SELECT run_ts, row_number() OVER (PARTITION BY run_ts ORDER BY delivery_ts, delivery_id) - 1 AS rank, delivery_id, delivery_ts
           FROM per_run)
SELECT run_ts, CAST(rank AS INTEGER) AS rank, delivery_id, delivery_ts FROM ranked WHERE rank BETWEEN 50 AND 99"""

SETTLEMENT_REFRESH_SQL = """
WITH lines AS (
  SELECT s.order_id, o.restaurant_id, r.restaurant_name, t.date AS settlement_date, t.ts,
         s.total_sum, s.bonus_payment, s.bonus_grant
  FROM fct_product_sales s JOIN dm_orders o ON s.order_id = o.id JOIN dm_restaurants r ON o.restaurant_id = r.id
  JOIN dm_timestamps t ON o.timestamp_id = t.id
  WHERE o.order_status = 'CLOSED' AND t.ts < TIMESTAMP '2026-01-01'
),
report AS (
  SELECT restaurant_id, settlement_date, restaurant_name, greatest(date_trunc('month', min(ts)), TIMESTAMP '2024-01-01') AS first_refresh,
         count(DISTINCT order_id) AS n, sum(total_sum) AS total, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
  FROM lines GROUP BY restaurant_id, settlement_date, restaurant_name
)
SELECT CAST(row_number() OVER (ORDER BY first_refresh, settlement_date NULLS FIRST, restaurant_id) AS INTEGER) AS id,
       CAST(restaurant_id AS BIGINT) AS restaurant_id, settlement_date, restaurant_name, CAST(n AS INTEGER) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum, CAST(paid AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(granted AS DECIMAL(14,2)) AS orders_bonus_granted_sum, CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(total - total * 0.25 - paid AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM report"""

SLICE_REQUESTS_SQL = """
SELECT CAST(slice_id AS BIGINT) AS slice_id, run_ts, CAST(count(*) AS BIGINT) AS records, CAST(count(*) // 50 + 1 AS BIGINT) AS requests
FROM (SELECT DISTINCT ON (slice_id, page_offset, page_pos) * FROM delivery_feed) GROUP BY slice_id, run_ts"""

UNKNOWN_COURIER_RECORDS_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE) + """
SELECT CAST(t.slice_id AS BIGINT) AS slice_id, CAST(t.page_offset AS INTEGER) AS page_offset, CAST(t.page_pos AS INTEGER) AS page_pos,
       t.run_ts, t.delivery_id, t.courier_id
FROM typed t LEFT JOIN first_seen f ON t.courier_id = f._id
WHERE NOT t.corrupt AND t.courier_id IS NOT NULL AND (f.first_seen IS NULL OR f.first_seen > t.run_ts)"""

SOURCE_COURIERS_UNPARSEABLE_SQL = """
SELECT CAST(fetch_id AS BIGINT) AS fetch_id, fetched_at, CAST(page_offset AS INTEGER) AS page_offset, 'unparseable_body' AS reason
FROM courier_pages WHERE NOT json_valid(body) OR json_type(body::JSON) <> 'ARRAY'"""

DIM_COURIERS_QUARANTINE_SQL = _with(COURIERS_CTE) + """
SELECT 'couriers' AS "table", 'not_null:name' AS rule, _id AS key FROM objects WHERE _id IS NOT NULL
GROUP BY _id HAVING count(name) = 0"""

CHECK_RANGES_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, STAGED_DELIVERIES_CTE) + """
SELECT 'deliveries' AS "table", 'non_negative:sum' AS rule, delivery_id AS key FROM staged WHERE sum < 0
UNION ALL SELECT 'deliveries', 'non_negative:tip_sum', delivery_id FROM staged WHERE tip_sum < 0
UNION ALL SELECT 'bonus_ranks', 'non_negative:bonus_percent', CAST(id AS VARCHAR) FROM bonus_ranks WHERE bonus_percent < 0
UNION ALL SELECT 'bonus_ranks', 'non_negative:min_payment_threshold', CAST(id AS VARCHAR) FROM bonus_ranks
          WHERE min_payment_threshold < 0"""

CHECK_NUMERIC_FIT_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, STAGED_DELIVERIES_CTE, FACT_CTE) + f"""
SELECT 'deliveries' AS "table", 'fit:sum' AS rule, delivery_id AS key FROM staged WHERE abs(raw_sum) >= 1e12
UNION ALL SELECT 'deliveries', 'fit:tip_sum', delivery_id FROM staged WHERE abs(raw_tip_sum) >= 1e12
UNION ALL SELECT 'ledger', 'fit:orders_total_sum', concat_ws('/', courier_key, settlement_year, settlement_month) FROM groups
          WHERE abs(total) >= 1e8
UNION ALL SELECT 'ledger', 'fit:courier_order_sum', concat_ws('/', courier_key, settlement_year, settlement_month) FROM groups
          WHERE abs(total) >= 1e8
UNION ALL SELECT 'ledger', 'fit:order_processing_fee', concat_ws('/', courier_key, settlement_year, settlement_month) FROM groups
          WHERE abs(total * 0.25) >= 1e8
UNION ALL SELECT 'ledger', 'fit:courier_tips_sum', concat_ws('/', courier_key, settlement_year, settlement_month) FROM groups
          WHERE abs(tips) >= 1e8
UNION ALL SELECT 'ledger', 'fit:courier_reward_sum', concat_ws('/', courier_key, settlement_year, settlement_month) FROM groups
          WHERE abs({_REWARD}) >= 1e8"""

CHECK_FOREIGN_KEY_FULL_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT 'dm_deliveries' AS "table", 'fk:courier_id' AS rule, order_id AS key FROM fact f
WHERE courier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.id = f.courier_id)
UNION ALL
""" + CHECK_FOREIGN_KEY_SQL


def _inputs_before(sql: str, ts: str) -> str:
    """The same statement over feed runs and courier fetches before ``ts`` only."""
    return (sql.replace("FROM delivery_feed", f"FROM (SELECT * FROM delivery_feed WHERE run_ts < TIMESTAMP '{ts}')")
            .replace("FROM courier_pages", f"FROM (SELECT * FROM courier_pages WHERE fetched_at < TIMESTAMP '{ts}')"))


_LEDGER_COLS = ("courier_id, courier_key, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, "
                "rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum")

UPSERT_COURIER_LEDGER_SQL = f"""
WITH earlier AS ({_inputs_before(COURIER_LEDGER_SQL, '2025-07-01')}),
fresh AS ({COURIER_LEDGER_SQL}),
stored AS (SELECT row_number() OVER (ORDER BY courier_key, settlement_year, settlement_month) AS id, * FROM earlier),
matched AS (SELECT s.id, f.* FROM fresh f JOIN stored s USING (courier_key, settlement_year, settlement_month)),
added AS (SELECT (SELECT coalesce(max(id), 0) FROM stored)
                 + row_number() OVER (ORDER BY f.courier_key, f.settlement_year, f.settlement_month) AS id, f.*
          FROM fresh f ANTI JOIN stored s USING (courier_key, settlement_year, settlement_month)),
kept AS (SELECT s.* FROM stored s ANTI JOIN fresh f USING (courier_key, settlement_year, settlement_month))
SELECT CAST(id AS INTEGER) AS id, {_LEDGER_COLS} FROM matched
UNION ALL SELECT CAST(id AS INTEGER), {_LEDGER_COLS} FROM added
UNION ALL SELECT CAST(id AS INTEGER), {_LEDGER_COLS} FROM kept"""

_REPORT = f"""report AS ({SETTLEMENT_REPORT_SQL})"""

UPSERT_SETTLEMENT_REPORT_SQL = f"""
WITH {_REPORT},
stored AS (SELECT * FROM stored_settlement_report QUALIFY row_number() OVER (PARTITION BY restaurant_id, settlement_date ORDER BY id DESC) = 1),
fresh AS (
  SELECT s.id AS old_id, r.* FROM report r LEFT JOIN stored s
  ON r.restaurant_id = s.restaurant_id AND r.settlement_date IS NOT DISTINCT FROM s.settlement_date
)
SELECT id, restaurant_id, settlement_date, restaurant_name, orders_count, orders_total_sum, orders_bonus_payment_sum,
       orders_bonus_granted_sum, order_processing_fee, restaurant_reward_sum
FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM report r WHERE r.restaurant_id = s.restaurant_id AND r.settlement_date IS NOT DISTINCT FROM s.settlement_date)
UNION ALL
SELECT old_id, * EXCLUDE (old_id) FROM fresh WHERE old_id IS NOT NULL
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM stored) + row_number() OVER (ORDER BY settlement_date NULLS FIRST, restaurant_id) AS BIGINT),
       * EXCLUDE (old_id)
FROM fresh WHERE old_id IS NULL"""

SETTLEMENT_CORRECTIONS_SQL = f"""
WITH {_REPORT},
paid AS (SELECT * FROM stored_settlement_report QUALIFY row_number() OVER (PARTITION BY restaurant_id, settlement_date ORDER BY id DESC) = 1)
SELECT coalesce(p.restaurant_id, r.restaurant_id) AS restaurant_id, coalesce(p.settlement_date, r.settlement_date) AS settlement_date,
       CASE WHEN p.id IS NULL THEN 'unpaid' WHEN r.restaurant_id IS NULL THEN 'withdrawn' ELSE 'changed' END AS status,
       p.restaurant_reward_sum AS paid_reward, r.restaurant_reward_sum AS due_reward,
       CAST(coalesce(r.restaurant_reward_sum, 0) - coalesce(p.restaurant_reward_sum, 0) AS DECIMAL(15,2)) AS correction
FROM paid p FULL JOIN report r ON p.restaurant_id = r.restaurant_id AND p.settlement_date = r.settlement_date
WHERE coalesce(p.settlement_date, r.settlement_date) <= (SELECT max(settlement_date) FROM stored_settlement_report)
  AND coalesce(r.restaurant_reward_sum, 0) <> coalesce(p.restaurant_reward_sum, 0)"""

SETTLEMENT_REFRESH_MONTHLY_SQL = _with(CLOSED_LINES_CTE) + """,
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS refresh_month),
timed AS (SELECT c.*, t.ts FROM closed c JOIN dm_orders o ON c.order_id = o.id JOIN dm_timestamps t ON o.timestamp_id = t.id),
states AS (
  SELECT refresh_month, restaurant_id, settlement_date, restaurant_name, count(DISTINCT order_id) AS n, sum(total_sum) AS total,
         sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
  FROM months JOIN timed ON ts < refresh_month + INTERVAL 1 MONTH GROUP BY ALL
),
ids AS (
  SELECT restaurant_id, settlement_date, row_number() OVER (ORDER BY min(refresh_month), settlement_date NULLS FIRST, restaurant_id) AS id
  FROM states GROUP BY 1, 2
)
SELECT refresh_month, CAST(id AS INTEGER) AS id, CAST(s.restaurant_id AS BIGINT) AS restaurant_id, s.settlement_date, restaurant_name,
       CAST(n AS INTEGER) AS orders_count, CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(paid AS DECIMAL(14,2)) AS orders_bonus_payment_sum, CAST(granted AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee, CAST(total - total * 0.25 - paid AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM states s JOIN ids i ON s.restaurant_id = i.restaurant_id AND s.settlement_date IS NOT DISTINCT FROM i.settlement_date"""

_EXCESS = """SELECT restaurant_id, settlement_date, CAST(sum(total_sum) AS DECIMAL(14,2)) AS total,
         CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS reward"""

DOUBLE_POSTED_SALES_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, order_id, count, price, total_sum, bonus_payment, bonus_grant ORDER BY id) AS nth
  FROM fct_product_sales
),
counted AS (
  SELECT n.*, o.restaurant_id, t.date AS settlement_date FROM numbered n JOIN dm_orders o ON n.order_id = o.id AND o.order_status = 'CLOSED'
  JOIN dm_restaurants r ON o.restaurant_id = r.id JOIN dm_timestamps t ON o.timestamp_id = t.id
),
every AS ({_EXCESS}, count(*) FILTER (nth > 1) AS repeats, count(DISTINCT order_id) FILTER (nth > 1) AS orders FROM counted GROUP BY 1, 2),
once AS ({_EXCESS} FROM counted WHERE nth = 1 GROUP BY 1, 2)
SELECT e.restaurant_id, e.settlement_date, repeats, orders, CAST(e.total - o.total AS DECIMAL(15,2)) AS total_excess,
       CAST(e.reward - o.reward AS DECIMAL(15,2)) AS reward_excess
FROM every e JOIN once o ON e.restaurant_id = o.restaurant_id AND e.settlement_date IS NOT DISTINCT FROM o.settlement_date WHERE repeats > 0"""

UNSETTLED_SALES_SQL = """
SELECT * FROM (
  SELECT s.id AS line_id, s.order_id, s.total_sum, o.order_status,
         coalesce(regexp_full_match(o.order_status, ' *closed *', 'i'), false) AS looks_closed,
         CASE WHEN o.id IS NULL THEN 'no_order' WHEN o.restaurant_id NOT IN (SELECT id FROM dm_restaurants) THEN 'no_restaurant'
              WHEN o.timestamp_id NOT IN (SELECT id FROM dm_timestamps) THEN 'no_timestamp'
              WHEN o.order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed' END AS reason
  FROM fct_product_sales s LEFT JOIN dm_orders o ON s.order_id = o.id
) WHERE reason IS NOT NULL"""

MONTHLY_MARGIN_SQL = f"""
WITH {_REPORT}, ledger AS ({COURIER_LEDGER_SQL}),
fees AS (SELECT year(settlement_date) AS y, month(settlement_date) AS m, sum(order_processing_fee) AS v FROM report GROUP BY 1, 2),
rewards AS (SELECT settlement_year AS y, settlement_month AS m, sum(courier_reward_sum) AS v FROM ledger GROUP BY 1, 2)
SELECT CAST(coalesce(f.y, r.y) AS INTEGER) AS settlement_year, CAST(coalesce(f.m, r.m) AS INTEGER) AS settlement_month,
       CAST(coalesce(f.v, 0) AS DECIMAL(24,2)) AS restaurant_fees, CAST(coalesce(r.v, 0) AS DECIMAL(24,2)) AS courier_rewards,
       CAST(coalesce(f.v, 0) - coalesce(r.v, 0) AS DECIMAL(25,2)) AS margin
FROM fees f FULL JOIN rewards r ON f.y = r.y AND f.m = r.m"""

COURIER_PEAK_LOAD_SQL = f"""
WITH fact AS ({LOAD_FACT_DELIVERIES_SQL}),
loads AS (
  SELECT courier_key, order_ts, count(*) AS orders,
         (SELECT count(*) FROM fact o WHERE o.courier_key = f.courier_key AND o.order_ts <= f.order_ts AND o.delivery_ts > f.order_ts
          AND o.delivery_ts > o.order_ts) AS load
  FROM fact f GROUP BY 1, 2
)
SELECT courier_key, CAST(order_ts AS DATE) AS order_date, CAST(sum(orders) AS INTEGER) AS orders, CAST(max(load) AS INTEGER) AS peak_open,
       arg_min(order_ts, (-load, order_ts)) AS peak_ts
FROM loads GROUP BY 1, 2"""

PAGE_REQUEST_AUDIT_SQL = """
WITH pages AS (
  SELECT endpoint, slice_id, fetched_at, page_offset, coalesce(bool_or(status = 200), false) AS succeeded,
         coalesce(max(records) FILTER (status = 200), 0) AS returned,
         coalesce(bool_or(status = 200 AND from_sent = strftime(run_ts - INTERVAL 7 DAY, '%Y-%m-%d %H:%M:%S')
                          AND to_sent = strftime(run_ts, '%Y-%m-%d %H:%M:%S')), false) AS right_window
  FROM api_requests WHERE endpoint IN ('/deliveries', '/couriers') GROUP BY ALL
),
compared AS (
  SELECT *, CASE WHEN endpoint = '/deliveries' THEN (SELECT count(DISTINCT page_pos) FROM delivery_feed f
                   WHERE f.slice_id = p.slice_id AND f.page_offset = p.page_offset)
            WHEN EXISTS (SELECT 1 FROM courier_pages c WHERE c.fetched_at = p.fetched_at AND c.page_offset = p.page_offset) THEN returned
            ELSE 0 END AS landed
  FROM pages p
),
judged AS (
  SELECT *, CASE WHEN NOT succeeded THEN 'failed' WHEN landed < returned THEN 'lost'
                 WHEN endpoint = '/deliveries' AND NOT right_window THEN 'wrong_window' END AS fault
  FROM compared
)
SELECT endpoint, slice_id, fetched_at, page_offset, fault, CAST(CASE WHEN fault = 'lost' THEN returned - landed END AS INTEGER) AS missing
FROM judged WHERE fault IS NOT NULL
UNION ALL
SELECT *, 'not_requested', NULL FROM (
  SELECT endpoint, slice_id, fetched_at, page_offset + page_limit FROM api_requests
  WHERE endpoint IN ('/deliveries', '/couriers') AND status = 200 AND records >= page_limit
  EXCEPT SELECT endpoint, slice_id, fetched_at, page_offset FROM pages)"""

UNDELIVERED_ORDERS_SQL = _with(TYPED_RECORDS_CTE, COURIERS_CTE, FACT_CTE) + """
SELECT o.id AS order_id, o.order_key,
       CASE WHEN NOT EXISTS (SELECT 1 FROM typed t WHERE NOT t.corrupt AND t.order_id = o.order_key) THEN 'never_landed'
            WHEN NOT EXISTS (
              SELECT 1 FROM typed t WHERE t.order_id = o.order_key AND t.order_ts IS NOT NULL AND t.delivery_id IS NOT NULL AND t.courier_id IS NOT NULL
              AND t.address IS NOT NULL AND t.delivery_ts IS NOT NULL AND t.rate IS NOT NULL AND t.sum >= 0 AND t.tip_sum >= 0) THEN 'invalid'
            WHEN o.order_key NOT IN (SELECT order_id FROM valid) THEN 'unknown_courier'
            WHEN o.order_key NOT IN (SELECT order_id FROM current_deliveries) THEN 'moved' ELSE 'unnamed_courier' END AS reason,
       (SELECT count(*) FROM typed t WHERE NOT t.corrupt AND t.order_id = o.order_key) AS records,
       (SELECT max(run_ts) FROM typed t WHERE NOT t.corrupt AND t.order_id = o.order_key) AS last_run_ts
FROM dm_orders o WHERE o.order_status = 'CLOSED' AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_id = o.order_key)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM fct_product_sales
              WHERE order_id IN (SELECT id FROM dm_orders WHERE order_status = 'CLOSED')),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON product_a = a.product_id JOIN single b ON product_b = b.product_id"""

ORDER_FORECAST_SQL = """
WITH placed AS (SELECT t.ts FROM dm_orders o JOIN dm_timestamps t ON o.timestamp_id = t.id WHERE t.ts < DATE '2025-12-04'),
weeks AS (SELECT least(26, ceil(date_diff('day', CAST(min(ts) AS DATE), DATE '2025-12-04') / 7)) AS n FROM placed),
hours AS (SELECT CAST(DATE '2025-12-04' + CAST(d AS INTEGER) AS DATE) AS forecast_date, CAST(h AS INTEGER) AS hour FROM range(28) a(d), range(24) b(h))
SELECT forecast_date, hour, coalesce((
         SELECT count(*) FROM placed WHERE dayofweek(ts) = dayofweek(forecast_date) AND hour(ts) = h.hour AND ts >= DATE '2025-12-04' - INTERVAL 182 DAY
       ) / (SELECT n FROM weeks), 0) AS orders_forecast
FROM hours h"""
