"""The warehouse written a second way, as plain SQL (DuckDB dialect) over the four input
tables: order_messages, user_docs, restaurant_docs and staged_orders.

It states each table directly from its definition and brute-forces what the Spark jobs
compute cleverly (for example, the marts are recounted for every refreshed user at every
batch against the vault as it stood then), so the tests can compare the two.
"""

from __future__ import annotations

from larder.operators.temporal import EVENT_INTERVALS_SQL

TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"

# Messages validated and enriched, batched by UTC arrival day (load at the next midnight).
ACCEPTED_MESSAGES_CTE = f"""
m AS (
  SELECT seq, value, kafka_ts,
         CAST(kafka_ts AS DATE) AS batch_day,
         CAST(CAST(kafka_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS load_ts,
         COALESCE(value IS NOT NULL AND regexp_matches(value, '^\\s*\\{{') AND json_valid(value), FALSE) AS readable
  FROM order_messages
),
k AS (
  SELECT *, CASE WHEN NOT readable THEN 'unreadable'
                 WHEN json_extract_string(CASE WHEN readable THEN value END, '$.object_type') = 'order' THEN 'order'
                 ELSE 'other' END AS kind
  FROM m
),
o AS (
  SELECT seq, value, batch_day, load_ts,
         json_extract_string(value, '$.object_id') AS oid_t,
         json_extract_string(value, '$.sent_dttm') AS sent_t,
         json_extract_string(value, '$.payload.date') AS date_t,
         json_extract_string(value, '$.payload.cost') AS cost_t,
         json_extract_string(value, '$.payload.payment') AS pay_t,
         json_extract_string(value, '$.payload.final_status') AS final_status,
         json_extract_string(value, '$.payload.user.id') AS user_id,
         json_extract_string(value, '$.payload.restaurant.id') AS restaurant_id,
         CASE WHEN json_type(value, '$.payload.order_items') = 'ARRAY' THEN json_extract(value, '$.payload.order_items') END AS items_j,
         CASE WHEN json_type(value, '$.payload.statuses') = 'ARRAY' THEN json_extract(value, '$.payload.statuses') END AS statuses_j
  FROM k WHERE kind = 'order'
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(oid_t, '[0-9]+') THEN TRY_CAST(oid_t AS BIGINT) END AS object_id,
    CASE WHEN regexp_full_match(sent_t, '{TIME_RE}') THEN TRY_CAST(sent_t AS TIMESTAMP) END AS sent_dttm,
    CASE WHEN regexp_full_match(date_t, '{TIME_RE}') THEN TRY_CAST(date_t AS TIMESTAMP) END AS order_dt,
    CASE WHEN abs(TRY_CAST(cost_t AS DOUBLE)) < 1e14 THEN TRY_CAST(cost_t AS DECIMAL(19,5)) END AS cost,
    CASE WHEN abs(TRY_CAST(pay_t AS DOUBLE)) < 1e14 THEN TRY_CAST(pay_t AS DECIMAL(19,5)) END AS payment
  FROM o
),
items AS (
  SELECT t.seq, t.restaurant_id, t.load_ts, i - 1 AS pos,
         json_extract_string(t.items_j, '$[' || (i - 1) || '].id') AS id,
         json_extract_string(t.items_j, '$[' || (i - 1) || '].name') AS name
  FROM t, range(1, CAST(json_array_length(t.items_j) AS BIGINT) + 1) r(i)
  WHERE t.items_j IS NOT NULL
),
sts AS (
  SELECT t.seq, i - 1 AS pos,
         json_extract_string(t.statuses_j, '$[' || (i - 1) || '].status') AS status,
         json_extract_string(t.statuses_j, '$[' || (i - 1) || '].dttm') AS dttm_t
  FROM t, range(1, CAST(json_array_length(t.statuses_j) AS BIGINT) + 1) r(i)
  WHERE t.statuses_j IS NOT NULL
),
ud0 AS (
  SELECT doc_key, saved_at, max(doc) AS raw FROM user_docs
  WHERE doc_key IS NOT NULL AND saved_at IS NOT NULL GROUP BY doc_key, saved_at
),
ud AS (
  SELECT doc_key, saved_at,
         CASE WHEN raw IS NOT NULL AND regexp_matches(raw, '^\\s*\\{{') AND json_valid(raw) THEN raw END AS doc
  FROM ud0
),
udv AS (
  SELECT doc_key, saved_at, lead(saved_at) OVER (PARTITION BY doc_key ORDER BY saved_at) AS valid_to,
         COALESCE(doc IS NOT NULL
           AND json_type(doc, '$._id') = 'VARCHAR' AND json_extract_string(doc, '$._id') = doc_key
           AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.login') = 'VARCHAR', FALSE) AS known,
         json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.login') AS login
  FROM ud
),
rd0 AS (
  SELECT doc_key, saved_at, max(doc) AS raw FROM restaurant_docs
  WHERE doc_key IS NOT NULL AND saved_at IS NOT NULL GROUP BY doc_key, saved_at
),
rd AS (
  SELECT doc_key, saved_at,
         CASE WHEN raw IS NOT NULL AND regexp_matches(raw, '^\\s*\\{{') AND json_valid(raw) THEN raw END AS doc
  FROM rd0
),
rdv AS (
  SELECT doc_key, saved_at, doc, lead(saved_at) OVER (PARTITION BY doc_key ORDER BY saved_at) AS valid_to,
         COALESCE(doc IS NOT NULL
           AND json_type(doc, '$._id') = 'VARCHAR' AND json_extract_string(doc, '$._id') = doc_key
           AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.menu') = 'ARRAY', FALSE) AS known,
         json_extract_string(doc, '$.name') AS name
  FROM rd
),
menu_all AS (
  SELECT rdv.doc_key, rdv.saved_at, i - 1 AS pos,
         json_extract_string(rdv.doc, '$.menu[' || (i - 1) || ']._id') AS product_id,
         json_extract_string(rdv.doc, '$.menu[' || (i - 1) || '].category') AS category
  FROM rdv, range(1, CAST(json_array_length(rdv.doc, '$.menu') AS BIGINT) + 1) r(i)
  WHERE rdv.known
),
menu AS (
  SELECT doc_key, saved_at, product_id, arg_max(category, pos) AS category, max(pos) AS pos
  FROM menu_all WHERE product_id IS NOT NULL GROUP BY doc_key, saved_at, product_id
),
u_at AS (
  SELECT t.seq, udv.name AS user_name, udv.login AS user_login
  FROM t JOIN udv ON udv.doc_key = t.user_id AND udv.saved_at <= t.load_ts
                  AND (udv.valid_to IS NULL OR udv.valid_to > t.load_ts)
  WHERE udv.known
),
r_at AS (
  SELECT t.seq, rdv.saved_at AS menu_saved_at, rdv.name AS restaurant_name
  FROM t JOIN rdv ON rdv.doc_key = t.restaurant_id AND rdv.saved_at <= t.load_ts
                  AND (rdv.valid_to IS NULL OR rdv.valid_to > t.load_ts)
  WHERE rdv.known
),
item_cat AS (
  SELECT items.seq, items.pos, items.id, items.name, menu.category, menu.product_id IS NOT NULL AS on_menu
  FROM items LEFT JOIN r_at ON r_at.seq = items.seq
  LEFT JOIN menu ON menu.doc_key = items.restaurant_id AND menu.saved_at = r_at.menu_saved_at AND menu.product_id = items.id
),
item_flags AS (
  SELECT seq, bool_or(id IS NULL OR name IS NULL) AS bad_item, bool_and(on_menu) AS all_on_menu FROM item_cat GROUP BY seq
),
status_flags AS (
  SELECT seq, bool_or(status IS NULL OR NOT COALESCE(regexp_full_match(dttm_t, '{TIME_RE}'), FALSE)
                      OR TRY_CAST(dttm_t AS TIMESTAMP) IS NULL) AS bad_status
  FROM sts GROUP BY seq
),
judged AS (
  SELECT t.*, u_at.user_name, u_at.user_login, r_at.restaurant_name,
    CASE
      WHEN t.object_id IS NULL THEN 'bad_object_id'
      WHEN t.sent_dttm IS NULL THEN 'bad_sent_dttm'
      WHEN t.order_dt IS NULL THEN 'bad_date'
      WHEN t.cost IS NULL THEN 'bad_cost'
      WHEN t.payment IS NULL THEN 'bad_payment'
      WHEN t.final_status IS NULL THEN 'no_final_status'
      WHEN t.user_id IS NULL THEN 'no_user'
      WHEN t.restaurant_id IS NULL THEN 'no_restaurant'
      WHEN t.items_j IS NULL THEN 'no_items'
      WHEN COALESCE(f.bad_item, FALSE) THEN 'bad_item'
      WHEN COALESCE(s.bad_status, FALSE) THEN 'bad_status'
      WHEN u_at.user_name IS NULL THEN 'unknown_user'
      WHEN r_at.restaurant_name IS NULL THEN 'unknown_restaurant'
      WHEN NOT COALESCE(f.all_on_menu, TRUE) THEN 'item_not_on_menu'
    END AS reason
  FROM t LEFT JOIN u_at ON u_at.seq = t.seq LEFT JOIN r_at ON r_at.seq = t.seq
  LEFT JOIN item_flags f ON f.seq = t.seq LEFT JOIN status_flags s ON s.seq = t.seq
),
acc AS (SELECT * FROM judged WHERE reason IS NULL),
rejected AS (
  SELECT seq, value, batch_day, 'unreadable' AS reason FROM k WHERE kind = 'unreadable'
  UNION ALL
  SELECT seq, value, batch_day, reason FROM judged WHERE reason IS NOT NULL
)
"""

# Vault feed: per batch and order, the accepted message with the largest seq.
VAULT_CTE = ACCEPTED_MESSAGES_CTE + """,
feed AS (
  SELECT * FROM (
    SELECT acc.*, row_number() OVER (PARTITION BY object_id, load_ts ORDER BY seq DESC) AS rn FROM acc
  ) WHERE rn = 1
),
feed_items AS (
  SELECT feed.object_id AS order_id, feed.load_ts, feed.seq, feed.restaurant_id, ic.pos, ic.id AS product_id,
         ic.name AS productname, ic.category AS category_name
  FROM feed JOIN item_cat ic ON ic.seq = feed.seq
),
status_entries AS (
  SELECT feed.object_id AS order_id, feed.load_ts, sts.pos, sts.status, CAST(sts.dttm_t AS TIMESTAMP) AS dttm
  FROM feed JOIN sts ON sts.seq = feed.seq
),
status_last AS (
  SELECT order_id, load_ts, dttm, arg_max(status, pos) AS status FROM status_entries GROUP BY order_id, load_ts, dttm
),
status_writes AS (
  SELECT order_id, load_ts, dttm AS start_dt, status,
         COALESCE(lead(dttm) OVER (PARTITION BY order_id, load_ts ORDER BY dttm) - INTERVAL 1 SECOND,
                  TIMESTAMP '4000-01-01 00:00:00') AS end_dt
  FROM status_last
),
s_order_status AS (
  SELECT order_id, end_dt, arg_max(status, load_ts) AS status, arg_max(start_dt, load_ts) AS start_dt
  FROM status_writes GROUP BY order_id, end_dt
),
h_order AS (SELECT object_id AS order_id, arg_min(order_dt, load_ts) AS order_dt, min(load_ts) AS load_dt FROM feed GROUP BY object_id),
h_user AS (SELECT user_id, min(load_ts) AS load_dt FROM feed GROUP BY user_id),
h_restaurant AS (SELECT restaurant_id, min(load_ts) AS load_dt FROM feed GROUP BY restaurant_id),
h_product AS (SELECT product_id, min(load_ts) AS load_dt FROM feed_items GROUP BY product_id),
h_category AS (SELECT category_name, min(load_ts) AS load_dt FROM feed_items WHERE category_name IS NOT NULL GROUP BY category_name),
l_order_product AS (SELECT order_id, product_id, min(load_ts) AS load_dt FROM feed_items GROUP BY order_id, product_id),
l_order_user AS (SELECT object_id AS order_id, user_id, min(load_ts) AS load_dt FROM feed GROUP BY object_id, user_id),
l_product_category AS (SELECT product_id, category_name, min(load_ts) AS load_dt FROM feed_items WHERE category_name IS NOT NULL GROUP BY product_id, category_name),
l_product_restaurant AS (SELECT product_id, restaurant_id, min(load_ts) AS load_dt FROM feed_items GROUP BY product_id, restaurant_id),
cost_rows AS (SELECT object_id AS k, load_ts, cost AS v1, payment AS v2 FROM feed),
user_rows AS (SELECT user_id AS k, load_ts, arg_max(user_name, seq) AS v1, arg_max(user_login, seq) AS v2 FROM feed GROUP BY user_id, load_ts),
rest_rows AS (SELECT restaurant_id AS k, load_ts, arg_max(restaurant_name, seq) AS v1, NULL AS v2 FROM feed GROUP BY restaurant_id, load_ts),
prod_rows AS (SELECT product_id AS k, load_ts, arg_max(productname, seq * 100000 + pos) AS v1, NULL AS v2 FROM feed_items GROUP BY product_id, load_ts),
all_sat_rows AS (
  SELECT 's_order_cost' AS tbl, CAST(k AS VARCHAR) AS k, load_ts, CAST(v1 AS VARCHAR) AS v1, CAST(v2 AS VARCHAR) AS v2 FROM cost_rows
  UNION ALL SELECT 's_user_names', k, load_ts, v1, v2 FROM user_rows
  UNION ALL SELECT 's_restaurant_names', k, load_ts, v1, CAST(v2 AS VARCHAR) FROM rest_rows
  UNION ALL SELECT 's_product_names', k, load_ts, v1, CAST(v2 AS VARCHAR) FROM prod_rows
),
sat_marked AS (
  SELECT *, lag(v1) OVER w AS p1, lag(v2) OVER w AS p2, lag(load_ts) OVER w AS pt
  FROM all_sat_rows WINDOW w AS (PARTITION BY tbl, k ORDER BY load_ts)
),
sat_versions AS (
  SELECT tbl, k, v1, v2, load_ts AS start_dt,
         COALESCE(lead(load_ts) OVER (PARTITION BY tbl, k ORDER BY load_ts) - INTERVAL 1 SECOND,
                  TIMESTAMP '4000-01-01 00:00:00') AS end_dt
  FROM sat_marked
  WHERE pt IS NULL OR v1 IS DISTINCT FROM p1 OR v2 IS DISTINCT FROM p2
)
"""

MART_CTE = VAULT_CTE + """,
events AS (SELECT seq, object_id, user_id, batch_day, load_ts FROM acc WHERE final_status = 'CLOSED'),
affected AS (SELECT DISTINCT batch_day, load_ts, user_id FROM events),
state_status AS (
  -- status rows as they stood after each refresh batch
  SELECT a.load_ts AS b, w.order_id, w.end_dt, arg_max(w.status, w.load_ts) AS status, arg_max(w.start_dt, w.load_ts) AS start_dt
  FROM (SELECT DISTINCT load_ts FROM affected) a JOIN status_writes w ON w.load_ts <= a.load_ts
  GROUP BY a.load_ts, w.order_id, w.end_dt
),
closed_at AS (
  SELECT b, order_id, count(*) AS closed_rows FROM state_status
  WHERE status = 'CLOSED' AND start_dt <= b AND b <= end_dt GROUP BY b, order_id
),
recount_rows AS (
  SELECT a.load_ts AS b, a.user_id, ou.order_id, c.closed_rows
  FROM affected a JOIN l_order_user ou ON ou.user_id = a.user_id AND ou.load_dt <= a.load_ts
  JOIN closed_at c ON c.b = a.load_ts AND c.order_id = ou.order_id
),
cat_recount AS (
  SELECT r.b, r.user_id, pc.category_name, count(DISTINCT r.order_id) AS order_cnt
  FROM recount_rows r JOIN l_order_product op ON op.order_id = r.order_id AND op.load_dt <= r.b
  JOIN l_product_category pc ON pc.product_id = op.product_id AND pc.load_dt <= r.b
  GROUP BY r.b, r.user_id, pc.category_name
),
prod_recount AS (
  SELECT r.b, r.user_id, op.product_id, sum(r.closed_rows) AS order_cnt
  FROM recount_rows r JOIN l_order_product op ON op.order_id = r.order_id AND op.load_dt <= r.b
  GROUP BY r.b, r.user_id, op.product_id
),
prod_named AS (
  SELECT p.*, v.v1 AS product_name FROM prod_recount p
  JOIN sat_versions v ON v.tbl = 's_product_names' AND v.k = p.product_id AND v.start_dt <= p.b AND p.b <= v.end_dt
),
user_category_counters AS (
  SELECT user_id, category_name, arg_max(order_cnt, b) AS order_cnt FROM cat_recount GROUP BY user_id, category_name
),
user_product_counters AS (
  SELECT user_id, product_id, arg_max(product_name, b) AS product_name, arg_max(order_cnt, b) AS order_cnt
  FROM prod_named GROUP BY user_id, product_id
)
"""

LOAD_SRC = "'stg-service-orders'"

QUARANTINE_MESSAGES_SQL = "WITH " + ACCEPTED_MESSAGES_CTE + "SELECT seq, value, batch_day, reason FROM rejected"

H_ORDER_SQL = "WITH " + VAULT_CTE + f"SELECT order_id, order_dt, load_dt, {LOAD_SRC} AS load_src FROM h_order"
H_USER_SQL = "WITH " + VAULT_CTE + f"SELECT user_id, load_dt, {LOAD_SRC} AS load_src FROM h_user"
H_PRODUCT_SQL = "WITH " + VAULT_CTE + f"SELECT product_id, load_dt, {LOAD_SRC} AS load_src FROM h_product"
H_RESTAURANT_SQL = "WITH " + VAULT_CTE + f"SELECT restaurant_id, load_dt, {LOAD_SRC} AS load_src FROM h_restaurant"
H_CATEGORY_SQL = "WITH " + VAULT_CTE + f"SELECT category_name, load_dt, {LOAD_SRC} AS load_src FROM h_category"
L_ORDER_PRODUCT_SQL = "WITH " + VAULT_CTE + f"SELECT order_id, product_id, load_dt, {LOAD_SRC} AS load_src FROM l_order_product"
L_ORDER_USER_SQL = "WITH " + VAULT_CTE + f"SELECT order_id, user_id, load_dt, {LOAD_SRC} AS load_src FROM l_order_user"
L_PRODUCT_CATEGORY_SQL = "WITH " + VAULT_CTE + f"SELECT product_id, category_name, load_dt, {LOAD_SRC} AS load_src FROM l_product_category"
L_PRODUCT_RESTAURANT_SQL = "WITH " + VAULT_CTE + f"SELECT product_id, restaurant_id, load_dt, {LOAD_SRC} AS load_src FROM l_product_restaurant"
S_ORDER_COST_SQL = "WITH " + VAULT_CTE + f"""SELECT CAST(k AS BIGINT) AS order_id, CAST(v1 AS DECIMAL(19,5)) AS cost,
  CAST(v2 AS DECIMAL(19,5)) AS payment, start_dt, end_dt, {LOAD_SRC} AS load_src FROM sat_versions WHERE tbl = 's_order_cost'"""
S_USER_NAMES_SQL = "WITH " + VAULT_CTE + f"""SELECT k AS user_id, v1 AS username, v2 AS userlogin, start_dt, end_dt,
  {LOAD_SRC} AS load_src FROM sat_versions WHERE tbl = 's_user_names'"""
S_PRODUCT_NAMES_SQL = "WITH " + VAULT_CTE + f"""SELECT k AS product_id, v1 AS productname, start_dt, end_dt,
  {LOAD_SRC} AS load_src FROM sat_versions WHERE tbl = 's_product_names'"""
S_RESTAURANT_NAMES_SQL = "WITH " + VAULT_CTE + f"""SELECT k AS restaurant_id, v1 AS restaurantname, start_dt, end_dt,
  {LOAD_SRC} AS load_src FROM sat_versions WHERE tbl = 's_restaurant_names'"""
S_ORDER_STATUS_SQL = "WITH " + VAULT_CTE + f"SELECT order_id, end_dt, status, start_dt, {LOAD_SRC} AS load_src FROM s_order_status"
AFFECTED_USERS_SQL = "WITH " + MART_CTE + "SELECT batch_day, user_id FROM affected"
USER_CATEGORY_COUNTERS_SQL = "WITH " + MART_CTE + "SELECT user_id, category_name, order_cnt FROM user_category_counters"
USER_PRODUCT_COUNTERS_SQL = "WITH " + MART_CTE + "SELECT user_id, product_id, product_name, order_cnt FROM user_product_counters"
CLOSED_ORDER_PRODUCTS_SQL = "WITH " + VAULT_CTE + """,
closed AS (SELECT order_id, count(*) AS closed_rows FROM s_order_status
           WHERE status = 'CLOSED' AND start_dt <= TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' <= end_dt
           GROUP BY order_id)
SELECT ou.user_id, ou.order_id, op.product_id, pc.category_name, c.closed_rows
FROM l_order_user ou JOIN closed c ON c.order_id = ou.order_id
JOIN l_order_product op ON op.order_id = ou.order_id JOIN l_product_category pc ON pc.product_id = op.product_id"""
COUNT_ORDERS_BY_CATEGORY_SQL = (
    "WITH cop AS (" + CLOSED_ORDER_PRODUCTS_SQL.replace("WITH ", "WITH ", 1)
    + ") SELECT user_id, category_name, count(DISTINCT order_id) AS order_cnt FROM cop GROUP BY user_id, category_name"
)
DUPLICATE_DELIVERIES_SQL = """SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies
FROM order_messages WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2"""
LATE_ARRIVALS_SQL = "WITH " + ACCEPTED_MESSAGES_CTE + """,
x AS (SELECT seq, object_id, sent_dttm,
             max(sent_dttm) OVER (PARTITION BY object_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM acc)
SELECT seq, object_id, sent_dttm, newest_before FROM x WHERE newest_before > sent_dttm"""
CURRENT_USER_DOCS_SQL = "WITH " + ACCEPTED_MESSAGES_CTE + """
SELECT doc_key AS user_id, name, login, saved_at FROM udv
WHERE known AND saved_at <= TIMESTAMP '2024-04-01 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-04-01 00:00:00')"""

COUNT_ORDERS_BY_PRODUCT_SQL = "WITH " + VAULT_CTE + """,
closed AS (SELECT order_id, count(*) AS closed_rows FROM s_order_status
           WHERE status = 'CLOSED' AND start_dt <= TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' <= end_dt
           GROUP BY order_id),
counts AS (SELECT ou.user_id, op.product_id, sum(c.closed_rows) AS order_cnt
           FROM l_order_user ou JOIN closed c ON c.order_id = ou.order_id JOIN l_order_product op ON op.order_id = ou.order_id
           GROUP BY ou.user_id, op.product_id)
SELECT counts.user_id, counts.product_id, v.v1 AS product_name, counts.order_cnt
FROM counts JOIN sat_versions v ON v.tbl = 's_product_names' AND v.k = counts.product_id
 AND v.start_dt <= TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' <= v.end_dt"""
ORDER_COUNTERS_SQL = "WITH " + MART_CTE + """
SELECT user_id, category_name, order_cnt,
       row_number() OVER (PARTITION BY user_id ORDER BY order_cnt DESC, category_name) AS rank
FROM user_category_counters"""
PRODUCT_NAMES_AS_OF_SQL = "WITH " + VAULT_CTE + """
SELECT op.order_id, op.product_id, v.v1 AS productname
FROM l_order_product op JOIN sat_versions v ON v.tbl = 's_product_names' AND v.k = op.product_id
 AND v.start_dt <= TIMESTAMP '2024-02-15 12:00:00' AND TIMESTAMP '2024-02-15 12:00:00' <= v.end_dt"""
CURRENT_PRODUCT_NAMES_SQL = "WITH " + VAULT_CTE + """
SELECT k AS product_id, v1 AS productname, start_dt FROM sat_versions
WHERE tbl = 's_product_names' AND end_dt = TIMESTAMP '4000-01-01 00:00:00'"""
ENRICH_ORDERS_SQL = "WITH " + ACCEPTED_MESSAGES_CTE + """,
lists AS (SELECT seq, list(id ORDER BY pos) AS item_ids, list(category ORDER BY pos) AS item_categories FROM item_cat GROUP BY seq)
SELECT acc.seq, acc.object_id, acc.user_id, acc.user_name, acc.user_login, acc.restaurant_id, acc.restaurant_name,
       COALESCE(lists.item_ids, []) AS item_ids, COALESCE(lists.item_categories, []) AS item_categories
FROM acc LEFT JOIN lists ON lists.seq = acc.seq"""
CLOSED_ORDER_EVENTS_SQL = "WITH " + ACCEPTED_MESSAGES_CTE + """
SELECT seq, object_id, date_t AS order_date, user_id, final_status FROM acc WHERE final_status = 'CLOSED'"""
MART_STALENESS_SQL = "WITH " + MART_CTE + """,
last_load AS (SELECT max(load_ts) AS t FROM m),
closed_last AS (SELECT s.order_id FROM s_order_status s, last_load
                WHERE s.status = 'CLOSED' AND s.start_dt <= last_load.t AND last_load.t <= s.end_dt),
rebuild AS (SELECT ou.user_id, pc.category_name, count(DISTINCT ou.order_id) AS order_cnt
            FROM l_order_user ou JOIN (SELECT DISTINCT order_id FROM closed_last) c ON c.order_id = ou.order_id
            JOIN l_order_product op ON op.order_id = ou.order_id JOIN l_product_category pc ON pc.product_id = op.product_id
            GROUP BY ou.user_id, pc.category_name)
SELECT COALESCE(a.user_id, b.user_id) AS user_id, COALESCE(a.category_name, b.category_name) AS category_name,
       a.order_cnt AS mart_cnt, b.order_cnt AS rebuild_cnt
FROM user_category_counters a FULL OUTER JOIN rebuild b ON a.user_id = b.user_id AND a.category_name = b.category_name
WHERE a.order_cnt IS DISTINCT FROM b.order_cnt"""

# Query name -> SQL stating its result.
QUERY_SQL = {
    "event_intervals": EVENT_INTERVALS_SQL,
    "quarantine_messages": QUARANTINE_MESSAGES_SQL,
    "h_order": H_ORDER_SQL,
    "h_user": H_USER_SQL,
    "h_product": H_PRODUCT_SQL,
    "h_restaurant": H_RESTAURANT_SQL,
    "h_category": H_CATEGORY_SQL,
    "l_order_product": L_ORDER_PRODUCT_SQL,
    "l_order_user": L_ORDER_USER_SQL,
    "l_product_category": L_PRODUCT_CATEGORY_SQL,
    "l_product_restaurant": L_PRODUCT_RESTAURANT_SQL,
    "s_order_cost": S_ORDER_COST_SQL,
    "s_user_names": S_USER_NAMES_SQL,
    "s_product_names": S_PRODUCT_NAMES_SQL,
    "s_restaurant_names": S_RESTAURANT_NAMES_SQL,
    "s_order_status": S_ORDER_STATUS_SQL,
    "affected_users": AFFECTED_USERS_SQL,
    "user_category_counters": USER_CATEGORY_COUNTERS_SQL,
    "user_product_counters": USER_PRODUCT_COUNTERS_SQL,
    "closed_order_products": CLOSED_ORDER_PRODUCTS_SQL,
    "count_orders_by_category": COUNT_ORDERS_BY_CATEGORY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "current_user_docs": CURRENT_USER_DOCS_SQL,
    "count_orders_by_product": COUNT_ORDERS_BY_PRODUCT_SQL,
    "order_counters": ORDER_COUNTERS_SQL,
    "product_names_as_of": PRODUCT_NAMES_AS_OF_SQL,
    "current_product_names": CURRENT_PRODUCT_NAMES_SQL,
    "enrich_orders": ENRICH_ORDERS_SQL,
    "closed_order_events": CLOSED_ORDER_EVENTS_SQL,
    "mart_staleness": MART_STALENESS_SQL,
}
