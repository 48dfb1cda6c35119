-- Weekly orders, units, revenue, cost and margin per SKU.
WITH delivered AS (
  SELECT *, CASE WHEN json_valid(line_items) THEN
              CASE WHEN json_type(line_items) = 'ARRAY' THEN CAST(json_extract(line_items, '$[*]') AS JSON[]) END END AS arr
  FROM shop_orders WHERE state = 'delivered'
),
raw_lines AS (
  SELECT d._id AS order_id, d.order_num, d.user_id, d.location_id, d.created_at, d.promo,
    CAST(g.i - 1 AS INTEGER) AS pos, d.arr[g.i] AS line
  FROM delivered d, generate_series(1, len(d.arr)) AS g(i)
  WHERE len(d.arr) > 0
  UNION ALL
  SELECT _id, order_num, user_id, location_id, created_at, promo, NULL, NULL
  FROM delivered WHERE arr IS NULL OR len(arr) = 0
),
lines AS (
  SELECT order_id, order_num, user_id, location_id, created_at, promo, pos,
    CASE WHEN json_type(line, '$.product_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(line, '$.product_id') END AS product_id,
    TRY_CAST(json_extract_string(line, '$.price_per_unit') AS DOUBLE) AS price_per_unit,
    TRY_CAST(json_extract_string(line, '$.quantity') AS BIGINT) AS quantity,
    TRY_CAST(json_extract_string(line, '$.cost_price') AS DOUBLE) AS cost_price,
    CASE WHEN json_type(line, '$.sale') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(line, '$.sale') END AS sale,
    CASE WHEN json_type(line, '$.source') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(line, '$.source') END AS source
  FROM raw_lines
),
rows AS (
  SELECT CAST(timezone('Asia/Dubai', l.created_at) AS DATE) AS d, p.sku, l.order_id, l.quantity,
    CAST(l.price_per_unit * l.quantity AS DECIMAL(38,6)) AS revenue, CAST(l.cost_price * l.quantity AS DECIMAL(38,6)) AS cost
  FROM lines l LEFT JOIN products p ON p._id = l.product_id
  WHERE l.product_id IS NOT NULL
)
SELECT d - CAST(isodow(d) % 7 AS INTEGER) AS week, sku, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost,
  CAST(sum(revenue) - sum(cost) AS DOUBLE) AS margin
FROM rows GROUP BY 1, 2
