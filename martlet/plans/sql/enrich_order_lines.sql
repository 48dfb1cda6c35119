-- Delivered lines with order sequence (by order number), location code and SKU.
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
), prev AS (
  SELECT *, lag(date) OVER (PARTITION BY user_id, product_id ORDER BY created_at, order_id, pos) AS preceding_date_purchase
  FROM (SELECT *, CAST(timezone('Asia/Dubai', created_at) AS DATE) AS date FROM lines)
), seq AS (
  SELECT _id AS order_id, user_id, order_num, created_at,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at, _id) AS INTEGER) AS number_order
  FROM shop_orders WHERE state = 'delivered'
), enriched AS (
  SELECT p.*, s.number_order, l.location_code, pr.sku
  FROM prev p
  LEFT JOIN seq s ON s.order_num = p.order_num
  LEFT JOIN locations l ON l._id = p.location_id
  LEFT JOIN products pr ON pr._id = p.product_id
) SELECT * FROM enriched
