-- Per SKU and Sunday week: buyers, buyers who bought the SKU in an earlier week, and their share.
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
), bought AS (
  SELECT DISTINCT l.user_id, pr.sku,
    CAST(timezone('Asia/Dubai', l.created_at) AS DATE)
      - CAST(isodow(CAST(timezone('Asia/Dubai', l.created_at) AS DATE)) % 7 AS INTEGER) AS week
  FROM lines l JOIN products pr ON pr._id = l.product_id
  WHERE l.user_id IS NOT NULL AND pr.sku IS NOT NULL
), firsts AS (
  SELECT user_id, sku, min(week) AS first_week FROM bought GROUP BY user_id, sku
) SELECT b.sku, b.week, count(*) AS buyers,
    count(*) FILTER (WHERE b.week > f.first_week) AS repeat_buyers,
    CAST(count(*) FILTER (WHERE b.week > f.first_week) AS DOUBLE) / count(*) AS repeat_share
  FROM bought b JOIN firsts f ON f.user_id = b.user_id AND f.sku = b.sku
  GROUP BY b.sku, b.week
