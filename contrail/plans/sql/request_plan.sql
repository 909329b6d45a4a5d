-- One request per batch and half-hour snapshot of 2024-01-01 (UTC).
WITH o AS (SELECT route, row_number() OVER (ORDER BY list_pos) AS ord FROM route_list),
b AS (SELECT CAST((ord - 1) // 15 + 1 AS INTEGER) AS batch_no, string_agg(route, ',' ORDER BY ord) AS routes FROM o GROUP BY 1),
t AS (SELECT unnest(range(1704067200, 1704153599 + 1, 1800)) AS tick)
SELECT CAST(row_number() OVER (ORDER BY b.batch_no, t.tick) AS BIGINT) AS seq, b.batch_no, CAST(t.tick AS BIGINT) AS tick, b.routes,
  '50.000,24.500,-125.000,-66.000' AS bounds, 1000 AS row_limit
FROM b, t
