-- The route list cut into numbered batches of fifteen.
WITH o AS (SELECT route, row_number() OVER (ORDER BY list_pos) AS ord FROM route_list)
SELECT CAST((ord - 1) // 15 + 1 AS INTEGER) AS batch_no, string_agg(route, ',' ORDER BY ord) AS routes,
  CAST(count(*) AS INTEGER) AS n_routes
FROM o GROUP BY 1
