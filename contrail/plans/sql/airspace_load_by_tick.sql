-- Distinct tracked flights inside the continental box per snapshot time.
WITH att AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) AS _rn FROM pos_responses
  ) WHERE _rn = 1
), req AS (
  SELECT request_id, any_value(run_id) AS run_id, any_value(batch_no) AS batch_no, any_value(tick) AS tick,
    max(status) FILTER (WHERE attempt = 1) AS s1, max(status) FILTER (WHERE attempt = 2) AS s2,
    arg_max(status, attempt) AS final_status, list(status ORDER BY attempt) AS statuses
  FROM att GROUP BY request_id
), res AS (
  SELECT *, CAST(CASE WHEN s1 = 200 THEN 1 WHEN s1 = 429 AND s2 = 200 THEN 2 END AS INTEGER) AS accepted_attempt FROM req
), acc AS (
  SELECT a.request_id, a.run_id, a.batch_no, a.tick, a.body
  FROM att a JOIN res r ON a.request_id = r.request_id AND a.attempt = r.accepted_attempt
), arr AS (
  SELECT request_id, run_id, batch_no, tick,
    CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'ARRAY'
         THEN json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') END AS items
  FROM acc
), recs AS (
  SELECT request_id, run_id, batch_no, tick, CAST(unnest(range(len(items))) AS INTEGER) AS pos, unnest(items) AS j FROM arr
  WHERE items IS NOT NULL
), raw AS (
  SELECT request_id, run_id, batch_no, tick, pos,
    json_extract_string(j, '$.fr24_id') AS "fr24_id",
    json_extract_string(j, '$.flight') AS "flight",
    json_extract_string(j, '$.callsign') AS "callsign",
    json_extract_string(j, '$.lat') AS "lat",
    json_extract_string(j, '$.lon') AS "lon",
    json_extract_string(j, '$.track') AS "track",
    json_extract_string(j, '$.alt') AS "alt",
    json_extract_string(j, '$.gspeed') AS "gspeed",
    json_extract_string(j, '$.vspeed') AS "vspeed",
    json_extract_string(j, '$.squawk') AS "squawk",
    json_extract_string(j, '$.timestamp') AS "timestamp",
    json_extract_string(j, '$.source') AS "source",
    json_extract_string(j, '$.hex') AS "hex",
    json_extract_string(j, '$.type') AS "type",
    json_extract_string(j, '$.reg') AS "reg",
    json_extract_string(j, '$.painted_as') AS "painted_as",
    json_extract_string(j, '$.operating_as') AS "operating_as",
    json_extract_string(j, '$.orig_iata') AS "orig_iata",
    json_extract_string(j, '$.orig_icao') AS "orig_icao",
    json_extract_string(j, '$.dest_iata') AS "dest_iata",
    json_extract_string(j, '$.dest_icao') AS "dest_icao",
    json_extract_string(j, '$.eta') AS "eta"
  FROM recs
), kept AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fr24_id, "timestamp" ORDER BY run_id, batch_no, tick, request_id, pos) AS _rn
    FROM raw) WHERE _rn = 1
), pos AS (
  SELECT run_id, batch_no, tick, request_id, fr24_id, try_cast("timestamp" AS TIMESTAMPTZ) AS "timestamp", flight, callsign,
    try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon, CAST(trunc(try_cast(alt AS DOUBLE)) AS BIGINT) AS alt,
    CAST(trunc(try_cast(gspeed AS DOUBLE)) AS BIGINT) AS gspeed, reg, operating_as, painted_as, orig_iata, dest_iata,
    try_cast(eta AS TIMESTAMPTZ) AS eta
  FROM kept
)
SELECT run_id, tick, count(DISTINCT fr24_id) AS flights, count(DISTINCT CASE WHEN alt > 0 THEN fr24_id END) AS airborne
FROM pos WHERE lat BETWEEN 24.5 AND 50 AND lon BETWEEN -125 AND -66 GROUP BY ALL
