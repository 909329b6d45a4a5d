-- Distinct aircraft types, seats and busiest type per carrier route-month.
WITH canon AS (
  SELECT seg_id, src_file, line_no,
    coalesce(CASE WHEN UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE UNIQUE_CARRIER END, CASE WHEN OP_UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE OP_UNIQUE_CARRIER END) AS UNIQUE_CARRIER,
    coalesce(CASE WHEN ORIGIN IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN END, CASE WHEN ORIGIN_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN_AIRPORT END) AS ORIGIN,
    coalesce(CASE WHEN DEST IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST END, CASE WHEN DEST_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST_AIRPORT END) AS DEST,
    coalesce(CASE WHEN YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE YEAR END, CASE WHEN FLIGHT_YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE FLIGHT_YEAR END) AS YEAR,
    coalesce(CASE WHEN MONTH IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH END, CASE WHEN MONTH_NUM IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH_NUM END) AS MONTH,
    coalesce(CASE WHEN AIRCRAFT_TYPE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE END, CASE WHEN AIRCRAFT_TYPE_CODE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE_CODE END) AS AIRCRAFT_TYPE,
    CASE WHEN DEPARTURES_PERFORMED IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEPARTURES_PERFORMED END AS DEPARTURES_PERFORMED, CASE WHEN SEATS IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE SEATS END AS SEATS, CASE WHEN PASSENGERS IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE PASSENGERS END AS PASSENGERS, CASE WHEN DISTANCE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DISTANCE END AS DISTANCE
  FROM segment_rows
), lookup AS (
  SELECT CASE WHEN regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g') = '' THEN '' ELSE lpad(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0') END AS code_key, arg_max(Description, line_no) AS Description
  FROM aircraft_codes GROUP BY 1
), rows_ AS (
  SELECT upper(regexp_replace(UNIQUE_CARRIER, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS carrier, upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS origin, upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS dest,
    CAST(try_cast(regexp_replace(YEAR, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS INTEGER) AS year, CAST(try_cast(regexp_replace(MONTH, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS INTEGER) AS month,
    lpad(regexp_replace(coalesce(AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0') AS code_key, coalesce(try_cast(regexp_replace(SEATS, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0) AS _seats,
    coalesce(try_cast(regexp_replace(DEPARTURES_PERFORMED, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0) AS _dep
  FROM canon
), per_type AS (
  SELECT carrier, origin, dest, year, month, code_key, sum(_seats) AS _seats, sum(_dep) AS _dep
  FROM rows_ WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL
), per_route AS (
  SELECT carrier, origin, dest, year, month, count(*) FILTER (WHERE code_key <> '000') AS n_types,
    sum(_seats) AS seats, arg_min(code_key, (-_dep, code_key)) AS top_key
  FROM per_type GROUP BY ALL
)
SELECT p.carrier, p.origin, p.dest, p.year, p.month, p.n_types, p.seats, coalesce(l.Description, '') AS top_description
FROM per_route p LEFT JOIN lookup l ON l.code_key = p.top_key
