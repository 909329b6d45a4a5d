-- Ten busiest directional routes per year by passengers.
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
), dist AS (
  SELECT DISTINCT UNIQUE_CARRIER, ORIGIN, DEST, YEAR, MONTH, AIRCRAFT_TYPE, DEPARTURES_PERFORMED, SEATS, PASSENGERS, DISTANCE FROM canon
), caprows AS (
  SELECT upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS origin, upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS dest, CAST(try_cast(regexp_replace(YEAR, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS INTEGER) AS year,
    CAST(try_cast(regexp_replace(MONTH, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS INTEGER) AS month, coalesce(try_cast(regexp_replace(DEPARTURES_PERFORMED, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0) AS _dep,
    coalesce(try_cast(regexp_replace(SEATS, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0) AS _seats, coalesce(try_cast(regexp_replace(PASSENGERS, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0) AS _pax
  FROM dist
), cap AS (
  SELECT origin, dest, year, month, sum(_dep) AS departures, sum(_seats) AS seats, sum(_pax) AS passengers
  FROM caprows WHERE origin IS NOT NULL AND dest IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT year, origin, dest, sum(passengers) AS passengers FROM cap GROUP BY ALL
)
SELECT year, CAST(route_rank AS INTEGER) AS route_rank, origin, dest, passengers FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY passengers DESC, origin, dest) AS route_rank FROM r
) WHERE route_rank <= 10
