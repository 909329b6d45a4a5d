-- Route-month aircraft codes with missing ones recovered from the description.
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
), rsum AS (
  SELECT c.*, coalesce(l.Description, '') AS DESCRIPTION, try_cast(regexp_replace(c.YEAR, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS _y, try_cast(regexp_replace(c.MONTH, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS _m
  FROM canon c LEFT JOIN lookup l ON l.code_key = lpad(regexp_replace(coalesce(c.AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(c.AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0')
  WHERE upper(regexp_replace(c.UNIQUE_CARRIER, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'AA' AND upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX') AND upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX')
), rfirst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ORIGIN, DEST, _y, _m ORDER BY src_file, line_no, seg_id) AS _rn
  FROM rsum) WHERE _rn = 1
), rev AS (
  SELECT upper(regexp_replace(regexp_replace(coalesce(Description, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS desc_key, arg_max(lpad(Code, CAST(greatest(length(Code), 3) AS INTEGER), '0'), line_no) AS code
  FROM aircraft_codes GROUP BY 1
), legs_s AS (
  SELECT *, regexp_replace(FL_DATE, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS d_s,
    coalesce(try_cast(nullif(replace(regexp_extract(CRS_DEP_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(CRS_DEP_TIME, '\d+', 0) AS INTEGER)) AS _h_crs_dep_min,
    coalesce(try_cast(nullif(replace(regexp_extract(DEP_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(DEP_TIME, '\d+', 0) AS INTEGER)) AS _h_dep_min,
    coalesce(try_cast(nullif(replace(regexp_extract(WHEELS_OFF, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(WHEELS_OFF, '\d+', 0) AS INTEGER)) AS _h_wheels_off_min,
    coalesce(try_cast(nullif(replace(regexp_extract(CRS_ARR_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(CRS_ARR_TIME, '\d+', 0) AS INTEGER)) AS _h_crs_arr_min,
    coalesce(try_cast(nullif(replace(regexp_extract(ARR_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(ARR_TIME, '\d+', 0) AS INTEGER)) AS _h_arr_min,
    coalesce(try_cast(nullif(replace(regexp_extract(WHEELS_ON, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(WHEELS_ON, '\d+', 0) AS INTEGER)) AS _h_wheels_on_min
  FROM flight_legs
), legs_d AS (
  SELECT *, coalesce(
      try_strptime(d_s, '%m/%d/%Y %I:%M:%S %p'),
      try_strptime(d_s, '%Y-%m-%d'),
      try_strptime(d_s, '%Y/%m/%d'),
      try_strptime(d_s, '%Y%m%d'),
      try_strptime(d_s, '%Y-%m-%dT%H:%M:%S'),
      CASE WHEN regexp_full_match(d_s, '[0-9]+') THEN
        CASE WHEN length(d_s) BETWEEN 9 AND 10 THEN make_timestamp(try_cast(d_s AS BIGINT) * 1000000)
             WHEN length(d_s) BETWEEN 12 AND 13 THEN make_timestamp(try_cast(d_s AS BIGINT) * 1000)
             WHEN length(d_s) BETWEEN 18 AND 19 THEN make_timestamp(try_cast(d_s AS BIGINT) // 1000) END END) AS FL_DATE_TS,
    CASE WHEN _h_crs_dep_min = 2400 THEN 0 WHEN _h_crs_dep_min // 100 <= 23 AND _h_crs_dep_min % 100 <= 59 THEN (_h_crs_dep_min // 100) * 60 + _h_crs_dep_min % 100 END AS crs_dep_min,
    CASE WHEN _h_dep_min = 2400 THEN 0 WHEN _h_dep_min // 100 <= 23 AND _h_dep_min % 100 <= 59 THEN (_h_dep_min // 100) * 60 + _h_dep_min % 100 END AS dep_min,
    CASE WHEN _h_wheels_off_min = 2400 THEN 0 WHEN _h_wheels_off_min // 100 <= 23 AND _h_wheels_off_min % 100 <= 59 THEN (_h_wheels_off_min // 100) * 60 + _h_wheels_off_min % 100 END AS wheels_off_min,
    CASE WHEN _h_crs_arr_min = 2400 THEN 0 WHEN _h_crs_arr_min // 100 <= 23 AND _h_crs_arr_min % 100 <= 59 THEN (_h_crs_arr_min // 100) * 60 + _h_crs_arr_min % 100 END AS crs_arr_min,
    CASE WHEN _h_arr_min = 2400 THEN 0 WHEN _h_arr_min // 100 <= 23 AND _h_arr_min % 100 <= 59 THEN (_h_arr_min // 100) * 60 + _h_arr_min % 100 END AS arr_min,
    CASE WHEN _h_wheels_on_min = 2400 THEN 0 WHEN _h_wheels_on_min // 100 <= 23 AND _h_wheels_on_min % 100 <= 59 THEN (_h_wheels_on_min // 100) * 60 + _h_wheels_on_min % 100 END AS wheels_on_min
  FROM legs_s
), legs AS (
  SELECT *, CAST(year(FL_DATE_TS) AS INTEGER) AS YEAR, CAST(month(FL_DATE_TS) AS INTEGER) AS MONTH,
    CAST((dep_min - crs_dep_min + 720 + 1440 * 2) % 1440 - 720 AS INTEGER) AS dep_delay,
    CAST((arr_min - crs_arr_min + 720 + 1440 * 2) % 1440 - 720 AS INTEGER) AS arr_delay
  FROM legs_d
), base AS (
  SELECT f.leg_id, s.AIRCRAFT_TYPE, s.DESCRIPTION
  FROM legs f LEFT JOIN rfirst s ON f.ORIGIN IS NOT DISTINCT FROM s.ORIGIN AND f.DEST IS NOT DISTINCT FROM s.DEST
    AND CAST(f.YEAR AS DOUBLE) IS NOT DISTINCT FROM s._y AND CAST(f.MONTH AS DOUBLE) IS NOT DISTINCT FROM s._m
)
SELECT b.leg_id,
  CASE WHEN b.AIRCRAFT_TYPE IS NULL OR trim(regexp_replace(b.AIRCRAFT_TYPE, '[\t\n\x0B\f\r\x{85}\p{Z}]', ' ', 'g')) = ''
       THEN CASE WHEN upper(regexp_replace(regexp_replace(coalesce(b.DESCRIPTION, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> '' THEN r.code END
       ELSE b.AIRCRAFT_TYPE END AS AIRCRAFT_TYPE,
  b.DESCRIPTION
FROM base b LEFT JOIN rev r ON r.desc_key = upper(regexp_replace(regexp_replace(coalesce(b.DESCRIPTION, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
