-- Aircraft enrichment then weather enrichment, from raw tables to the final flight table.
WITH scan AS (
  SELECT obs_id, upper(regexp_replace(station, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS station, coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar
  FROM metar_obs WHERE coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL
), buckets AS (
  SELECT station, make_timestamp(CAST(round_even(CAST(floor(epoch(valid)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS valid_15,
    arg_min(tmpf, obs_id) FILTER (WHERE tmpf IS NOT NULL) AS tmpf, arg_min(dwpf, obs_id) FILTER (WHERE dwpf IS NOT NULL) AS dwpf, arg_min(relh, obs_id) FILTER (WHERE relh IS NOT NULL) AS relh, arg_min(drct, obs_id) FILTER (WHERE drct IS NOT NULL) AS drct, arg_min(sknt, obs_id) FILTER (WHERE sknt IS NOT NULL) AS sknt, arg_min(gust, obs_id) FILTER (WHERE gust IS NOT NULL) AS gust, arg_min(vsby, obs_id) FILTER (WHERE vsby IS NOT NULL) AS vsby, arg_min(alti, obs_id) FILTER (WHERE alti IS NOT NULL) AS alti, arg_min(p01i, obs_id) FILTER (WHERE p01i IS NOT NULL) AS p01i, arg_min(skyc1, obs_id) FILTER (WHERE skyc1 IS NOT NULL) AS skyc1, arg_min(wxcodes, obs_id) FILTER (WHERE wxcodes IS NOT NULL) AS wxcodes, arg_min(metar, obs_id) FILTER (WHERE metar IS NOT NULL) AS metar
  FROM scan WHERE station IS NOT NULL GROUP BY ALL
), canon AS (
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
), kept AS (
  SELECT * FROM canon WHERE upper(regexp_replace(UNIQUE_CARRIER, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'AA' AND upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX') AND upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX')
), firsts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(YEAR, ''), coalesce(MONTH, ''), coalesce(ORIGIN, ''),
      coalesce(DEST, ''), coalesce(UNIQUE_CARRIER, '') ORDER BY src_file, line_no, seg_id) AS _rn
    FROM kept) WHERE _rn = 1
), summary AS (
  SELECT f.*, coalesce(l.Description, '') AS DESCRIPTION
  FROM firsts f LEFT JOIN lookup l ON l.code_key = lpad(regexp_replace(coalesce(f.AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(f.AIRCRAFT_TYPE, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0')
), sfirst AS (
  SELECT * FROM (SELECT *, try_cast(regexp_replace(YEAR, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS _y, try_cast(regexp_replace(MONTH, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS _m,
    row_number() OVER (PARTITION BY ORIGIN, DEST, try_cast(regexp_replace(YEAR, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), try_cast(regexp_replace(MONTH, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) ORDER BY src_file, line_no, seg_id) AS _rn
    FROM summary) WHERE _rn = 1
), rev AS (
  SELECT upper(regexp_replace(regexp_replace(coalesce(Description, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS desc_key, arg_max(lpad(Code, CAST(greatest(length(Code), 3) AS INTEGER), '0'), line_no) AS code
  FROM aircraft_codes GROUP BY 1
), padded AS (
  SELECT leg_id, src_file, line_no, FL_DATE, MKT_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, lpad(nullif(regexp_extract(CRS_DEP_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(CRS_DEP_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS CRS_DEP_TIME, lpad(nullif(regexp_extract(DEP_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(DEP_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS DEP_TIME, lpad(nullif(regexp_extract(WHEELS_OFF, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(WHEELS_OFF, '\d+', 0), '')), 4) AS INTEGER), '0') AS WHEELS_OFF, lpad(nullif(regexp_extract(CRS_ARR_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(CRS_ARR_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS CRS_ARR_TIME, lpad(nullif(regexp_extract(ARR_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(ARR_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS ARR_TIME, lpad(nullif(regexp_extract(WHEELS_ON, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(WHEELS_ON, '\d+', 0), '')), 4) AS INTEGER), '0') AS WHEELS_ON, CANCELLED, DIVERTED
  FROM flight_legs
), pl_s AS (
  SELECT *, regexp_replace(FL_DATE, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS d_s,
    coalesce(try_cast(nullif(replace(regexp_extract(CRS_DEP_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(CRS_DEP_TIME, '\d+', 0) AS INTEGER)) AS _h_crs_dep_min,
    coalesce(try_cast(nullif(replace(regexp_extract(DEP_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(DEP_TIME, '\d+', 0) AS INTEGER)) AS _h_dep_min,
    coalesce(try_cast(nullif(replace(regexp_extract(WHEELS_OFF, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(WHEELS_OFF, '\d+', 0) AS INTEGER)) AS _h_wheels_off_min,
    coalesce(try_cast(nullif(replace(regexp_extract(CRS_ARR_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(CRS_ARR_TIME, '\d+', 0) AS INTEGER)) AS _h_crs_arr_min,
    coalesce(try_cast(nullif(replace(regexp_extract(ARR_TIME, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(ARR_TIME, '\d+', 0) AS INTEGER)) AS _h_arr_min,
    coalesce(try_cast(nullif(replace(regexp_extract(WHEELS_ON, '(\d{1,2}):?(\d{2})', 0), ':', ''), '') AS INTEGER), try_cast(regexp_extract(WHEELS_ON, '\d+', 0) AS INTEGER)) AS _h_wheels_on_min
  FROM padded
), pl_d AS (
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
  FROM pl_s
), pl AS (
  SELECT *, CAST(year(FL_DATE_TS) AS INTEGER) AS YEAR, CAST(month(FL_DATE_TS) AS INTEGER) AS MONTH,
    CAST((dep_min - crs_dep_min + 720 + 1440 * 2) % 1440 - 720 AS INTEGER) AS dep_delay,
    CAST((arr_min - crs_arr_min + 720 + 1440 * 2) % 1440 - 720 AS INTEGER) AS arr_delay
  FROM pl_d
), air AS (
  SELECT f.leg_id, f.FL_DATE, f.MKT_UNIQUE_CARRIER, f.OP_CARRIER_FL_NUM, f.ORIGIN, f.DEST, f.CRS_DEP_TIME, f.DEP_TIME, f.WHEELS_OFF, f.CRS_ARR_TIME, f.ARR_TIME, f.WHEELS_ON,
    f.CANCELLED, f.DIVERTED, f.YEAR, f.MONTH,
    CASE WHEN upper(regexp_replace(regexp_replace(coalesce(s.DESCRIPTION, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> '' THEN r.code END AS AIRCRAFT_TYPE, s.DESCRIPTION,
    f.FL_DATE_TS, f.dep_min, f.arr_min
  FROM pl f
  LEFT JOIN sfirst s ON f.ORIGIN IS NOT DISTINCT FROM s.ORIGIN AND f.DEST IS NOT DISTINCT FROM s.DEST
    AND CAST(f.YEAR AS DOUBLE) IS NOT DISTINCT FROM s._y AND CAST(f.MONTH AS DOUBLE) IS NOT DISTINCT FROM s._m
  LEFT JOIN rev r ON r.desc_key = upper(regexp_replace(regexp_replace(coalesce(s.DESCRIPTION, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
), fa AS (
  SELECT leg_id, upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ORIGIN, upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS DEST, YEAR, MONTH, AIRCRAFT_TYPE, DESCRIPTION,
    make_timestamp(CAST(round_even(CAST(floor(epoch(date_trunc('day', FL_DATE_TS) + dep_min * INTERVAL 1 MINUTE)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS DEP_ROUND,
    make_timestamp(CAST(round_even(CAST(floor(epoch(date_trunc('day', FL_DATE_TS) + arr_min * INTERVAL 1 MINUTE)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS ARR_ROUND
  FROM air
), enriched AS (
  SELECT f.leg_id, f.ORIGIN, f.DEST, f.YEAR, f.MONTH, f.AIRCRAFT_TYPE, f.DESCRIPTION, f.DEP_ROUND, f.ARR_ROUND, bd.tmpf AS DEP_tmpf, ba.tmpf AS ARR_tmpf, bd.dwpf AS DEP_dwpf, ba.dwpf AS ARR_dwpf, bd.relh AS DEP_relh, ba.relh AS ARR_relh, bd.drct AS DEP_drct, ba.drct AS ARR_drct, bd.sknt AS DEP_sknt, ba.sknt AS ARR_sknt, bd.gust AS DEP_gust, ba.gust AS ARR_gust, bd.vsby AS DEP_vsby, ba.vsby AS ARR_vsby, bd.alti AS DEP_alti, ba.alti AS ARR_alti, bd.p01i AS DEP_p01i, ba.p01i AS ARR_p01i, bd.skyc1 AS DEP_skyc1, ba.skyc1 AS ARR_skyc1, bd.wxcodes AS DEP_wxcodes, ba.wxcodes AS ARR_wxcodes, bd.metar AS DEP_metar, ba.metar AS ARR_metar, bd.station IS NOT NULL AS _dep_hit, ba.station IS NOT NULL AS _arr_hit
  FROM fa f
  LEFT JOIN buckets bd ON bd.station = f.ORIGIN AND bd.valid_15 = f.DEP_ROUND
  LEFT JOIN buckets ba ON ba.station = f.DEST AND ba.valid_15 = f.ARR_ROUND
)
SELECT leg_id, ORIGIN, DEST, YEAR, MONTH, AIRCRAFT_TYPE, DESCRIPTION, DEP_ROUND, ARR_ROUND, DEP_tmpf, ARR_tmpf, DEP_skyc1, ARR_skyc1
FROM enriched
