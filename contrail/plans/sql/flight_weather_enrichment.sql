-- Departure and arrival weather of every flight by station and quarter hour.
WITH scan AS (
  SELECT obs_id, upper(regexp_replace(station, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS station, coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar
  FROM metar_obs WHERE coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL
), buckets AS (
  SELECT station, make_timestamp(CAST(round_even(CAST(floor(epoch(valid)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS valid_15,
    arg_min(tmpf, obs_id) FILTER (WHERE tmpf IS NOT NULL) AS tmpf, arg_min(dwpf, obs_id) FILTER (WHERE dwpf IS NOT NULL) AS dwpf, arg_min(relh, obs_id) FILTER (WHERE relh IS NOT NULL) AS relh, arg_min(drct, obs_id) FILTER (WHERE drct IS NOT NULL) AS drct, arg_min(sknt, obs_id) FILTER (WHERE sknt IS NOT NULL) AS sknt, arg_min(gust, obs_id) FILTER (WHERE gust IS NOT NULL) AS gust, arg_min(vsby, obs_id) FILTER (WHERE vsby IS NOT NULL) AS vsby, arg_min(alti, obs_id) FILTER (WHERE alti IS NOT NULL) AS alti, arg_min(p01i, obs_id) FILTER (WHERE p01i IS NOT NULL) AS p01i, arg_min(skyc1, obs_id) FILTER (WHERE skyc1 IS NOT NULL) AS skyc1, arg_min(wxcodes, obs_id) FILTER (WHERE wxcodes IS NOT NULL) AS wxcodes, arg_min(metar, obs_id) FILTER (WHERE metar IS NOT NULL) AS metar
  FROM scan WHERE station IS NOT NULL GROUP BY ALL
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
), fw AS (
  SELECT leg_id, upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ORIGIN, upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS DEST, FL_DATE_TS, YEAR, MONTH, dep_delay,
    make_timestamp(CAST(round_even(CAST(floor(epoch(date_trunc('day', FL_DATE_TS) + dep_min * INTERVAL 1 MINUTE)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS DEP_ROUND,
    make_timestamp(CAST(round_even(CAST(floor(epoch(date_trunc('day', FL_DATE_TS) + arr_min * INTERVAL 1 MINUTE)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS ARR_ROUND
  FROM legs
), enriched AS (
  SELECT f.leg_id, f.ORIGIN, f.DEST, f.FL_DATE_TS, f.YEAR, f.MONTH, f.DEP_ROUND, f.ARR_ROUND, f.dep_delay, bd.tmpf AS DEP_tmpf, ba.tmpf AS ARR_tmpf, bd.dwpf AS DEP_dwpf, ba.dwpf AS ARR_dwpf, bd.relh AS DEP_relh, ba.relh AS ARR_relh, bd.drct AS DEP_drct, ba.drct AS ARR_drct, bd.sknt AS DEP_sknt, ba.sknt AS ARR_sknt, bd.gust AS DEP_gust, ba.gust AS ARR_gust, bd.vsby AS DEP_vsby, ba.vsby AS ARR_vsby, bd.alti AS DEP_alti, ba.alti AS ARR_alti, bd.p01i AS DEP_p01i, ba.p01i AS ARR_p01i, bd.skyc1 AS DEP_skyc1, ba.skyc1 AS ARR_skyc1, bd.wxcodes AS DEP_wxcodes, ba.wxcodes AS ARR_wxcodes, bd.metar AS DEP_metar, ba.metar AS ARR_metar, bd.station IS NOT NULL AS _dep_hit, ba.station IS NOT NULL AS _arr_hit
  FROM fw f
  LEFT JOIN buckets bd ON bd.station = f.ORIGIN AND bd.valid_15 = f.DEP_ROUND
  LEFT JOIN buckets ba ON ba.station = f.DEST AND ba.valid_15 = f.ARR_ROUND
)
SELECT leg_id, ORIGIN, DEST, FL_DATE_TS, YEAR, MONTH, DEP_ROUND, ARR_ROUND, DEP_tmpf, ARR_tmpf, DEP_sknt, ARR_sknt, DEP_vsby, ARR_vsby, DEP_skyc1, ARR_skyc1, DEP_metar, ARR_metar FROM enriched
