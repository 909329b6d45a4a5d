-- Clock texts as minutes after midnight.
WITH legs_s AS (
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
)
SELECT leg_id, crs_dep_min, dep_min, wheels_off_min, crs_arr_min, arr_min, wheels_on_min FROM legs
