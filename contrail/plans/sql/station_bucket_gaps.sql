-- Quarter hours without a weather bucket per hub station and day.
WITH scan AS (
  SELECT obs_id, upper(regexp_replace(station, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS station, coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar
  FROM metar_obs WHERE coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL
), buckets AS (
  SELECT station, make_timestamp(CAST(round_even(CAST(floor(epoch(valid)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS valid_15,
    arg_min(tmpf, obs_id) FILTER (WHERE tmpf IS NOT NULL) AS tmpf, arg_min(dwpf, obs_id) FILTER (WHERE dwpf IS NOT NULL) AS dwpf, arg_min(relh, obs_id) FILTER (WHERE relh IS NOT NULL) AS relh, arg_min(drct, obs_id) FILTER (WHERE drct IS NOT NULL) AS drct, arg_min(sknt, obs_id) FILTER (WHERE sknt IS NOT NULL) AS sknt, arg_min(gust, obs_id) FILTER (WHERE gust IS NOT NULL) AS gust, arg_min(vsby, obs_id) FILTER (WHERE vsby IS NOT NULL) AS vsby, arg_min(alti, obs_id) FILTER (WHERE alti IS NOT NULL) AS alti, arg_min(p01i, obs_id) FILTER (WHERE p01i IS NOT NULL) AS p01i, arg_min(skyc1, obs_id) FILTER (WHERE skyc1 IS NOT NULL) AS skyc1, arg_min(wxcodes, obs_id) FILTER (WHERE wxcodes IS NOT NULL) AS wxcodes, arg_min(metar, obs_id) FILTER (WHERE metar IS NOT NULL) AS metar
  FROM scan WHERE station IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT station, CAST(valid_15 AS DATE) AS day, count(DISTINCT valid_15) AS filled
  FROM buckets WHERE station IN ('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX') GROUP BY ALL
), grid AS (
  SELECT s.station, CAST(d.day AS DATE) AS day
  FROM (SELECT unnest(['DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX']) AS station) s,
       (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day) d
)
SELECT g.station, g.day, CAST(coalesce(f.filled, 0) AS INTEGER) AS filled, CAST(96 - coalesce(f.filled, 0) AS INTEGER) AS missing
FROM grid g LEFT JOIN filled f ON f.station = g.station AND f.day = g.day
