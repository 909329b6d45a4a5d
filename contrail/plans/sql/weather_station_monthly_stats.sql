-- Observation count, mean temperature, peak gust and low-visibility count per station and month.
WITH scan AS (
  SELECT obs_id, upper(regexp_replace(station, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS station, coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar
  FROM metar_obs WHERE coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL
), d AS (
  SELECT DISTINCT station, valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar FROM scan WHERE station IS NOT NULL
)
SELECT station, year(valid) AS year, month(valid) AS month, count(*) AS n_obs, avg(tmpf) AS avg_tmpf,
  max(gust) AS max_gust, count(*) FILTER (WHERE vsby < 3) AS low_vis
FROM d GROUP BY ALL
