-- Observation times rounded to the quarter hour, halves to even.
WITH scan AS (
  SELECT obs_id, upper(regexp_replace(station, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS station, coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) AS valid, tmpf, dwpf, relh, drct, sknt, gust, vsby, alti, p01i, skyc1, wxcodes, metar
  FROM metar_obs WHERE coalesce(try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M'), try_strptime(regexp_replace(valid, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL
)
SELECT obs_id, make_timestamp(CAST(round_even(CAST(floor(epoch(valid)) AS DOUBLE) / 900.0, 0) AS BIGINT) * 900 * 1000000) AS valid_15 FROM scan
