-- Airport and carrier codes of flight legs, stripped and upper-cased.
SELECT leg_id, upper(regexp_replace(ORIGIN, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ORIGIN, upper(regexp_replace(DEST, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS DEST,
  upper(regexp_replace(MKT_UNIQUE_CARRIER, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS MKT_UNIQUE_CARRIER
FROM flight_legs
