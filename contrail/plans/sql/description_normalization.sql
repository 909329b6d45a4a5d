-- Aircraft descriptions as matching keys.
SELECT line_no, upper(regexp_replace(regexp_replace(coalesce(Description, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS desc_key FROM aircraft_codes
