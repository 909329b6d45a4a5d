-- Raw segment aircraft codes and their padded digit keys.
SELECT seg_id, coalesce(AIRCRAFT_TYPE, AIRCRAFT_TYPE_CODE) AS code,
  lpad(regexp_replace(coalesce(coalesce(AIRCRAFT_TYPE, AIRCRAFT_TYPE_CODE), ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(coalesce(AIRCRAFT_TYPE, AIRCRAFT_TYPE_CODE), ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0') AS code_key
FROM segment_rows
