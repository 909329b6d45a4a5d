-- The six clock columns padded to four-digit HHMM text.
SELECT leg_id,
  lpad(nullif(regexp_extract(CRS_DEP_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(CRS_DEP_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS CRS_DEP_TIME,
  lpad(nullif(regexp_extract(DEP_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(DEP_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS DEP_TIME,
  lpad(nullif(regexp_extract(WHEELS_OFF, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(WHEELS_OFF, '\d+', 0), '')), 4) AS INTEGER), '0') AS WHEELS_OFF,
  lpad(nullif(regexp_extract(CRS_ARR_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(CRS_ARR_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS CRS_ARR_TIME,
  lpad(nullif(regexp_extract(ARR_TIME, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(ARR_TIME, '\d+', 0), '')), 4) AS INTEGER), '0') AS ARR_TIME,
  lpad(nullif(regexp_extract(WHEELS_ON, '\d+', 0), ''), CAST(greatest(length(nullif(regexp_extract(WHEELS_ON, '\d+', 0), '')), 4) AS INTEGER), '0') AS WHEELS_ON
FROM flight_legs
