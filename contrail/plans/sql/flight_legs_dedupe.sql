-- Flight records without repeated deliveries, earliest copy kept.
WITH dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY FL_DATE, MKT_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, WHEELS_OFF, CRS_ARR_TIME, ARR_TIME, WHEELS_ON, CANCELLED, DIVERTED ORDER BY src_file, line_no, leg_id) AS _rn FROM flight_legs
  ) WHERE _rn = 1
)
SELECT leg_id, src_file, line_no, FL_DATE, ORIGIN, DEST, DEP_TIME FROM dedup
