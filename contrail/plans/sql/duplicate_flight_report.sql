-- Groups of identical flight records and the files holding them.
SELECT min(leg_id) AS first_leg_id, count(*) AS copies, list_sort(list(DISTINCT src_file)) AS files
FROM flight_legs
GROUP BY FL_DATE, MKT_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, WHEELS_OFF, CRS_ARR_TIME, ARR_TIME, WHEELS_ON, CANCELLED, DIVERTED
HAVING count(*) >= 2
