-- Which alias column supplies each logical column, per segment file.
  SELECT src_file, 'UNIQUE_CARRIER' AS logical, CASE WHEN count(CASE WHEN UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE UNIQUE_CARRIER END) > 0 THEN 'UNIQUE_CARRIER' WHEN count(CASE WHEN OP_UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE OP_UNIQUE_CARRIER END) > 0 THEN 'OP_UNIQUE_CARRIER' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE UNIQUE_CARRIER END, CASE WHEN OP_UNIQUE_CARRIER IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE OP_UNIQUE_CARRIER END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
UNION ALL
  SELECT src_file, 'ORIGIN' AS logical, CASE WHEN count(CASE WHEN ORIGIN IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN END) > 0 THEN 'ORIGIN' WHEN count(CASE WHEN ORIGIN_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN_AIRPORT END) > 0 THEN 'ORIGIN_AIRPORT' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN ORIGIN IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN END, CASE WHEN ORIGIN_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE ORIGIN_AIRPORT END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
UNION ALL
  SELECT src_file, 'DEST' AS logical, CASE WHEN count(CASE WHEN DEST IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST END) > 0 THEN 'DEST' WHEN count(CASE WHEN DEST_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST_AIRPORT END) > 0 THEN 'DEST_AIRPORT' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN DEST IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST END, CASE WHEN DEST_AIRPORT IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE DEST_AIRPORT END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
UNION ALL
  SELECT src_file, 'YEAR' AS logical, CASE WHEN count(CASE WHEN YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE YEAR END) > 0 THEN 'YEAR' WHEN count(CASE WHEN FLIGHT_YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE FLIGHT_YEAR END) > 0 THEN 'FLIGHT_YEAR' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE YEAR END, CASE WHEN FLIGHT_YEAR IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE FLIGHT_YEAR END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
UNION ALL
  SELECT src_file, 'MONTH' AS logical, CASE WHEN count(CASE WHEN MONTH IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH END) > 0 THEN 'MONTH' WHEN count(CASE WHEN MONTH_NUM IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH_NUM END) > 0 THEN 'MONTH_NUM' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN MONTH IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH END, CASE WHEN MONTH_NUM IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE MONTH_NUM END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
UNION ALL
  SELECT src_file, 'AIRCRAFT_TYPE' AS logical, CASE WHEN count(CASE WHEN AIRCRAFT_TYPE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE END) > 0 THEN 'AIRCRAFT_TYPE' WHEN count(CASE WHEN AIRCRAFT_TYPE_CODE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE_CODE END) > 0 THEN 'AIRCRAFT_TYPE_CODE' END AS source, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(CASE WHEN AIRCRAFT_TYPE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE END, CASE WHEN AIRCRAFT_TYPE_CODE IN ('', 'NA', 'N/A', 'NaN', 'null', '<NA>') THEN NULL ELSE AIRCRAFT_TYPE_CODE END) IS NULL) AS null_rows
  FROM segment_rows GROUP BY src_file
