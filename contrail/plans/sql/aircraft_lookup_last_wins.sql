-- One description per normalised code, last line winning.
WITH lookup AS (
  SELECT CASE WHEN regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g') = '' THEN '' ELSE lpad(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0') END AS code_key, arg_max(Description, line_no) AS Description
  FROM aircraft_codes GROUP BY 1
)
SELECT code_key, Description FROM lookup
