-- Normalised codes held by several lines, with their descriptions and the winner.
SELECT CASE WHEN regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g') = '' THEN '' ELSE lpad(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g'), CAST(greatest(length(regexp_replace(coalesce(Code, ''), '[^0-9]', '', 'g')), 3) AS INTEGER), '0') END AS code_key, count(*) AS n_lines,
  list(Description ORDER BY line_no) AS descriptions, arg_max(Description, line_no) AS winner
FROM aircraft_codes GROUP BY 1 HAVING count(*) >= 2
