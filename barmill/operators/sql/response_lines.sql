-- Every response with its non-empty `lines` and, of those, its `data_lines`.
SELECT *,
       list_filter(regexp_split_to_array(coalesce(body, ''), '\r?\n'), lambda line: line <> '') AS lines,
       CASE WHEN lines[2] LIKE ',%' THEN lines[3:] ELSE lines[2:] END AS data_lines
FROM provider_responses
