WITH lines AS (
  SELECT DISTINCT file, line_no, value FROM flight_lines
), f AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM lines
), kept AS (
  SELECT * FROM f WHERE len(f) >= 22 AND f[22] = '0' AND f[18] = 'ORD' AND f[15] <> 'NA'
)
SELECT file, line_no, CAST(field_index AS INTEGER) AS field_index, field_value FROM (SELECT file, line_no, 4 AS field_index, f[5] AS field_value, coalesce(regexp_full_match(f[5], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 5 AS field_index, f[6] AS field_value, coalesce(regexp_full_match(f[6], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 6 AS field_index, f[7] AS field_value, coalesce(regexp_full_match(f[7], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 7 AS field_index, f[8] AS field_value, coalesce(regexp_full_match(f[8], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 11 AS field_index, f[12] AS field_value, coalesce(regexp_full_match(f[12], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 12 AS field_index, f[13] AS field_value, coalesce(regexp_full_match(f[13], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 13 AS field_index, f[14] AS field_value, coalesce(regexp_full_match(f[14], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 14 AS field_index, f[15] AS field_value, coalesce(regexp_full_match(f[15], '-?[0-9]+([.][0-9]+)?'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 15 AS field_index, f[16] AS field_value, coalesce(regexp_full_match(f[16], '-?[0-9]+'), false) AS ok FROM kept UNION ALL SELECT file, line_no, 18 AS field_index, f[19] AS field_value, coalesce(regexp_full_match(f[19], '-?[0-9]+'), false) AS ok FROM kept) WHERE NOT ok
