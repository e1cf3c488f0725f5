WITH lines AS (
  SELECT DISTINCT file, line_no, value FROM flight_lines
), f AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM lines
)
SELECT file, line_no, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN CAST(((TRY_CAST(f[5] AS INTEGER) - (TRY_CAST(f[5] AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST(f[5] AS INTEGER) % 100) END AS dep, CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN CAST(((TRY_CAST(f[6] AS INTEGER) - (TRY_CAST(f[6] AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST(f[6] AS INTEGER) % 100) END AS crs_dep, CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN CAST(((TRY_CAST(f[7] AS INTEGER) - (TRY_CAST(f[7] AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST(f[7] AS INTEGER) % 100) END AS arr, CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN CAST(((TRY_CAST(f[8] AS INTEGER) - (TRY_CAST(f[8] AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST(f[8] AS INTEGER) % 100) END AS crs_arr
FROM f WHERE len(f) >= 8 AND f[1] <> 'Year'
