WITH lines AS (
  SELECT DISTINCT file, line_no, value FROM flight_lines
), f AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM lines
)
SELECT file, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields, f[22] AS cancelled, f[18] AS dest, f[15] AS arr_delay FROM f
