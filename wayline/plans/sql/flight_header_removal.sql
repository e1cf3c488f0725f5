WITH h AS (
  SELECT arg_min(value, (file, line_no)) AS header FROM flight_lines
  WHERE regexp_matches(file, '(^|/)2007/[^/]*$')
)
SELECT file, line_no, value FROM flight_lines, h WHERE h.header IS NULL OR value <> h.header
