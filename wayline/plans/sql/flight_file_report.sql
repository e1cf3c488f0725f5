WITH per_file AS (SELECT file, count(*) AS rows FROM flight_lines GROUP BY file),
lines AS (SELECT DISTINCT file, line_no, value FROM flight_lines),
k AS (
  SELECT file, line_no, value, len(string_split(value, ',')) AS n,
         regexp_replace(value, '\r$', '') = 'Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay' AS hdr
  FROM lines
)
SELECT p.file, p.rows, count(*) AS lines, p.rows - count(*) AS repeated_rows,
  count(*) FILTER (WHERE hdr) AS header_lines, count(*) FILTER (WHERE value = '') AS empty_lines,
  count(*) FILTER (WHERE n < 29 AND value <> '') AS short_lines, count(*) FILTER (WHERE n > 29) AS long_lines,
  count(*) FILTER (WHERE suffix(value, chr(13))) AS crlf_lines, count(*) FILTER (WHERE n = 29 AND NOT hdr) AS data_lines,
  max(line_no) AS max_line_no
FROM k JOIN per_file p USING (file) GROUP BY p.file, p.rows
