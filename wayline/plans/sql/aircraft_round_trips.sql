WITH lines AS (
  SELECT DISTINCT file, line_no, value FROM flight_lines
), f AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM lines
), data AS (
  SELECT * FROM f WHERE len(f) >= 29 AND f[1] <> 'Year'
), typed AS (
  SELECT file, line_no, CAST((CASE WHEN f[1] IN ('NA', '') THEN NULL ELSE f[1] END) AS INTEGER) AS Year,
    CAST((CASE WHEN f[2] IN ('NA', '') THEN NULL ELSE f[2] END) AS INTEGER) AS Month,
    CAST((CASE WHEN f[3] IN ('NA', '') THEN NULL ELSE f[3] END) AS INTEGER) AS DayofMonth,
    CAST((CASE WHEN f[4] IN ('NA', '') THEN NULL ELSE f[4] END) AS INTEGER) AS DayOfWeek,
    CASE WHEN regexp_full_match((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END), '-?[0-9]+') THEN CAST(((TRY_CAST((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END) AS INTEGER) - (TRY_CAST((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END) AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END) AS INTEGER) % 100) END AS DepTime,
    CASE WHEN regexp_full_match((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END), '-?[0-9]+') THEN CAST(((TRY_CAST((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END) AS INTEGER) - (TRY_CAST((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END) AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END) AS INTEGER) % 100) END AS CRSDepTime,
    CASE WHEN regexp_full_match((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END), '-?[0-9]+') THEN CAST(((TRY_CAST((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END) AS INTEGER) - (TRY_CAST((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END) AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END) AS INTEGER) % 100) END AS ArrTime,
    CASE WHEN regexp_full_match((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END), '-?[0-9]+') THEN CAST(((TRY_CAST((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END) AS INTEGER) - (TRY_CAST((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END) AS INTEGER) % 100)) / 100) AS INTEGER) * 60 + (TRY_CAST((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END) AS INTEGER) % 100) END AS CRSArrTime,
    (CASE WHEN f[9] IN ('NA', '') THEN NULL ELSE f[9] END) AS UniqueCarrier,
    CAST((CASE WHEN f[10] IN ('NA', '') THEN NULL ELSE f[10] END) AS INTEGER) AS FlightNum,
    (CASE WHEN f[11] IN ('NA', '') THEN NULL ELSE f[11] END) AS TailNum,
    CAST((CASE WHEN f[12] IN ('NA', '') THEN NULL ELSE f[12] END) AS INTEGER) AS ActualElapsedTime,
    CAST((CASE WHEN f[13] IN ('NA', '') THEN NULL ELSE f[13] END) AS INTEGER) AS CRSElapsedTime,
    CAST((CASE WHEN f[14] IN ('NA', '') THEN NULL ELSE f[14] END) AS INTEGER) AS AirTime,
    CAST((CASE WHEN f[15] IN ('NA', '') THEN NULL ELSE f[15] END) AS INTEGER) AS ArrDelay,
    CAST((CASE WHEN f[16] IN ('NA', '') THEN NULL ELSE f[16] END) AS INTEGER) AS DepDelay,
    (CASE WHEN f[17] IN ('NA', '') THEN NULL ELSE f[17] END) AS Origin,
    (CASE WHEN f[18] IN ('NA', '') THEN NULL ELSE f[18] END) AS Dest,
    CAST((CASE WHEN f[19] IN ('NA', '') THEN NULL ELSE f[19] END) AS INTEGER) AS Distance,
    CAST((CASE WHEN f[20] IN ('NA', '') THEN NULL ELSE f[20] END) AS INTEGER) AS TaxiIn,
    CAST((CASE WHEN f[21] IN ('NA', '') THEN NULL ELSE f[21] END) AS INTEGER) AS TaxiOut,
    ((CASE WHEN f[22] IN ('NA', '') THEN NULL ELSE f[22] END) = '1') AS Cancelled,
    (CASE WHEN f[23] IN ('NA', '') THEN NULL ELSE f[23] END) AS CancellationCode,
    ((CASE WHEN f[24] IN ('NA', '') THEN NULL ELSE f[24] END) = '1') AS Diverted,
    CAST((CASE WHEN f[25] IN ('NA', '') THEN NULL ELSE f[25] END) AS INTEGER) AS CarrierDelay,
    CAST((CASE WHEN f[26] IN ('NA', '') THEN NULL ELSE f[26] END) AS INTEGER) AS WeatherDelay,
    CAST((CASE WHEN f[27] IN ('NA', '') THEN NULL ELSE f[27] END) AS INTEGER) AS NASDelay,
    CAST((CASE WHEN f[28] IN ('NA', '') THEN NULL ELSE f[28] END) AS INTEGER) AS SecurityDelay,
    CAST((CASE WHEN regexp_replace(f[29], '\r$', '') IN ('NA', '') THEN NULL ELSE regexp_replace(f[29], '\r$', '') END) AS INTEGER) AS LateAircraftDelay
  FROM data WHERE ((CASE WHEN f[1] IN ('NA', '') THEN NULL ELSE f[1] END) IS NULL OR regexp_full_match((CASE WHEN f[1] IN ('NA', '') THEN NULL ELSE f[1] END), '-?[0-9]+')) AND ((CASE WHEN f[2] IN ('NA', '') THEN NULL ELSE f[2] END) IS NULL OR regexp_full_match((CASE WHEN f[2] IN ('NA', '') THEN NULL ELSE f[2] END), '-?[0-9]+')) AND ((CASE WHEN f[3] IN ('NA', '') THEN NULL ELSE f[3] END) IS NULL OR regexp_full_match((CASE WHEN f[3] IN ('NA', '') THEN NULL ELSE f[3] END), '-?[0-9]+')) AND ((CASE WHEN f[4] IN ('NA', '') THEN NULL ELSE f[4] END) IS NULL OR regexp_full_match((CASE WHEN f[4] IN ('NA', '') THEN NULL ELSE f[4] END), '-?[0-9]+')) AND ((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END) IS NULL OR regexp_full_match((CASE WHEN f[5] IN ('NA', '') THEN NULL ELSE f[5] END), '-?[0-9]+')) AND ((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END) IS NULL OR regexp_full_match((CASE WHEN f[6] IN ('NA', '') THEN NULL ELSE f[6] END), '-?[0-9]+')) AND ((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END) IS NULL OR regexp_full_match((CASE WHEN f[7] IN ('NA', '') THEN NULL ELSE f[7] END), '-?[0-9]+')) AND ((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END) IS NULL OR regexp_full_match((CASE WHEN f[8] IN ('NA', '') THEN NULL ELSE f[8] END), '-?[0-9]+')) AND ((CASE WHEN f[10] IN ('NA', '') THEN NULL ELSE f[10] END) IS NULL OR regexp_full_match((CASE WHEN f[10] IN ('NA', '') THEN NULL ELSE f[10] END), '-?[0-9]+')) AND ((CASE WHEN f[12] IN ('NA', '') THEN NULL ELSE f[12] END) IS NULL OR regexp_full_match((CASE WHEN f[12] IN ('NA', '') THEN NULL ELSE f[12] END), '-?[0-9]+')) AND ((CASE WHEN f[13] IN ('NA', '') THEN NULL ELSE f[13] END) IS NULL OR regexp_full_match((CASE WHEN f[13] IN ('NA', '') THEN NULL ELSE f[13] END), '-?[0-9]+')) AND ((CASE WHEN f[14] IN ('NA', '') THEN NULL ELSE f[14] END) IS NULL OR regexp_full_match((CASE WHEN f[14] IN ('NA', '') THEN NULL ELSE f[14] END), '-?[0-9]+')) AND ((CASE WHEN f[15] IN ('NA', '') THEN NULL ELSE f[15] END) IS NULL OR regexp_full_match((CASE WHEN f[15] IN ('NA', '') THEN NULL ELSE f[15] END), '-?[0-9]+')) AND ((CASE WHEN f[16] IN ('NA', '') THEN NULL ELSE f[16] END) IS NULL OR regexp_full_match((CASE WHEN f[16] IN ('NA', '') THEN NULL ELSE f[16] END), '-?[0-9]+')) AND ((CASE WHEN f[19] IN ('NA', '') THEN NULL ELSE f[19] END) IS NULL OR regexp_full_match((CASE WHEN f[19] IN ('NA', '') THEN NULL ELSE f[19] END), '-?[0-9]+')) AND ((CASE WHEN f[20] IN ('NA', '') THEN NULL ELSE f[20] END) IS NULL OR regexp_full_match((CASE WHEN f[20] IN ('NA', '') THEN NULL ELSE f[20] END), '-?[0-9]+')) AND ((CASE WHEN f[21] IN ('NA', '') THEN NULL ELSE f[21] END) IS NULL OR regexp_full_match((CASE WHEN f[21] IN ('NA', '') THEN NULL ELSE f[21] END), '-?[0-9]+')) AND ((CASE WHEN f[25] IN ('NA', '') THEN NULL ELSE f[25] END) IS NULL OR regexp_full_match((CASE WHEN f[25] IN ('NA', '') THEN NULL ELSE f[25] END), '-?[0-9]+')) AND ((CASE WHEN f[26] IN ('NA', '') THEN NULL ELSE f[26] END) IS NULL OR regexp_full_match((CASE WHEN f[26] IN ('NA', '') THEN NULL ELSE f[26] END), '-?[0-9]+')) AND ((CASE WHEN f[27] IN ('NA', '') THEN NULL ELSE f[27] END) IS NULL OR regexp_full_match((CASE WHEN f[27] IN ('NA', '') THEN NULL ELSE f[27] END), '-?[0-9]+')) AND ((CASE WHEN f[28] IN ('NA', '') THEN NULL ELSE f[28] END) IS NULL OR regexp_full_match((CASE WHEN f[28] IN ('NA', '') THEN NULL ELSE f[28] END), '-?[0-9]+')) AND ((CASE WHEN regexp_replace(f[29], '\r$', '') IN ('NA', '') THEN NULL ELSE regexp_replace(f[29], '\r$', '') END) IS NULL OR regexp_full_match((CASE WHEN regexp_replace(f[29], '\r$', '') IN ('NA', '') THEN NULL ELSE regexp_replace(f[29], '\r$', '') END), '-?[0-9]+'))
), legs AS (
  SELECT TailNum, Origin AS src, Dest AS dst, file, line_no,
         CAST(date_diff('day', DATE '2007-01-01', try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE) AS BIGINT) * 1440 + CRSDepTime AS t
  FROM typed WHERE Cancelled = false AND TailNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL
), l AS (SELECT * FROM legs WHERE t IS NOT NULL)
SELECT ab.TailNum, ab.src AS a, bc.src AS b, ca.src AS c, CAST(ca.t - ab.t AS BIGINT) AS minutes, ab.file AS ab_file, ab.line_no AS ab_line_no
FROM l ab JOIN l bc ON bc.src = ab.dst AND bc.TailNum = ab.TailNum AND ab.t < bc.t
JOIN l ca ON ca.src = bc.dst AND ca.dst = ab.src AND ca.TailNum = bc.TailNum AND bc.t < ca.t
WHERE ab.src <> bc.src AND bc.src <> ca.src
ORDER BY minutes, ab.file, ab.line_no, bc.file, bc.line_no, ca.file, ca.line_no LIMIT 10
