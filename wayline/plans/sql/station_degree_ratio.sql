WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), edges AS (
  SELECT trip_id, start_station_name AS src, end_station_name AS dst FROM cur
  WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
), vertices AS (
  SELECT start_station_name AS id FROM cur WHERE start_station_name IS NOT NULL
  UNION SELECT end_station_name FROM cur WHERE end_station_name IS NOT NULL
), i AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT i.id, CAST(i.n AS INTEGER) AS inDegree, CAST(o.n AS INTEGER) AS outDegree, i.n / o.n AS degreeRatio
FROM i JOIN o ON i.id = o.id
