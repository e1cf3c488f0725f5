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
), r AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL)
SELECT CAST(coalesce(sum(ab.n * bc.n * ca.n), 0) AS BIGINT) AS matches
FROM r ab JOIN r bc ON bc.src = ab.dst JOIN r ca ON ca.src = bc.dst AND ca.dst = ab.src
