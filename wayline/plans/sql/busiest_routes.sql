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
)
SELECT src, dst, count(*) AS count FROM edges GROUP BY src, dst ORDER BY count DESC, src, dst LIMIT 10
