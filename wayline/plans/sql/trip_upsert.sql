WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
)
SELECT trip_id, start_time, end_time, duration_sec, start_station_name, end_station_name, bike_id, source_file, loaded_at
FROM cur
