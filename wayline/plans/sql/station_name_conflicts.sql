WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), ep AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM cur
  UNION ALL SELECT end_station_id, end_station_name FROM cur
), pairs AS (SELECT * FROM ep WHERE station_id IS NOT NULL AND name IS NOT NULL)
SELECT station_id, list_sort(list(DISTINCT name)) AS names, count(*) AS endpoints
FROM pairs GROUP BY station_id HAVING count(DISTINCT name) >= 2
