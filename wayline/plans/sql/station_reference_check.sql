WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), ep AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM cur
  UNION ALL SELECT end_station_id, end_station_name FROM cur
), pairs AS (SELECT * FROM ep WHERE station_id IS NOT NULL AND name IS NOT NULL)
SELECT p.station_id, bool_or(s.station_id IS NOT NULL) AS in_directory, count(*) AS endpoints,
       count(*) FILTER (WHERE s.station_id IS NOT NULL AND p.name <> s.station_name) AS mismatched
FROM pairs p LEFT JOIN stations s
  ON CASE WHEN regexp_full_match(p.station_id, '-?[0-9]+') THEN TRY_CAST(p.station_id AS BIGINT) END = s.station_id
GROUP BY p.station_id
