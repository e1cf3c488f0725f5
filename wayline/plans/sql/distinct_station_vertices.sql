WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
)
SELECT id, bool_or(s) AS is_start, bool_or(e) AS is_end FROM (
  SELECT start_station_name AS id, true AS s, false AS e FROM cur
  UNION ALL SELECT end_station_name, false, true FROM cur
) WHERE id IS NOT NULL GROUP BY id
