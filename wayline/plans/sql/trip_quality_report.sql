WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), c AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t, CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e FROM cur
), d AS (SELECT DISTINCT * FROM bike_trips)
SELECT * FROM (VALUES
  ('repeated_rows', (SELECT count(*) FROM bike_trips) - (SELECT count(*) FROM d)),
  ('revised_trips', (SELECT count(*) FROM (SELECT trip_id FROM d GROUP BY trip_id HAVING count(*) >= 2))),
  ('late_rows', (SELECT count(*) FROM c WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) <> ''
                   AND regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) > strftime(t, '%Y-%m'))),
  ('null_start_station', (SELECT count(*) FROM c WHERE start_station_name IS NULL)),
  ('null_end_station', (SELECT count(*) FROM c WHERE end_station_name IS NULL)),
  ('bad_start_time', (SELECT count(*) FROM c WHERE t IS NULL)),
  ('end_before_start', (SELECT count(*) FROM c WHERE e < t)),
  ('over_one_day', (SELECT count(*) FROM c WHERE epoch(e) - epoch(t) > 86400)),
  ('zero_coordinates', (SELECT count(*) FROM c WHERE '0.0' IN (start_station_latitude, start_station_longitude,
                          end_station_latitude, end_station_longitude))),
  ('untidy_names', (SELECT count(*) FROM c WHERE regexp_matches(coalesce(start_station_name, ''), '^ | $|  ')
                      OR regexp_matches(coalesce(end_station_name, ''), '^ | $|  ')))
) AS q(issue, trips)
