WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), seen AS (
  SELECT start_station_id AS station_id, start_station_name AS name, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t, trip_id, 0 AS side FROM cur
  UNION ALL
  SELECT end_station_id, end_station_name, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END, trip_id, 1 FROM cur
), tidy AS (
  SELECT station_id, regexp_replace(trim(name, ' '), ' +', ' ', 'g') AS name, t, trip_id, side
  FROM seen WHERE station_id IS NOT NULL AND name IS NOT NULL AND t IS NOT NULL
), changes AS (
  SELECT *, lower(name) IS DISTINCT FROM lag(lower(name)) OVER (PARTITION BY station_id ORDER BY t, trip_id, side) AS changed
  FROM tidy
), versions AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY station_id ORDER BY t, trip_id, side) AS version FROM changes
), spellings AS (
  SELECT station_id, version, name, count(*) AS n, min(t) AS t FROM versions GROUP BY ALL
), named AS (
  SELECT station_id, version, first(name ORDER BY n DESC, name) AS station_name, min(t) AS valid_from, sum(n)::BIGINT AS endpoints
  FROM spellings GROUP BY station_id, version
)
SELECT station_id, version::INTEGER AS version, station_name, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to, endpoints
FROM named
