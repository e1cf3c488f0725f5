WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e,
         (epoch(CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END))::BIGINT AS seconds FROM cur
), moves AS (
  SELECT start_station_name AS station, CAST(s AS DATE) AS day, 1 AS dep, 0 AS arr FROM timed
  UNION ALL SELECT end_station_name, CAST(e AS DATE), 0, 1 FROM timed
)
SELECT station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY ALL
