WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e,
         (epoch(CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END))::BIGINT AS seconds FROM cur
), seq AS (
  SELECT bike_id, trip_id, s, lag(trip_id) OVER w AS prev_trip, lag(e) OVER w AS prev_end
  FROM timed WHERE s IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY s, trip_id)
)
SELECT bike_id, prev_trip AS from_trip_id, trip_id AS to_trip_id,
       CAST(epoch(s) - epoch(prev_end) AS BIGINT) AS idle_seconds, epoch(s) - epoch(prev_end) >= 86400 AS long_idle
FROM seq WHERE prev_trip IS NOT NULL
