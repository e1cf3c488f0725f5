WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), moves AS (
  SELECT start_station_id AS id, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t, -1 AS change FROM cur
  UNION ALL
  SELECT end_station_id, CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END, 1 FROM cur
), known AS (
  SELECT CAST(id AS BIGINT) AS station_id, t, change FROM moves WHERE regexp_full_match(id, '-?[0-9]+') AND t IS NOT NULL
), running AS (
  SELECT station_id, sum(sum(change)) OVER (PARTITION BY station_id ORDER BY t) AS balance,
         count(*) FILTER (WHERE change < 0) AS taken, count(*) FILTER (WHERE change > 0) AS added
  FROM known GROUP BY station_id, t
), swings AS (
  SELECT s.station_id, any_value(station_name) AS station_name, any_value(capacity) AS capacity,
         coalesce(sum(taken), 0)::BIGINT AS departures, coalesce(sum(added), 0)::BIGINT AS arrivals,
         least(0, coalesce(min(balance), 0))::BIGINT AS lowest, greatest(0, coalesce(max(balance), 0))::BIGINT AS highest
  FROM stations s LEFT JOIN running r ON s.station_id = r.station_id GROUP BY s.station_id
)
SELECT *, highest - lowest AS swing, highest - lowest > capacity AS over_capacity FROM swings
