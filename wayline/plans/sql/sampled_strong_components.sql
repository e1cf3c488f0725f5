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
), sample AS (SELECT src, dst FROM edges WHERE md5(CAST(trip_id AS VARCHAR)) < '33333333'), reach AS MATERIALIZED (
  WITH RECURSIVE r(v, u) AS (
    SELECT id, id FROM vertices
    UNION SELECT r.v, e.dst FROM r JOIN sample e ON e.src = r.u
  ) SELECT * FROM r
), lab AS (
  SELECT x.v AS id, min(x.u) AS component FROM reach x JOIN reach y ON y.v = x.u AND y.u = x.v GROUP BY x.v
)
SELECT id, component FROM lab
