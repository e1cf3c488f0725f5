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
), und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach AS MATERIALIZED (
  WITH RECURSIVE r(v, u) AS (
    SELECT id, id FROM vertices
    UNION SELECT r.v, e.b FROM r JOIN und e ON e.a = r.u
  ) SELECT * FROM r
), lab AS (SELECT v AS id, min(u) AS component FROM reach GROUP BY v)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM lab
