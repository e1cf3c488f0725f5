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
), routes AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
L0 AS (SELECT id FROM vertices WHERE id = 'Central Rail Terminal (Main Concourse)'),
L1 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L0 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0)),
L2 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L1 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1)),
L3 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L2 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1 UNION SELECT id FROM L2))
SELECT id, 0 AS hops FROM L0
UNION ALL
SELECT id, 1 AS hops FROM L1
UNION ALL
SELECT id, 2 AS hops FROM L2
UNION ALL
SELECT id, 3 AS hops FROM L3
