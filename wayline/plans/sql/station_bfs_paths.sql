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
L0 AS (SELECT id FROM vertices WHERE id = 'Harbor Ferry Plaza'),
L1 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L0 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0)),
L2 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L1 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1)),
L3 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L2 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1 UNION SELECT id FROM L2)),
L4 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L3 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1 UNION SELECT id FROM L2 UNION SELECT id FROM L3)),
L5 AS (SELECT DISTINCT r.dst AS id FROM routes r JOIN L4 p ON p.id = r.src WHERE r.dst NOT IN (SELECT id FROM L0 UNION SELECT id FROM L1 UNION SELECT id FROM L2 UNION SELECT id FROM L3 UNION SELECT id FROM L4)),
hit AS (SELECT min(h) AS h FROM (SELECT 0 AS h FROM L0 WHERE id = 'University Quad East' UNION ALL SELECT 1 AS h FROM L1 WHERE id = 'University Quad East' UNION ALL SELECT 2 AS h FROM L2 WHERE id = 'University Quad East' UNION ALL SELECT 3 AS h FROM L3 WHERE id = 'University Quad East' UNION ALL SELECT 4 AS h FROM L4 WHERE id = 'University Quad East' UNION ALL SELECT 5 AS h FROM L5 WHERE id = 'University Quad East'))
SELECT [l0.id] AS path, 0 AS hops FROM L0 l0, hit WHERE hit.h = 0 AND l0.id = 'University Quad East'
UNION ALL
SELECT [l0.id, l1.id] AS path, 1 AS hops FROM L0 l0, L1 l1, hit WHERE hit.h = 1 AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l0.id AND r.dst = l1.id) AND l1.id = 'University Quad East'
UNION ALL
SELECT [l0.id, l1.id, l2.id] AS path, 2 AS hops FROM L0 l0, L1 l1, L2 l2, hit WHERE hit.h = 2 AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l0.id AND r.dst = l1.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l1.id AND r.dst = l2.id) AND l2.id = 'University Quad East'
UNION ALL
SELECT [l0.id, l1.id, l2.id, l3.id] AS path, 3 AS hops FROM L0 l0, L1 l1, L2 l2, L3 l3, hit WHERE hit.h = 3 AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l0.id AND r.dst = l1.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l1.id AND r.dst = l2.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l2.id AND r.dst = l3.id) AND l3.id = 'University Quad East'
UNION ALL
SELECT [l0.id, l1.id, l2.id, l3.id, l4.id] AS path, 4 AS hops FROM L0 l0, L1 l1, L2 l2, L3 l3, L4 l4, hit WHERE hit.h = 4 AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l0.id AND r.dst = l1.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l1.id AND r.dst = l2.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l2.id AND r.dst = l3.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l3.id AND r.dst = l4.id) AND l4.id = 'University Quad East'
UNION ALL
SELECT [l0.id, l1.id, l2.id, l3.id, l4.id, l5.id] AS path, 5 AS hops FROM L0 l0, L1 l1, L2 l2, L3 l3, L4 l4, L5 l5, hit WHERE hit.h = 5 AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l0.id AND r.dst = l1.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l1.id AND r.dst = l2.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l2.id AND r.dst = l3.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l3.id AND r.dst = l4.id) AND EXISTS (SELECT 1 FROM routes r WHERE r.src = l4.id AND r.dst = l5.id) AND l5.id = 'University Quad East'
