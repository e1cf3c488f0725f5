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
), r AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL),
o AS (SELECT src, sum(n) AS out FROM r GROUP BY src),
w AS (SELECT r.src, r.dst, r.n / o.out AS weight FROM r JOIN o USING (src)),
r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM vertices),
r1 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r0 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r2 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r1 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r3 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r2 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r4 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r3 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r5 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r4 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r6 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r5 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r7 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r6 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r8 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r7 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r9 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r8 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id),
r10 AS MATERIALIZED (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vertices v LEFT JOIN (
  SELECT w.dst, sum(p.rank * w.weight) AS x FROM w JOIN r9 p ON p.id = w.src GROUP BY w.dst) s ON s.dst = v.id)
SELECT id, rank * (SELECT count(*) FROM r10) / (SELECT sum(rank) FROM r10) AS pagerank FROM r10
