WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) AS rn
    FROM bike_trips
  ) WHERE rn = 1
), c AS (SELECT *, CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t FROM cur), ep AS (
  SELECT trip_id, t, start_station_id AS id_text, start_station_name AS name, TRY_CAST(start_station_latitude AS DOUBLE) AS lat,
         TRY_CAST(start_station_longitude AS DOUBLE) AS lon, 0 AS side FROM c WHERE t IS NOT NULL
  UNION ALL
  SELECT trip_id, t, end_station_id, end_station_name, TRY_CAST(end_station_latitude AS DOUBLE),
         TRY_CAST(end_station_longitude AS DOUBLE), 1 FROM c WHERE t IS NOT NULL
), ok AS (SELECT *, TRY_CAST(id_text AS BIGINT) AS station_id FROM ep WHERE regexp_full_match(id_text, '[0-9]+')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY t DESC, trip_id DESC, side DESC) AS rn
  FROM ok WHERE station_id IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(s.station_id, l.station_id) AS station_id,
  CASE WHEN l.t IS NOT NULL THEN l.name ELSE s.station_name END AS station_name,
  CASE WHEN l.t IS NOT NULL THEN l.lat ELSE s.latitude END AS latitude,
  CASE WHEN l.t IS NOT NULL THEN l.lon ELSE s.longitude END AS longitude,
  l.t AS last_seen, s.station_id IS NOT NULL AS in_directory
FROM stations s FULL OUTER JOIN latest l ON s.station_id = l.station_id
