"""DuckDB statements that state, independently of Spark, what the jobs return.

They run over the landed feed tables registered as views under their feed
names. ``PROCESSED`` rebuilds the processed layer after every drop:
results keep the lowest result id per race and driver within a drop, every
fact table keeps the latest drop's row per load key, and each dimension
holds the last drop's rows. ``PRESENTATION`` adds race results, standings
and calculated race results as drop-by-drop upserts would leave them.
"""

PROCESSED = """
WITH
all_drops AS (
  SELECT file_date FROM circuits UNION SELECT file_date FROM races
  UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers
  UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
  UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying),
last_drop AS (SELECT max(file_date) AS file_date FROM all_drops),
results_batches AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1),
p_results AS (
  SELECT * FROM results_batches
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1),
p_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
p_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM pit_stops
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
p_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1),
races_all AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_time,
         file_date
  FROM races),
circuits_all AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country AS race_country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM circuits),
drivers_all AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers),
constructors_all AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
  FROM constructors),
p_races AS (SELECT * FROM races_all WHERE file_date = (SELECT file_date FROM last_drop)),
p_circuits AS (SELECT * FROM circuits_all WHERE file_date = (SELECT file_date FROM last_drop)),
p_drivers AS (SELECT * FROM drivers_all WHERE file_date = (SELECT file_date FROM last_drop)),
p_constructors AS (SELECT * FROM constructors_all WHERE file_date = (SELECT file_date FROM last_drop))
"""

PRESENTATION = PROCESSED + """,
rr_batches AS (
  SELECT r.race_id AS result_race_id, ra.race_year, ra.name AS race_name, ra.race_time AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, co.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM results_batches r
  JOIN races_all ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  JOIN circuits_all c ON c.circuit_id = ra.circuit_id AND c.file_date = r.file_date
  JOIN drivers_all d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_all co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date),
rr_valid AS (
  SELECT * FROM rr_batches WHERE result_race_id IS NOT NULL AND driver_name IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY file_date, result_race_id, driver_name) = 1),
race_results AS (
  SELECT * FROM rr_valid
  QUALIFY row_number() OVER (PARTITION BY result_race_id, driver_name ORDER BY file_date DESC) = 1),
rr_versions AS (
  SELECT *, lead(file_date) OVER (PARTITION BY result_race_id, driver_name ORDER BY file_date) AS valid_to
  FROM rr_valid),
touched AS (SELECT DISTINCT file_date AS as_of, race_year FROM rr_valid WHERE race_year IS NOT NULL),
rr_as_of AS (
  SELECT t.as_of, v.* FROM rr_versions v JOIN touched t
    ON v.race_year = t.race_year AND v.file_date <= t.as_of
   AND (v.valid_to IS NULL OR v.valid_to > t.as_of)),
ds_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY as_of, race_year
                              ORDER BY total_points DESC NULLS LAST, total_wins DESC) AS INT) AS rank
  FROM (SELECT as_of, race_year, driver_name, driver_nationality,
               CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS total_wins
        FROM rr_as_of GROUP BY as_of, race_year, driver_name, driver_nationality)),
driver_standings AS (
  SELECT race_year, driver_name, driver_nationality, total_points, total_wins, rank FROM (
    SELECT * FROM ds_ranked WHERE driver_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY as_of, race_year, driver_name) = 1)
  QUALIFY row_number() OVER (PARTITION BY race_year, driver_name ORDER BY as_of DESC) = 1),
cs_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY as_of, race_year
                              ORDER BY total_points DESC NULLS LAST, total_wins DESC) AS INT) AS rank
  FROM (SELECT as_of, race_year, team,
               CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS total_wins
        FROM rr_as_of GROUP BY as_of, race_year, team)),
constructor_standings AS (
  SELECT race_year, team, total_points, total_wins, rank FROM cs_ranked
  WHERE team IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_year, team ORDER BY as_of DESC) = 1),
calc_batches AS (
  SELECT ra.race_year, co.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id,
         r.position, CAST(trunc(r.points) AS INT) AS points, 11 - r.position AS calculated_points,
         r.file_date
  FROM results_batches r
  JOIN drivers_all d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_all co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
  JOIN races_all ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  WHERE r.position <= 10),
calculated_race_results AS (
  SELECT CAST(arg_min_null(race_year, file_date) AS INT) AS race_year,
         arg_min_null(team_name, file_date) AS team_name, driver_id,
         arg_min_null(driver_name, file_date) AS driver_name, race_id,
         CAST(arg_max_null(position, file_date) AS INT) AS position,
         CAST(arg_max_null(points, file_date) AS INT) AS points,
         CAST(arg_max_null(calculated_points, file_date) AS INT) AS calculated_points,
         count(*) AS batches
  FROM calc_batches GROUP BY driver_id, race_id)
"""
