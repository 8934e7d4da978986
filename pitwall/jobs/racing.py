"""Race analytics jobs over the processed tables after every drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.common import presentation, processed
from pitwall.jobs.reference_sql import PRESENTATION, PROCESSED
from pitwall.plans import racing


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals per driver from processed results of known races."""
    p = processed(spark, tables_dir)
    return racing.driver_career_summary(p.table("results", columns=["race_id", "driver_id", "position", "points"]),
                                        p.table("races", columns=["race_id", "race_year"]))


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals per constructor from processed results of known races."""
    p = processed(spark, tables_dir)
    cols = ["race_id", "constructor_id", "driver_id", "position", "points"]
    return racing.constructor_career_summary(p.table("results", columns=cols),
                                             p.table("races", columns=["race_id", "race_year"]))


def fastest_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap of every race from lap timing, every holder when tied."""
    return racing.fastest_laps(processed(spark, tables_dir).table(
        "lap_times", columns=["race_id", "driver_id", "lap", "milliseconds", "time"]))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from grid to finish for classified results."""
    return racing.position_changes(processed(spark, tables_dir).table(
        "results", columns=["result_id", "race_id", "driver_id", "grid", "position"]))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained and lost lap by lap per race and driver."""
    return racing.lap_position_changes(processed(spark, tables_dir).table(
        "lap_times", columns=["race_id", "driver_id", "lap", "position"]))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit stops per race and driver: count, total, longest, first lap."""
    return racing.pit_stop_summary(processed(spark, tables_dir).table(
        "pit_stops", columns=["race_id", "driver_id", "lap", "milliseconds"]))


def driver_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints between pit stops with lap counts and mean lap time."""
    p = processed(spark, tables_dir)
    return racing.driver_stints(p.table("lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]),
                                p.table("pit_stops", columns=["race_id", "driver_id", "lap"]))


def pit_stop_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time lost on every pit lap against the clean laps of its stint."""
    p = processed(spark, tables_dir)
    return racing.pit_stop_loss(p.table("lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]),
                                p.table("pit_stops", columns=["race_id", "driver_id", "stop", "lap", "milliseconds"]))


def race_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed times and gaps after every lap of every race."""
    return racing.race_gaps(processed(spark, tables_dir).table(
        "lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]))


def championship_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders of the drivers' championship after every race."""
    p = processed(spark, tables_dir)
    return racing.championship_leaders(p.table("results", columns=["race_id", "driver_id", "position", "points"]),
                                       p.table("races", columns=["race_id", "race_year", "round"]))


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest runs of wins, podiums and points finishes per driver."""
    p = processed(spark, tables_dir)
    return racing.longest_streaks(p.table("results", columns=["race_id", "driver_id", "position", "points"]),
                                  p.table("races", columns=["race_id", "race_year", "round"]))


def qualifying_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best qualifying laps and their gaps to the fastest driver and team-mate."""
    return racing.qualifying_gaps(processed(spark, tables_dir).table(
        "qualifying", columns=["qualify_id", "race_id", "driver_id", "constructor_id", "q1", "q2", "q3"]))


def circuit_lap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every timed lap stands among all laps at its circuit."""
    p = processed(spark, tables_dir)
    return racing.circuit_lap_ranking(p.table("lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]),
                                      p.table("races", columns=["race_id", "circuit_id"]))


def teammate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-mates faced and beaten per season, team and driver."""
    p = processed(spark, tables_dir)
    return racing.teammate_comparison(
        p.table("results", columns=["race_id", "constructor_id", "driver_id", "position_order"]),
        p.table("races", columns=["race_id", "race_year"]))


def championship_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running season points after every race a driver started."""
    p = processed(spark, tables_dir)
    dates = p.source_rows("races").select(F.col("raceId").alias("race_id"), "date")
    return racing.championship_progression(p.table("results", columns=["race_id", "driver_id", "points"]),
                                           p.table("races", columns=["race_id", "race_year", "race_time"]), dates)


def season_points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running season points of every team after every race it entered."""
    p = processed(spark, tables_dir)
    dates = p.source_rows("races").select(F.col("raceId").alias("race_id"), "date")
    return racing.season_points_progression(
        p.table("results", columns=["race_id", "constructor_id", "points"]),
        p.table("races", columns=["race_id", "race_year", "race_time"]), dates)


def lap_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-lap mean, spread and best per race and driver."""
    p = processed(spark, tables_dir)
    return racing.lap_time_consistency(p.table("lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]),
                                       p.table("pit_stops", columns=["race_id", "driver_id", "lap"]))


def qualifying_vs_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing results by qualifying position."""
    p = processed(spark, tables_dir)
    return racing.qualifying_vs_race(p.table("qualifying", columns=["race_id", "driver_id", "position"]),
                                     p.table("results", columns=["race_id", "driver_id", "position",
                                                                 "position_order"]))


def race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, entrants, finishers, retirements and fastest-lap holder per race."""
    p = processed(spark, tables_dir)
    return racing.race_summary(p.table("results", columns=["race_id", "driver_id", "position", "points", "rank"]),
                               p.table("races", columns=["race_id", "race_year"]))


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap ever timed at each circuit."""
    p = processed(spark, tables_dir)
    return racing.circuit_lap_records(p.table("lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]),
                                      p.table("races"), p.table("circuits"))


def grid_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win and podium rates per starting grid slot."""
    return racing.grid_win_rate(processed(spark, tables_dir).table("results", columns=["grid", "position"]))


def pit_stop_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit-stop counts and durations per season and team."""
    p = processed(spark, tables_dir)
    return racing.pit_stop_trend(p.table("pit_stops", columns=["race_id", "driver_id", "milliseconds"]),
                                 p.table("results", columns=["race_id", "driver_id", "constructor_id"]),
                                 p.table("races", columns=["race_id", "race_year"]))


def lap_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps far from the driver's median lap in the race."""
    return racing.lap_time_outliers(processed(spark, tables_dir).table(
        "lap_times", columns=["race_id", "driver_id", "lap", "milliseconds"]))


def results_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed result rows per race."""
    return racing.results_per_race(processed(spark, tables_dir).table("results", columns=["race_id"]))


def driver_season_points(spark: SparkSession, tables_dir: str, race_year: int | None = None,
                         driver_name: str | None = None) -> DataFrame:
    """One driver's points in one season from race results.

    Without arguments it reports the latest season's first driver by name.
    """
    rr = presentation(spark, tables_dir).race_results()
    if race_year is None or driver_name is None:
        latest = rr.filter(F.col("driver_name").isNotNull()).agg(F.max("race_year").alias("y")).first().y
        race_year = latest if race_year is None else race_year
        driver_name = (rr.filter((F.col("race_year") == race_year) & F.col("driver_name").isNotNull())
                       .agg(F.min("driver_name").alias("n")).first().n)
    return racing.driver_season_points(rr, race_year, driver_name)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion driver and team of every season from the standings."""
    pres = presentation(spark, tables_dir)
    return racing.season_champions(pres.driver_standings(), pres.constructor_standings())


DRIVER_CAREER_SUMMARY_SQL = PROCESSED + """
SELECT r.driver_id, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE position IS NULL) AS retirements,
       CAST(sum(points) AS DOUBLE) AS points, min(position) AS best_finish,
       min(ra.race_year) AS first_year, max(ra.race_year) AS last_year
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
GROUP BY r.driver_id"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = PROCESSED + """
SELECT r.constructor_id, count(*) AS entries, count(DISTINCT r.driver_id) AS drivers,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       CAST(sum(points) AS DOUBLE) AS points, min(position) AS best_finish,
       min(ra.race_year) AS first_year, max(ra.race_year) AS last_year
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
GROUP BY r.constructor_id"""

FASTEST_LAPS_SQL = PROCESSED + """
SELECT race_id, driver_id, lap, milliseconds, time FROM p_lap_times l
WHERE milliseconds = (SELECT min(milliseconds) FROM p_lap_times m WHERE m.race_id = l.race_id)"""

POSITION_CHANGES_SQL = PROCESSED + """
SELECT result_id, race_id, driver_id, grid, position, CAST(grid - position AS INT) AS places_gained
FROM p_results WHERE grid > 0 AND position IS NOT NULL"""

LAP_POSITION_CHANGES_SQL = PROCESSED + """
SELECT l.race_id, l.driver_id, count(*) AS laps,
       arg_min_null(l.position, l.lap) AS first_position, arg_max_null(l.position, l.lap) AS last_position,
       CAST(coalesce(sum(greatest(p.position - l.position, 0)), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(l.position - p.position, 0)), 0) AS BIGINT) AS places_lost
FROM p_lap_times l LEFT JOIN p_lap_times p
  ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
GROUP BY l.race_id, l.driver_id"""

PIT_STOP_SUMMARY_SQL = PROCESSED + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM p_pit_stops GROUP BY race_id, driver_id"""

DRIVER_STINTS_SQL = PROCESSED + """,
top AS (SELECT race_id, driver_id, max(lap) AS highest_lap FROM p_lap_times GROUP BY ALL),
cuts AS (SELECT DISTINCT p.race_id, p.driver_id, p.lap FROM p_pit_stops p
         JOIN top t ON t.race_id = p.race_id AND t.driver_id = p.driver_id AND p.lap <= t.highest_lap),
lap_stints AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, t.highest_lap,
         (SELECT count(*) FROM cuts c WHERE c.race_id = l.race_id AND c.driver_id = l.driver_id
            AND c.lap < l.lap) + 1 AS stint,
         coalesce((SELECT max(c.lap) FROM cuts c WHERE c.race_id = l.race_id
            AND c.driver_id = l.driver_id AND c.lap < l.lap) + 1, 1) AS first_lap,
         coalesce((SELECT min(c.lap) FROM cuts c WHERE c.race_id = l.race_id
            AND c.driver_id = l.driver_id AND c.lap >= l.lap), t.highest_lap) AS last_lap
  FROM p_lap_times l JOIN top t ON t.race_id = l.race_id AND t.driver_id = l.driver_id)
SELECT race_id, driver_id, CAST(stint AS INT) AS stint, CAST(min(first_lap) AS INT) AS first_lap,
       CAST(max(last_lap) AS INT) AS last_lap, count(*) AS laps, avg(milliseconds) AS avg_ms
FROM lap_stints GROUP BY race_id, driver_id, stint"""

PIT_STOP_LOSS_SQL = PROCESSED + """,
pits AS (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops WHERE lap IS NOT NULL),
cuts AS (SELECT *, coalesce(lag(lap) OVER (PARTITION BY race_id, driver_id ORDER BY lap), -1000000) AS previous FROM pits),
stints AS (
  SELECT c.race_id, c.driver_id, c.lap, max(l.milliseconds) FILTER (WHERE l.lap = c.lap) AS lap_ms,
         count(l.milliseconds) FILTER (WHERE l.lap > 1 AND l.lap < c.lap) AS clean_laps,
         avg(l.milliseconds) FILTER (WHERE l.lap > 1 AND l.lap < c.lap) AS clean_ms
  FROM cuts c LEFT JOIN p_lap_times l
    ON l.race_id = c.race_id AND l.driver_id = c.driver_id AND l.lap > c.previous AND l.lap <= c.lap
  GROUP BY ALL)
SELECT p.race_id, p.driver_id, p.stop, p.lap, p.milliseconds AS stop_ms, s.lap_ms,
       coalesce(s.clean_laps, 0) AS clean_laps, s.clean_ms, s.lap_ms - s.clean_ms AS lost_ms
FROM p_pit_stops p LEFT JOIN stints s USING (race_id, driver_id, lap)"""

RACE_GAPS_SQL = PROCESSED + """,
summed AS (
  SELECT race_id, driver_id, lap, CASE WHEN count(milliseconds) OVER w = lap THEN sum(milliseconds) OVER w END AS elapsed_ms
  FROM p_lap_times WHERE lap >= 1 WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
steps AS (
  SELECT race_id, lap, elapsed_ms, lag(elapsed_ms) OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms) AS ahead,
         min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader
  FROM (SELECT DISTINCT race_id, lap, elapsed_ms FROM summed WHERE elapsed_ms IS NOT NULL))
SELECT s.race_id, s.driver_id, s.lap, CAST(s.elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(s.elapsed_ms - t.leader AS BIGINT) AS gap_to_leader_ms, CAST(s.elapsed_ms - t.ahead AS BIGINT) AS gap_ahead_ms
FROM summed s LEFT JOIN steps t USING (race_id, lap, elapsed_ms)"""

CHAMPIONSHIP_LEADERS_SQL = PROCESSED + """,
calendar AS (
  SELECT race_year, round, race_id, row_number() OVER (PARTITION BY race_year ORDER BY round NULLS LAST, race_id) AS n
  FROM p_races WHERE race_year IS NOT NULL AND race_id IN (SELECT race_id FROM p_results)),
totals AS (
  SELECT c.race_year, c.round, c.race_id, c.n AS races_run, r.driver_id, CAST(coalesce(sum(r.points), 0) AS DOUBLE) AS points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM calendar c JOIN calendar e ON e.race_year = c.race_year AND e.n <= c.n
  JOIN p_results r ON r.race_id = e.race_id GROUP BY ALL),
placed AS (SELECT *, rank() OVER (PARTITION BY race_id ORDER BY points DESC, wins DESC) AS place FROM totals)
SELECT race_year, round, race_id, races_run, driver_id, points, wins,
       points - (SELECT max(points) FROM placed o WHERE o.race_id = p.race_id AND o.place > 1) AS margin
FROM placed p WHERE place = 1"""

LONGEST_STREAKS_SQL = PROCESSED + """,
starts AS (
  SELECT r.driver_id, r.race_id, row_number() OVER (PARTITION BY r.driver_id ORDER BY ra.race_year NULLS LAST, ra.round NULLS LAST, r.race_id) AS n,
         {'win': bool_or(position = 1), 'podium': bool_or(position BETWEEN 1 AND 3), 'points': bool_or(points > 0)} AS hit
  FROM p_results r JOIN p_races ra USING (race_id) GROUP BY r.driver_id, r.race_id, ra.race_year, ra.round),
marked AS (
  SELECT driver_id, race_id, n, k.kind, coalesce(CASE k.kind WHEN 'win' THEN hit.win WHEN 'podium' THEN hit.podium ELSE hit.points END, FALSE) AS hit
  FROM starts, (VALUES ('win'), ('podium'), ('points')) k(kind)),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT hit) OVER (PARTITION BY driver_id, kind ORDER BY n) AS misses,
         max(n) OVER (PARTITION BY driver_id) AS last_start FROM marked)
SELECT driver_id, kind, count(*) AS starts, arg_min(race_id, n) AS first_race_id, arg_max(race_id, n) AS last_race_id,
       max(n) = max(last_start) AS ongoing
FROM runs WHERE hit GROUP BY driver_id, kind, misses
QUALIFY row_number() OVER (PARTITION BY driver_id, kind ORDER BY count(*) DESC, min(n)) = 1"""

QUALIFYING_GAPS_SQL = PROCESSED + """,
laps AS (
  SELECT qualify_id, unnest([q1, q2, q3]) AS t FROM p_qualifying),
times AS (
  SELECT qualify_id, min(CAST(split_part(t, ':', 1) AS INT) * 60000
                         + CAST(replace(split_part(t, ':', 2), '.', '') AS INT)) AS best_ms
  FROM laps WHERE regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9][.][0-9]{3}') GROUP BY qualify_id),
rows AS (SELECT q.qualify_id, q.race_id, q.driver_id, q.constructor_id, t.best_ms
         FROM p_qualifying q LEFT JOIN times t USING (qualify_id))
SELECT a.*, a.best_ms - (SELECT min(best_ms) FROM rows b WHERE b.race_id = a.race_id) AS gap_ms,
       a.best_ms - (SELECT min(best_ms) FROM rows b WHERE b.race_id = a.race_id AND b.constructor_id = a.constructor_id
                      AND b.driver_id != a.driver_id) AS teammate_gap_ms
FROM rows a"""

TEAMMATE_COMPARISON_SQL = PROCESSED + """,
known AS (SELECT r.*, ra.race_year FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id)
SELECT a.race_year, a.constructor_id, a.driver_id, count(*) AS starts,
       CAST(sum((SELECT count(*) FROM known b WHERE b.race_id = a.race_id
                 AND b.constructor_id = a.constructor_id) - 1) AS BIGINT) AS teammate_starts,
       CAST(sum((SELECT count(*) FROM known b WHERE b.race_id = a.race_id
                 AND b.constructor_id = a.constructor_id
                 AND b.position_order > a.position_order)) AS BIGINT) AS teammates_beaten
FROM known a GROUP BY a.race_year, a.constructor_id, a.driver_id"""

CHAMPIONSHIP_PROGRESSION_SQL = PROCESSED + """,
race_day AS (
  SELECT ra.race_id, ra.race_year, coalesce(f.date, CAST(ra.race_time AS DATE)) AS race_date
  FROM p_races ra LEFT JOIN (SELECT raceId, date FROM races
                             WHERE file_date = (SELECT file_date FROM last_drop)) f
    ON f.raceId = ra.race_id),
rows AS (SELECT r.race_id, r.driver_id, r.points, d.race_year, d.race_date,
                coalesce(d.race_date, DATE '9999-12-31') AS day
         FROM p_results r JOIN race_day d ON d.race_id = r.race_id)
SELECT a.race_year, a.race_id, a.race_date, a.driver_id,
       (SELECT count(*) FROM rows b WHERE b.race_year IS NOT DISTINCT FROM a.race_year
          AND b.driver_id = a.driver_id AND (b.day < a.day OR (b.day = a.day AND b.race_id <= a.race_id))) AS races_so_far,
       CAST(coalesce((SELECT sum(b.points) FROM rows b WHERE b.race_year IS NOT DISTINCT FROM a.race_year
          AND b.driver_id = a.driver_id AND (b.day < a.day
          OR (b.day = a.day AND b.race_id <= a.race_id))), 0) AS DOUBLE) AS cumulative_points
FROM rows a"""

SEASON_POINTS_PROGRESSION_SQL = PROCESSED + """,
race_day AS (
  SELECT ra.race_id, ra.race_year, coalesce(f.date, CAST(ra.race_time AS DATE)) AS race_date
  FROM p_races ra LEFT JOIN (SELECT raceId, date FROM races
                             WHERE file_date = (SELECT file_date FROM last_drop)) f
    ON f.raceId = ra.race_id),
per_race AS (
  SELECT r.race_id, r.constructor_id, sum(r.points) AS race_points, d.race_year, d.race_date,
         coalesce(d.race_date, DATE '9999-12-31') AS day
  FROM p_results r JOIN race_day d ON d.race_id = r.race_id
  GROUP BY r.race_id, r.constructor_id, d.race_year, d.race_date)
SELECT a.race_year, a.race_id, a.race_date, a.constructor_id,
       (SELECT count(*) FROM per_race b WHERE b.race_year IS NOT DISTINCT FROM a.race_year
          AND b.constructor_id = a.constructor_id AND (b.day < a.day OR (b.day = a.day AND b.race_id <= a.race_id)))
         AS races_so_far,
       CAST(coalesce((SELECT sum(b.race_points) FROM per_race b WHERE b.race_year IS NOT DISTINCT FROM a.race_year
          AND b.constructor_id = a.constructor_id AND (b.day < a.day
          OR (b.day = a.day AND b.race_id <= a.race_id))), 0) AS DOUBLE) AS cumulative_points
FROM per_race a"""

LAP_TIME_CONSISTENCY_SQL = PROCESSED + """
SELECT race_id, driver_id, count(*) AS clean_laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, min(milliseconds) AS best_ms
FROM p_lap_times l
WHERE lap > 1 AND milliseconds IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p_pit_stops p WHERE p.race_id = l.race_id
                  AND p.driver_id = l.driver_id AND p.lap = l.lap)
GROUP BY race_id, driver_id"""

QUALIFYING_VS_RACE_SQL = PROCESSED + """
SELECT q.position AS qualify_position, count(*) AS entries,
       count(*) FILTER (WHERE r.position = 1) AS wins, count(r.position) AS classified,
       avg(r.position_order) AS avg_finish
FROM p_qualifying q JOIN p_results r ON r.race_id = q.race_id AND r.driver_id = q.driver_id
GROUP BY q.position"""

RACE_SUMMARY_SQL = PROCESSED + """,
per_race AS (
  SELECT race_id, count(*) AS entrants, count(position) AS classified,
         count(*) FILTER (WHERE position IS NULL) AS retirements,
         min(driver_id) FILTER (WHERE position = 1) AS winner_driver_id,
         min(driver_id) FILTER (WHERE rank = 1) AS fastest_lap_driver_id
  FROM p_results GROUP BY race_id)
SELECT p.race_id, ra.race_year, p.entrants, p.classified, p.retirements, p.winner_driver_id,
       p.fastest_lap_driver_id,
       (SELECT min(points) FROM p_results w WHERE w.race_id = p.race_id
          AND w.position = 1 AND w.driver_id = p.winner_driver_id) AS winner_points
FROM per_race p LEFT JOIN p_races ra ON ra.race_id = p.race_id"""

CIRCUIT_LAP_RECORDS_SQL = PROCESSED + """,
laps AS (SELECT c.circuit_id, c.name AS circuit_name, l.race_id, ra.race_year, l.driver_id, l.lap,
                l.milliseconds
         FROM p_lap_times l JOIN p_races ra ON ra.race_id = l.race_id
         JOIN p_circuits c ON c.circuit_id = ra.circuit_id)
SELECT * FROM laps a
WHERE milliseconds = (SELECT min(milliseconds) FROM laps b WHERE b.circuit_id = a.circuit_id)"""

GRID_WIN_RATE_SQL = PROCESSED + """
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       (count(*) FILTER (WHERE position = 1)) / count(*) AS win_rate,
       (count(*) FILTER (WHERE position BETWEEN 1 AND 3)) / count(*) AS podium_rate
FROM p_results GROUP BY grid"""

PIT_STOP_TREND_SQL = PROCESSED + """,
teams AS (SELECT DISTINCT race_id, driver_id, constructor_id FROM p_results)
SELECT ra.race_year, t.constructor_id, count(*) AS stops, avg(p.milliseconds) AS mean_ms,
       min(p.milliseconds) AS min_ms, max(p.milliseconds) AS max_ms,
       count(*) FILTER (WHERE p.milliseconds >= 60000) AS over_minute
FROM p_pit_stops p JOIN teams t ON t.race_id = p.race_id AND t.driver_id = p.driver_id
JOIN p_races ra ON ra.race_id = p.race_id
GROUP BY ra.race_year, t.constructor_id"""

LAP_TIME_OUTLIERS_SQL = PROCESSED + """,
laps AS (SELECT race_id, driver_id, lap, milliseconds FROM p_lap_times WHERE milliseconds IS NOT NULL),
centre AS (SELECT race_id, driver_id, median(milliseconds) AS median_ms FROM laps
           GROUP BY ALL HAVING count(*) >= 5),
dev AS (SELECT l.*, c.median_ms, abs(l.milliseconds - c.median_ms) AS abs_dev
        FROM laps l JOIN centre c USING (race_id, driver_id)),
spread AS (SELECT race_id, driver_id, median(abs_dev) AS mad FROM dev GROUP BY ALL)
SELECT d.race_id, d.driver_id, d.lap, d.milliseconds, CAST(d.median_ms AS DOUBLE) AS median_ms,
       (d.milliseconds - d.median_ms) / s.mad AS deviation
FROM dev d JOIN spread s USING (race_id, driver_id)
WHERE s.mad > 0 AND d.abs_dev > 5 * s.mad"""

RESULTS_PER_RACE_SQL = PROCESSED + """
SELECT race_id, count(*) AS results FROM p_results GROUP BY race_id ORDER BY race_id DESC"""

DRIVER_SEASON_POINTS_SQL = PRESENTATION + """,
pick AS (SELECT max(race_year) AS y FROM race_results WHERE driver_name IS NOT NULL),
who AS (SELECT min(driver_name) AS n FROM race_results WHERE race_year = (SELECT y FROM pick))
SELECT CAST((SELECT y FROM pick) AS INT) AS race_year, (SELECT n FROM who) AS driver_name,
       CAST(sum(points) FILTER (WHERE race_year = (SELECT y FROM pick)
            AND driver_name = (SELECT n FROM who)) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE race_year = (SELECT y FROM pick)
            AND driver_name = (SELECT n FROM who)) AS entries
FROM race_results"""

SEASON_CHAMPIONS_SQL = PRESENTATION + """
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, total_wins
FROM driver_standings WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, total_wins
FROM constructor_standings WHERE rank = 1"""


CIRCUIT_LAP_RANKING_SQL = PROCESSED + """
SELECT circuit_id, race_id, driver_id, lap, milliseconds, rank() OVER w AS lap_rank, count(*) OVER (PARTITION BY circuit_id) AS circuit_laps,
       (rank() OVER w - 1) / count(*) OVER (PARTITION BY circuit_id) AS faster_share
FROM p_lap_times JOIN p_races USING (race_id)
WHERE milliseconds IS NOT NULL AND circuit_id IS NOT NULL
WINDOW w AS (PARTITION BY circuit_id ORDER BY milliseconds)"""
