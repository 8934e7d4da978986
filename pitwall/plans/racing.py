"""Race analytics over the processed tables: careers, laps, pit stops, team-mates.

All are aggregations, equi-joins and small windows. One race (the endurance
race) or one team may hold a large share of rows, but a driver's laps in one
race are few: work on laps is grouped by race and driver, and a race's best
rows are found by aggregation and a join back instead of a window over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import split_join
from pitwall.operators.ranking import rank_within

RACE_DRIVER = ["race_id", "driver_id"]


def _known_races(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", "race_year"), "race_id")


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver: starts, wins, podiums, retirements, points, best finish, first and last season."""
    pos = F.col("position")
    return _known_races(results, races).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(pos == 1).cast("bigint").alias("wins"),
        F.count_if(pos.between(1, 3)).cast("bigint").alias("podiums"),
        F.count_if(pos.isNull()).cast("bigint").alias("retirements"),
        F.sum("points").cast("double").alias("points"),
        F.min(pos).alias("best_finish"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"))


def constructor_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per constructor: entries, distinct drivers, wins, podiums, points, best finish, first and last season.

    Distinct drivers are counted by Spark's two-level aggregation, which
    never gathers a team's drivers into one task.
    """
    pos = F.col("position")
    return _known_races(results, races).groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_if(pos == 1).cast("bigint").alias("wins"),
        F.count_if(pos.between(1, 3)).cast("bigint").alias("podiums"),
        F.sum("points").cast("double").alias("points"),
        F.min(pos).alias("best_finish"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"))


def _rows_at_minimum(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the group's minimum (NULLs ignored); ties all kept.

    The minimum is aggregated map-side and joined back on (group, value), so
    a group holding many rows is spread over the join's partitions.
    """
    best = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(F.min(value).alias(value))
    return df.join(best, [*group, value])


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of every race, one row per holder when tied."""
    rows = lap_times.select("race_id", "driver_id", "lap", "milliseconds", "time")
    return _rows_at_minimum(rows, ["race_id"], "milliseconds").select(
        "race_id", "driver_id", "lap", "milliseconds", "time")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """The fastest lap ever timed at each circuit, with driver, race and season.

    Only the fastest laps of each race are joined to races and circuits.
    """
    laps = _rows_at_minimum(lap_times.select(*RACE_DRIVER, "lap", "milliseconds"), ["race_id"], "milliseconds")
    held = (laps.join(races.select("race_id", "race_year", "circuit_id"), "race_id")
            .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id"))
    record = F.min("milliseconds").over(Window.partitionBy("circuit_id"))
    return held.withColumn("record", record).filter(F.col("milliseconds") == F.col("record")).select(
        "circuit_id", "circuit_name", "race_id", "race_year", "driver_id", "lap", "milliseconds")


def circuit_lap_ranking(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Where every timed lap stands among all laps at its circuit: rank, laps there, and the share that was faster.

    A circuit may have very many laps, so they are ranked in buckets. The laps are stored first, as ranking reads
    them more than once.
    """
    laps = (lap_times.select(*RACE_DRIVER, "lap", "milliseconds").filter("milliseconds IS NOT NULL")
            .join(races.select("race_id", "circuit_id").filter("circuit_id IS NOT NULL"), "race_id").checkpoint())
    return rank_within(laps, ["circuit_id"], "milliseconds", "lap_rank", "circuit_laps").select(
        "circuit_id", *RACE_DRIVER, "lap", "milliseconds", "lap_rank", "circuit_laps",
        ((F.col("lap_rank") - 1) / F.col("circuit_laps")).alias("faster_share"))


def position_changes(results: DataFrame) -> DataFrame:
    """Places gained from grid to finish for classified results that started from the grid."""
    return (results.filter((F.col("grid") > 0) & F.col("position").isNotNull())
            .select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).cast("int").alias("places_gained")))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, first and last position, places gained and lost lap by lap.

    A lap is compared with the one before it; after a missing lap there is nothing to compare.
    """
    in_order = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    previous = F.when(F.lag("lap").over(in_order) == F.col("lap") - 1, F.lag("position").over(in_order))
    paired = lap_times.select(*RACE_DRIVER, "lap", "position", previous.alias("previous_position"))
    delta = F.col("previous_position") - F.col("position")
    return paired.groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
        F.coalesce(F.sum(F.greatest(delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_lost"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total and longest stop time, first stop lap."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_stop_lap"))


def _with_pit_laps(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps with ``pit_laps``: the laps on which the driver stopped in that race."""
    stopped = pit_stops.groupBy(*RACE_DRIVER).agg(F.collect_set("lap").alias("pit_laps"))
    return (lap_times.select(*RACE_DRIVER, "lap", "milliseconds").join(stopped, RACE_DRIVER, "left")
            .withColumn("pit_laps", F.coalesce("pit_laps", F.array().cast("array<int>"))))


def driver_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops per race and driver, with lap count and mean lap time.

    A pit lap ends its stint. ``laps`` counts every lap of the lap table, the mean only those with a time.
    """
    highest = F.max("lap").over(Window.partitionBy(*RACE_DRIVER))
    laps = _with_pit_laps(lap_times, pit_stops).withColumn("highest_lap", highest)
    lap, top = F.col("lap"), F.col("highest_lap")
    before = F.filter("pit_laps", lambda p: p < lap)
    from_here = F.filter("pit_laps", lambda p: (p >= lap) & (p <= top))
    staged = laps.select(
        *RACE_DRIVER, "milliseconds",
        (F.size(before) + 1).cast("int").alias("stint"),
        F.coalesce(F.array_max(before) + 1, F.lit(1)).cast("int").alias("first_lap"),
        F.coalesce(F.array_min(from_here), top).cast("int").alias("last_lap"))
    return staged.groupBy(*RACE_DRIVER, "stint").agg(
        F.min("first_lap").alias("first_lap"), F.max("last_lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("avg_ms"))


def pit_stop_loss(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Time lost on each pit lap against the driver's clean laps of the stint that it ends.

    Clean laps are timed, not the first of the race, and without a stop. Stops on the same lap show the
    same figures; one without a lap ends no stint and has none.
    """
    lap, ms = F.col("lap"), F.col("milliseconds")
    ended = F.array_min(F.filter("pit_laps", lambda p: p >= lap))
    laps = _with_pit_laps(lap_times, pit_stops).withColumn("pit_lap", ended).filter("pit_lap IS NOT NULL")
    clean = F.when((lap > 1) & (lap < F.col("pit_lap")), ms)
    stints = laps.groupBy(*RACE_DRIVER, F.col("pit_lap").alias("lap")).agg(
        F.max(F.when(lap == F.col("pit_lap"), ms)).alias("lap_ms"),
        F.count(clean).alias("clean_laps"), F.avg(clean).alias("clean_ms"))
    stops = pit_stops.select(*RACE_DRIVER, "stop", "lap", ms.alias("stop_ms"))
    return stops.join(stints, [*RACE_DRIVER, "lap"], "left").select(
        *RACE_DRIVER, "stop", "lap", "stop_ms", "lap_ms", F.coalesce("clean_laps", F.lit(0)).alias("clean_laps"),
        "clean_ms", (F.col("lap_ms") - F.col("clean_ms")).alias("lost_ms"))


def race_gaps(lap_times: DataFrame) -> DataFrame:
    """After every lap: the driver's elapsed time and the gaps to the leader and to the next car ahead.

    A driver with a missing or untimed lap has no elapsed time from there on and takes no part in the gaps.
    """
    so_far = Window.partitionBy(*RACE_DRIVER).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    ms, elapsed = F.col("milliseconds"), F.col("elapsed_ms")
    laps = lap_times.filter("lap >= 1").select(
        *RACE_DRIVER, "lap", F.when(F.count(ms).over(so_far) == F.col("lap"), F.sum(ms).over(so_far)).alias("elapsed_ms"))
    field = Window.partitionBy("race_id", "lap")
    ahead = field.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    return laps.select(*RACE_DRIVER, "lap", "elapsed_ms", (elapsed - F.min(elapsed).over(field)).alias("gap_to_leader_ms"),
                       (elapsed - F.max(elapsed).over(ahead)).alias("gap_ahead_ms"))


def teammate_comparison(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and driver: team-mates faced and beaten across shared races.

    Team-mates are the other results of the same race and constructor; a result without a constructor has none.
    Those beaten are counted by ranks that need no window over a whole team, as a long race's largest team may
    hold a large share of all results.
    """
    rows = _known_races(results, races).select("race_year", "race_id", "constructor_id", "driver_id",
                                                "position_order").checkpoint()
    car, driver = ["race_id", "constructor_id"], ["race_year", "constructor_id", "driver_id"]
    sizes = rows.groupBy(*car).agg((F.count(F.lit(1)) - 1).alias("mates"))
    faced = split_join(rows, sizes, car, "left").select(
        *driver, F.lit(1).alias("starts"), F.coalesce("mates", F.lit(0)).alias("mates"), F.lit(0).alias("beaten"))
    behind = rank_within(rows.withColumn("from_last", -F.col("position_order")), car, "from_last").select(
        *driver, F.lit(0).alias("starts"), F.lit(0).alias("mates"), (F.col("rank") - 1).alias("beaten"))
    return faced.unionByName(behind).groupBy(*driver).agg(
        F.sum("starts").alias("starts"), F.sum("mates").alias("teammate_starts"), F.sum("beaten").alias("teammates_beaten"))


def championship_progression(results: DataFrame, races: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Each driver's running season points after every race they started.

    ``race_dates`` gives each race's date (race_id, date); a race without one
    takes the date part of its start time. Races without any date come
    after the dated races of their season.
    """
    ra = (races.select("race_id", "race_year", "race_time")
          .join(race_dates.select("race_id", "date"), "race_id", "left")
          .select("race_id", "race_year",
                  F.coalesce("date", F.to_date("race_time")).alias("race_date")))
    rows = results.select("race_id", "driver_id", "points").join(ra, "race_id")
    season = (Window.partitionBy("race_year", "driver_id").orderBy(F.asc_nulls_last("race_date"), "race_id")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "race_year", "race_id", "race_date", "driver_id",
        F.count(F.lit(1)).over(season).alias("races_so_far"),
        F.coalesce(F.sum("points").over(season), F.lit(0.0)).cast("double").alias("cumulative_points"))


def season_points_progression(results: DataFrame, races: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Each team's running season points after every race it entered.

    A team's cars are first summed per race (combined map-side), so the
    season window runs over one row per race and team. Races are ordered
    as in ``championship_progression``.
    """
    ra = (races.select("race_id", "race_year", "race_time")
          .join(race_dates.select("race_id", "date"), "race_id", "left")
          .select("race_id", "race_year",
                  F.coalesce("date", F.to_date("race_time")).alias("race_date")))
    per_race = (results.select("race_id", "constructor_id", "points").groupBy("race_id", "constructor_id")
                .agg(F.sum("points").alias("race_points")).join(ra, "race_id"))
    season = (Window.partitionBy("race_year", "constructor_id").orderBy(F.asc_nulls_last("race_date"), "race_id")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select(
        "race_year", "race_id", "race_date", "constructor_id",
        F.count(F.lit(1)).over(season).alias("races_so_far"),
        F.coalesce(F.sum("race_points").over(season), F.lit(0.0)).cast("double").alias("cumulative_points"))


def championship_leaders(results: DataFrame, races: DataFrame) -> DataFrame:
    """The drivers who lead the championship after each race of a season, and their margin in points.

    Most points lead, then most wins; drivers level on both share the lead. A driver's totals stand until
    their next result, so they count after races they missed too.
    """
    scores = (results.groupBy(*RACE_DRIVER)
              .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.count_if(F.col("position") == 1).alias("wins")))
    held = (races.filter("race_year IS NOT NULL").select("race_year", "round", "race_id")
            .join(results.select("race_id").distinct(), "race_id", "left_semi"))
    season = Window.partitionBy("race_year")
    calendar = held.select("*", F.row_number().over(season.orderBy(F.asc_nulls_last("round"), "race_id")).alias("races_run"),
                           F.count(F.lit(1)).over(season).alias("season_races"))
    career = Window.partitionBy("race_year", "driver_id").orderBy("races_run")
    totals = scores.join(calendar, "race_id").select(
        "race_year", "driver_id", F.sum("points").over(career).alias("points"), F.sum("wins").over(career).alias("wins"),
        "races_run", F.coalesce(F.lead("races_run").over(career) - 1, F.col("season_races").cast("int")).alias("until"))
    # Totals that stand for many races aren't repeated for each, but for the few blocks of 1, 2, 4, … races that
    # make up their stretch. A race lies in one block of each size, whose best totals are compared.
    block = ["race_year", "size", "block"]
    totals = totals.select("race_year", "driver_id", F.struct("points", "wins").alias("total"),
                           F.inline(_blocks(F.col("races_run"), F.col("until"))))
    best = totals.groupBy(*block).agg(F.max("total").alias("best"))
    ranked = totals.join(best, block)
    tops = ranked.groupBy(*block, "best").agg(F.max(F.when(F.col("total") < F.col("best"), F.col("total.points"))).alias("next_points"))
    sizes = F.sequence(F.lit(0), F.log2("season_races").cast("int") + 1)
    within = calendar.select("*", F.explode(F.transform(sizes, lambda k: F.struct(
        k.alias("size"), F.call_function("shiftright", "races_run", k).alias("block")))).alias("b")).select("*", "b.*").drop("b")
    top = F.struct("size", "block", "best", "next_points")
    leads = (within.join(tops, block).groupBy("race_year", "round", "race_id", "races_run")
             .agg(F.collect_list(top).alias("tops"), F.max("best").alias("lead")))  # one per size of block
    chasing = F.array_max(F.transform("tops", lambda t: F.when(t["best"] == F.col("lead"), t["next_points"]).otherwise(t["best"]["points"])))
    leads = leads.select("race_year", "round", "race_id", "races_run", "lead", chasing.alias("next_points"),
                         F.inline(F.filter("tops", lambda t: t["best"] == F.col("lead")).cast(
                             "array<struct<size:int,block:int,best:struct<points:double,wins:bigint>,block_next:double>>")))
    leaders = ranked.filter(F.col("total") == F.col("best")).select(*block, "driver_id")
    return leads.join(leaders, block).select(
        "race_year", "round", "race_id", F.col("races_run").cast("bigint"), "driver_id", F.col("lead.points").alias("points"),
        F.col("lead.wins").alias("wins"), (F.col("lead.points") - F.col("next_points")).alias("margin"))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that make up the numbers from ``first`` to ``last``: block b of size k holds b * 2^k to (b + 1) * 2^k - 1."""
    def of_size(k: Column) -> Column:
        start = F.call_function("shiftright", first + F.call_function("shiftleft", F.lit(1), k) - 1, k)
        end = F.call_function("shiftright", last + 1, k)
        block = lambda odd, b: F.when((start < end) & (odd % 2 == 1), F.struct(k.alias("size"), b.alias("block")))
        return F.array(block(start, start), block(end, end - 1))
    sizes = F.sequence(F.lit(0), F.log2(last - first + 1).cast("int") + 1)
    return F.array_compact(F.flatten(F.transform(sizes, of_size)))


def lap_time_consistency(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean, spread and best of clean laps: not the first lap, timed, and not a pit lap."""
    timed = lap_times.filter((F.col("lap") > 1) & F.col("milliseconds").isNotNull())
    clean = _with_pit_laps(timed, pit_stops).filter(~F.array_contains("pit_laps", F.col("lap")))
    return clean.groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"))


def longest_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's longest run of successive starts with a win, a podium or points.

    A start is a race in which the driver has a result; several results there make one start. Missed races and
    new seasons don't break a run. The earliest of equally long runs counts, and ``ongoing`` tells whether it
    includes the driver's last start. Drivers without a start of a kind have no row for it.
    """
    pos = F.col("position")
    kinds = {"win": pos == 1, "podium": pos.between(1, 3), "points": F.col("points") > 0}
    starts = (results.join(races.select("race_id", "race_year", "round"), "race_id")
              .groupBy("driver_id", "race_year", "round", "race_id")
              .agg(F.array_compact(F.array(*[F.when(F.bool_or(hit), F.lit(kind)) for kind, hit in kinds.items()])).alias("kinds")))
    career = Window.partitionBy("driver_id")
    in_order = career.orderBy(*[F.asc_nulls_last(c) for c in ("race_year", "round", "race_id")])
    numbered = starts.select("driver_id", "race_id", "kinds", F.row_number().over(in_order).alias("n"),
                             F.count(F.lit(1)).over(career).alias("career"))
    hits = numbered.withColumn("kind", F.explode("kinds"))
    # Successive starts of a kind share the difference between their place among all starts and among that kind's.
    run = F.col("n") - F.row_number().over(Window.partitionBy("driver_id", "kind").orderBy("n"))
    runs = hits.withColumn("run", run).groupBy("driver_id", "kind", "run").agg(
        F.count(F.lit(1)).alias("starts"), F.min_by("race_id", "n").alias("first_race_id"),
        F.max_by("race_id", "n").alias("last_race_id"), (F.max("n") == F.max("career")).alias("ongoing"))
    best = runs.groupBy("driver_id", "kind").agg(
        F.max(F.struct("starts", -F.col("run"), "first_race_id", "last_race_id", "ongoing")).alias("best"))
    return best.select("driver_id", "kind", *[F.col(f"best.{c}") for c in ("starts", "first_race_id", "last_race_id", "ongoing")])


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Each driver's best qualifying lap, and its gap to the race's fastest and to the fastest team-mate."""
    def lap_ms(text: str):
        parts = [F.regexp_extract(text, r"^(\d{1,2}):([0-5]\d)\.(\d{3})$", i) for i in (1, 2, 3)]
        minutes, seconds, thousandths = [F.when(part != "", part).cast("int") for part in parts]
        return minutes * 60_000 + seconds * 1000 + thousandths

    best = F.col("best_ms")
    rows = qualifying.select("qualify_id", *RACE_DRIVER, "constructor_id",
                             F.least(*[lap_ms(q) for q in ("q1", "q2", "q3")]).alias("best_ms"))
    race, team = Window.partitionBy("race_id"), Window.partitionBy("race_id", "constructor_id")
    fastest = F.min(F.when(best.isNotNull(), F.struct("best_ms", "driver_id"))).over(team)
    rows = rows.select("*", F.min(best).over(race).alias("race_best"), fastest.alias("fastest"))
    is_other = F.col("driver_id") != F.col("fastest.driver_id")
    mate = F.when(is_other, F.col("fastest.best_ms")).otherwise(F.min(F.when(is_other, best)).over(team))
    return rows.select("qualify_id", *RACE_DRIVER, "constructor_id", "best_ms", (best - F.col("race_best")).alias("gap_ms"),
                       F.when(F.col("constructor_id").isNotNull(), best - mate).alias("teammate_gap_ms"))


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per qualifying position: matched entries, wins, classified finishes, mean finishing order."""
    q = qualifying.select("race_id", "driver_id", F.col("position").alias("qualify_position"))
    r = results.select("race_id", "driver_id", "position", "position_order")
    return q.join(r, ["race_id", "driver_id"]).groupBy("qualify_position").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
        F.count("position").alias("classified"),
        F.avg("position_order").alias("avg_finish"))


def race_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """One line per race with results: entrants, finishers, retirements, winner, fastest lap."""
    winner = F.min(F.when(F.col("position") == 1, F.struct("driver_id", "points")))
    fastest = F.min(F.when(F.col("rank") == 1, F.col("driver_id")))
    per_race = results.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count("position").alias("classified"),
        F.count_if(F.col("position").isNull()).cast("bigint").alias("retirements"),
        winner.alias("w"), fastest.alias("fastest_lap_driver_id"))
    return per_race.join(races.select("race_id", "race_year"), "race_id", "left").select(
        "race_id", "race_year", "entrants", "classified", "retirements",
        F.col("w.driver_id").alias("winner_driver_id"), "fastest_lap_driver_id",
        F.col("w.points").alias("winner_points"))


def grid_win_rate(results: DataFrame) -> DataFrame:
    """Per starting grid slot: starts, wins, podiums and their rates."""
    pos = F.col("position")
    agg = results.groupBy("grid").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(pos == 1).cast("bigint").alias("wins"),
        F.count_if(pos.between(1, 3)).cast("bigint").alias("podiums"))
    return agg.withColumns({"win_rate": F.col("wins") / F.col("starts"),
                            "podium_rate": F.col("podiums") / F.col("starts")})


def pit_stop_trend(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Pit-stop counts and durations per season and team (the team of the driver's result)."""
    teams = results.select("race_id", "driver_id", "constructor_id").distinct()
    stops = (pit_stops.select("race_id", "driver_id", "milliseconds")
             .join(teams, ["race_id", "driver_id"])
             .join(races.select("race_id", "race_year"), "race_id"))
    ms = F.col("milliseconds")
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg(ms).alias("mean_ms"), F.min(ms).alias("min_ms"),
        F.max(ms).alias("max_ms"), F.count_if(ms >= 60000).cast("bigint").alias("over_minute"))


def lap_time_outliers(lap_times: DataFrame, min_laps: int = 5, threshold: float = 5.0) -> DataFrame:
    """Laps far from the driver's median lap in that race, by the median absolute deviation.

    A driver's timed laps in one race are bounded by the race's length, so
    the exact medians per (race, driver) fit in a task.
    """
    own = Window.partitionBy(*RACE_DRIVER)
    ms, median = F.col("milliseconds"), F.col("median_ms")
    laps = (lap_times.filter(ms.isNotNull())
            .select(*RACE_DRIVER, "lap", ms, F.count(ms).over(own).alias("n"), F.median(ms).over(own).alias("median_ms"))
            .filter(F.col("n") >= min_laps)
            .withColumn("mad", F.median(F.abs(ms - median)).over(own)))
    return (laps.filter((F.col("mad") > 0) & (F.abs(ms - median) > F.lit(threshold) * F.col("mad")))
            .select(*RACE_DRIVER, "lap", ms, median, ((ms - median) / F.col("mad")).alias("deviation")))


def results_per_race(results: DataFrame) -> DataFrame:
    """Processed result rows per race, highest race id first."""
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("results")).orderBy(F.desc("race_id"))


def driver_season_points(race_results: DataFrame, race_year: int, driver_name: str) -> DataFrame:
    """One driver's points and entries in one season (exact name match); one row always."""
    own = race_results.filter((F.col("race_year") == F.lit(race_year)) & (F.col("driver_name") == F.lit(driver_name)))
    return own.agg(F.sum("points").cast("double").alias("total_points"), F.count(F.lit(1)).alias("entries")).select(
        F.lit(race_year).cast("int").alias("race_year"), F.lit(driver_name).alias("driver_name"),
        "total_points", "entries")


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """The rank-1 driver and team of every season; shared first places give one row each."""
    drivers = driver_standings.filter(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "total_wins")
    teams = constructor_standings.filter(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        "total_points", "total_wins")
    return drivers.unionByName(teams)


def missing_links(*checks: tuple[str, Column]) -> Column:
    """Comma-joined names of the checks that are TRUE, in the given order (NULL if none)."""
    parts = [F.when(cond, F.lit(name)) for name, cond in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined == "", F.lit(None)).otherwise(joined)
