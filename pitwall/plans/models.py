"""Learned models of race outcomes with Spark ML, trained and scored on the cluster.

* Retirement: the chance an entry is not classified, from era (decade),
  team, circuit and grid slot, by logistic regression; trained on every
  season before the latest and scored on the latest.
* Finishing order: the finishing order from grid slot, qualifying position
  and recent form (mean finishing order over the driver's previous three
  races), by linear regression; trained on earlier seasons and scored on
  the held-out latest seasons.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def retirement_features(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result of a known race: label ``retired`` and the raw features."""
    ra = races.select("race_id", "race_year", "circuit_id")
    return results.join(ra, "race_id").select(
        "result_id", "race_id", "driver_id", "race_year",
        (F.floor(F.col("race_year") / 10) * 10).cast("string").alias("era"),
        F.col("constructor_id").cast("string").alias("team"),
        F.coalesce(F.col("circuit_id"), F.lit(-1)).cast("string").alias("circuit"),
        F.coalesce(F.col("grid"), F.lit(0)).cast("double").alias("grid"),
        F.col("position").isNull().cast("double").alias("retired"))


def _split(rows: DataFrame, holdout_seasons: int, holdout: Column | None):
    if holdout is None:
        latest = rows.agg(F.max("race_year").alias("y")).first().y
        holdout = F.col("race_year") >= F.lit(latest - holdout_seasons + 1)
    return rows.filter(~holdout), rows.filter(holdout)


def retirement_model(results: DataFrame, races: DataFrame, holdout_seasons: int = 1,
                     holdout: Column | None = None, reg: float = 0.3) -> DataFrame:
    """Scores of the held-out rows (default: the latest season): outcome and chance of retiring.

    ``holdout`` is an optional condition on the feature rows choosing another test set.
    """
    rows = retirement_features(results, races).checkpoint(eager=True)
    train, test = _split(rows, holdout_seasons, holdout)
    cats = ["era", "team", "circuit"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["grid"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="retired", regParam=reg,
                                     maxIter=50))
    fitted = Pipeline(stages=stages).fit(train)
    scored = fitted.transform(test)
    return scored.select("result_id", "race_id", "driver_id", "race_year", F.col("retired").cast("int"),
                         vector_to_array("probability")[1].alias("retire_probability"))


def finish_features(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                    race_dates: DataFrame) -> DataFrame:
    """Per result of a known race: grid, qualifying position, recent form and the finishing order."""
    ra = (races.select("race_id", "race_year", "race_time")
          .join(race_dates.select("race_id", "date"), "race_id", "left")
          .select("race_id", "race_year", F.coalesce("date", F.to_date("race_time")).alias("race_date")))
    q = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualify_position"))
    rows = (results.select("result_id", "race_id", "driver_id", "grid", "position_order")
            .join(ra, "race_id").join(q, ["race_id", "driver_id"], "left"))
    past = Window.partitionBy("driver_id").orderBy("race_date", "race_id").rowsBetween(-3, -1)
    return rows.select(
        "result_id", "race_id", "driver_id", "race_year",
        F.col("position_order").cast("double").alias("position_order"),
        F.coalesce(F.col("grid"), F.lit(0)).cast("double").alias("grid"),
        F.coalesce(F.col("qualify_position"), F.col("grid"), F.lit(0)).cast("double").alias("qualify_position"),
        F.col("qualify_position").isNull().cast("double").alias("no_qualifying"),
        F.coalesce(F.avg("position_order").over(past), F.col("grid"), F.lit(0)).cast("double").alias("form"))


def finish_position_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                          race_dates: DataFrame, holdout_seasons: int = 2,
                          holdout: Column | None = None) -> DataFrame:
    """Predicted finishing order for the held-out rows (default: the latest two seasons)."""
    rows = finish_features(results, races, qualifying, race_dates).filter(
        F.col("position_order").isNotNull()).checkpoint(eager=True)
    train, test = _split(rows, holdout_seasons, holdout)
    assembler = VectorAssembler(inputCols=["grid", "qualify_position", "no_qualifying", "form"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="position_order",
                                                         regParam=0.1)]).fit(train)
    return model.transform(test).select("result_id", "race_id", "driver_id", "race_year",
                                        "position_order", F.col("prediction").alias("predicted_order"))
