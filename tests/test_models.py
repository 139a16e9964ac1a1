"""Predictive jobs: earlier-form features against a brute force, the points model's
ranking quality and the lap forecast against its rolling-median baseline."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.plans import models


def test_prior_form_matches_a_window_over_every_entry(spark):
    # Small made-up entries: repeated days, a NULL day, NULL labels and shares.
    rows = [
        (1, 10, 100, 1.0, 1.0, 0.2),
        (2, 10, 100, 0.0, 0.0, 0.5),
        (3, 10, 101, None, 0.0, 0.4),
        (4, 10, 103, 1.0, 1.0, None),
        (5, 10, None, 1.0, 1.0, 0.9),
        (6, 10, None, 0.0, 0.0, 0.1),
        (7, 11, 100, 0.0, 0.0, 0.3),
        (8, 11, 105, 1.0, 1.0, 0.6),
        (9, None, 100, 1.0, 1.0, 0.7),
        (10, None, 102, 0.0, 0.0, 0.8),
    ]
    df = spark.createDataFrame(
        rows, "id long, team long, race_day int, label double, label_known double, finish_share double"
    )
    got = {r["id"]: r for r in models._prior_form(df, "team", "team").collect()}
    earlier = Window.partitionBy("team").orderBy("race_day").rangeBetween(Window.unboundedPreceding, -1)
    hits = F.coalesce(F.sum("label_known").over(earlier), F.lit(0.0))
    seen = F.coalesce(F.count("label").over(earlier), F.lit(0))
    brute = df.select(
        "id",
        ((hits + 1.0) / (seen + 3.0)).alias("rate"),
        F.log1p(seen.cast("double")).alias("history"),
        F.coalesce(F.avg("finish_share").over(earlier), F.lit(0.5)).alias("share"),
    ).collect()
    assert len(got) == len(rows)
    for r in brute:
        g = got[r["id"]]
        assert abs(g["team_rate"] - r["rate"]) < 1e-12
        assert abs(g["team_history"] - r["history"]) < 1e-12
        assert abs(g["team_finish_share"] - r["share"]) < 1e-12


def test_points_model_ranks_entries_well(spark, data_root):
    # The 0.1 set gives drivers and teams enough earlier races to rate them; on the 0.01
    # set the same model ranks at about 0.69.
    raw = os.path.join(data_root, "sf0.1")
    scored = jobs.points_finish_model(spark, raw)
    entries = jobs.entries_frame(spark, raw)
    expected = entries.where(F.col("race_year") >= models.POINTS_MODEL_FIRST_SCORED_YEAR)
    assert scored.count() == expected.count() == scored.select("result_id").distinct().count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    labelled = scored.join(
        expected.where(F.col("points").isNotNull()).select("result_id", (F.col("points") > 0).cast("double").alias("label")),
        "result_id",
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_lap_forecast_beats_the_rolling_median(spark, data_root):
    raw = os.path.join(data_root, "sf0.01")
    forecast = jobs.lap_time_forecast(spark, raw)
    laps = jobs.processed(spark, raw, "lap_times")
    races = jobs.processed(spark, raw, "races")
    pace = models.lap_pace(laps, races.where(F.col("race_year") >= models.FORECAST_FIRST_YEAR))
    truth = pace.where(F.col("lap") >= models.FORECAST_FIRST_LAP).select("race_id", "driver_id", "lap", "ms", "baseline")
    assert forecast.count() == truth.count()
    joined = forecast.join(truth, ["race_id", "driver_id", "lap"])
    errors = joined.agg(
        F.avg(F.abs(F.col("predicted_ms") - F.col("ms"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("ms"))).alias("baseline"),
    ).first()
    assert errors["model"] <= errors["baseline"]
