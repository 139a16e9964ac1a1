"""Predictive jobs: the chance that an entry finishes in the points, and the next lap
time of a car during a race.

Both use only what is known before the predicted event, train on earlier data with Spark
(MLlib's distributed optimiser, or a one-pass grid search) and score with built-in
expressions, so nothing passes through the driver but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import cut_lineage
from pitlane.plans.laps import distinct_laps

POINTS_MODEL_FIRST_SCORED_YEAR = 2015
FORECAST_FIRST_YEAR = 2020
FORECAST_FIRST_LAP = 6
BASELINE_LAPS = 5
# Candidate weights of the field-pace adjustment; 0 is the plain rolling median.
PACE_WEIGHTS = tuple(round(0.1 * i, 1) for i in range(11))

POINTS_FEATURES = (
    "grid_slot",
    "grid_share",
    "pit_lane_start",
    "qualifying_share",
    "field_size",
    "driver_rate",
    "driver_history",
    "team_rate",
    "team_history",
    "scoring_share",
    "in_scoring_slots",
    "paying_places",
    "base_rate",
    "grid_over_paying",
    "driver_finish_share",
    "team_finish_share",
    "form_rank",
    "team_rank",
    "combined_rank",
    "combined_in_paying",
)


def _day(col: str) -> Column:
    return F.datediff(F.col(col), F.lit("1900-01-01"))


def _prior_form(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add the smoothed share of points finishes of ``key`` over races strictly earlier in
    date (``<prefix>_rate``), the log of how many such entries there were
    (``<prefix>_history``) and their mean finish share (``<prefix>_finish_share``).

    All three are running sums over earlier days, so rows are first summed per key and
    race day and the window runs over those sums: a key's window holds at most one row per
    race day whatever the number of entries, where a window over the entries themselves
    would put a team's whole history into one task. Range frames treat rows of one day as
    peers, so the sums over earlier days are the same either way.
    """
    per_day = df.groupBy(key, "race_day").agg(
        F.sum("label_known").alias("_hits"),
        F.count("label").alias("_seen"),
        F.sum("finish_share").alias("_share_sum"),
        F.count("finish_share").alias("_share_n"),
    )
    earlier = Window.partitionBy(key).orderBy("race_day").rangeBetween(Window.unboundedPreceding, -1)
    hits = F.coalesce(F.sum("_hits").over(earlier), F.lit(0.0))
    seen = F.coalesce(F.sum("_seen").over(earlier), F.lit(0))
    mean_share = F.sum("_share_sum").over(earlier) / F.sum("_share_n").over(earlier)
    prior = per_day.select(
        F.col(key).alias("_key"),
        F.col("race_day").alias("_day"),
        ((hits + 1.0) / (seen + 3.0)).alias(f"{prefix}_rate"),
        F.log1p(seen.cast("double")).alias(f"{prefix}_history"),
        F.coalesce(mean_share, F.lit(0.5)).alias(f"{prefix}_finish_share"),
    )
    on = (F.col(key).eqNullSafe(F.col("_key"))) & (F.col("race_day").eqNullSafe(F.col("_day")))
    return df.join(prior, on, "left").drop("_key", "_day")


def points_features(entries: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Pre-race features of every entry (plus its label where points are known).

    grid slot and share of the field, pit-lane start, qualifying place as a share of the
    field, field size, smoothed earlier points-finish rates of driver and team, and the
    previous season's share of entries that scored (the era's points depth).
    """
    e = entries.withColumn("race_day", _day("race_date")).withColumn(
        "label", F.when(F.col("points").isNotNull(), (F.col("points") > 0).cast("double"))
    ).withColumn("label_known", F.coalesce(F.col("label"), F.lit(0.0)))
    field = e.groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))
    quali = (
        qualifying.dropDuplicates(["qualify_id"])
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("qualifying_position"))
    )
    # The previous season's points depth: share of entries that scored and the lowest
    # place that still paid points.
    season_share = (
        e.groupBy("race_year")
        .agg(
            F.avg("label").alias("share"),
            F.max(F.when(F.col("label") == 1.0, F.col("position_order"))).alias("paying"),
        )
        .select(
            (F.col("race_year") + 1).alias("race_year"),
            F.col("share").alias("scoring_share"),
            F.col("paying").alias("paying_places"),
        )
    )
    e = e.join(field, "race_id").join(quali, ["race_id", "driver_id"], "left").join(season_share, "race_year", "left")
    e = e.withColumn("finish_share", F.col("position_order") / F.col("field_size"))
    e = _prior_form(e, "driver_id", "driver")
    e = _prior_form(e, "constructor_id", "team")
    # Where each entrant stands within its own race on earlier form and on the grid; the
    # entry list and grid are known before the start.
    in_race = Window.partitionBy("race_id")
    grid_share = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")) / F.col("field_size")
    e = (
        e.withColumn("_combined", grid_share + F.col("driver_finish_share") + F.col("team_finish_share"))
        .withColumn("form_rank", F.percent_rank().over(in_race.orderBy("driver_finish_share")))
        .withColumn("team_rank", F.percent_rank().over(in_race.orderBy("team_finish_share")))
        .withColumn("combined_rank", F.percent_rank().over(in_race.orderBy("_combined")))
    )
    grid_slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")).cast("double")
    share = F.coalesce(F.col("scoring_share"), F.lit(0.3))
    paying = F.coalesce(F.col("paying_places"), F.lit(6)).cast("double")
    return e.select(
        "result_id",
        "race_year",
        "label",
        grid_slot.alias("grid_slot"),
        (grid_slot / F.col("field_size")).alias("grid_share"),
        (F.col("grid") <= 0).cast("double").alias("pit_lane_start"),
        (F.coalesce(F.col("qualifying_position").cast("double"), grid_slot) / F.col("field_size")).alias("qualifying_share"),
        F.col("field_size").cast("double").alias("field_size"),
        "driver_rate",
        "driver_history",
        "team_rate",
        "team_history",
        share.alias("scoring_share"),
        (grid_slot <= share * F.col("field_size")).cast("double").alias("in_scoring_slots"),
        paying.alias("paying_places"),
        F.least(F.lit(1.0), paying / F.col("field_size")).alias("base_rate"),
        (grid_slot / paying).alias("grid_over_paying"),
        "driver_finish_share",
        "team_finish_share",
        "form_rank",
        "team_rank",
        "combined_rank",
        ((F.col("combined_rank") * F.col("field_size")) < paying).cast("double").alias("combined_in_paying"),
    )


def points_finish_model(
    entries: DataFrame, qualifying: DataFrame, first_scored_year: int = POINTS_MODEL_FIRST_SCORED_YEAR
) -> DataFrame:
    """Probability that an entry finishes in the points, for every entry from
    ``first_scored_year`` on, from a logistic regression trained on earlier seasons."""
    # The feature plan (several windows) is computed once: the scaler, every optimiser
    # pass and the scoring read the checkpointed rows.
    feats = cut_lineage(points_features(entries, qualifying))
    train = feats.where((F.col("race_year") < first_scored_year) & F.col("label").isNotNull())
    scored = feats.where(F.col("race_year") >= first_scored_year)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(POINTS_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    ).fit(train)
    return model.transform(scored).select(
        "result_id", vector_to_array("probability")[1].alias("probability")
    )


def _middle(values: Column) -> Column:
    """Median of a sorted array column (mean of the two middle values for an even count)."""
    n = F.size(values)
    odd = F.element_at(values, ((n + 1) / 2).cast("int")).cast("double")
    even = (F.element_at(values, (n / 2).cast("int")) + F.element_at(values, (n / 2 + 1).cast("int"))) / 2.0
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even.cast("double"))


def lap_pace(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per timed car lap of the given races: the rolling median of the car's previous five
    laps, the car's mean of all earlier laps, and the field's pace ratio on the previous
    lap. Laps are restricted to the races first, so windows run only over those races.

    Once repeats have collapsed, laps are dealt out by race, and all windows run where they are.
    """
    rows = (
        distinct_laps(lap_times.join(races.select("race_id"), "race_id", "left_semi"))
        .where(F.col("milliseconds").isNotNull())
        .select("race_id", "driver_id", "lap", "milliseconds")
        .repartition("race_id")
    )
    # Rows that disagree on a lap become one; sorted by lap here, they need no sort again below.
    lap = Window.partitionBy("race_id", "driver_id", "lap").orderBy("milliseconds")
    mean = F.avg("milliseconds").over(lap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    laps = rows.withColumns({"ms": mean, "_row": F.row_number().over(lap)}).where("_row = 1")
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    laps = laps.select(
        "race_id",
        "driver_id",
        "lap",
        "ms",
        F.sort_array(F.collect_list("ms").over(car.rangeBetween(-BASELINE_LAPS, -1))).alias("_recent"),
        F.avg("ms").over(car.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier_mean"),
    )
    laps = laps.withColumn("baseline", _middle(F.col("_recent"))).drop("_recent")
    # How far each car's lap ran from its own recent median, summarised per race and lap.
    field = Window.partitionBy("race_id", "lap")
    laps = laps.withColumns({"_ratio": F.median(F.col("ms") / F.col("baseline")).over(field), "_field": F.median("ms").over(field)})
    lap_before = Window.partitionBy("race_id").orderBy("lap").rangeBetween(-1, -1)
    laps = laps.withColumns({"field_ratio": F.first("_ratio").over(lap_before), "field_ms": F.first("_field").over(lap_before)})
    return laps.drop("_ratio", "_field").join(races.select("race_id", "race_year"), "race_id")


def _forecast(weight: float) -> Column:
    """Rolling median (else the car's earlier mean, else the field's last lap) scaled by
    ``weight`` times the field's deviation from its own recent pace."""
    ratio = F.coalesce(F.col("field_ratio"), F.lit(1.0))
    base = F.coalesce(F.col("baseline"), F.col("earlier_mean"), F.col("field_ms"))
    return base * (F.lit(1.0) + F.lit(float(weight)) * (ratio - F.lit(1.0)))


def lap_time_forecast(
    lap_times: DataFrame, races: DataFrame, first_year: int = FORECAST_FIRST_YEAR, first_lap: int = FORECAST_FIRST_LAP
) -> DataFrame:
    """Forecast each lap L >= ``first_lap`` of races from ``first_year`` on.

    The forecast is the median of the car's previous five laps (its earlier mean when none
    of them is present), scaled towards the field's pace on lap L-1: a field running slow
    (a safety car) predicts a slow lap L. The weight of that scaling is chosen on races of
    earlier seasons, in one pass that scores every candidate weight by mean absolute error;
    weight 0 is the plain rolling median, so the chosen weight never does worse on them.
    """
    earlier = races.where(F.col("race_year") < first_year)
    later = races.where(F.col("race_year") >= first_year)
    train = lap_pace(lap_times, earlier).where((F.col("lap") >= first_lap) & F.col("baseline").isNotNull())
    errors = train.agg(*[F.avg(F.abs(F.col("ms") - _forecast(w))).alias(f"w{i}") for i, w in enumerate(PACE_WEIGHTS)]).first()
    scored = [(errors[f"w{i}"], w) for i, w in enumerate(PACE_WEIGHTS) if errors[f"w{i}"] is not None]
    weight = min(scored)[1] if scored else 0.0
    targets = lap_pace(lap_times, later).where(F.col("lap") >= first_lap)
    return targets.select("race_id", "driver_id", "lap", _forecast(weight).alias("predicted_ms"))
