"""Train a fault classifier on labelled field visits and score other visits from readings alone."""

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    unix_date,
    when,
)

from gridtally.filesystem import JsonCheckpoint
from gridtally.functions.time import is_weekend
from gridtally.models.features import compute_meter_day_features
from gridtally.operators.joins import salted_lookup_join
from gridtally.plans.readings import get_current_values
from gridtally.scratch import materialize, new_scratch_path
from gridtally.sources.inputs import Inputs

# Fallback score when there is no saved model and no labelled data to train on.
_DEFAULT_SCORE = 0.5


def with_fault_features(visits: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `features` to each visit, using its meter's readings up to the `inspection_date`.

    The features target the known failure modes: stuck, erratic and low readings.
    """
    meter_window = Window.partitionBy("meter_id").orderBy(unix_date("reading_date"))
    history_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    historical_medians = {
        f"usual_{name}": percentile_approx(name, 0.5).over(history_window)
        for name in ("level", "roughness")
    }
    daily_features = compute_meter_day_features(readings).withColumns(
        historical_medians
    )
    shortfall = greatest(1 - col("level") / col("usual_level"), lit(0.0))
    features = [
        sqrt("repeat_share"),
        col("roughness"),
        greatest(col("roughness") - col("usual_roughness"), lit(0.0)),
        shortfall**2,
        # Many healthy meters show lower consumption at weekends.
        when(~is_weekend("inspection_date"), shortfall),
        col("implausible_share"),
        col("coverage"),
    ]
    joined = salted_lookup_join(
        visits,
        daily_features.withColumnRenamed("reading_date", "inspection_date"),
        ["meter_id", "inspection_date"],
    )
    imputed_features = array(*[coalesce(feature, lit(0.0)) for feature in features])
    return joined.select(*visits.columns, imputed_features.alias("features"))


def train_fault_model(visits: DataFrame, path: str) -> None:
    """Train a model on visits with `features` and a `faulty` label, and save it under `path`.

    Any previous model stays active until the new one is fully written.
    """
    train_df = visits.select(
        array_to_vector("features").alias("features"),
        col("faulty").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5).fit(train_df)
    model_id = uuid4().hex
    model.save(f"{path}/{model_id}")
    _current_model_checkpoint(visits.sparkSession, path).write(model_id)


def score_visits(visits: DataFrame, path: str) -> DataFrame:
    """Add `fault_score` (0 to 1) to visits with `features`, using the model saved at `path`."""
    vectors = visits.withColumn("features", array_to_vector("features"))
    model_id = _current_model_checkpoint(visits.sparkSession, path).read()
    scored_df = LogisticRegressionModel.load(f"{path}/{model_id}").transform(vectors)
    score = vector_to_array("probability")[1].alias("fault_score")
    return scored_df.select(*visits.drop("features").columns, score)


def _current_model_checkpoint(spark: SparkSession, path: str) -> JsonCheckpoint:
    return JsonCheckpoint(spark, f"{path}/current")


def meter_fault_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_scored: date = date(2024, 3, 3),
    retrain: bool = False,
) -> DataFrame:
    """Train on inspections before `first_scored`, save the model, and score the rest.

    An existing model in `model_dir` is reused unless `retrain` is set.
    """
    inputs = Inputs(spark, data_dir)
    inspections = inputs.table("meter_inspections").dropna(
        subset=["meter_id", "inspection_date"]
    )
    visits = materialize(
        with_fault_features(inspections, get_current_values(inputs.deliveries()))
    )
    should_score = col("inspection_date") >= first_scored
    train_df = visits.filter(~should_score & isnotnull("faulty"))
    inference_df = visits.filter(should_score)
    model_dir = model_dir or new_scratch_path(spark, "fault-model")
    checkpoint = _current_model_checkpoint(spark, model_dir)
    if (retrain or not checkpoint.read()) and not train_df.isEmpty():
        train_fault_model(train_df, model_dir)
    if checkpoint.read():
        scored_df = score_visits(inference_df.drop("faulty"), model_dir)
    else:
        scored_df = inference_df.withColumn("fault_score", lit(_DEFAULT_SCORE))
    return scored_df.select(
        "inspection_id", "meter_id", "inspection_date", "fault_score"
    )
