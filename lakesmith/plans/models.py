"""Classifiers trained on clean silver rows with Spark ML.

Training and scoring are distributed Spark ML stages: categorical columns are
hashed into a vector of fixed size, numeric columns added, and a logistic
regression is fitted.  Rows are split by time: the model learns from the past
and scores later rows, as it would in production.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.parse import ntz_as_utc, utc_date, utc_wall_clock
from lakesmith.operators.joins import as_of_join

SPLIT_DATE = dt.date(2024, 7, 1)


@dataclass(frozen=True)
class FeatureSpec:
    categorical: list[str]
    numeric: list[str]


#: Columns that all categories are hashed into, however many values they have.
HASHED = 1 << 12


def _pipeline(spec: FeatureSpec, label: str, reg: float) -> Pipeline:
    num = [f"{c}_num" for c in spec.numeric]
    return Pipeline(stages=[
        FeatureHasher(inputCols=spec.categorical, outputCol="categories", numFeatures=HASHED),
        Imputer(inputCols=spec.numeric, outputCols=num, strategy="median"),
        VectorAssembler(inputCols=["categories"] + num, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=reg),
    ])


def _category(c: Column) -> Column:
    """Category text; NULL and blank values become their own labelled category."""
    text = F.trim(c.cast("string"))
    return F.when(text.isNull(), "(none)").when(text == "", "(blank)").otherwise(text)


def _prepare(df: DataFrame, spec: FeatureSpec, features: dict[str, Column]) -> DataFrame:
    df = df.withColumns(features)
    return df.withColumns({
        **{c: _category(F.col(c)) for c in spec.categorical},
        **{c: F.col(c).cast("double") for c in spec.numeric},
    })


def fit(train: DataFrame, spec: FeatureSpec, label: str, reg: float = 0.01) -> PipelineModel:
    return _pipeline(spec, label, reg).fit(train.withColumn(label, F.col(label).cast("double")))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save the fitted pipeline for reuse and score with the saved copy.

    The saved copy carries no training summary, so scoring tasks do not hold
    a reference to the session that fitted it.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, key: str, out: str, *keep: str) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(key, *keep, vector_to_array("probability")[1].alias(out))


def auc(scored: DataFrame, labels: DataFrame, key: str, prob: str, label: str) -> float:
    joined = scored.join(labels.select(key, F.col(label).cast("double").alias("label")), key)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(joined)


# --- claim denial ------------------------------------------------------------

DENIAL_FEATURES = FeatureSpec(
    categorical=["InsurancePayer", "ProviderID", "ProviderSpecialty", "FacilityType", "CPTCode",
                 "ProcedureCategory", "DiagnosisCode", "ICD10_Valid", "IsInpatient", "FacilityID"],
    numeric=["log_billed", "ClaimLagDays", "LengthOfStay", "service_month"],
)


def denial_rows(claims: DataFrame) -> DataFrame:
    return _prepare(claims, DENIAL_FEATURES, {
        "log_billed": F.log1p(F.greatest(F.col("BilledAmount"), F.lit(0.0))),
        "service_month": F.month("ServiceDate"),
    })


def split_by(df: DataFrame, when: Column) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(SPLIT_DATE)
    return df.where(when < cut), df.where(when >= cut)


# --- appointment no-show -------------------------------------------------------

NO_SHOW_FEATURES = FeatureSpec(
    categorical=["InsurancePayer", "ReferralSource", "AppointmentType", "IsTelemedicine", "ProviderID",
                 "FacilityID", "weekday", "MedicalSpecialty", "ProviderRole"],
    numeric=["PatientAge", "hour"],
)


def no_show_rows(appointments: DataFrame) -> DataFrame:
    eligible = appointments.where((F.col("AppointmentStatus") == "Completed") | F.col("IsNoShow"))
    return _prepare(eligible, NO_SHOW_FEATURES, {
        "weekday": F.dayofweek(utc_wall_clock("ScheduledDateTime")),
        "hour": F.hour(utc_wall_clock("ScheduledDateTime")),
    })

# Provider and facility columns are many and sparse; stronger
# regularisation keeps the no-show model from fitting noise in them.
NO_SHOW_REG = 0.1


# --- no-show risk at booking ---------------------------------------------------

BOOKING_FEATURES = FeatureSpec(
    categorical=["InsurancePayer", "ReferralSource", "AppointmentType", "IsTelemedicine", "weekday", "MedicalSpecialty",
                 "lead_band"],
    numeric=["PatientAge", "hour", "log_lead", "past_visits", "past_no_show_share"],
)


def visit_record(visits: DataFrame) -> DataFrame:
    """Per patient and day: how many visits took place up to that day, and how many were missed."""
    per_day = visits.groupBy("PatientID", utc_date("ScheduledDateTime").alias("visited_on")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("IsNoShow").alias("missed"))
    so_far = Window.partitionBy("PatientID").orderBy("visited_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("PatientID", "visited_on", F.sum("n").over(so_far).alias("past_visits"),
                          F.sum("missed").over(so_far).alias("past_no_shows"))


def booked_visits(appointments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Kept and missed appointments with what was known when they were booked.

    The booking is the latest one not after the visit; appointments without
    one are left out.  A patient's record counts up to the day before it.
    """
    visits = appointments.where((F.col("AppointmentStatus") == "Completed") | F.col("IsNoShow"))
    booked = bookings.select("AppointmentID", ntz_as_utc("BookedDateTime").alias("booked_at"))
    known = as_of_join(visits, booked, "AppointmentID", "ScheduledDateTime", "booked_at").where("booked_at is not null")
    known = known.withColumns({
        "lead_days": F.datediff(utc_date("ScheduledDateTime"), utc_date("booked_at")),
        "_day_before": F.date_sub(utc_date("booked_at"), 1)})
    known = as_of_join(known, visit_record(visits), "PatientID", "_day_before", "visited_on")
    share = (F.coalesce("past_no_shows", F.lit(0)) + 1) / (F.coalesce("past_visits", F.lit(0)) + 8)
    rows = _prepare(known, BOOKING_FEATURES, {
        "weekday": F.dayofweek(utc_wall_clock("ScheduledDateTime")),
        "hour": F.hour(utc_wall_clock("ScheduledDateTime")),
        "lead_band": F.floor(F.log2(F.col("lead_days") + 1)),
        "log_lead": F.log1p("lead_days"),
        "past_visits": F.coalesce("past_visits", F.lit(0)),
        "past_no_show_share": share,
    })
    return rows.select("AppointmentID", "lead_days", "booked_at", "ScheduledDateTime", "IsNoShow",
                       *BOOKING_FEATURES.categorical, *BOOKING_FEATURES.numeric)
