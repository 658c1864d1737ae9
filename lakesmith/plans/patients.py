"""Who the patients are: their history, their identity, and claims without either."""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.parse import utc_date
from lakesmith.operators.components import connected_components
from lakesmith.operators.joins import as_of_join
from lakesmith.plans.healthcare import standard_patient_values, typed_registry
from lakesmith.sinks.tables import read_table, write_append
from lakesmith.workspace import materialize

HISTORY_ATTRIBUTES = ["MRN", "FirstName", "LastName", "DateOfBirth", "Gender", "State", "InsurancePayer",
                      "InsurancePayerCode", "InsuranceType", "PrimaryDiagnosis", "IsActive"]


def patient_history(staging: DataFrame) -> DataFrame:
    """One row per period in which a patient's attributes stayed the same.

    Versions are ordered by their stamp, so a correction that arrives late
    takes its place.  Of versions with one stamp the greatest counts.
    """
    versions = typed_registry(staging).withColumns(standard_patient_values())
    # NULL is the lowest value of a struct's field, and false is below true.
    at_stamp = versions.groupBy("PatientID", F.col("LastModifiedDate").alias("valid_from")).agg(
        F.max(F.struct(*HISTORY_ATTRIBUTES)).alias("is"))
    ordered = Window.partitionBy("PatientID").orderBy("valid_from")
    starts = at_stamp.withColumn("was", F.lag("is").over(ordered)).where(~F.col("is").eqNullSafe(F.col("was")))
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(ordered))
    return periods.select("PatientID", "is.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def claims_with_patient(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Clean claims with the patient's payer, insurance type and state on the day of service.

    Claims without a service date, of an unknown patient or from before the
    first period have NULLs there.
    """
    # Of the periods that begin on one day the last counts: the stamp leads the compared columns.
    periods = history.select("PatientID", F.col("valid_from").alias("patient_valid_from"), F.col("InsurancePayer").alias("patient_payer"),
                             F.col("InsuranceType").alias("patient_insurance_type"), F.col("State").alias("patient_state"),
                             utc_date("valid_from").alias("_since"))
    served = claims.select("ClaimID", "PatientID", "ServiceDate", "BilledAmount", F.col("InsurancePayer").alias("claim_payer"))
    return as_of_join(served, periods, "PatientID", "ServiceDate", "_since").drop("_since").withColumn(
        "payer_matches", F.col("claim_payer") == F.col("patient_payer"))


def _given(name: str) -> Column:
    """The value, or NULL if it is empty or white space only."""
    return F.when(F.col(name).rlike(r"\S"), F.col(name))


def identity_groups(registry: DataFrame, claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """One identity per person: patient IDs that share a record number, directly
    or through others, form a group named by its smallest ID."""
    tables = {"in_registry": registry, "in_claims": claims, "in_appointments": appointments}
    seen = None
    for name, table in tables.items():
        rows = table.select(_given("PatientID").alias("PatientID"), _given("MRN").alias("MRN"),
                            *[F.lit(name == other).alias(other) for other in tables])
        seen = rows if seen is None else seen.unionByName(rows)
    pairs = materialize(seen.where("PatientID is not null").groupBy("PatientID", "MRN").agg(
        *[F.max(c).alias(c) for c in tables]))
    firsts = materialize(pairs.where("MRN is not null").groupBy("MRN").agg(F.min("PatientID").alias("b")))
    groups = connected_components(pairs.join(firsts, "MRN").select(F.col("PatientID").alias("a"), "b"))
    patients = pairs.groupBy("PatientID").agg(*[F.max(c).alias(c) for c in tables])
    unified = materialize(patients.join(groups.withColumnRenamed("node", "PatientID"), "PatientID", "left").withColumn(
        "unified_patient_id", F.coalesce("component", "PatientID")))
    sizes = materialize(unified.groupBy("unified_patient_id").agg(F.count(F.lit(1)).alias("group_size")))
    return unified.join(sizes, "unified_patient_id").select("PatientID", "unified_patient_id", "group_size", *tables)


def patient_salts(patients: DataFrame, path: str) -> DataFrame:
    """A random secret per ``PatientID``, kept in the table at ``path``; only new patients get one."""
    spark = patients.sparkSession
    schema = "PatientID string, salt string"

    @F.pandas_udf("string")
    def new_salt(ids: pd.Series) -> pd.Series:
        return pd.Series([secrets.token_hex(16) for _ in range(len(ids))])

    wanted = patients.select("PatientID").where("PatientID is not null").distinct()
    stored = read_table(spark, path, schema)
    new = wanted if stored is None else wanted.join(stored, "PatientID", "left_anti")
    write_append(materialize(new).withColumn("salt", new_salt("PatientID")), path, schema)
    return spark.read.schema(schema).parquet(path)


def pseudonymised_claims(claims: DataFrame, salts: DataFrame) -> DataFrame:
    """Clean claims with a salted pseudonym for the patient and no direct identifiers."""
    pseudonyms = materialize(salts.select("PatientID", F.sha2(F.concat("salt", "PatientID"), 256).alias("patient_pseudonym")))
    return claims.join(pseudonyms, "PatientID", "left").select(
        "patient_pseudonym", "InsurancePayer", "ProviderSpecialty", "FacilityType", F.year("ServiceDate").alias("ServiceYear"),
        "CPTCode", "ProcedureCategory", "DiagnosisCode", "BilledAmount", "ApprovedAmount", "ClaimStatus", "DenialReason")
