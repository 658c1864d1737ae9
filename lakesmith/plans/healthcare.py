"""Healthcare medallion: patient registry, claims and appointments.

Bronze keeps the landed text with lineage; silver types, validates,
standardises and keeps one current row per key; gold is a star schema of
four dimensions with dense integer keys and one claims fact.  Every function
here is a lazy DataFrame transform; the jobs that write the layers are in
``lakesmith.plans.healthcare_job``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.calendar import calendar_parts, date_spine
from lakesmith.functions.parse import (
    integer_text,
    parse_date,
    parse_text_stamp,
    strip_ws,
    to_double,
    to_int_truncated,
    utc_date,
)
from lakesmith.functions.text import fill_when, flag_equals, map_values, title_case, yn_to_bool
from lakesmith.operators.aggregate import money, round_half_up
from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.incremental import extract_since, mark_literal
from lakesmith.operators.joins import skew_split_join
from lakesmith.operators.keys import surrogate_key
from lakesmith.operators.quality import Constraints, Rule, apply_rules, is_null, not_positive, rule_funnel

PATIENT_COLUMNS = [
    "PatientID", "MRN", "FirstName", "LastName", "DateOfBirth", "Age", "Gender", "SSN", "PhoneNumber", "Email",
    "AddressLine1", "City", "State", "ZipCode", "BloodType", "Ethnicity", "MaritalStatus", "EmploymentStatus",
    "InsurancePayer", "InsurancePayerCode", "InsuranceType", "InsuranceMemberID", "PrimaryDiagnosis",
    "PrimaryDiagnosisDesc", "Specialty", "ComorbidityCode", "ComorbidityDesc", "PrimaryFacilityID",
    "PrimaryFacilityName", "RegistrationDate", "IsActive", "LastModifiedDate",
]

CLAIM_COLUMNS = [
    "ClaimID", "PatientID", "MRN", "PatientName", "PatientDOB", "InsurancePayer", "InsurancePayerCode",
    "InsuranceMemberID", "ProviderID", "ProviderName", "ProviderSpecialty", "FacilityID", "FacilityName",
    "FacilityType", "ServiceDate", "SubmissionDate", "ProcessedDate", "CPTCode", "CPTDescription",
    "ProcedureCategory", "DiagnosisCode", "DiagnosisDescription", "BilledAmount", "ApprovedAmount",
    "DeniedAmount", "PatientResponsibility", "ClaimStatus", "DenialReason", "LengthOfStay", "IsInpatient",
    "LastModifiedDate",
]

APPOINTMENT_COLUMNS = [
    "AppointmentID", "PatientID", "MRN", "PatientName", "PatientDOB", "PatientAge", "InsurancePayer",
    "ProviderID", "ProviderName", "ProviderSpecialty", "ProviderRole", "FacilityID", "FacilityName",
    "FacilityType", "FacilityState", "AppointmentType", "AppointmentStatus", "ScheduledDateTime",
    "ScheduledEndDateTime", "ActualEndDateTime", "DurationScheduledMins", "DurationActualMins", "WaitTimeMins",
    "DiagnosisCode", "DiagnosisDescription", "MedicalSpecialty", "ReferralSource", "IsTelemedicine",
    "FollowUpRequired", "FollowUpDays", "CopayAmount", "Notes", "LastModifiedDate",
]

BRONZE_AUDIT = ["_ingestion_timestamp", "_source_system", "_load_pattern"]

# An ICD-10 code starts with an upper-case letter followed by a digit.
ICD10_PATTERN = "^[A-Z][0-9]"


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def _typed(df: DataFrame, columns: list[str], types: dict[str, Column]) -> DataFrame:
    return df.select(*[types.get(c, F.col(c)).alias(c) for c in columns])


def _null_passes(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


# --- patient registry source -------------------------------------------------

def typed_registry(staging: DataFrame) -> DataFrame:
    """Typed patient versions from the all-text staging load.

    Dates and stamps parse (else NULL), Age is whole-number text in the
    smallint range, a NULL IsActive defaults to 'Y'.  Rows without an ID or a
    parseable mark are dropped.
    """
    typed = _typed(staging, PATIENT_COLUMNS, {
        "DateOfBirth": parse_date("DateOfBirth", "yyyy-MM-dd"),
        "Age": integer_text("Age", 0, 32767).cast("smallint"),
        "RegistrationDate": parse_text_stamp("RegistrationDate"),
        "IsActive": F.coalesce(F.col("IsActive"), F.lit("Y")),
        "LastModifiedDate": parse_text_stamp("LastModifiedDate"),
    })
    return typed.where(F.col("PatientID").isNotNull() & F.col("LastModifiedDate").isNotNull())


def promote_patients(staging: DataFrame) -> DataFrame:
    """The patient source table: the newest typed version of every patient."""
    return dedup_latest(typed_registry(staging), ["PatientID"], ["LastModifiedDate"])


def patient_staging_profile(staging: DataFrame) -> DataFrame:
    """One-row profile of the staging load before promotion."""
    age = strip_ws("Age")
    flag = F.upper(F.trim(F.col("IsActive")))
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("PatientID").alias("distinct_ids"),
        F.count_if(F.col("PatientID").isNull()).alias("null_ids"),
        F.count_if(F.col("Age").isNotNull() & ~F.coalesce(age.rlike(r"^[+-]?\d+$") & age.try_cast("int").between(0, 120), F.lit(False))).alias("bad_ages"),
        F.count_if(F.col("LastModifiedDate").isNull() | (F.trim(F.col("LastModifiedDate")) == "")).alias("bad_marks"),
        F.count_if(F.col("IsActive").isNotNull() & ~flag.isin("Y", "N")).alias("bad_flags"),
    )


# Declared limits of the patient source table, in characters.
PATIENT_MAX_LENGTH = {
    "PatientID": 20, "MRN": 20, "FirstName": 60, "LastName": 60, "Gender": 10, "SSN": 15, "PhoneNumber": 20,
    "Email": 100, "AddressLine1": 200, "City": 60, "State": 5, "ZipCode": 10, "BloodType": 5, "Ethnicity": 60,
    "MaritalStatus": 20, "EmploymentStatus": 30, "InsurancePayer": 60, "InsurancePayerCode": 10,
    "InsuranceType": 20, "InsuranceMemberID": 30, "PrimaryDiagnosis": 10, "PrimaryDiagnosisDesc": 200,
    "Specialty": 60, "ComorbidityCode": 10, "ComorbidityDesc": 200, "PrimaryFacilityID": 10,
    "PrimaryFacilityName": 100, "IsActive": 1,
}


def patient_constraints() -> Constraints:
    return Constraints(
        key="PatientID",
        not_null={
            "PatientID": is_null("PatientID"),
            "MRN": is_null("MRN"),
            "FirstName": is_null("FirstName"),
            "LastName": is_null("LastName"),
            "DateOfBirth": parse_date("DateOfBirth", "yyyy-MM-dd").isNull(),
            "LastModifiedDate": parse_text_stamp("LastModifiedDate").isNull(),
        },
        max_length=PATIENT_MAX_LENGTH,
    )


# --- bronze ------------------------------------------------------------------

def stamp_lineage(df: DataFrame, run_ts: dt.datetime, source_system: str, load_pattern: str) -> DataFrame:
    return df.withColumns({
        "_ingestion_timestamp": _ts(run_ts),
        "_source_system": F.lit(source_system),
        "_load_pattern": F.lit(load_pattern),
    })


def bronze_patients_increment(source: DataFrame, mark: dt.datetime, run_ts: dt.datetime,
                              source_system: str = "Patient registry DB") -> DataFrame:
    """Patients changed after the mark, stamped with lineage."""
    changed = extract_since(source, "LastModifiedDate", mark_literal(mark, ntz=False))
    return stamp_lineage(changed, run_ts, source_system, "Incremental")


def bronze_claims(raw: DataFrame, run_ts: dt.datetime, source_system: str = "Claims clearing files") -> DataFrame:
    return stamp_lineage(raw.select(*CLAIM_COLUMNS), run_ts, source_system, "Full overwrite")


def bronze_appointments(raw: DataFrame, run_ts: dt.datetime, source_system: str = "Scheduling exports") -> DataFrame:
    return stamp_lineage(raw.select(*APPOINTMENT_COLUMNS), run_ts, source_system, "Full overwrite")


# --- silver ------------------------------------------------------------------

def _silver_audit(run_ts: dt.datetime) -> dict[str, Column]:
    return {"_silver_timestamp": _ts(run_ts), "_source_layer": F.lit("Bronze"), "_quality_passed": F.lit(True)}


def patient_rules() -> list[Rule]:
    return [
        Rule("null_patient_id", is_null("PatientID")),
        Rule("age_out_of_range", F.col("Age").isNull() | ~F.col("Age").between(0, 120)),
        Rule("null_last_modified", is_null("LastModifiedDate")),
    ]


def standard_patient_values() -> dict[str, Column]:
    return {
        "IsActive": yn_to_bool("IsActive"),
        "Gender": map_values(F.upper(F.trim(F.col("Gender"))), {"MALE": "Male", "FEMALE": "Female"}, "Unknown"),
        "State": F.upper(F.trim(F.col("State"))),
        "InsuranceType": title_case("InsuranceType"),
    }


def typed_patients(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    typed = _typed(bronze, PATIENT_COLUMNS, {"Age": F.col("Age").cast("int"), **standard_patient_values()})
    return typed.withColumn("ICD10_Valid", F.col("PrimaryDiagnosis").rlike(ICD10_PATTERN)).withColumns(_silver_audit(run_ts))


def silver_patients(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return dedup_latest(apply_rules(typed_patients(bronze, run_ts), patient_rules()), ["PatientID"], ["LastModifiedDate"])


def claim_rules() -> list[Rule]:
    return [
        Rule("null_claim_id", is_null("ClaimID")),
        Rule("null_patient_id", is_null("PatientID")),
        Rule("invalid_billed", not_positive("BilledAmount")),
        Rule("approved_above_billed", _null_passes(F.col("ApprovedAmount") > F.col("BilledAmount"))),
    ]


def typed_claims(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    status = title_case("ClaimStatus")
    typed = _typed(bronze, CLAIM_COLUMNS, {
        "ServiceDate": parse_date("ServiceDate", "yyyy-MM-dd"),
        "SubmissionDate": parse_date("SubmissionDate", "yyyy-MM-dd"),
        "ProcessedDate": parse_date("ProcessedDate", "yyyy-MM-dd"),
        "BilledAmount": to_double("BilledAmount"),
        "ApprovedAmount": to_double("ApprovedAmount"),
        "DeniedAmount": to_double("DeniedAmount"),
        "PatientResponsibility": to_double("PatientResponsibility"),
        "ClaimStatus": status,
        "DenialReason": fill_when("DenialReason", status == "Denied", "Reason not specified", "N/A"),
        "LengthOfStay": to_int_truncated("LengthOfStay"),
        "LastModifiedDate": parse_text_stamp("LastModifiedDate"),
    })
    return typed.withColumns({
        "ICD10_Valid": F.col("DiagnosisCode").rlike(ICD10_PATTERN),
        "IsDenied": flag_equals("ClaimStatus", "Denied"),
        "ClaimLagDays": F.datediff(F.col("SubmissionDate"), F.col("ServiceDate")),
    }).withColumns(_silver_audit(run_ts))


def silver_claims(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return dedup_latest(apply_rules(typed_claims(bronze, run_ts), claim_rules()), ["ClaimID"], ["LastModifiedDate"])


def appointment_rules() -> list[Rule]:
    return [
        Rule("null_appointment_id", is_null("AppointmentID")),
        Rule("null_patient_id", is_null("PatientID")),
        Rule("null_scheduled_time", is_null("ScheduledDateTime")),
        Rule("negative_scheduled_duration", _null_passes(F.col("DurationScheduledMins") < 0)),
    ]


def typed_appointments(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    status = title_case("AppointmentStatus")
    typed = _typed(bronze, APPOINTMENT_COLUMNS, {
        "PatientAge": to_int_truncated("PatientAge"),
        "AppointmentType": title_case("AppointmentType"),
        "AppointmentStatus": status,
        "ScheduledDateTime": parse_text_stamp("ScheduledDateTime"),
        "ScheduledEndDateTime": parse_text_stamp("ScheduledEndDateTime"),
        "ActualEndDateTime": parse_text_stamp("ActualEndDateTime"),
        "DurationScheduledMins": to_int_truncated("DurationScheduledMins"),
        "DurationActualMins": to_int_truncated("DurationActualMins"),
        "WaitTimeMins": to_int_truncated("WaitTimeMins"),
        "IsTelemedicine": yn_to_bool("IsTelemedicine"),
        "FollowUpRequired": yn_to_bool("FollowUpRequired"),
        "FollowUpDays": to_int_truncated("FollowUpDays"),
        "CopayAmount": to_double("CopayAmount"),
        "LastModifiedDate": parse_text_stamp("LastModifiedDate"),
    })
    sched, actual = F.col("DurationScheduledMins"), F.col("DurationActualMins")
    ratio = F.try_divide(actual.cast("decimal(20,0)"), sched.cast("decimal(20,0)"))
    return typed.withColumns({
        "IsNoShow": flag_equals("AppointmentStatus", "No-show"),
        "EfficiencyRatio": F.when((F.col("AppointmentStatus") == "Completed") & (sched > 0), round_half_up(ratio, 2)),
    }).withColumns(_silver_audit(run_ts))


def silver_appointments(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return dedup_latest(apply_rules(typed_appointments(bronze, run_ts), appointment_rules()),
                        ["AppointmentID"], ["LastModifiedDate"])


def patients_funnel(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return rule_funnel(typed_patients(bronze, run_ts), patient_rules(), key=["PatientID"])


def claims_funnel(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return rule_funnel(typed_claims(bronze, run_ts), claim_rules(), key=["ClaimID"])


def appointments_funnel(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return rule_funnel(typed_appointments(bronze, run_ts), appointment_rules(), key=["AppointmentID"])


# --- gold --------------------------------------------------------------------

def _gold(run_ts: dt.datetime) -> Column:
    return _ts(run_ts).alias("_gold_timestamp")


def date_bounds(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """Least and greatest of claim service dates and appointment dates (one row)."""
    dates = (claims.select(F.col("ServiceDate").alias("d"))
             .unionByName(appointments.select(utc_date("ScheduledDateTime").alias("d"))))
    return dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def dim_date(claims: DataFrame, appointments: DataFrame, run_ts: dt.datetime) -> DataFrame:
    spine = date_spine(date_bounds(claims, appointments))
    parts = calendar_parts(F.col("FullDate"))
    return spine.select(*[v.alias(k) for k, v in parts.items()], _gold(run_ts))


DIM_PATIENT_COLUMNS = [
    "PatientID", "MRN", "FirstName", "LastName", "DateOfBirth", "Age", "Gender", "BloodType", "Ethnicity", "State",
    "ZipCode", "InsurancePayer", "InsurancePayerCode", "InsuranceType", "PrimaryDiagnosis", "PrimaryDiagnosisDesc",
    "Specialty", "IsActive",
]


def dim_patient(patients: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Patients with a dense key; direct identifiers are left out."""
    keyed = surrogate_key(patients.select(*DIM_PATIENT_COLUMNS), "PatientID", "PatientKey")
    return keyed.select("PatientKey", *DIM_PATIENT_COLUMNS, _gold(run_ts))


def _latest_attributes(claims: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key, the attributes of the claim with the latest ServiceDate (NULL
    lowest), ties by greatest ClaimID.  An aggregate, so it combines map-side
    and a key with many claims does not load one task."""
    best = F.max(F.struct("ServiceDate", "ClaimID", *attrs)).alias("_best")
    return (claims.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs]))


def providers_of(claims: DataFrame) -> DataFrame:
    """One row per provider with its latest name and specialty."""
    return _latest_attributes(claims, "ProviderID", ["ProviderName", "ProviderSpecialty"])


def dim_provider(claims: DataFrame, run_ts: dt.datetime) -> DataFrame:
    keyed = surrogate_key(providers_of(claims), "ProviderID", "ProviderKey")
    return keyed.select("ProviderKey", "ProviderID", "ProviderName", "ProviderSpecialty", _gold(run_ts))


def facilities_of(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """One row per facility of the claims, with the state its appointments name."""
    attrs = _latest_attributes(claims, "FacilityID", ["FacilityName", "FacilityType"])
    states = (appointments.where(F.col("FacilityID").isNotNull())
              .groupBy("FacilityID").agg(F.min("FacilityState").alias("FacilityState")))
    return attrs.join(states, "FacilityID", "left")


def dim_facility(claims: DataFrame, appointments: DataFrame, run_ts: dt.datetime) -> DataFrame:
    keyed = surrogate_key(facilities_of(claims, appointments), "FacilityID", "FacilityKey")
    return keyed.select("FacilityKey", "FacilityID", "FacilityName", "FacilityType", "FacilityState", _gold(run_ts))


def claim_measures(claims: DataFrame) -> DataFrame:
    """Clean claims with the fact's derived amounts."""
    return claims.withColumns({
        "NetRevenueAmount": round_half_up(money("ApprovedAmount") - money("PatientResponsibility"), 2),
        "DenialImpactAmount": round_half_up(money("DeniedAmount"), 2),
    })


FACT_COLUMNS = [
    "ClaimID", "PatientKey", "ProviderKey", "FacilityKey", "DateKey", "PatientID", "ProviderID", "FacilityID",
    "ServiceDate", "BilledAmount", "ApprovedAmount", "DeniedAmount", "PatientResponsibility", "NetRevenueAmount",
    "DenialImpactAmount", "LengthOfStay", "ClaimLagDays", "ClaimStatus", "IsDenied", "DenialReason", "CPTCode",
    "CPTDescription", "ProcedureCategory", "DiagnosisCode", "DiagnosisDescription", "ICD10_Valid", "IsInpatient",
    "SubmissionDate", "ProcessedDate",
]


def fact_claims(claims: DataFrame, patients: DataFrame, providers: DataFrame, facilities: DataFrame,
                dates: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per clean claim with four dimension keys; orphans keep a NULL key.

    The dimensions are joined by their natural keys with left joins.  One
    patient may hold a large share of the claims, so the patient lookup
    splits hot keys off into a broadcast join of a bounded key list.  The
    other dimensions are joined plainly: Spark broadcasts one whose measured
    size is under the broadcast threshold, and otherwise shuffles with
    adaptive skew splitting.
    """
    fact = (
        skew_split_join(claim_measures(claims), patients.select("PatientID", "PatientKey"), "PatientID", "left")
        .join(providers.select("ProviderID", "ProviderKey"), "ProviderID", "left")
        .join(facilities.select("FacilityID", "FacilityKey"), "FacilityID", "left")
        .join(dates.select(F.col("FullDate").alias("ServiceDate"), "DateKey"), "ServiceDate", "left")
    )
    return fact.select(*FACT_COLUMNS, _gold(run_ts))


def orphan_report(fact: DataFrame) -> DataFrame:
    """NULL count per foreign key, their sum, and rows missing any key."""
    keys = ["PatientKey", "ProviderKey", "FacilityKey", "DateKey"]
    names = ["null_patient_key", "null_provider_key", "null_facility_key", "null_date_key"]
    missing_any = F.lit(False)
    for k in keys:
        missing_any = missing_any | F.col(k).isNull()
    counts = fact.agg(
        F.count(F.lit(1)).alias("facts"),
        *[F.count_if(F.col(k).isNull()).alias(n) for k, n in zip(keys, names)],
        F.count_if(missing_any).alias("rows_missing_any"),
    )
    total = sum([F.col(n) for n in names[1:]], F.col(names[0]))
    return counts.select(
        "facts", *names, total.alias("null_key_total"), "rows_missing_any",
        (F.col("facts") - F.col("rows_missing_any")).alias("rows_with_all_keys"),
    )


def uncovered_claim_dates(claims: DataFrame, dates: DataFrame) -> DataFrame:
    """Claims whose service date is NULL or missing from the calendar."""
    uncovered = claims.join(dates.select(F.col("FullDate").alias("ServiceDate")), "ServiceDate", "left_anti")
    return uncovered.agg(
        F.count(F.lit(1)).alias("uncovered"),
        F.count_if(F.col("ServiceDate").isNull()).alias("null_service_dates"),
    )
