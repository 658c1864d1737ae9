"""KPI reports over the healthcare layers.  Each takes DataFrames and
returns a DataFrame; all aggregation is partial before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.parse import utc_date
from lakesmith.operators.aggregate import avg_exact, money, pct, round_half_up, share_of_total, sum_money, top_k, value_counts
from lakesmith.plans.healthcare import claim_measures


def patient_mix(patients: DataFrame) -> DataFrame:
    df = patients.withColumn("IsActive", F.when(F.col("IsActive"), "true").otherwise("false"))
    return value_counts(df, ["IsActive", "InsurancePayer", "Gender", "InsuranceType"], "patients")


def top_patient_diagnoses(patients: DataFrame) -> DataFrame:
    counts = patients.groupBy("PrimaryDiagnosis", "PrimaryDiagnosisDesc").agg(F.count(F.lit(1)).alias("patients"))
    order = [F.col("patients").desc(), F.col("PrimaryDiagnosis").asc_nulls_first(),
             F.col("PrimaryDiagnosisDesc").asc_nulls_first()]
    return top_k(counts, order, 5).select("rank", "PrimaryDiagnosis", "PrimaryDiagnosisDesc", "patients")


def icd_validity(patients: DataFrame, claims: DataFrame) -> DataFrame:
    def flags(df: DataFrame, source: str) -> DataFrame:
        flag = F.when(F.col("ICD10_Valid").isNull(), "null").when(F.col("ICD10_Valid"), "true").otherwise("false")
        return df.select(F.lit(source).alias("source"), flag.alias("flag"))

    both = flags(patients, "patients").unionByName(flags(claims, "claims"))
    return both.groupBy("source", "flag").agg(F.count(F.lit(1)).alias("rows"))


def bronze_claims_by_status(raw: DataFrame) -> DataFrame:
    return raw.groupBy("ClaimStatus").agg(F.count(F.lit(1)).alias("claims"))


def claims_by_status(claims: DataFrame) -> DataFrame:
    return claims.groupBy("ClaimStatus").agg(
        F.count(F.lit(1)).alias("claims"),
        sum_money("BilledAmount").alias("total_billed"),
        avg_exact("BilledAmount", 2, as_money=True).alias("avg_billed"),
        avg_exact("ApprovedAmount", 2, as_money=True).alias("avg_approved"),
    )


def top_payers(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("InsurancePayer").agg(F.count(F.lit(1)).alias("claims"))
    order = [F.col("claims").desc(), F.col("InsurancePayer").asc_nulls_first()]
    return top_k(counts, order, 5).select("rank", "InsurancePayer", "claims")


def denial_rate_by_claim_payer(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("InsurancePayer").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("IsDenied")).alias("denied"))
    return g.withColumn("denial_rate_pct", pct(F.col("denied"), F.col("claims")))


def claim_lag_stats(claims: DataFrame) -> DataFrame:
    lag = claims.where(F.col("ClaimLagDays") >= 0)
    return lag.agg(
        F.count(F.lit(1)).alias("claims"),
        avg_exact("ClaimLagDays", 1).alias("avg_lag_days"),
        F.min("ClaimLagDays").alias("min_lag_days"),
        F.max("ClaimLagDays").alias("max_lag_days"),
    )


def appointment_mix(raw: DataFrame) -> DataFrame:
    return value_counts(raw, ["AppointmentStatus", "AppointmentType"], "appointments")


def appointment_status_share(appointments: DataFrame) -> DataFrame:
    g = appointments.groupBy("AppointmentStatus").agg(F.count(F.lit(1)).alias("appointments"))
    return share_of_total(g, "appointments")


def no_show_rate(raw: DataFrame, appointments: DataFrame) -> DataFrame:
    bronze = raw.agg(F.lit("bronze").alias("layer"), F.count(F.lit(1)).alias("appointments"),
                     F.count_if(F.col("AppointmentStatus") == "No-Show").alias("no_shows"))
    silver = appointments.agg(F.lit("silver").alias("layer"), F.count(F.lit(1)).alias("appointments"),
                              F.count_if(F.col("IsNoShow")).alias("no_shows"))
    both = bronze.unionByName(silver)
    return both.withColumn("no_show_pct", pct(F.col("no_shows"), F.col("appointments")))


def wait_by_type(appointments: DataFrame) -> DataFrame:
    done = appointments.where(F.col("AppointmentStatus") == "Completed")
    return done.groupBy("AppointmentType").agg(
        F.count(F.lit(1)).alias("appointments"),
        avg_exact("WaitTimeMins", 1).alias("avg_wait_mins"),
        avg_exact("CopayAmount", 2, as_money=True).alias("avg_copay"),
    )


def telemedicine_share(appointments: DataFrame) -> DataFrame:
    g = appointments.groupBy("IsTelemedicine").agg(F.count(F.lit(1)).alias("appointments"))
    return share_of_total(g, "appointments")


def efficiency_summary(appointments: DataFrame) -> DataFrame:
    r = appointments.where(F.col("EfficiencyRatio").isNotNull())
    ratio = money("EfficiencyRatio")
    return r.agg(
        F.count(F.lit(1)).alias("appointments"),
        avg_exact(ratio, 2, as_money=True).alias("avg_ratio"),
        round_half_up(F.min(ratio), 2).alias("min_ratio"),
        round_half_up(F.max(ratio), 2).alias("max_ratio"),
    )


def calendar_summary(dates: DataFrame) -> DataFrame:
    return dates.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("FullDate").alias("first_date"),
        F.max("FullDate").alias("last_date"),
        F.count_distinct("Year").alias("years"),
        F.count_if(F.col("IsWeekend")).alias("weekend_days"),
    )


def calendar_breakdown(dates: DataFrame) -> DataFrame:
    fiscal = F.concat(F.lit("FY"), F.col("FiscalYear").cast("string"), F.lit(" Q"), F.col("FiscalQuarter").cast("string"))
    df = dates.select(
        F.col("Year").cast("string").alias("Year"),
        F.when(F.col("IsWeekend"), "true").otherwise("false").alias("IsWeekend"),
        fiscal.alias("FiscalQuarter"),
    )
    return value_counts(df, ["Year", "IsWeekend", "FiscalQuarter"], "days")


# The fact has one row per clean claim, so these reports sum the clean claims
# themselves, per key of the one dimension they show, and join that dimension
# to the sums.  No key is built and no hot patient or provider meets a join.

def revenue_by_patient_payer(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claim amounts per patient's current payer; claims of unknown patients are left out."""
    amounts = {"b": "BilledAmount", "a": "ApprovedAmount", "n": "NetRevenueAmount", "d": "DenialImpactAmount"}
    per_patient = claim_measures(claims).groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("n_claims"), *[F.sum(money(c)).alias(k) for k, c in amounts.items()])
    g = per_patient.join(patients.select("PatientID", "InsurancePayer"), "PatientID").groupBy("InsurancePayer").agg(
        F.sum("n_claims").alias("claims"), *[F.sum(k).alias(k) for k in amounts])
    rate = round_half_up(F.try_divide(F.col("d") * 100, F.when(F.col("b") != 0, F.col("b"))), 1)
    return g.select(
        "InsurancePayer", "claims",
        round_half_up(F.col("b"), 2).alias("total_billed"),
        round_half_up(F.col("a"), 2).alias("total_approved"),
        round_half_up(F.col("n"), 2).alias("total_net"),
        round_half_up(F.col("d"), 2).alias("total_denied"),
        rate.alias("denial_rate_by_amount_pct"),
    )


def claims_by_facility(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    per_facility = claims.groupBy("FacilityID").agg(F.count(F.lit(1)).alias("n"), F.sum(money("BilledAmount")).alias("b"))
    return per_facility.join(facilities, "FacilityID").groupBy("FacilityState", "FacilityType").agg(
        F.sum("n").alias("claims"), round_half_up(F.sum("b"), 2).alias("total_billed"))


def monthly_claims(claims: DataFrame) -> DataFrame:
    """The calendar spans all service dates, so only claims without one are left out."""
    g = claim_measures(claims).where(F.col("ServiceDate").isNotNull()).groupBy(
        F.year("ServiceDate").alias("Year"), F.month("ServiceDate").alias("Month")).agg(
        F.count(F.lit(1)).alias("claims"),
        sum_money("BilledAmount").alias("total_billed"),
        sum_money("DenialImpactAmount").alias("total_denied"),
    )
    return g.orderBy("Year", "Month")


def top_claim_diagnoses(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("DiagnosisCode", "DiagnosisDescription").agg(
        F.count(F.lit(1)).alias("claims"), sum_money("BilledAmount").alias("total_billed"))
    order = [F.col("claims").desc(), F.col("DiagnosisCode").asc_nulls_first(),
             F.col("DiagnosisDescription").asc_nulls_first()]
    return top_k(g, order, 5).select("rank", "DiagnosisCode", "DiagnosisDescription", "claims", "total_billed")


def provider_denial_scorecard(claims: DataFrame, providers: DataFrame) -> DataFrame:
    per_provider = claims.groupBy("ProviderID").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("IsDenied")).alias("denied"),
        sum_money("BilledAmount").alias("total_billed"),
        sum_money("ApprovedAmount").alias("total_approved"),
    )
    return per_provider.join(providers, "ProviderID").select(
        "ProviderKey", "ProviderID", "ProviderName", "ProviderSpecialty", "claims", "denied",
        pct(F.col("denied"), F.col("claims")).alias("denial_rate_pct"), "total_billed", "total_approved",
    )


def missing_keys(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """What :func:`lakesmith.plans.healthcare.orphan_report` says of the fact, without building it.

    Providers, facilities and dates come from the claims themselves, so their
    keys are missing only where the claim names none.
    """
    gaps = [F.col(c).isNull().alias(k) for c, k in
            (("ProviderID", "ProviderKey"), ("FacilityID", "FacilityKey"), ("ServiceDate", "DateKey"))]
    groups = claims.groupBy("PatientID", *gaps).agg(F.count(F.lit(1)).alias("n"))
    known = patients.select("PatientID", F.lit(False).alias("PatientKey"))
    marked = groups.join(known, "PatientID", "left").withColumn("PatientKey", F.col("PatientKey").isNull())
    keys = ["PatientKey", "ProviderKey", "FacilityKey", "DateKey"]
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    any_key = F.col("PatientKey") | F.col("ProviderKey") | F.col("FacilityKey") | F.col("DateKey")
    names = ["null_patient_key", "null_provider_key", "null_facility_key", "null_date_key"]
    counts = marked.agg(total(F.lit(True)).alias("facts"), *[total(F.col(k)).alias(n) for k, n in zip(keys, names)],
                        total(any_key).alias("rows_missing_any"))
    return counts.select("facts", *names, sum([F.col(n) for n in names[1:]], F.col(names[0])).alias("null_key_total"),
                         "rows_missing_any", (F.col("facts") - F.col("rows_missing_any")).alias("rows_with_all_keys"))


def patient_activity_summary(patients: DataFrame, claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per patient, claim and appointment activity.  Both sides are
    aggregated per PatientID before the join, so a patient with a large
    share of the rows is reduced map-side rather than in one task."""
    c = claims.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("IsDenied")).alias("denied_claims"),
        F.sum(money("BilledAmount")).alias("_billed"),
        F.max("ServiceDate").alias("last_service_date"),
    )
    a = appointments.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("IsNoShow")).alias("no_shows"),
        F.max("ScheduledDateTime").alias("last_appointment"),
    )
    joined = patients.select("PatientKey", "PatientID").join(c, "PatientID", "left").join(a, "PatientID", "left")
    return joined.select(
        "PatientKey", "PatientID",
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("denied_claims", F.lit(0)).cast("long").alias("denied_claims"),
        round_half_up(F.coalesce(F.col("_billed"), F.lit(0)), 2).alias("total_billed"),
        "last_service_date",
        F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
        F.coalesce("no_shows", F.lit(0)).cast("long").alias("no_shows"),
        "last_appointment",
    )


def facility_monthly_utilization(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    keys = ["FacilityID", "Year", "Month"]
    c = (claims.where(F.col("FacilityID").isNotNull() & F.col("ServiceDate").isNotNull())
         .groupBy("FacilityID", F.year("ServiceDate").alias("Year"), F.month("ServiceDate").alias("Month"))
         .agg(F.count(F.lit(1)).alias("claims"), F.sum(money("BilledAmount")).alias("_billed")))
    day = utc_date("ScheduledDateTime")
    a = (appointments.where(F.col("FacilityID").isNotNull() & F.col("ScheduledDateTime").isNotNull())
         .groupBy("FacilityID", F.year(day).alias("Year"), F.month(day).alias("Month"))
         .agg(F.count(F.lit(1)).alias("appointments"),
              F.count_if(F.col("AppointmentStatus") == "Completed").alias("completed"),
              F.count_if(F.col("IsNoShow")).alias("no_shows")))
    j = c.join(a, keys, "full")
    zero = F.lit(0).cast("long")
    return j.select(
        *keys,
        F.coalesce("claims", zero).alias("claims"),
        round_half_up(F.coalesce(F.col("_billed"), F.lit(0)), 2).alias("total_billed"),
        F.coalesce("appointments", zero).alias("appointments"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("no_shows", zero).alias("no_shows"),
    )


def payer_mismatch_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claim payer against the patient's current payer.  Claims are first
    counted per (PatientID, payer), so the join carries one row per pair."""
    per_patient = claims.groupBy("PatientID", F.col("InsurancePayer").alias("claim_payer")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_patient.join(patients.select("PatientID", F.col("InsurancePayer").alias("patient_payer")),
                              "PatientID", "inner")
    g = joined.groupBy("claim_payer", "patient_payer").agg(F.sum("n").cast("long").alias("claims"))
    return g.withColumn("is_match", F.col("claim_payer").eqNullSafe(F.col("patient_payer")))


def approx_distinct_patients_by_payer(claims: DataFrame) -> DataFrame:
    """Distinct patients per claim payer from one HyperLogLog sketch each,
    which counts small groups exactly."""
    patients = F.hll_sketch_estimate(F.hll_sketch_agg("PatientID", F.lit(14)))
    return claims.groupBy("InsurancePayer").agg(F.coalesce(patients, F.lit(0)).alias("approx_patients"))


def approx_billed_quantiles_by_category(claims: DataFrame) -> DataFrame:
    q = F.percentile_approx("BilledAmount", [0.5, 0.9, 0.99], 10000)
    g = claims.groupBy("ProcedureCategory").agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
    return g.select("ProcedureCategory", "claims", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def claims_denial_reasons(claims: DataFrame) -> DataFrame:
    """Denied claims, billed and denied amounts per denial reason and claim payer."""
    denied = claims.where(F.col("IsDenied"))
    return denied.groupBy("DenialReason", "InsurancePayer").agg(
        F.count(F.lit(1)).alias("denied_claims"),
        sum_money("BilledAmount").alias("total_billed"),
        sum_money("DeniedAmount").alias("total_denied"),
    )


def provider_monthly_volume(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """Claims and appointments per provider and calendar month."""
    def per_month(df: DataFrame, day: Column, name: str) -> DataFrame:
        dated = df.select("ProviderID", F.year(day).alias("Year"), F.month(day).alias("Month")).dropna()
        return dated.groupBy("ProviderID", "Year", "Month").agg(F.count(F.lit(1)).alias(name))

    both = per_month(claims, F.col("ServiceDate"), "claims").join(
        per_month(appointments, utc_date("ScheduledDateTime"), "appointments"), ["ProviderID", "Year", "Month"], "full")
    return both.fillna(0, ["claims", "appointments"])


def claim_turnaround_by_payer(claims: DataFrame) -> DataFrame:
    """Days from submission to processing per payer, and claims still waiting.

    The median is taken over counts per number of days, so a payer with many
    claims costs one row per day of turnaround.
    """
    days = F.date_diff("ProcessedDate", "SubmissionDate")
    counts = claims.groupBy("InsurancePayer", F.when(days >= 0, days).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ProcessedDate").isNull()).alias("waiting"))
    known = F.when(F.col("days").isNotNull(), F.col("n"))
    return counts.groupBy("InsurancePayer").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("processed_claims"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"),
        F.max("days").alias("max_days"), F.sum("waiting").alias("waiting_claims"))
