"""Healthcare jobs and reports over the patient, claims and appointment tables."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.catalog.listings import Listings
from lakesmith.catalog.shipments import current_shipments
from lakesmith.operators.incremental import advance_watermark, get_watermark
from lakesmith.operators.quality import constraint_violations, key_uniqueness
from lakesmith.plans import healthcare as hc
from lakesmith.plans import healthcare_reports as rpt
from lakesmith.plans import patients as pat
from lakesmith.plans.healthcare_job import HealthcareInputs, load_patients, promote, refresh, write_silver
from lakesmith.sinks.layout import cluster_rewrite
from lakesmith.sinks.tables import write_overwrite
from lakesmith.sources.inputs import read_input
from lakesmith.workspace import Workspace, materialize, shared_root


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _inputs(spark: SparkSession, folder: str) -> HealthcareInputs:
    return HealthcareInputs(
        patient_staging=read_input(spark, folder, "patient_staging"),
        claims_raw=read_input(spark, folder, "claims_raw"),
        appointments_raw=read_input(spark, folder, "appointments_raw"),
        load_marks=read_input(spark, folder, "load_marks"),
    )


class Layers:
    """Lazily built healthcare layers for reports; nothing is written except
    the checkpoints that fix the dimension keys."""

    def __init__(self, spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, reuse: bool = False):
        """``reuse``: the caller builds several gold tables, so silver claims
        and appointments are written once and shared instead of recomputed."""
        self.spark, self.folder, self.run_ts, self.reuse = spark, folder, run_ts or _now(), reuse
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._get(f"raw_{name}", lambda: read_input(self.spark, self.folder, name))

    def source_patients(self):
        return self._get("source_patients", lambda: hc.promote_patients(self.raw("patient_staging")))

    def bronze_patients(self):
        def build():
            mark = get_watermark(self.raw("load_marks"), "Patients")
            return hc.bronze_patients_increment(self.source_patients(), mark, self.run_ts)
        return self._get("bronze_patients", build)

    def bronze_claims(self):
        return self._get("bronze_claims", lambda: hc.bronze_claims(self.raw("claims_raw"), self.run_ts))

    def bronze_appointments(self):
        return self._get("bronze_appointments",
                         lambda: hc.bronze_appointments(self.raw("appointments_raw"), self.run_ts))

    def silver_patients(self):
        return self._get("silver_patients", lambda: hc.silver_patients(self.bronze_patients(), self.run_ts))

    def silver_claims(self):
        return self._get("silver_claims", lambda: hc.silver_claims(self.bronze_claims(), self.run_ts))

    def silver_appointments(self):
        return self._get("silver_appointments",
                         lambda: hc.silver_appointments(self.bronze_appointments(), self.run_ts))

    # The fact reads silver claims four times (calendar bounds, two
    # dimensions, the fact itself), so with ``reuse`` they are written once,
    # as the refresh job writes them, instead of being recomputed by every
    # consumer.  A single consumer reads them lazily.

    def gold_claims(self):
        if not self.reuse:
            return self.silver_claims()
        return self._get("gold_claims", lambda: materialize(self.silver_claims()))

    def gold_appointments(self):
        if not self.reuse:
            return self.silver_appointments()
        return self._get("gold_appointments", lambda: materialize(self.silver_appointments()))

    def dim_date(self):
        return self._get("dim_date", lambda: hc.dim_date(self.gold_claims(), self.gold_appointments(), self.run_ts))

    def dim_patient(self):
        return self._get("dim_patient", lambda: hc.dim_patient(self.silver_patients(), self.run_ts))

    def dim_provider(self):
        return self._get("dim_provider", lambda: hc.dim_provider(self.gold_claims(), self.run_ts))

    def dim_facility(self):
        return self._get("dim_facility", lambda: hc.dim_facility(self.gold_claims(), self.gold_appointments(),
                                                                 self.run_ts))

    def fact_claims(self):
        def build():
            fact = hc.fact_claims(self.gold_claims(), self.dim_patient(), self.dim_provider(), self.dim_facility(),
                                  self.dim_date(), self.run_ts)
            return materialize(fact) if self.reuse else fact
        return self._get("fact_claims", build)


# --- jobs that write tables --------------------------------------------------

def healthcare_medallion_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: bronze loads, silver cleaning, calendar, dimensions, fact."""
    ws = Workspace.for_run(spark, "healthcare")
    result = refresh(spark, _inputs(spark, folder), ws, _now())
    return result.tables["fact_claims"]


def promote_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and check the staging load, then write the typed source table."""
    ws = Workspace.for_run(spark, "patients_source")
    return promote(read_input(spark, folder, "patient_staging"), ws.table("source", "patients"))


def bronze_patients_incremental(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Patients changed after the stored mark, merged into bronze; then the mark advances."""
    ws = ws or Workspace.for_run(spark, "bronze_patients")
    inputs = _inputs(spark, folder)
    source = promote(inputs.patient_staging, ws.table("source", "patients"))
    bronze, mark = load_patients(source, get_watermark(inputs.load_marks, "Patients"), ws, _now())
    write_overwrite(advance_watermark(inputs.load_marks, "Patients", mark), ws.table("control", "load_marks"))
    return bronze


def bronze_claims(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.for_run(spark, "bronze_claims")
    return write_overwrite(hc.bronze_claims(read_input(spark, folder, "claims_raw"), _now()),
                           ws.table("bronze", "claims"))


def bronze_appointments(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.for_run(spark, "bronze_appointments")
    return write_overwrite(hc.bronze_appointments(read_input(spark, folder, "appointments_raw"), _now()),
                           ws.table("bronze", "appointments"))


def silver_patients(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    ws = Workspace.for_run(spark, "silver_patients")
    table, _ = write_silver(hc.typed_patients(layers.bronze_patients(), layers.run_ts), hc.patient_rules(),
                            "PatientID", ws.table("silver", "patients"), "patients")
    return table


def silver_claims(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    ws = Workspace.for_run(spark, "silver_claims")
    table, _ = write_silver(hc.typed_claims(layers.bronze_claims(), layers.run_ts), hc.claim_rules(),
                            "ClaimID", ws.table("silver", "claims"), "claims")
    return table


def silver_appointments(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    ws = Workspace.for_run(spark, "silver_appointments")
    table, _ = write_silver(hc.typed_appointments(layers.bronze_appointments(), layers.run_ts),
                            hc.appointment_rules(), "AppointmentID", ws.table("silver", "appointments"), "appointments")
    return table


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    ws = Workspace.for_run(spark, "dim_date")
    silver = write_overwrite(layers.dim_date(), ws.table("silver", "dim_date"))
    return write_overwrite(silver.withColumn("_gold_timestamp", F.lit(_now()).cast("timestamp")),
                           ws.table("gold", "dim_date"))


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.for_run(spark, "dim_patient")
    return write_overwrite(Layers(spark, folder).dim_patient(), ws.table("gold", "dim_patient"))


def dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.for_run(spark, "dim_provider")
    return write_overwrite(Layers(spark, folder).dim_provider(), ws.table("gold", "dim_provider"))


def dim_facility(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace.for_run(spark, "dim_facility")
    return write_overwrite(Layers(spark, folder).dim_facility(), ws.table("gold", "dim_facility"))


def fact_claims(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, reuse=True)
    ws = Workspace.for_run(spark, "fact_claims")
    fact = cluster_rewrite(layers.fact_claims(), ["DiagnosisCode", "ClaimStatus", "ServiceDate"])
    table = write_overwrite(fact, ws.table("gold", "fact_claims"))
    orphans = hc.orphan_report(table).first()
    if orphans["rows_missing_any"]:
        logging.getLogger(__name__).warning("claims facts with missing keys: %s", orphans.asDict())
    return table


# --- checks and funnels ------------------------------------------------------

def patient_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hc.patient_staging_profile(read_input(spark, folder, "patient_staging"))


def patient_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return constraint_violations(read_input(spark, folder, "patient_staging"), hc.patient_constraints())


def patients_rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hc.patients_funnel(layers.bronze_patients(), layers.run_ts)


def claims_rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hc.claims_funnel(layers.bronze_claims(), layers.run_ts)


def appointments_rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hc.appointments_funnel(layers.bronze_appointments(), layers.run_ts)


def claims_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return rpt.missing_keys(layers.silver_claims(), layers.silver_patients())


def uncovered_claim_dates(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, reuse=True)
    return hc.uncovered_claim_dates(layers.silver_claims(), layers.dim_date())


def dim_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, reuse=True)
    dims = {"dim_patient": layers.dim_patient(), "dim_provider": layers.dim_provider(),
            "dim_facility": layers.dim_facility(), "dim_date": layers.dim_date()}
    return reduce(DataFrame.unionByName, [key_uniqueness(df, name) for name, df in dims.items()])


# --- reports -----------------------------------------------------------------

def patient_mix(spark, folder):
    return rpt.patient_mix(Layers(spark, folder).silver_patients())


def top_patient_diagnoses(spark, folder):
    return rpt.top_patient_diagnoses(Layers(spark, folder).source_patients())


def icd_validity(spark, folder):
    layers = Layers(spark, folder)
    return rpt.icd_validity(layers.silver_patients(), layers.silver_claims())


def bronze_claims_by_status(spark, folder):
    return rpt.bronze_claims_by_status(read_input(spark, folder, "claims_raw"))


def claims_by_status(spark, folder):
    return rpt.claims_by_status(Layers(spark, folder).silver_claims())


def top_payers(spark, folder):
    return rpt.top_payers(read_input(spark, folder, "claims_raw"))


def denial_rate_by_claim_payer(spark, folder):
    return rpt.denial_rate_by_claim_payer(Layers(spark, folder).silver_claims())


def claim_lag_stats(spark, folder):
    return rpt.claim_lag_stats(Layers(spark, folder).silver_claims())


def appointment_mix(spark, folder):
    return rpt.appointment_mix(read_input(spark, folder, "appointments_raw"))


def appointment_status_share(spark, folder):
    return rpt.appointment_status_share(Layers(spark, folder).silver_appointments())


def no_show_rate(spark, folder):
    layers = Layers(spark, folder)
    return rpt.no_show_rate(layers.raw("appointments_raw"), layers.silver_appointments())


def wait_by_type(spark, folder):
    return rpt.wait_by_type(Layers(spark, folder).silver_appointments())


def telemedicine_share(spark, folder):
    return rpt.telemedicine_share(Layers(spark, folder).silver_appointments())


def efficiency_summary(spark, folder):
    return rpt.efficiency_summary(Layers(spark, folder).silver_appointments())


def calendar_summary(spark, folder):
    return rpt.calendar_summary(Layers(spark, folder).dim_date())


def calendar_breakdown(spark, folder):
    return rpt.calendar_breakdown(Layers(spark, folder).dim_date())


def revenue_by_patient_payer(spark, folder):
    layers = Layers(spark, folder)
    return rpt.revenue_by_patient_payer(layers.silver_claims(), layers.silver_patients())


def claims_by_facility(spark, folder):
    layers = Layers(spark, folder)
    return rpt.claims_by_facility(layers.silver_claims(), hc.facilities_of(layers.silver_claims(), layers.silver_appointments()))


def monthly_claims(spark, folder):
    return rpt.monthly_claims(Layers(spark, folder).silver_claims())


def top_claim_diagnoses(spark, folder):
    return rpt.top_claim_diagnoses(Layers(spark, folder).silver_claims())


def provider_denial_scorecard(spark, folder):
    layers = Layers(spark, folder, reuse=True)
    return rpt.provider_denial_scorecard(layers.gold_claims(), layers.dim_provider())


def provider_monthly_volume(spark, folder):
    layers = Layers(spark, folder)
    return rpt.provider_monthly_volume(layers.silver_claims(), layers.silver_appointments())


def claim_turnaround_by_payer(spark, folder):
    return rpt.claim_turnaround_by_payer(Layers(spark, folder).silver_claims())


def patient_activity_summary(spark, folder):
    layers = Layers(spark, folder)
    return rpt.patient_activity_summary(layers.dim_patient(), layers.silver_claims(), layers.silver_appointments())


def facility_monthly_utilization(spark, folder):
    layers = Layers(spark, folder)
    return rpt.facility_monthly_utilization(layers.silver_claims(), layers.silver_appointments())


def payer_mismatch_claims(spark, folder):
    layers = Layers(spark, folder)
    return rpt.payer_mismatch_claims(layers.silver_claims(), layers.silver_patients())


def approx_distinct_patients_by_payer(spark, folder):
    return rpt.approx_distinct_patients_by_payer(Layers(spark, folder).silver_claims())


def approx_billed_quantiles_by_category(spark, folder):
    return rpt.approx_billed_quantiles_by_category(Layers(spark, folder).silver_claims())


def layer_row_counts(spark, folder):
    """Row count of every bronze, silver and gold table the jobs write."""
    layers, listings = Layers(spark, folder, reuse=True), Listings(spark, folder)
    claims, appointments, patients = layers.gold_claims(), layers.gold_appointments(), materialize(layers.silver_patients())
    # Keys don't change a dimension's rows, so they aren't built; the fact has
    # a row per clean claim, and load times don't change the listings' number.
    tables = {
        "bronze_listings": listings.rows(), "silver_listings": listings.silver(),
        "bronze_patients": layers.bronze_patients(), "bronze_claims": layers.bronze_claims(),
        "bronze_appointments": layers.bronze_appointments(), "silver_patients": patients,
        "silver_claims": claims, "silver_appointments": appointments,
        "silver_shipments": current_shipments(spark, folder), "dim_date": layers.dim_date(),
        "dim_patient": patients, "dim_provider": hc.providers_of(claims),
        "dim_facility": hc.facilities_of(claims, appointments), "fact_claims": claims,
    }
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def claims_denial_reasons(spark, folder):
    return rpt.claims_denial_reasons(Layers(spark, folder).silver_claims())


def dim_patient_history(spark, folder):
    """The patient dimension with all its versions, written as a gold table."""
    ws = Workspace.for_run(spark, "dim_patient_history")
    return write_overwrite(pat.patient_history(read_input(spark, folder, "patient_staging")),
                           ws.table("gold", "dim_patient_history"))


def claims_with_patient_as_of(spark, folder):
    """Claims with the patient's insurance on the day of service, written as a gold table."""
    history = materialize(pat.patient_history(read_input(spark, folder, "patient_staging")))
    return write_overwrite(pat.claims_with_patient(materialize(Layers(spark, folder).silver_claims()), history),
                           Workspace.for_run(spark, "claims_as_of").table("gold", "claims_with_patient"))


def patient_identity_groups(spark, folder):
    """The map from every patient ID to the person's one identity, written as a table."""
    tables = (read_input(spark, folder, t) for t in ("patient_staging", "claims_raw", "appointments_raw"))
    return write_overwrite(pat.identity_groups(*tables),
                           Workspace.for_run(spark, "patient_identity").table("gold", "patient_identity"))


def claims_pseudonymised_extract(spark, folder, salts: str | None = None):
    """Clean claims for outside analysis.

    The salts lie apart from the extract, at the path ``salts``, and are used
    again by later runs.
    """
    claims = materialize(Layers(spark, folder).silver_claims())
    kept = pat.patient_salts(claims, salts or f"{shared_root(spark)}/lakesmith/patient_salts")
    return write_overwrite(pat.pseudonymised_claims(claims, kept),
                           Workspace.for_run(spark, "claims_extract").table("extract", "claims"))
