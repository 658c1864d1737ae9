"""The healthcare refresh job: writes bronze, silver and gold.

Order matters where state is involved: the patients mark advances only after
the bronze write succeeded, so a stop in between replays the same increment
and the upsert absorbs it.  Rule counts come from the same pass that writes
each silver table (``DataFrame.observe``), not from extra scans.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.parse import utc_wall_clock
from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.incremental import advance_watermark, get_watermark
from lakesmith.operators.quality import constraint_violations, key_uniqueness, tag_rules
from lakesmith.plans import healthcare as hc
from lakesmith.sinks.keyed_store import KeyedStore
from lakesmith.sinks.layout import cluster_rewrite
from lakesmith.sinks.tables import read_table, write_overwrite
from lakesmith.workspace import Workspace, materialize

log = logging.getLogger(__name__)


@dataclass
class HealthcareInputs:
    patient_staging: DataFrame
    claims_raw: DataFrame
    appointments_raw: DataFrame
    load_marks: DataFrame


@dataclass
class HealthcareResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rule_counts: dict[str, dict[str, int]] = field(default_factory=dict)
    marks: DataFrame | None = None


def write_silver(typed: DataFrame, rules, key: str, path: str, name: str) -> tuple[DataFrame, dict[str, int]]:
    """Apply rules, keep the newest row per key and overwrite the table,
    counting drops per rule in the same pass."""
    tagged = tag_rules(typed, rules)
    by_rule = Observation(f"{name}_rules")
    tagged = tagged.observe(by_rule, *[F.count_if(F.col("_failed_rule") == i).alias(r.name)
                                       for i, r in enumerate(rules, 1)],
                            F.count(F.lit(1)).alias("input"))
    passed = tagged.where(F.col("_failed_rule").isNull()).drop("_failed_rule")
    kept_obs = Observation(f"{name}_kept")
    passed = passed.observe(kept_obs, F.count(F.lit(1)).alias("passed"))
    table = write_overwrite(dedup_latest(passed, [key], ["LastModifiedDate"]), path)
    counts = dict(by_rule.get)
    written = table.count()
    counts["duplicate"] = kept_obs.get["passed"] - written
    counts["output"] = written
    log.info("%s rule counts: %s", name, counts)
    return table, counts


def promote(staging: DataFrame, path: str) -> DataFrame:
    """Profile the staging load, report constraint violations, then write the
    typed source table.  The staging input itself is left as it is."""
    log.info("staging profile: %s", hc.patient_staging_profile(staging).first().asDict())
    violations = constraint_violations(staging, hc.patient_constraints()).where("violations > 0")
    log.info("staging constraint violations: %s", [r.asDict() for r in violations.collect()])
    return write_overwrite(hc.promote_patients(staging), path)


def load_patients(source: DataFrame, mark: dt.datetime, ws: Workspace, run_ts: dt.datetime) -> tuple[DataFrame, dt.datetime]:
    """Merge the patients changed since the last run into bronze.

    ``mark`` is where the first run starts; later ones go on from the mark
    stored with the table.  Returns the table and its mark.
    """
    increment = hc.bronze_patients_increment(source, mark, run_ts)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in increment.schema)
    store = KeyedStore(source.sparkSession, ws, "bronze", "patients", "PatientID", schema)
    state = store.state()
    if state.run:
        increment = hc.bronze_patients_increment(source, state.mark, run_ts)
    stamp = utc_wall_clock("LastModifiedDate")
    rows, low, high = increment.agg(F.count(F.lit(1)), F.min(stamp), F.max(stamp)).first()
    if rows:
        store.commit(store.merge(increment), high)
    log.info("bronze patients: %s rows merged, stamps %s .. %s", rows, low, high)
    return store.table(), max(m for m in (mark, state.mark, high) if m is not None)


def refresh(spark: SparkSession, inputs: HealthcareInputs, ws: Workspace, run_ts: dt.datetime,
            fact_files: int | None = None) -> HealthcareResult:
    """Run the whole medallion and return every table read back from storage."""
    out = HealthcareResult()
    t = out.tables

    # The patient, claim and appointment chains are independent until the
    # calendar, so their jobs are submitted from three threads and share the
    # cluster; the gold tables that combine them are built afterwards.
    def patients() -> None:
        t["source_patients"] = promote(inputs.patient_staging, ws.table("source", "patients"))
        # The control table kept by earlier runs wins over the seed marks given.
        stored = read_table(spark, ws.table("control", "load_marks"))
        marks = materialize(stored if stored is not None else inputs.load_marks)
        t["bronze_patients"], mark = load_patients(t["source_patients"], get_watermark(marks, "Patients"), ws, run_ts)
        out.marks = write_overwrite(advance_watermark(marks, "Patients", mark), ws.table("control", "load_marks"))
        t["silver_patients"], out.rule_counts["patients"] = write_silver(
            hc.typed_patients(t["bronze_patients"], run_ts), hc.patient_rules(), "PatientID",
            ws.table("silver", "patients"), "patients")

    def claims() -> None:
        t["bronze_claims"] = write_overwrite(hc.bronze_claims(inputs.claims_raw, run_ts), ws.table("bronze", "claims"))
        t["silver_claims"], out.rule_counts["claims"] = write_silver(
            hc.typed_claims(t["bronze_claims"], run_ts), hc.claim_rules(), "ClaimID",
            ws.table("silver", "claims"), "claims")

    def appointments() -> None:
        t["bronze_appointments"] = write_overwrite(hc.bronze_appointments(inputs.appointments_raw, run_ts),
                                                   ws.table("bronze", "appointments"))
        t["silver_appointments"], out.rule_counts["appointments"] = write_silver(
            hc.typed_appointments(t["bronze_appointments"], run_ts), hc.appointment_rules(), "AppointmentID",
            ws.table("silver", "appointments"), "appointments")

    with ThreadPoolExecutor(max_workers=3) as pool:
        for done in [pool.submit(patients), pool.submit(claims), pool.submit(appointments)]:
            done.result()

    calendar = write_overwrite(hc.dim_date(t["silver_claims"], t["silver_appointments"], run_ts),
                               ws.table("silver", "dim_date"))
    t["dim_date"] = write_overwrite(calendar.withColumn("_gold_timestamp", F.lit(run_ts).cast("timestamp")),
                                    ws.table("gold", "dim_date"))
    t["dim_patient"] = write_overwrite(hc.dim_patient(t["silver_patients"], run_ts), ws.table("gold", "dim_patient"))
    t["dim_provider"] = write_overwrite(hc.dim_provider(t["silver_claims"], run_ts), ws.table("gold", "dim_provider"))
    t["dim_facility"] = write_overwrite(hc.dim_facility(t["silver_claims"], t["silver_appointments"], run_ts),
                                        ws.table("gold", "dim_facility"))

    fact = hc.fact_claims(t["silver_claims"], t["dim_patient"], t["dim_provider"], t["dim_facility"],
                          t["dim_date"], run_ts)
    t["fact_claims"] = write_overwrite(cluster_rewrite(fact, ["DiagnosisCode", "ClaimStatus", "ServiceDate"], fact_files),
                                       ws.table("gold", "fact_claims"))

    orphans = hc.orphan_report(t["fact_claims"]).first().asDict()
    if orphans["rows_missing_any"]:
        log.warning("claims facts with missing keys: %s", orphans)
    uncovered = hc.uncovered_claim_dates(t["silver_claims"], t["dim_date"]).first().asDict()
    if uncovered["uncovered"]:
        log.warning("claims without a calendar row: %s", uncovered)
    for name in ("dim_patient", "dim_provider", "dim_facility", "dim_date"):
        check = key_uniqueness(t[name], name).first()
        if not check["is_unique"]:
            log.warning("dimension %s has duplicate keys: %s", name, check.asDict())
    return out
