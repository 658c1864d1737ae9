"""DuckDB SQL stating what the queries with a fixed result return.

Each statement runs over the input tables registered as views under their
own names (``claims_raw``, ``load_marks``, ...).  The statements restate the
documented rules independently of the Spark code, so the tests can compare
every query with its statement.  Queries whose result holds the run time or
is only bounded (models, approximate aggregates) have no statement here.
"""

from __future__ import annotations

STAMP_RE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def stamp(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN regexp_matches({s}, '{STAMP_RE}') "
            f"THEN try_cast(replace(rtrim({s}, 'Z'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END")


def date_iso(x: str) -> str:
    return rf"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_cast({x} AS DATE) END"


def date_fmt(x: str, regex: str, fmt: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{regex}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"


def dbl(x: str) -> str:
    return f"try_cast({x} AS DOUBLE)"


def int_trunc(x: str) -> str:
    return f"try_cast(trunc(try_cast({x} AS DOUBLE)) AS INTEGER)"


def dec_text(x: str, drop_spaces: bool = False) -> str:
    t = f"replace({x}, ' ', '')" if drop_spaces else strip(x)
    return rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast({t} AS DOUBLE) END"


def title(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower(trim({x}, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END")


def yn(x: str) -> str:
    return f"coalesce(upper(trim({x}, ' ')) = 'Y', false)"


def latest(key: str, order: list[str]) -> str:
    keys = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {keys}) = 1"


def r2(x: str, scale: int) -> str:
    """Round an exact decimal half away from zero and return a double."""
    return f"CAST(round({x}, {scale}) AS DOUBLE)"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(28,10))"


def pct(num: str, den: str) -> str:
    """100 x num / den rounded half up to one decimal, in integer arithmetic."""
    return f"CASE WHEN ({den}) <> 0 THEN ((2000 * ({num}) + ({den})) // (2 * ({den}))) / 10.0 END"


def avg_exact(x: str, scale: int, as_money: bool) -> str:
    """Mean of an exact column, rounded half away from zero, via integers."""
    unit, parts = 10 ** scale, 10 ** 6 if as_money else 1
    scaled = f"CAST(CAST({x} AS DECIMAL(28,6)) * {parts} AS HUGEINT)" if as_money else f"CAST({x} AS HUGEINT)"
    s, n = f"sum({scaled})", f"count({x})"
    q = f"((2 * abs({s}) * {unit} + {parts} * {n}) // ({2 * parts} * {n}))"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * {q} / {float(unit)} END"


def _cols(names: str) -> list[str]:
    return [c.strip() for c in names.split(",")]


PATIENT_COLS = _cols(
    "PatientID, MRN, FirstName, LastName, DateOfBirth, Age, Gender, SSN, PhoneNumber, Email, AddressLine1, City, "
    "State, ZipCode, BloodType, Ethnicity, MaritalStatus, EmploymentStatus, InsurancePayer, InsurancePayerCode, "
    "InsuranceType, InsuranceMemberID, PrimaryDiagnosis, PrimaryDiagnosisDesc, Specialty, ComorbidityCode, "
    "ComorbidityDesc, PrimaryFacilityID, PrimaryFacilityName, RegistrationDate, IsActive, LastModifiedDate")

CLAIM_COLS = _cols(
    "ClaimID, PatientID, MRN, PatientName, PatientDOB, InsurancePayer, InsurancePayerCode, InsuranceMemberID, "
    "ProviderID, ProviderName, ProviderSpecialty, FacilityID, FacilityName, FacilityType, ServiceDate, "
    "SubmissionDate, ProcessedDate, CPTCode, CPTDescription, ProcedureCategory, DiagnosisCode, "
    "DiagnosisDescription, BilledAmount, ApprovedAmount, DeniedAmount, PatientResponsibility, ClaimStatus, "
    "DenialReason, LengthOfStay, IsInpatient, LastModifiedDate, ICD10_Valid, IsDenied, ClaimLagDays")

APPT_COLS = _cols(
    "AppointmentID, PatientID, MRN, PatientName, PatientDOB, PatientAge, InsurancePayer, ProviderID, ProviderName, "
    "ProviderSpecialty, ProviderRole, FacilityID, FacilityName, FacilityType, FacilityState, AppointmentType, "
    "AppointmentStatus, ScheduledDateTime, ScheduledEndDateTime, ActualEndDateTime, DurationScheduledMins, "
    "DurationActualMins, WaitTimeMins, DiagnosisCode, DiagnosisDescription, MedicalSpecialty, ReferralSource, "
    "IsTelemedicine, FollowUpRequired, FollowUpDays, CopayAmount, Notes, LastModifiedDate, IsNoShow, "
    "EfficiencyRatio")


def _select(cols: list[str], exprs: dict[str, str]) -> str:
    return ", ".join(f"{exprs[c]} AS {c}" if c in exprs else c for c in cols)


def _rest(cols: list[str], first: list[str], key: str) -> list[str]:
    return first + [c for c in cols if c not in first and c != key]


MARK = ("(SELECT timezone('UTC', coalesce(max(LastWatermarkDate), TIMESTAMP '1900-01-01')) "
        "FROM load_marks WHERE TableName = '{name}')")

SHIP_MARK = ("(SELECT coalesce(max(LastWatermarkDate), TIMESTAMP '1900-01-01') "
             "FROM load_marks WHERE TableName = 'ShipmentLogs')")

PATIENT_CTES = f"""
p_typed AS (
  SELECT {_select(PATIENT_COLS, {
      "DateOfBirth": date_iso("DateOfBirth"),
      "Age": rf"CAST(CASE WHEN regexp_matches({strip('Age')}, '^[+-]?[0-9]+$') AND try_cast({strip('Age')} AS BIGINT) BETWEEN 0 AND 32767 THEN try_cast({strip('Age')} AS BIGINT) END AS SMALLINT)",
      "RegistrationDate": stamp("RegistrationDate"),
      "IsActive": "coalesce(IsActive, 'Y')",
      "LastModifiedDate": stamp("LastModifiedDate"),
  })} FROM patient_staging),
source_patients AS (
  SELECT * FROM p_typed WHERE PatientID IS NOT NULL AND LastModifiedDate IS NOT NULL
  {latest("PatientID", _rest(PATIENT_COLS, ["LastModifiedDate"], "PatientID"))}),
bronze_patients AS (
  SELECT * FROM source_patients WHERE LastModifiedDate > {MARK.format(name="Patients")}),
sp_typed AS (
  SELECT {_select(PATIENT_COLS, {
      "Age": "CAST(Age AS INTEGER)",
      "IsActive": yn("IsActive"),
      "Gender": "CASE upper(trim(Gender, ' ')) WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END",
      "State": "upper(trim(State, ' '))",
      "InsuranceType": title("InsuranceType"),
  })}, regexp_matches(PrimaryDiagnosis, '^[A-Z][0-9]') AS ICD10_Valid FROM bronze_patients),
sp_tagged AS (
  SELECT *, CASE WHEN PatientID IS NULL THEN 1 WHEN Age IS NULL OR Age NOT BETWEEN 0 AND 120 THEN 2
                 WHEN LastModifiedDate IS NULL THEN 3 END AS failed FROM sp_typed),
silver_patients AS (
  SELECT * EXCLUDE (failed) FROM sp_tagged WHERE failed IS NULL
  {latest("PatientID", _rest(PATIENT_COLS + ["ICD10_Valid"], ["LastModifiedDate"], "PatientID"))})
"""

CLAIM_CTES = f"""
c_typed AS (
  SELECT {_select(CLAIM_COLS[:31], {
      "ServiceDate": date_iso("ServiceDate"),
      "SubmissionDate": date_iso("SubmissionDate"),
      "ProcessedDate": date_iso("ProcessedDate"),
      "BilledAmount": dbl("BilledAmount"),
      "ApprovedAmount": dbl("ApprovedAmount"),
      "DeniedAmount": dbl("DeniedAmount"),
      "PatientResponsibility": dbl("PatientResponsibility"),
      "ClaimStatus": title("ClaimStatus"),
      "DenialReason": f"CASE WHEN {title('ClaimStatus')} = 'Denied' THEN coalesce(DenialReason, 'Reason not specified') ELSE 'N/A' END",
      "LengthOfStay": int_trunc("LengthOfStay"),
      "LastModifiedDate": stamp("LastModifiedDate"),
  })} FROM claims_raw),
c_std AS (
  SELECT *, regexp_matches(DiagnosisCode, '^[A-Z][0-9]') AS ICD10_Valid,
         coalesce(ClaimStatus = 'Denied', false) AS IsDenied,
         CAST(SubmissionDate - ServiceDate AS INTEGER) AS ClaimLagDays FROM c_typed),
c_tagged AS (
  SELECT *, CASE WHEN ClaimID IS NULL THEN 1 WHEN PatientID IS NULL THEN 2
                 WHEN BilledAmount IS NULL OR isnan(BilledAmount) OR BilledAmount <= 0 THEN 3
                 WHEN coalesce(ApprovedAmount > BilledAmount, false) THEN 4 END AS failed FROM c_std),
silver_claims AS (
  SELECT * EXCLUDE (failed) FROM c_tagged WHERE failed IS NULL
  {latest("ClaimID", _rest(CLAIM_COLS, ["LastModifiedDate"], "ClaimID"))})
"""

APPT_CTES = f"""
a_typed AS (
  SELECT {_select(APPT_COLS[:33], {
      "PatientAge": int_trunc("PatientAge"),
      "AppointmentType": title("AppointmentType"),
      "AppointmentStatus": title("AppointmentStatus"),
      "ScheduledDateTime": stamp("ScheduledDateTime"),
      "ScheduledEndDateTime": stamp("ScheduledEndDateTime"),
      "ActualEndDateTime": stamp("ActualEndDateTime"),
      "DurationScheduledMins": int_trunc("DurationScheduledMins"),
      "DurationActualMins": int_trunc("DurationActualMins"),
      "WaitTimeMins": int_trunc("WaitTimeMins"),
      "IsTelemedicine": yn("IsTelemedicine"),
      "FollowUpRequired": yn("FollowUpRequired"),
      "FollowUpDays": int_trunc("FollowUpDays"),
      "CopayAmount": dbl("CopayAmount"),
      "LastModifiedDate": stamp("LastModifiedDate"),
  })} FROM appointments_raw),
a_std AS (
  SELECT *, coalesce(AppointmentStatus = 'No-show', false) AS IsNoShow,
         CASE WHEN AppointmentStatus = 'Completed' AND DurationScheduledMins > 0
              THEN CAST(round(CAST(DurationActualMins AS DECIMAL(38,18)) / DurationScheduledMins, 2) AS DOUBLE) END
           AS EfficiencyRatio FROM a_typed),
a_tagged AS (
  SELECT *, CASE WHEN AppointmentID IS NULL THEN 1 WHEN PatientID IS NULL THEN 2
                 WHEN ScheduledDateTime IS NULL THEN 3
                 WHEN coalesce(DurationScheduledMins < 0, false) THEN 4 END AS failed FROM a_std),
silver_appointments AS (
  SELECT * EXCLUDE (failed) FROM a_tagged WHERE failed IS NULL
  {latest("AppointmentID", _rest(APPT_COLS, ["LastModifiedDate"], "AppointmentID"))})
"""

GOLD_CTES = f"""
date_bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT ServiceDate AS d FROM silver_claims
    UNION ALL SELECT CAST(timezone('UTC', ScheduledDateTime) AS DATE) FROM silver_appointments)),
dim_date AS (
  SELECT CAST(g.d AS DATE) AS FullDate,
         CAST(strftime(g.d, '%Y%m%d') AS INTEGER) AS DateKey,
         CAST(year(g.d) AS INTEGER) AS Year, CAST(month(g.d) AS INTEGER) AS Month,
         CAST(quarter(g.d) AS INTEGER) AS Quarter,
         CAST(dayofweek(g.d) + 1 AS INTEGER) AS DayOfWeek,
         dayofweek(g.d) IN (0, 6) AS IsWeekend,
         CAST(year(g.d + INTERVAL 3 MONTH) AS INTEGER) AS FiscalYear,
         CAST(quarter(g.d + INTERVAL 3 MONTH) AS INTEGER) AS FiscalQuarter
  FROM date_bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE lo IS NOT NULL),
dim_patient AS (
  SELECT row_number() OVER (ORDER BY PatientID) AS PatientKey, * FROM silver_patients),
prov AS (
  SELECT ProviderID, ProviderName, ProviderSpecialty FROM silver_claims WHERE ProviderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProviderID ORDER BY ServiceDate DESC NULLS LAST, ClaimID DESC) = 1),
dim_provider AS (SELECT row_number() OVER (ORDER BY ProviderID) AS ProviderKey, * FROM prov),
fac AS (
  SELECT FacilityID, FacilityName, FacilityType FROM silver_claims WHERE FacilityID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY FacilityID ORDER BY ServiceDate DESC NULLS LAST, ClaimID DESC) = 1),
fac_state AS (
  SELECT FacilityID, min(FacilityState) AS FacilityState FROM silver_appointments
  WHERE FacilityID IS NOT NULL GROUP BY FacilityID),
dim_facility AS (
  SELECT row_number() OVER (ORDER BY f.FacilityID) AS FacilityKey, f.*, s.FacilityState
  FROM fac f LEFT JOIN fac_state s USING (FacilityID)),
fact_claims AS (
  SELECT c.*, p.PatientKey, v.ProviderKey, f.FacilityKey, d.DateKey,
         {r2("CAST(c.ApprovedAmount AS DECIMAL(28,10)) - CAST(c.PatientResponsibility AS DECIMAL(28,10))", 2)} AS NetRevenueAmount,
         {r2("CAST(c.DeniedAmount AS DECIMAL(28,10))", 2)} AS DenialImpactAmount
  FROM silver_claims c
  LEFT JOIN dim_patient p ON p.PatientID = c.PatientID
  LEFT JOIN dim_provider v ON v.ProviderID = c.ProviderID
  LEFT JOIN dim_facility f ON f.FacilityID = c.FacilityID
  LEFT JOIN dim_date d ON d.FullDate = c.ServiceDate)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


HC = _with(PATIENT_CTES, CLAIM_CTES, APPT_CTES, GOLD_CTES)


def _funnel(tagged: str, names: list[str], key: str | None) -> str:
    """Rows dropped per rule, then duplicates beyond one per key."""
    parts = ["SELECT 0 AS step, 'input' AS rule, 0 AS dropped"]
    for i, n in enumerate(names, 1):
        parts.append(f"SELECT {i}, '{n}', count(*) FILTER (WHERE failed = {i}) FROM {tagged}")
    if key:
        parts.append(f"SELECT {len(names) + 1}, 'duplicate', count(*) - count(DISTINCT {key}) "
                     f"FROM {tagged} WHERE failed IS NULL")
    return f""", steps AS ({' UNION ALL '.join(parts)})
SELECT CAST(step AS INTEGER) AS step, rule, CAST(dropped AS BIGINT) AS rows_dropped,
       CAST((SELECT count(*) FROM {tagged}) - sum(dropped) OVER (ORDER BY step) AS BIGINT) AS rows_remaining
FROM steps"""


# --- listings ----------------------------------------------------------------

LISTING_COLS = _cols(
    "ListingID, AgentName, PropertyType, City, State, Country, Bedrooms, Bathrooms, AreaSqFt, ListingPrice, "
    "ListDate, Status, Description, ListingURL, PricePerSqFt, ViewType, FurnishedStatus")

BRONZE_LISTINGS_COLS = LISTING_COLS + ["SourceRegion", "SourceFile", "_ingestion_ts"]

COUNTRY_CASE = ("CASE country_code WHEN 'GB' THEN 'United Kingdom' WHEN 'FR' THEN 'France' "
                "WHEN 'DE' THEN 'Germany' WHEN 'ES' THEN 'Spain' WHEN 'NL' THEN 'Netherlands' "
                "WHEN 'IT' THEN 'Italy' WHEN 'BE' THEN 'Belgium' WHEN 'PT' THEN 'Portugal' "
                "WHEN 'CH' THEN 'Switzerland' WHEN 'AT' THEN 'Austria' ELSE country_code END")

LISTING_CTES = f"""
usa AS (
  SELECT ListingID, AgentName, PropertyType, City, State, Country,
         try_cast({dec_text('Bedrooms')} AS INTEGER) AS Bedrooms,
         try_cast({dec_text('Bathrooms')} AS INTEGER) AS Bathrooms,
         {dec_text('SqFt')} AS AreaSqFt, {dec_text('ListingPrice')} AS ListingPrice,
         {date_fmt('ListDate', '^[0-9]{2}/[0-9]{2}/[0-9]{4}$', '%m/%d/%Y')} AS ListDate,
         CASE WHEN Status IN ('Active', 'Sold') THEN Status ELSE 'Other' END AS Status,
         Description, URL AS ListingURL, CAST(NULL AS DOUBLE) AS PricePerSqFt,
         CAST(NULL AS VARCHAR) AS ViewType, CAST(NULL AS VARCHAR) AS FurnishedStatus,
         'USA' AS SourceRegion, source_file AS SourceFile
  FROM listings_usa),
europe AS (
  SELECT listing_id AS ListingID, agent_name AS AgentName, {title('property_type')} AS PropertyType,
         city AS City, CAST(NULL AS VARCHAR) AS State, {COUNTRY_CASE} AS Country,
         try_cast(num_bedrooms AS INTEGER) AS Bedrooms, try_cast(num_bathrooms AS INTEGER) AS Bathrooms,
         CAST(round(CAST(area_sqm AS DECIMAL(30,10)) * CAST(10.764 AS DECIMAL(6,3)), 1) AS DOUBLE) AS AreaSqFt,
         CAST(asking_price AS DOUBLE) AS ListingPrice,
         {date_fmt('listed_on', '^[0-9]{2}-[0-9]{2}-[0-9]{4}$', '%d-%m-%Y')} AS ListDate,
         CASE lower(trim(status, ' ')) WHEN 'active' THEN 'Active' WHEN 'sold' THEN 'Sold' ELSE 'Other' END AS Status,
         description AS Description, listing_url AS ListingURL, CAST(NULL AS DOUBLE) AS PricePerSqFt,
         CAST(NULL AS VARCHAR) AS ViewType, CAST(NULL AS VARCHAR) AS FurnishedStatus,
         'Europe' AS SourceRegion, source_file AS SourceFile
  FROM listings_europe),
apac AS (
  SELECT PropertyRef AS ListingID, ListingAgent AS AgentName,
         CASE WHEN Type = 'Studio' THEN 'Apartment' ELSE {title('Type')} END AS PropertyType,
         CityName AS City, CAST(NULL AS VARCHAR) AS State, Location AS Country,
         try_cast({dec_text('BedCount', True)} AS INTEGER) AS Bedrooms,
         try_cast({dec_text('BathCount', True)} AS INTEGER) AS Bathrooms,
         {dec_text('FloorArea_sqft', True)} AS AreaSqFt, {dec_text('Price_USD', True)} AS ListingPrice,
         {date_fmt('DateListed', '^[0-9]{4}/[0-9]{2}/[0-9]{2}$', '%Y/%m/%d')} AS ListDate,
         CASE WHEN ListingStatus = 'Available' THEN 'Active' WHEN ListingStatus = 'Sold' THEN 'Sold' ELSE 'Other' END AS Status,
         Description, CAST(NULL AS VARCHAR) AS ListingURL, {dec_text('PricePerSqFt', True)} AS PricePerSqFt,
         ViewType, FurnishedStatus, 'APAC' AS SourceRegion, source_file AS SourceFile
  FROM listings_apac),
bronze_listings AS (
  SELECT u.*, m.modificationTime AS _ingestion_ts
  FROM (SELECT * FROM usa UNION ALL SELECT * FROM europe UNION ALL SELECT * FROM apac) u
  LEFT JOIN landing_files m ON m.path = u.SourceFile),
l_std AS (
  SELECT * REPLACE (
    CASE upper(PropertyType) WHEN 'APARTMENT' THEN 'Apartment' WHEN 'FLAT' THEN 'Apartment'
      WHEN 'STUDIO' THEN 'Apartment' WHEN 'CONDO' THEN 'Apartment' WHEN 'HOUSE' THEN 'House'
      WHEN 'SINGLE FAMILY' THEN 'House' WHEN 'BUNGALOW' THEN 'House' WHEN 'VILLA' THEN 'Villa'
      WHEN 'TOWNHOUSE' THEN 'Townhouse' WHEN 'PENTHOUSE' THEN 'Penthouse'
      WHEN 'MULTI-FAMILY' THEN 'Multi-Family' ELSE 'Other' END AS PropertyType,
    {title('Country')} AS Country, {title('City')} AS City)
  FROM bronze_listings),
l_tagged AS (
  SELECT *, CASE WHEN ListingID IS NULL THEN 1
    WHEN ListingPrice IS NULL OR isnan(ListingPrice) OR ListingPrice <= 0 THEN 2
    WHEN City IS NULL THEN 3 WHEN ListDate IS NULL THEN 4
    WHEN coalesce(Bedrooms < 0, false) THEN 5 WHEN coalesce(Bathrooms < 0, false) THEN 6
    WHEN coalesce(AreaSqFt NOT BETWEEN 50 AND 50000, false) THEN 7 END AS failed
  FROM l_std),
silver_listings AS (
  SELECT * EXCLUDE (failed, _ingestion_ts) FROM l_tagged WHERE failed IS NULL
  {latest("ListingID", ["_ingestion_ts", "SourceFile", "ListingPrice"] + [c for c in LISTING_COLS + ["SourceRegion"] if c not in ("ListingID", "ListingPrice")])})
"""

L = _with(LISTING_CTES)
B_L = _with(LISTING_CTES.split("l_std AS")[0].rstrip().rstrip(","))

# --- shipments ---------------------------------------------------------------

SHIP_COLS = _cols(
    "ShipmentID, CustomerName, OriginPort, OriginCountry, OriginRegion, OriginPortCode, DestinationPort, "
    "DestinationCountry, DestinationRegion, DestinationPortCode, CargoType, CargoDescription, WeightKG, "
    "DeclaredValueUSD, ContainerCount, ContainerType, CarrierName, VesselName, Status, DelayReason, "
    "DepartureDate, EstimatedArrival, ActualArrival, LastModifiedDate")

SHIP_CTES = f"""
s_clean AS (
  SELECT {_select(SHIP_COLS, {
      "WeightKG": "CAST(WeightKG AS DOUBLE)", "DeclaredValueUSD": "CAST(DeclaredValueUSD AS DOUBLE)",
      "ContainerCount": "CAST(ContainerCount AS INTEGER)", "Status": title("Status"),
      "DelayReason": "coalesce(DelayReason, 'N/A')"})}
  FROM shipment_logs
  WHERE ShipmentID IS NOT NULL AND WeightKG IS NOT NULL AND WeightKG > 0
    AND DepartureDate IS NOT NULL AND EstimatedArrival IS NOT NULL AND DepartureDate < EstimatedArrival),
s_current AS (
  SELECT * FROM s_clean {latest("ShipmentID", _rest(SHIP_COLS, ["LastModifiedDate", "Status"], "ShipmentID"))}),
s_history AS (
  SELECT * FROM s_clean
  QUALIFY row_number() OVER (PARTITION BY ShipmentID, LastModifiedDate ORDER BY
    {", ".join(f"{c} DESC NULLS LAST" for c in _rest(SHIP_COLS, ["Status"], "ShipmentID") if c != "LastModifiedDate")}) = 1)
"""
S = _with(SHIP_CTES)


def _top(rank_order: str, select: str, source: str, k: int) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {rank_order}) AS INTEGER) AS rank, {select} "
            f"FROM {source} ORDER BY {rank_order} LIMIT {k}")


def _value_counts(source: str, dims: list[tuple[str, str]], name: str) -> str:
    parts = [f"SELECT '{d}' AS dimension, CAST({expr} AS VARCHAR) AS value, count(*) AS {name} "
             f"FROM {source} GROUP BY 1, 2" for d, expr in dims]
    return " UNION ALL ".join(parts)


BILLED_TOTAL = r2(f"sum({money('BilledAmount')})", 2)


SV = "silver_claims"
# patients
PROMOTE_PATIENTS_SQL = HC + "SELECT * FROM source_patients"
PATIENT_STAGING_PROFILE_SQL = rf"""SELECT count(*) AS total_rows, count(DISTINCT PatientID) AS distinct_ids,
  count(*) FILTER (WHERE PatientID IS NULL) AS null_ids,
  count(*) FILTER (WHERE Age IS NOT NULL AND NOT coalesce(regexp_matches({strip('Age')}, '^[+-]?[0-9]+$')
  AND try_cast({strip('Age')} AS BIGINT) BETWEEN 0 AND 120, false)) AS bad_ages,
  count(*) FILTER (WHERE LastModifiedDate IS NULL OR trim(LastModifiedDate, ' ') = '') AS bad_marks,
  count(*) FILTER (WHERE IsActive IS NOT NULL AND upper(trim(IsActive, ' ')) NOT IN ('Y', 'N')) AS bad_flags
FROM patient_staging"""
PATIENTS_RULE_FUNNEL_SQL = HC.rstrip("\n") + _funnel(
    "sp_tagged", ["null_patient_id", "age_out_of_range", "null_last_modified"], "PatientID")
CLAIMS_RULE_FUNNEL_SQL = HC.rstrip("\n") + _funnel(
    "c_tagged", ["null_claim_id", "null_patient_id", "invalid_billed", "approved_above_billed"], "ClaimID")
APPOINTMENTS_RULE_FUNNEL_SQL = HC.rstrip("\n") + _funnel(
    "a_tagged", ["null_appointment_id", "null_patient_id", "null_scheduled_time",
                 "negative_scheduled_duration"], "AppointmentID")
PATIENT_MIX_SQL = HC + _value_counts("silver_patients", [
    ("IsActive", "CASE WHEN IsActive THEN 'true' ELSE 'false' END"), ("InsurancePayer", "InsurancePayer"),
    ("Gender", "Gender"), ("InsuranceType", "InsuranceType")], "patients")
TOP_PATIENT_DIAGNOSES_SQL = HC + (
    "SELECT * FROM (" + _top("patients DESC, PrimaryDiagnosis ASC NULLS FIRST, PrimaryDiagnosisDesc ASC NULLS FIRST",
                            "PrimaryDiagnosis, PrimaryDiagnosisDesc, patients",
                            "(SELECT PrimaryDiagnosis, PrimaryDiagnosisDesc, count(*) AS patients FROM source_patients GROUP BY 1, 2)", 5) + ")")
ICD_VALIDITY_SQL = HC + """SELECT source, flag, count(*) AS rows FROM (
  SELECT 'patients' AS source, CASE WHEN ICD10_Valid IS NULL THEN 'null' WHEN ICD10_Valid THEN 'true' ELSE 'false' END AS flag FROM silver_patients
  UNION ALL SELECT 'claims', CASE WHEN ICD10_Valid IS NULL THEN 'null' WHEN ICD10_Valid THEN 'true' ELSE 'false' END FROM silver_claims)
GROUP BY 1, 2"""
# claims and appointments
BRONZE_CLAIMS_BY_STATUS_SQL = "SELECT ClaimStatus, count(*) AS claims FROM claims_raw GROUP BY 1"
TOP_PAYERS_SQL = "SELECT * FROM (" + _top("claims DESC, InsurancePayer ASC NULLS FIRST", "InsurancePayer, claims",
                                          "(SELECT InsurancePayer, count(*) AS claims FROM claims_raw GROUP BY 1)", 5) + ")"
CLAIMS_BY_STATUS_SQL = HC + f"""SELECT ClaimStatus, count(*) AS claims,
  {r2(f"sum({money('BilledAmount')})", 2)} AS total_billed,
  {avg_exact('BilledAmount', 2, True)} AS avg_billed, {avg_exact('ApprovedAmount', 2, True)} AS avg_approved
FROM {SV} GROUP BY 1"""
CLAIMS_DENIAL_REASONS_SQL = HC + f"""SELECT DenialReason, InsurancePayer, count(*) AS denied_claims,
  {r2(f"sum({money('BilledAmount')})", 2)} AS total_billed, {r2(f"sum({money('DeniedAmount')})", 2)} AS total_denied
FROM {SV} WHERE IsDenied GROUP BY 1, 2"""
DENIAL_RATE_BY_CLAIM_PAYER_SQL = HC + f"""SELECT InsurancePayer, count(*) AS claims,
  count(*) FILTER (WHERE IsDenied) AS denied, {pct('count(*) FILTER (WHERE IsDenied)', 'count(*)')} AS denial_rate_pct
FROM {SV} GROUP BY 1"""
CLAIM_LAG_STATS_SQL = HC + f"""SELECT count(*) AS claims, {avg_exact('ClaimLagDays', 1, False)} AS avg_lag_days,
  min(ClaimLagDays) AS min_lag_days, max(ClaimLagDays) AS max_lag_days FROM {SV} WHERE ClaimLagDays >= 0"""
APPOINTMENT_MIX_SQL = _value_counts("appointments_raw", [("AppointmentStatus", "AppointmentStatus"),
                                                          ("AppointmentType", "AppointmentType")], "appointments")
APPOINTMENT_STATUS_SHARE_SQL = HC + f"""SELECT AppointmentStatus, count(*) AS appointments,
  {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct FROM silver_appointments GROUP BY 1"""
NO_SHOW_RATE_SQL = HC + f"""SELECT layer, appointments, no_shows, {pct('no_shows', 'appointments')} AS no_show_pct FROM (
  SELECT 'bronze' AS layer, count(*) AS appointments, count(*) FILTER (WHERE AppointmentStatus = 'No-Show') AS no_shows FROM appointments_raw
  UNION ALL SELECT 'silver', count(*), count(*) FILTER (WHERE IsNoShow) FROM silver_appointments)"""
WAIT_BY_TYPE_SQL = HC + f"""SELECT AppointmentType, count(*) AS appointments,
  {avg_exact('WaitTimeMins', 1, False)} AS avg_wait_mins, {avg_exact('CopayAmount', 2, True)} AS avg_copay
FROM silver_appointments WHERE AppointmentStatus = 'Completed' GROUP BY 1"""
TELEMEDICINE_SHARE_SQL = HC + f"""SELECT IsTelemedicine, count(*) AS appointments,
  {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct FROM silver_appointments GROUP BY 1"""
EFFICIENCY_SUMMARY_SQL = HC + f"""SELECT count(*) AS appointments, {avg_exact('EfficiencyRatio', 2, True)} AS avg_ratio,
  min(EfficiencyRatio) AS min_ratio, max(EfficiencyRatio) AS max_ratio FROM silver_appointments WHERE EfficiencyRatio IS NOT NULL"""
# calendar and gold
CALENDAR_SUMMARY_SQL = HC + """SELECT count(*) AS days, min(FullDate) AS first_date, max(FullDate) AS last_date,
  count(DISTINCT Year) AS years, count(*) FILTER (WHERE IsWeekend) AS weekend_days FROM dim_date"""
CALENDAR_BREAKDOWN_SQL = HC + _value_counts("dim_date", [
    ("Year", "Year"), ("IsWeekend", "CASE WHEN IsWeekend THEN 'true' ELSE 'false' END"),
    ("FiscalQuarter", "'FY' || FiscalYear || ' Q' || FiscalQuarter")], "days")
UNCOVERED_CLAIM_DATES_SQL = HC + """SELECT count(*) AS uncovered, count(*) FILTER (WHERE ServiceDate IS NULL) AS null_service_dates
FROM silver_claims c WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.FullDate = c.ServiceDate)"""
CLAIMS_ORPHAN_REPORT_SQL = HC + """SELECT count(*) AS facts,
  count(*) FILTER (WHERE PatientKey IS NULL) AS null_patient_key, count(*) FILTER (WHERE ProviderKey IS NULL) AS null_provider_key,
  count(*) FILTER (WHERE FacilityKey IS NULL) AS null_facility_key, count(*) FILTER (WHERE DateKey IS NULL) AS null_date_key,
  count(*) FILTER (WHERE PatientKey IS NULL) + count(*) FILTER (WHERE ProviderKey IS NULL)
+ count(*) FILTER (WHERE FacilityKey IS NULL) + count(*) FILTER (WHERE DateKey IS NULL) AS null_key_total,
  count(*) FILTER (WHERE PatientKey IS NULL OR ProviderKey IS NULL OR FacilityKey IS NULL OR DateKey IS NULL) AS rows_missing_any,
  count(*) FILTER (WHERE NOT (PatientKey IS NULL OR ProviderKey IS NULL OR FacilityKey IS NULL OR DateKey IS NULL)) AS rows_with_all_keys
FROM fact_claims"""
REVENUE_BY_PATIENT_PAYER_SQL = HC + f"""SELECT p.InsurancePayer, count(*) AS claims,
  {r2(f"sum({money('f.BilledAmount')})", 2)} AS total_billed, {r2(f"sum({money('f.ApprovedAmount')})", 2)} AS total_approved,
  {r2(f"sum({money('f.NetRevenueAmount')})", 2)} AS total_net, {r2(f"sum({money('f.DenialImpactAmount')})", 2)} AS total_denied,
  CASE WHEN sum({money('f.BilledAmount')}) <> 0 THEN
((2000 * CAST(sum({money('f.DenialImpactAmount')}) * 100 AS HUGEINT) + CAST(sum({money('f.BilledAmount')}) * 100 AS HUGEINT))
  // (2 * CAST(sum({money('f.BilledAmount')}) * 100 AS HUGEINT))) / 10.0 END AS denial_rate_by_amount_pct
FROM fact_claims f JOIN dim_patient p ON p.PatientKey = f.PatientKey GROUP BY 1"""
CLAIMS_BY_FACILITY_SQL = HC + f"""SELECT d.FacilityState, d.FacilityType, count(*) AS claims,
  {r2(f"sum({money('f.BilledAmount')})", 2)} AS total_billed
FROM fact_claims f JOIN dim_facility d ON d.FacilityKey = f.FacilityKey GROUP BY 1, 2"""
MONTHLY_CLAIMS_SQL = HC + f"""SELECT d.Year, d.Month, count(*) AS claims, {r2(f"sum({money('f.BilledAmount')})", 2)} AS total_billed,
  {r2(f"sum({money('f.DenialImpactAmount')})", 2)} AS total_denied
FROM fact_claims f JOIN dim_date d ON d.DateKey = f.DateKey GROUP BY 1, 2 ORDER BY 1, 2"""
TOP_CLAIM_DIAGNOSES_SQL = HC + "SELECT * FROM (" + _top(
    "claims DESC, DiagnosisCode ASC NULLS FIRST, DiagnosisDescription ASC NULLS FIRST",
    "DiagnosisCode, DiagnosisDescription, claims, total_billed",
    f"(SELECT DiagnosisCode, DiagnosisDescription, count(*) AS claims, {BILLED_TOTAL} AS total_billed FROM fact_claims GROUP BY 1, 2)", 5) + ")"
PROVIDER_DENIAL_SCORECARD_SQL = HC + f"""SELECT d.ProviderKey, d.ProviderID, d.ProviderName, d.ProviderSpecialty,
  count(*) AS claims, count(*) FILTER (WHERE f.IsDenied) AS denied,
  {pct('count(*) FILTER (WHERE f.IsDenied)', 'count(*)')} AS denial_rate_pct,
  {r2(f"sum({money('f.BilledAmount')})", 2)} AS total_billed, {r2(f"sum({money('f.ApprovedAmount')})", 2)} AS total_approved
FROM fact_claims f JOIN dim_provider d ON d.ProviderKey = f.ProviderKey GROUP BY 1, 2, 3, 4"""
PATIENT_ACTIVITY_SUMMARY_SQL = HC + f"""SELECT p.PatientKey, p.PatientID,
  coalesce(c.claims, 0) AS claims, coalesce(c.denied_claims, 0) AS denied_claims,
  {r2("coalesce(c.billed, 0)", 2)} AS total_billed, c.last_service_date,
  coalesce(a.appointments, 0) AS appointments, coalesce(a.no_shows, 0) AS no_shows, a.last_appointment
FROM dim_patient p
LEFT JOIN (SELECT PatientID, count(*) AS claims, count(*) FILTER (WHERE IsDenied) AS denied_claims,
       sum({money('BilledAmount')}) AS billed, max(ServiceDate) AS last_service_date FROM silver_claims GROUP BY 1) c
  ON c.PatientID = p.PatientID
LEFT JOIN (SELECT PatientID, count(*) AS appointments, count(*) FILTER (WHERE IsNoShow) AS no_shows,
       max(ScheduledDateTime) AS last_appointment FROM silver_appointments GROUP BY 1) a ON a.PatientID = p.PatientID"""
FACILITY_MONTHLY_UTILIZATION_SQL = HC + f"""SELECT FacilityID, Year, Month, coalesce(claims, 0) AS claims,
  {r2("coalesce(billed, 0)", 2)} AS total_billed, coalesce(appointments, 0) AS appointments,
  coalesce(completed, 0) AS completed, coalesce(no_shows, 0) AS no_shows
FROM (SELECT FacilityID, CAST(year(ServiceDate) AS INTEGER) AS Year, CAST(month(ServiceDate) AS INTEGER) AS Month,
         count(*) AS claims, sum({money('BilledAmount')}) AS billed
  FROM silver_claims WHERE FacilityID IS NOT NULL AND ServiceDate IS NOT NULL GROUP BY 1, 2, 3) c
FULL OUTER JOIN (
  SELECT FacilityID, CAST(year(timezone('UTC', ScheduledDateTime)) AS INTEGER) AS Year,
         CAST(month(timezone('UTC', ScheduledDateTime)) AS INTEGER) AS Month, count(*) AS appointments,
         count(*) FILTER (WHERE AppointmentStatus = 'Completed') AS completed,
         count(*) FILTER (WHERE IsNoShow) AS no_shows
  FROM silver_appointments WHERE FacilityID IS NOT NULL AND ScheduledDateTime IS NOT NULL GROUP BY 1, 2, 3) a
USING (FacilityID, Year, Month)"""
PAYER_MISMATCH_CLAIMS_SQL = HC + """SELECT c.InsurancePayer AS claim_payer, p.InsurancePayer AS patient_payer, count(*) AS claims,
  c.InsurancePayer IS NOT DISTINCT FROM p.InsurancePayer AS is_match
FROM silver_claims c JOIN silver_patients p ON p.PatientID = c.PatientID GROUP BY 1, 2"""
DIM_KEY_UNIQUENESS_SQL = HC + """SELECT 'dim_patient' AS dimension, count(*) AS rows, 20 AS columns, 'PatientKey' AS key_column,
  count(DISTINCT PatientKey) AS distinct_keys, count(DISTINCT PatientKey) = count(*) AS is_unique FROM dim_patient
UNION ALL SELECT 'dim_provider', count(*), 5, 'ProviderKey', count(DISTINCT ProviderKey), count(DISTINCT ProviderKey) = count(*) FROM dim_provider
UNION ALL SELECT 'dim_facility', count(*), 6, 'FacilityKey', count(DISTINCT FacilityKey), count(DISTINCT FacilityKey) = count(*) FROM dim_facility
UNION ALL SELECT 'dim_date', count(*), 18, 'DateKey', count(DISTINCT DateKey), count(DISTINCT DateKey) = count(*) FROM dim_date"""
# listings
ROUTE_LANDING_FILES_SQL = """SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN regexp_extract(path, '[^.]*$') ELSE 'unknown' END AS file_extension,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') AND regexp_extract(path, '[^.]*$') IN ('csv', 'json', 'xlsx')
   THEN regexp_extract(path, '[^.]*$') END AS route,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') AND regexp_extract(path, '[^.]*$') IN ('csv', 'json', 'xlsx')
   THEN 'processed' ELSE 'quarantine' END AS disposition,
  CAST(length AS BIGINT) AS length
FROM landing_files"""
OPEN_QUARANTINE_SQL = "SELECT * FROM quarantine_log WHERE NOT coalesce(resolved, false)"
BRONZE_LISTINGS_USA_SQL = B_L + (
    "SELECT u.*, m.modificationTime AS _ingestion_ts FROM usa u LEFT JOIN landing_files m ON m.path = u.SourceFile")
BRONZE_LISTINGS_EUROPE_SQL = B_L + (
    "SELECT u.*, m.modificationTime AS _ingestion_ts FROM europe u LEFT JOIN landing_files m ON m.path = u.SourceFile")
BRONZE_LISTINGS_APAC_SQL = B_L + (
    "SELECT u.*, m.modificationTime AS _ingestion_ts FROM apac u LEFT JOIN landing_files m ON m.path = u.SourceFile")
BRONZE_LISTINGS_SQL = B_L + "SELECT * FROM bronze_listings"
LISTINGS_RULE_FUNNEL_SQL = L.rstrip("\n") + _funnel(
    "l_tagged", ["null_listing_id", "invalid_price", "null_city", "null_list_date", "negative_bedrooms",
                 "negative_bathrooms", "area_out_of_range"], "ListingID")
LISTINGS_BY_REGION_SQL = L + "SELECT SourceRegion, count(*) AS listings FROM silver_listings GROUP BY 1"
LISTING_MIX_SQL = L + _value_counts("silver_listings", [("Status", "Status"), ("PropertyType", "PropertyType"),
                                                         ("Country", "Country")], "listings")

def _not_nan(c: str) -> str:
    return f"CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS DECIMAL(30,6))"

def _avg0(c: str) -> str:
    return f"CAST(round(sum({_not_nan(c)}) / CAST(count({_not_nan(c)}) AS DECIMAL(30,6)), 0) AS DOUBLE)"

LISTING_RANGES_SQL = B_L + f"""SELECT SourceRegion, count(*) AS rows,
  {r2(f"min({_not_nan('ListingPrice')})", 0)} AS min_price, {r2(f"max({_not_nan('ListingPrice')})", 0)} AS max_price,
  {_avg0('ListingPrice')} AS avg_price,
  {r2(f"min({_not_nan('AreaSqFt')})", 0)} AS min_area, {r2(f"max({_not_nan('AreaSqFt')})", 0)} AS max_area,
  {_avg0('AreaSqFt')} AS avg_area, min(ListDate) AS first_list_date, max(ListDate) AS last_list_date
FROM bronze_listings GROUP BY 1"""
PRICE_BY_TYPE_SQL = L + f"SELECT PropertyType, count(*) AS listings, {_avg0('ListingPrice')} AS avg_price FROM silver_listings GROUP BY 1"
PRICE_BY_REGION_SQL = L + f"""SELECT SourceRegion, count(*) AS listings, {r2(f"min({_not_nan('ListingPrice')})", 0)} AS min_price,
  {r2(f"max({_not_nan('ListingPrice')})", 0)} AS max_price, {_avg0('ListingPrice')} AS avg_price FROM silver_listings GROUP BY 1"""
TOP_CITY_COUNTRY_SQL = L + "SELECT * FROM (" + _top(
    "listings DESC, City ASC NULLS FIRST, Country ASC NULLS FIRST", "City, Country, listings",
    "(SELECT City, Country, count(*) AS listings FROM silver_listings GROUP BY 1, 2)", 10) + ")"
TOP_COUNTRIES_SQL = L + "SELECT * FROM (" + _top(
    "listings DESC, Country ASC NULLS FIRST", "Country, listings",
    "(SELECT Country, count(*) AS listings FROM silver_listings GROUP BY 1)", 10) + ")"
LISTING_NULL_COUNTS_SQL = B_L + " UNION ALL ".join(
    f"SELECT SourceRegion, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows "
    f"FROM bronze_listings GROUP BY 1" for c in LISTING_COLS)
LISTING_COMPLETENESS_BY_REGION_SQL = L + " UNION ALL ".join(
    f"SELECT SourceRegion, '{c}' AS column_name, count({c}) AS filled, count(*) AS rows, "
    f"{pct(f'count({c})', 'count(*)')} AS filled_pct FROM silver_listings GROUP BY 1" for c in LISTING_COLS)
# shipments
SHIPMENTS_PENDING_ROWS_SQL = f"""SELECT 'ShipmentLogs' AS table_name, {SHIP_MARK} AS mark,
  count(*) FILTER (WHERE LastModifiedDate > {SHIP_MARK}) AS pending_rows FROM shipment_logs"""
SHIPMENTS_EXTRACT_INCREMENT_SQL = f"SELECT * FROM shipment_logs WHERE LastModifiedDate > {SHIP_MARK}"
SHIPMENTS_EXTRACT_WINDOW_SQL = (f"SELECT * FROM shipment_logs WHERE LastModifiedDate > {SHIP_MARK} "
                                 f"AND LastModifiedDate <= (SELECT max(LastModifiedDate) FROM shipment_logs)")
SHIPMENTS_RULE_FUNNEL_SQL = f"""WITH inc AS (SELECT *, CASE WHEN ShipmentID IS NULL THEN 1
WHEN WeightKG IS NULL OR WeightKG <= 0 THEN 2
WHEN DepartureDate IS NULL OR EstimatedArrival IS NULL OR DepartureDate >= EstimatedArrival THEN 3 END AS failed
  FROM shipment_logs WHERE LastModifiedDate > {SHIP_MARK})""" + _funnel(
    "inc", ["null_shipment_id", "invalid_weight", "departure_not_before_arrival"], None)
SHIPMENTS_BY_STATUS_SQL = S + "SELECT Status, count(*) AS shipments FROM s_current GROUP BY 1"
RECENT_SHIPMENTS_SQL = S + "SELECT * FROM (" + _top(
    "LastModifiedDate DESC, ShipmentID DESC", "ShipmentID, CustomerName, Status, LastModifiedDate", "s_current", 10) + ")"
SHIPMENT_LANE_SUMMARY_SQL = S + f"""SELECT OriginRegion, DestinationRegion, count(*) AS shipments,
  count(*) FILTER (WHERE Status = 'Delayed') AS delayed,
  CAST(round(CAST(sum(epoch_us(EstimatedArrival) - epoch_us(DepartureDate)) AS DECIMAL(38,0))
         / (count(*) * 86400000000.0::DECIMAL(38,6)), 2) AS DOUBLE) AS avg_planned_transit_days,
  {r2(f"sum({money('WeightKG')})", 2)} AS total_weight_kg
FROM s_current GROUP BY 1, 2"""
SHIPMENTS_AS_OF_SQL = S + f"""SELECT * FROM s_history WHERE LastModifiedDate <= TIMESTAMP '2024-06-30 23:59:59'
  {latest("ShipmentID", _rest(SHIP_COLS, ["LastModifiedDate", "Status"], "ShipmentID"))}"""
SHIPMENTS_EXPIRE_HISTORY_SQL = S + """SELECT * EXCLUDE (nxt) FROM (
  SELECT *, lead(LastModifiedDate) OVER (PARTITION BY ShipmentID ORDER BY LastModifiedDate) AS nxt FROM s_history)
WHERE nxt IS NULL OR nxt > TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 168 HOUR"""
SHIPMENT_DELAY_REASONS_SQL = S + f"""SELECT DelayReason, OriginRegion, DestinationRegion, count(*) AS shipments,
  count(ActualArrival) AS arrived,
  CAST(round(CAST(sum(epoch_us(ActualArrival) - epoch_us(EstimatedArrival)) AS DECIMAL(38,0))
         / (count(ActualArrival) * 86400000000.0::DECIMAL(38,6)), 2) AS DOUBLE) AS avg_days_late
FROM s_current WHERE Status = 'Delayed' GROUP BY 1, 2, 3"""
ENSURE_WATERMARK_TABLE_SQL = "SELECT * FROM load_marks"
WATERMARK_STATUS_SQL = f"""WITH stamps AS (
  SELECT 'ShipmentLogs' AS TableName, timezone('UTC', LastModifiedDate) AS stamp FROM shipment_logs
  UNION ALL SELECT 'Patients', {stamp('LastModifiedDate')} FROM patient_staging
  UNION ALL SELECT 'Claims', {stamp('LastModifiedDate')} FROM claims_raw
  UNION ALL SELECT 'Appointments', {stamp('LastModifiedDate')} FROM appointments_raw)
SELECT m.TableName, m.LastWatermarkDate, min(s.stamp) AS source_min, max(s.stamp) AS source_max,
  CASE WHEN count(s.TableName) > 0 THEN count(*) FILTER (WHERE s.stamp > timezone('UTC', m.LastWatermarkDate)) END AS pending_rows
FROM load_marks m LEFT JOIN stamps s ON s.TableName = m.TableName GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """Every statement, by the name of the query it states."""
    return {
        "promote_patients": PROMOTE_PATIENTS_SQL,
        "patient_staging_profile": PATIENT_STAGING_PROFILE_SQL,
        "patients_rule_funnel": PATIENTS_RULE_FUNNEL_SQL,
        "claims_rule_funnel": CLAIMS_RULE_FUNNEL_SQL,
        "appointments_rule_funnel": APPOINTMENTS_RULE_FUNNEL_SQL,
        "patient_mix": PATIENT_MIX_SQL,
        "top_patient_diagnoses": TOP_PATIENT_DIAGNOSES_SQL,
        "icd_validity": ICD_VALIDITY_SQL,
        "bronze_claims_by_status": BRONZE_CLAIMS_BY_STATUS_SQL,
        "top_payers": TOP_PAYERS_SQL,
        "claims_by_status": CLAIMS_BY_STATUS_SQL,
        "claims_denial_reasons": CLAIMS_DENIAL_REASONS_SQL,
        "denial_rate_by_claim_payer": DENIAL_RATE_BY_CLAIM_PAYER_SQL,
        "claim_lag_stats": CLAIM_LAG_STATS_SQL,
        "appointment_mix": APPOINTMENT_MIX_SQL,
        "appointment_status_share": APPOINTMENT_STATUS_SHARE_SQL,
        "no_show_rate": NO_SHOW_RATE_SQL,
        "wait_by_type": WAIT_BY_TYPE_SQL,
        "telemedicine_share": TELEMEDICINE_SHARE_SQL,
        "efficiency_summary": EFFICIENCY_SUMMARY_SQL,
        "calendar_summary": CALENDAR_SUMMARY_SQL,
        "calendar_breakdown": CALENDAR_BREAKDOWN_SQL,
        "uncovered_claim_dates": UNCOVERED_CLAIM_DATES_SQL,
        "claims_orphan_report": CLAIMS_ORPHAN_REPORT_SQL,
        "revenue_by_patient_payer": REVENUE_BY_PATIENT_PAYER_SQL,
        "claims_by_facility": CLAIMS_BY_FACILITY_SQL,
        "monthly_claims": MONTHLY_CLAIMS_SQL,
        "top_claim_diagnoses": TOP_CLAIM_DIAGNOSES_SQL,
        "provider_denial_scorecard": PROVIDER_DENIAL_SCORECARD_SQL,
        "patient_activity_summary": PATIENT_ACTIVITY_SUMMARY_SQL,
        "facility_monthly_utilization": FACILITY_MONTHLY_UTILIZATION_SQL,
        "payer_mismatch_claims": PAYER_MISMATCH_CLAIMS_SQL,
        "dim_key_uniqueness": DIM_KEY_UNIQUENESS_SQL,
        "route_landing_files": ROUTE_LANDING_FILES_SQL,
        "open_quarantine": OPEN_QUARANTINE_SQL,
        "bronze_listings_usa": BRONZE_LISTINGS_USA_SQL,
        "bronze_listings_europe": BRONZE_LISTINGS_EUROPE_SQL,
        "bronze_listings_apac": BRONZE_LISTINGS_APAC_SQL,
        "bronze_listings": BRONZE_LISTINGS_SQL,
        "listings_rule_funnel": LISTINGS_RULE_FUNNEL_SQL,
        "listings_by_region": LISTINGS_BY_REGION_SQL,
        "listing_mix": LISTING_MIX_SQL,
        "listing_ranges": LISTING_RANGES_SQL,
        "price_by_type": PRICE_BY_TYPE_SQL,
        "price_by_region": PRICE_BY_REGION_SQL,
        "top_city_country": TOP_CITY_COUNTRY_SQL,
        "top_countries": TOP_COUNTRIES_SQL,
        "listing_null_counts": LISTING_NULL_COUNTS_SQL,
        "listing_completeness_by_region": LISTING_COMPLETENESS_BY_REGION_SQL,
        "shipments_pending_rows": SHIPMENTS_PENDING_ROWS_SQL,
        "shipments_extract_increment": SHIPMENTS_EXTRACT_INCREMENT_SQL,
        "shipments_extract_window": SHIPMENTS_EXTRACT_WINDOW_SQL,
        "shipments_rule_funnel": SHIPMENTS_RULE_FUNNEL_SQL,
        "shipments_by_status": SHIPMENTS_BY_STATUS_SQL,
        "recent_shipments": RECENT_SHIPMENTS_SQL,
        "shipment_lane_summary": SHIPMENT_LANE_SUMMARY_SQL,
        "shipments_as_of": SHIPMENTS_AS_OF_SQL,
        "shipments_expire_history": SHIPMENTS_EXPIRE_HISTORY_SQL,
        "shipment_delay_reasons": SHIPMENT_DELAY_REASONS_SQL,
        "ensure_watermark_table": ENSURE_WATERMARK_TABLE_SQL,
        "watermark_status": WATERMARK_STATUS_SQL,
    }
