"""Patient history, identity and pseudonyms, and the reports added with them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith.catalog import healthcare, listings
from lakesmith.catalog.healthcare import Layers
from lakesmith.operators.components import connected_components
from lakesmith.plans.healthcare import PATIENT_COLUMNS
from lakesmith.plans.healthcare_reports import claim_turnaround_by_payer
from lakesmith.plans.patients import identity_groups, patient_history


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def staging(spark, rows):
    table = spark.createDataFrame(rows, "PatientID string, LastModifiedDate string, State string, IsActive string")
    return table.select(*[c if c in table.columns else F.lit(None).cast("string").alias(c) for c in PATIENT_COLUMNS])


def test_history_has_a_row_per_period(spark):
    rows = [("p", "2024-03-01 00:00:00", "ny", "Y"), ("p", "2024-01-01 00:00:00", "NY", "Y"), ("p", "2024-02-01 00:00:00", " NY", None),
            ("p", "2024-04-01 00:00:00", "CA", "Y"), ("p", "2024-05-01 00:00:00", "NY", "Y"), ("p", "2024-05-01 00:00:00", "AZ", "Y"),
            ("q", "2024-01-01 00:00:00", None, "N"), ("q", "junk", "CA", "N"), (None, "2024-01-01 00:00:00", "CA", "N")]
    got = [(r.PatientID, r.State, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current)
           for r in patient_history(staging(spark, rows)).orderBy("PatientID", "valid_from").collect()]
    assert got == [("p", "NY", 1, 4, False), ("p", "CA", 4, 5, False), ("p", "NY", 5, None, True), ("q", None, 1, None, True)]


def test_every_promoted_patient_has_one_current_period(spark, small):
    current = healthcare.dim_patient_history(spark, small).where("is_current")
    promoted = Layers(spark, small).source_patients()
    assert current.count() == promoted.count() == current.join(promoted, "PatientID", "left_semi").distinct().count()


def test_identities_follow_chains_of_record_numbers(spark):
    table = lambda rows: spark.createDataFrame(rows, "PatientID string, MRN string")
    got = {r.PatientID: tuple(r)[1:] for r in identity_groups(
        table([("B", "1"), ("C", "2"), ("E", None), ("E", None), (" ", "1")]), table([("C", "1"), ("D", "2"), ("F", " "), ("G", "")]),
        table([("D", "3"), ("A", "3"), (None, "1"), ("b", "9")])).collect()}
    assert got == {"A": ("A", 4, False, False, True), "B": ("A", 4, True, False, False), "C": ("A", 4, True, True, False),
                   "D": ("A", 4, False, True, True), "E": ("E", 1, True, False, False), "F": ("F", 1, False, True, False),
                   "G": ("G", 1, False, True, False), "b": ("b", 1, False, False, True)}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 100: 100, **{200 + i: 100 for i in range(50)}}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_pseudonyms_are_kept_and_never_shared(spark, small, tmp_path):
    claims = Layers(spark, small).silver_claims()
    first = healthcare.claims_pseudonymised_extract(spark, small, str(tmp_path / "salts"))
    again = healthcare.claims_pseudonymised_extract(spark, small, str(tmp_path / "salts"))
    other = healthcare.claims_pseudonymised_extract(spark, small, str(tmp_path / "others"))
    assert first.exceptAll(again).count() == 0 and first.count() == claims.count()
    names = lambda df: {r[0] for r in df.select("patient_pseudonym").distinct().collect()}
    assert len(names(first)) == claims.select("PatientID").distinct().count() and not names(first) & names(other)
    assert all(len(n) == 64 for n in names(first))


def test_turnaround_medians(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("a", day(1), day(3)), ("a", day(1), day(4)), ("a", day(5), day(1)), ("a", day(1), None), (None, None, None), ("b", None, day(2))]
    table = spark.createDataFrame(rows, "InsurancePayer string, SubmissionDate date, ProcessedDate date")
    got = {r.InsurancePayer: tuple(r)[1:] for r in claim_turnaround_by_payer(table).collect()}
    assert got == {"a": (2, 2.5, 3, 1), None: (0, None, None, 1), "b": (0, None, None, 0)}


def test_volume_and_prices_cover_the_clean_rows(spark, small):
    layers = Layers(spark, small)
    volume = healthcare.provider_monthly_volume(spark, small).agg(F.sum("claims"), F.sum("appointments")).first()
    assert volume[0] == layers.silver_claims().where("ProviderID is not null and ServiceDate is not null").count()
    assert volume[1] == layers.silver_appointments().where("ProviderID is not null and ScheduledDateTime is not null").count()
    silver = listings.Listings(spark, small).silver().where("AreaSqFt is not null").toPandas()
    want = (silver.ListingPrice / silver.AreaSqFt).groupby([silver.City, silver.Country], dropna=False).median()
    got = listings.listing_price_per_sqft_by_city(spark, small).toPandas()
    assert len(got) == len(want) and got.listings.sum() == len(silver)
    assert sorted(got.median_price_per_sqft) == pytest.approx(sorted(want))
