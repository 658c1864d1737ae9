"""Train-and-score jobs for claim denial and appointment no-show."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakesmith.catalog.healthcare import Layers
from lakesmith.functions.parse import utc_date
from lakesmith.plans import models as m
from lakesmith.sources.inputs import read_input
from lakesmith.workspace import Workspace, materialize


def claim_denial_model(spark, folder):
    """Fit on claims served before the split date; score the later ones.

    Each fitting stage scans its input, so the prepared rows are checkpointed
    once rather than rebuilt from the raw table per stage.
    """
    rows = materialize(m.denial_rows(Layers(spark, folder).silver_claims()))
    train, later = m.split_by(rows, F.col("ServiceDate"))
    model = m.fit(train, m.DENIAL_FEATURES, "IsDenied")
    model = m.save_and_reload(model, Workspace.for_run(spark, "models").table("models", "claim_denial"))
    return m.score(model, later, "ClaimID", "denial_probability")


def no_show_model(spark, folder):
    """Fit on appointments scheduled before the split date; score the later ones."""
    rows = materialize(m.no_show_rows(Layers(spark, folder).silver_appointments()))
    train, later = m.split_by(rows, utc_date("ScheduledDateTime"))
    model = m.fit(train, m.NO_SHOW_FEATURES, "IsNoShow", reg=m.NO_SHOW_REG)
    model = m.save_and_reload(model, Workspace.for_run(spark, "models").table("models", "no_show"))
    return m.score(model, later, "AppointmentID", "no_show_probability")


def no_show_risk_at_booking(spark, folder):
    """Fit on visits before the split date; score the appointments booked from then on."""
    rows = materialize(m.booked_visits(Layers(spark, folder).silver_appointments(), read_input(spark, folder, "appointment_bookings")))
    train, _ = m.split_by(rows, utc_date("ScheduledDateTime"))
    _, later = m.split_by(rows, utc_date("booked_at"))
    model = m.fit(train, m.BOOKING_FEATURES, "IsNoShow", reg=m.NO_SHOW_REG)
    model = m.save_and_reload(model, Workspace.for_run(spark, "models").table("models", "no_show_at_booking"))
    return m.score(model, later, "AppointmentID", "no_show_probability", "lead_days")
