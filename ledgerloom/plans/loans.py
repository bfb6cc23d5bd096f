"""Loan applications: the accumulating snapshot, funnel and stage durations,
and campaign offers with their conversion into applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start
from ledgerloom.functions.time import hours_between
from ledgerloom.operators.facts import accumulating_snapshot

# Workflow milestones: snapshot column -> stage code.
MILESTONES = {
    "submitted_at": "SUBMITTED", "scored_at": "SCORED", "approved_at": "APPROVED", "rejected_at": "REJECTED",
    "signed_at": "SIGNED", "disbursed_at": "DISBURSED", "cancelled_at": "CANCELLED",
}
# Status is the first reached stage in this order.
STATUS_ORDER = ["DISBURSED", "CANCELLED", "REJECTED", "SIGNED", "APPROVED", "SCORED", "SUBMITTED"]

MILESTONE_COLUMNS = ["application_id", "party_ref", "product_code", *MILESTONES, "requested_amount", "approved_amount",
                     "days_to_decision", "status"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Rows equal in event_id are copies."""
    return events.dropDuplicates(["event_id"])


def loan_application_milestones(events: DataFrame) -> DataFrame:
    """One row per application: milestone times, amounts, decision lag and status.

    A single grouped aggregation: ``min`` per stage for milestones and
    ``min_by`` over (event_ts, event_id) for the first event's party and
    product and for the first SUBMITTED and APPROVED amounts.  Late or
    out-of-order events simply change the aggregate, so re-running after
    late events updates the application's row.
    """
    ev = distinct_events(events)
    first = F.struct("event_ts", "event_id")
    snap = accumulating_snapshot(ev, "application_id", "stage", "event_ts", MILESTONES, extra=[
        F.min_by(F.struct("party_ref", "product_code"), first).alias("_who"),
        F.min_by("amount", F.when(F.col("stage") == "SUBMITTED", first)).alias("requested_amount"),
        F.min_by("amount", F.when(F.col("stage") == "APPROVED", first)).alias("approved_amount")])
    decision = F.least("approved_at", "rejected_at")
    status = None
    for s in STATUS_ORDER:
        col = [n for n, st in MILESTONES.items() if st == s][0]
        status = F.when(F.col(col).isNotNull(), F.lit(s)) if status is None else status.when(F.col(col).isNotNull(), F.lit(s))
    return snap.select(
        "application_id", "_who.party_ref", "_who.product_code", *MILESTONES,
        "requested_amount", "approved_amount",
        F.datediff(F.to_date(decision), F.to_date("submitted_at")).cast("int").alias("days_to_decision"),
        status.alias("status"))


def update_milestones(snapshot: DataFrame, events: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot after a batch of events: applications that the batch names are rebuilt from all their events.

    Other rows stay as they are; the same batch again changes nothing.
    """
    named = batch.select("application_id").distinct()
    kept = snapshot.join(named, "application_id", "left_anti")
    return kept.unionByName(loan_application_milestones(events.join(named, "application_id", "left_semi")))


def loan_funnel_by_month(snapshot: DataFrame) -> DataFrame:
    """Applications per submission month and product reaching each stage, with approval rate."""
    s = snapshot.filter(F.col("submitted_at").isNotNull())
    cnt = {n: F.count(n).alias(n.replace("_at", "")) for n in ["scored_at", "approved_at", "rejected_at", "signed_at", "disbursed_at"]}
    out = s.groupBy(month_start("submitted_at").alias("month"), "product_code").agg(
        F.count(F.lit(1)).alias("applications"), *cnt.values())
    den = F.col("approved") + F.col("rejected")
    return out.withColumn("approval_rate", F.when(den > 0, F.col("approved").cast("double") / den))


def loan_stage_durations(snapshot: DataFrame) -> DataFrame:
    """Mean hours between workflow stages per product."""
    s = snapshot.withColumn("_decision", F.least("approved_at", "rejected_at"))
    pairs = {"scoring": ("submitted_at", "scored_at"), "decision": ("scored_at", "_decision"),
             "payout": ("approved_at", "disbursed_at")}
    aggs = []
    for name, (a, b) in pairs.items():
        h = hours_between(a, b)
        aggs += [F.count(h).alias(f"n_{name}"), F.avg(h).alias(f"avg_{name}_hours")]
    return s.groupBy("product_code").agg(*aggs)


def application_starts(events: DataFrame) -> DataFrame:
    """Each application's start time with the party and product of its earliest event."""
    ev = distinct_events(events)
    return (ev.groupBy("application_id")
            .agg(F.min_by(F.struct("event_ts", "party_ref", "product_code"), F.struct("event_ts", "event_id")).alias("f"))
            .select("application_id", F.col("f.event_ts").alias("started_at"), "f.party_ref", "f.product_code"))


OFFER_COLUMNS = ["offer_id", "campaign_code", "party_ref", "product_code", "channel", "offered_at", "expires_on"]


def offers_without_application(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Offers not followed, between sending and the end of the expiry day, by an application
    of the same party and product (a factless coverage query).

    Instead of pairing every offer with every application of its party
    and product, offers and application starts are merged into one
    time line per (party, product); a window gives each offer the first
    application start at or after it, and the offer is a gap when that
    start is missing or after its expiry day.  Work stays linear in the
    rows of a key however many offers and applications it has.
    """
    apps = application_starts(events).select(
        "party_ref", "product_code", F.col("started_at").alias("_t"), F.lit(1).alias("_kind"),
        F.col("started_at").alias("_start"))
    offs = offers.select(*OFFER_COLUMNS, F.col("offered_at").alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("timestamp_ntz").alias("_start"))
    line = offs.unionByName(apps, allowMissingColumns=True)
    # Walk the time line backwards with a running minimum (a growing frame is
    # computed incrementally).  At the same instant applications come first,
    # so one starting exactly when the offer is sent counts.
    after = (Window.partitionBy("party_ref", "product_code")
             .orderBy(F.col("_t").desc(), F.col("_kind").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = line.select("*", F.min("_start").over(after).alias("_next")).filter(F.col("_kind") == 0)
    gap = F.col("_next").isNull() | (F.col("_next") >= F.date_add("expires_on", 1).cast("timestamp_ntz"))
    return nxt.filter(gap).select(*OFFER_COLUMNS)


def offer_response_rates(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Offers, responses, clicks and conversions per campaign and channel."""
    lost = offers_without_application(offers, events).select("offer_id").withColumn("_lost", F.lit(True))
    o = offers.join(lost, "offer_id", "left")
    out = o.groupBy("campaign_code", "channel").agg(
        F.count(F.lit(1)).alias("offers"), F.count("response").alias("responded"),
        F.count_if(F.col("response") == "CLICKED").alias("clicked"),
        F.count_if(F.col("_lost").isNull()).alias("converted"))
    return out.withColumn("conversion", F.col("converted").cast("double") / F.col("offers"))


