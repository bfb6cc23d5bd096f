"""Party (customer) side: conformed core history of both source systems,
quarantine, integration by taxpayer number, as-of rebuilds, type 1 and 3
dimensions, the income mini-dimension, entity resolution and the party
dimension."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.conform import (
    birth_date_is_bad, blank_to_null, clean_code, clean_email, clean_name, clean_phone, clean_text,
    income_is_bad, name_match_key, parse_flexible_date, parse_income, phone_digits,
)
from ledgerloom.functions.time import epoch_micros
from ledgerloom.operators.core import integrate, latest, map_codes, normalize, state_as_of
from ledgerloom.operators.dimensions import UNKNOWN_KEY, band, dense_keys, mini_dimension, scd1, scd2, scd3
from ledgerloom.operators.graph import connected_components
from ledgerloom.sources.publish import publish
from ledgerloom.util import log

PARTY_CORE_COLUMNS = ["change_id", "source_system", "party_ref", "op", "changed_at", "extracted_at", "tax_id",
                      "full_name", "birth_date", "segment", "city", "branch_code", "email", "phone", "monthly_income"]
RAW_STATE_COLUMNS = ["source_system", "party_ref", "change_id", "changed_at", "tax_id", "full_name", "segment_code",
                     "city", "email", "phone"]
RECORD = ["source_system", "party_ref"]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in change_id are copies."""
    return feed.dropDuplicates(["change_id"])


def conform_party(changes: DataFrame, code_map: DataFrame) -> DataFrame:
    """Conformed party values (see the module docs of ``functions.conform``).

    Blank, unreadable, impossible or unmapped values become NULL.
    """
    out = changes.select(
        "change_id", "source_system", "party_ref", "op", "changed_at", "extracted_at",
        clean_text("tax_id").alias("tax_id"), clean_name("full_name").alias("full_name"),
        parse_flexible_date("birth_date").alias("birth_date"), "segment_code",
        clean_name("city").alias("city"), clean_code("branch_code").alias("branch_code"),
        clean_email("email").alias("email"), clean_phone("phone").alias("phone"),
        parse_income("monthly_income").alias("monthly_income"))
    out = map_codes(out, clean_code(F.col("segment_code")), code_map, system=F.col("source_system"),
                    domain="segment", out_col="segment")
    return out.select(*PARTY_CORE_COLUMNS)


def party_core(feed: DataFrame, code_map: DataFrame) -> DataFrame:
    """One conformed row per distinct change_id of the party feed."""
    return conform_party(distinct_changes(feed), code_map)


def load_party_core_into(feed: DataFrame, code_map: DataFrame, history_path: str, exists: bool) -> dict:
    """Append conformed changes whose change_id is not yet in the history.

    The history is insert-only and partitioned by extraction month; loading
    the same feed again appends nothing.  Returns the load report: rows
    read, rows loaded and rows collapsed as repeated deliveries.
    """
    spark = feed.sparkSession
    core = party_core(feed, code_map).withColumn("extract_month", F.trunc("extracted_at", "month"))
    if exists:
        core = core.join(spark.read.parquet(history_path).select("extract_month", "change_id"), ["extract_month", "change_id"], "left_anti")
    new = core.persist(StorageLevel.MEMORY_AND_DISK)
    stats = feed.agg(F.count(F.lit(1)).alias("read"), F.count_distinct("change_id").alias("distinct")).first()
    loaded = new.count()
    publish(new, history_path, ["extract_month"], mode="append")
    new.unpersist()
    report = {"read": stats["read"], "loaded": loaded, "collapsed": stats["read"] - stats["distinct"]}
    log.info("party core load: %s", report)
    return report


# Quarantine rules: name -> predicate over raw feed columns (plus lookups).
QUARANTINE_RULES = ["missing_tax_id", "bad_birth_date", "bad_income", "unknown_segment", "unknown_branch"]


def quarantine_party_rows(feed: DataFrame, code_map: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct party changes into accepted rows and quarantined rows with reasons.

    Returns ``(accepted, quarantined)``; both keep every source column, and
    quarantined rows add ``reasons``, the sorted distinct list of broken
    rules.  The two lookups (valid segment codes per system, branch codes)
    are small reference tables; Spark broadcasts them after checking their
    size.
    """
    ch = distinct_changes(feed)
    segs = (code_map.filter(F.col("code_domain") == "segment")
            .select(F.col("source_system").alias("_s_sys"), F.col("source_code").alias("_s_code")).distinct()
            .withColumn("_seg_ok", F.lit(True)))
    brs = branches.select(F.col("branch_code").alias("_b_code")).distinct().withColumn("_br_ok", F.lit(True))
    x = ch.withColumn("_seg", clean_code("segment_code")).withColumn("_br", clean_code("branch_code"))
    x = x.join(segs, (F.col("source_system") == F.col("_s_sys")) & (F.col("_seg") == F.col("_s_code")), "left")
    x = x.join(brs, F.col("_br") == F.col("_b_code"), "left")
    checks = [
        ("missing_tax_id", blank_to_null("tax_id").isNull()),
        ("bad_birth_date", birth_date_is_bad("birth_date")),
        ("bad_income", income_is_bad("monthly_income")),
        ("unknown_segment", F.col("_seg").isNotNull() & F.col("_seg_ok").isNull()),
        ("unknown_branch", F.col("_br").isNotNull() & F.col("_br_ok").isNull()),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in checks]), lambda v: v.isNotNull()))
    x = x.withColumn("reasons", reasons).drop("_seg", "_br", "_s_sys", "_s_code", "_seg_ok", "_b_code", "_br_ok")
    accepted = x.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = x.filter(F.size("reasons") > 0)
    return accepted, quarantined


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


def current_records(core: DataFrame) -> DataFrame:
    """Each record's latest change by (changed_at, change_id); deleted records dropped."""
    return latest(core, RECORD, ["changed_at", "change_id"]).filter(F.col("op") != "D")


def _priority() -> F.Column:
    """Integration order: CBS before CRM, newer change first, then party_ref."""
    return F.struct(F.when(F.col("source_system") == "CBS", 0).otherwise(1).alias("sys"),
                    (-epoch_micros("changed_at")).alias("age"), F.col("party_ref").alias("ref"))


INTEGRATED_ATTRIBUTES = ["full_name", "birth_date", "segment", "city", "email", "phone", "monthly_income"]


def integrate_parties(core: DataFrame) -> DataFrame:
    """One integrated record per taxpayer number from the current records of both systems.

    Each attribute takes its first non-NULL value in priority order.
    """
    cur = current_records(core).filter(F.col("tax_id").isNotNull())
    refs = {f"{s.lower()}_ref": F.when(F.col("source_system") == s, F.col("party_ref")) for s in ("CBS", "CRM")}
    return integrate([cur.withColumns(refs)], "tax_id", [*INTEGRATED_ATTRIBUTES, *refs], order_by=[_priority()])


def normalize_party_entities(core: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Person (tax_id -> birth_date) and record (system, ref -> tax_id) entities, with conflicts."""
    live = core.filter(F.col("op") != "D")
    tables, conflicts = normalize(live, {"person": (["tax_id"], ["birth_date"]),
                                         "record": (RECORD, ["tax_id"])})
    return tables, conflicts.select("entity", "key_value", "attribute", "n_values", "vals")


def party_history_as_of(feed: DataFrame, at: str) -> DataFrame:
    """Every party record as it stood at business time ``at`` (raw values)."""
    st = state_as_of(distinct_changes(feed), RECORD, at)
    return st.select(*RAW_STATE_COLUMNS)


def party_state_as_known(feed: DataFrame, known: str) -> DataFrame:
    """Party records as the warehouse knew them at load time ``known``: later extracts are invisible."""
    seen = distinct_changes(feed).filter(F.col("extracted_at") <= F.lit(known).cast("timestamp_ntz"))
    cur = latest(seen, RECORD, ["changed_at", "change_id"]).filter(F.col("op") != "D")
    return cur.select("source_system", "party_ref", "change_id", "changed_at", "extracted_at", "tax_id", "full_name",
                      "segment_code", "city", "email", "phone")


def _contacts(state: DataFrame) -> DataFrame:
    return state.select(*RECORD, "changed_at", clean_email("email").alias("email"),
                        phone_digits("phone").alias("phone"), clean_text("city").alias("city"))


def scd1_party_contacts(feed: DataFrame, base_at: str, update_at: str) -> DataFrame:
    """Type 1 contact dimension: the state at ``base_at`` overwritten by later states at ``update_at``."""
    ch = distinct_changes(feed)
    base = _contacts(state_as_of(ch, RECORD, base_at))
    upd_state = latest(ch.filter(F.col("changed_at") <= F.lit(update_at).cast("timestamp_ntz")), RECORD,
                       ["changed_at", "change_id"])
    upd = _contacts(upd_state.filter((F.col("op") != "D") & (F.col("changed_at") >= F.lit(base_at).cast("timestamp_ntz"))))
    dim = scd1(base.drop("changed_at"), upd.drop("changed_at"), RECORD, flag_col="updated")
    return dim.select(*RECORD, "email", "phone", "city", "updated")


def scd3_party_segment(core: DataFrame) -> DataFrame:
    """Current and previous conformed segment of each record (type 3)."""
    live = core.filter(F.col("op") != "D")
    return scd3(live, RECORD, "segment", ["changed_at", "change_id"], "changed_at").select(
        *RECORD, "current_segment", "previous_segment", "segment_since")


# Income bands: half-open ranges [low, high) of monthly income in roubles.
INCOME_BANDS = [(0, 50000, "0-50000"), (50000, 150000, "50000-150000"), (150000, None, "150000+")]
# Age bands in whole years of age.
AGE_BANDS = [(None, 30, "under 30"), (30, 50, "30-49"), (50, None, "50+")]


def whole_years(birth: F.Column, on: str) -> F.Column:
    """Whole years of age on date ``on``."""
    d = F.lit(on).cast("date")
    had_birthday = (F.month(d) > F.month(birth)) | ((F.month(d) == F.month(birth)) & (F.dayofmonth(d) >= F.dayofmonth(birth)))
    return F.year(d) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)


def party_income_mini_dimension(core: DataFrame, age_on: str) -> DataFrame:
    """Mini-dimension of segment, income band and age band, keyed in ascending order."""
    return mini_dimension(core, {
        "segment": F.col("segment"),
        "income_band": band(F.col("monthly_income"), INCOME_BANDS),
        "age_band": band(whole_years(F.col("birth_date"), age_on), AGE_BANDS),
    }).select("mini_key", "segment", "income_band", "age_band")


def party_entity_resolution(core: DataFrame) -> DataFrame:
    """Records sharing a tax number, e-mail or phone (transitively) form one person.

    Records are linked through shared values (a membership graph), never
    through record pairs, so one value shared by very many records stays
    cheap.  ``entity_id`` is the least ``system:ref`` of the component.
    """
    cur = current_records(core)
    node = F.concat_ws(":", "source_system", "party_ref")
    groups = F.array(F.concat(F.lit("T:"), F.col("tax_id")), F.concat(F.lit("E:"), F.col("email")),
                     F.concat(F.lit("P:"), F.col("phone")))
    memberships = cur.select(node.alias("node"), *RECORD, F.explode(groups).alias("group"))
    comp = connected_components(memberships, "node", "group")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    recs = cur.select(node.alias("node"), *RECORD)
    return (recs.join(comp, "node").join(sizes, "component")
            .select(*RECORD, F.col("component").alias("entity_id"), "entity_size"))


def cross_system_party_mismatch(core: DataFrame) -> DataFrame:
    """Taxpayers whose first CRM and first CBS records disagree on name, birth date, e-mail or phone."""
    cur = current_records(core).filter(F.col("tax_id").isNotNull())
    order = F.struct((-epoch_micros("changed_at")).alias("age"), F.col("party_ref").alias("ref"))
    vals = F.struct("full_name", "birth_date", "email", "phone")
    first = cur.groupBy("tax_id", "source_system").agg(F.min_by(vals, order).alias("v"))
    crm = first.filter(F.col("source_system") == "CRM").select("tax_id", F.col("v").alias("crm"))
    cbs = first.filter(F.col("source_system") == "CBS").select("tax_id", F.col("v").alias("cbs"))
    both = crm.join(cbs, "tax_id")
    checks = [
        ("full_name", name_match_key(F.col("crm.full_name")) != name_match_key(F.col("cbs.full_name")),
         F.col("crm.full_name"), F.col("cbs.full_name")),
        ("birth_date", F.col("crm.birth_date") != F.col("cbs.birth_date"),
         F.date_format("crm.birth_date", "yyyy-MM-dd"), F.date_format("cbs.birth_date", "yyyy-MM-dd")),
        ("email", F.lower("crm.email") != F.lower("cbs.email"), F.col("crm.email"), F.col("cbs.email")),
        ("phone", F.col("crm.phone") != F.col("cbs.phone"), F.col("crm.phone"), F.col("cbs.phone")),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("attribute"), F.coalesce(diff, F.lit(False)).alias("diff"),
                              a.alias("crm_value"), b.alias("cbs_value")) for n, diff, a, b in checks])
    out = both.select("tax_id", F.explode(rows).alias("r")).select("tax_id", "r.*")
    return out.filter("diff").drop("diff")


PARTY_DIM_COLUMNS = ["party_key", "tax_id", "full_name", "birth_date", "segment", "city", "cbs_ref", "crm_ref"]


def party_dimension(core: DataFrame) -> DataFrame:
    """Integrated parties keyed from 1 in tax_id order, plus the unknown member (-1)."""
    integ = integrate_parties(core)
    keyed = dense_keys(integ, ["tax_id"], "party_key").select(*PARTY_DIM_COLUMNS)
    unknown = core.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias("party_key"))
    return keyed.unionByName(unknown, allowMissingColumns=True).select(*PARTY_DIM_COLUMNS)


def party_key_map(core: DataFrame, dim: DataFrame) -> DataFrame:
    """Map from each system's party ref to its party key; -1 when the record has no integrated party."""
    recs = latest(core, RECORD, ["changed_at", "change_id"]).select(*RECORD, "op", "tax_id")
    # A stored dimension is far smaller than its rows: without the hint Spark would broadcast all parties.
    keys = dim.filter(F.col("party_key") != UNKNOWN_KEY).select("tax_id", "party_key").hint("merge")
    out = recs.join(keys, (recs["tax_id"] == keys["tax_id"]) & (recs["op"] != "D"), "left")
    return out.select(*RECORD, F.coalesce("party_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("party_key"))




def party_segment_history(core: DataFrame) -> DataFrame:
    """Type 2 history of each party record's conformed segment.

    One version per run of equal segments (NULL equal to NULL) in change
    order; a deleted record's version ends at the delete, and a record
    inserted again starts a new version.
    """
    v = scd2(core, RECORD, ["segment"], "changed_at", "change_id", op_col="op")
    return v.select(*RECORD, "version", "segment", "valid_from", "valid_to", "is_current")
