"""Declared schemas of the bank's raw source feeds and reference tables.

Feeds are always read against these schemas, never inferred, so a changed or
malformed delivery fails loudly or lands in a reject column instead of
silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTY_FEED = _schema(
    ("change_id", T.LongType()), ("source_system", T.StringType()),
    ("party_ref", T.StringType()), ("op", T.StringType()),
    ("changed_at", _TS), ("extracted_at", _TS), ("tax_id", T.StringType()),
    ("full_name", T.StringType()), ("birth_date", T.StringType()),
    ("segment_code", T.StringType()), ("city", T.StringType()),
    ("branch_code", T.StringType()), ("email", T.StringType()),
    ("phone", T.StringType()), ("monthly_income", T.StringType()),
)

ACCOUNT_FEED = _schema(
    ("change_id", T.LongType()), ("account_id", T.LongType()), ("op", T.StringType()),
    ("changed_at", _TS), ("extracted_at", _TS), ("party_ref", T.StringType()),
    ("product_code", T.StringType()), ("currency", T.StringType()),
    ("branch_code", T.StringType()), ("status", T.StringType()),
    ("opened_on", T.DateType()), ("closed_on", T.DateType()),
    ("credit_limit", _MONEY), ("rate_pct", T.DecimalType(7, 3)),
    ("overdraft_flag", T.BooleanType()), ("paperless_flag", T.BooleanType()),
    ("sms_flag", T.BooleanType()),
)

ACCOUNT_HOLDERS = _schema(
    ("account_id", T.LongType()), ("party_ref", T.StringType()),
    ("holder_role", T.StringType()), ("valid_from", T.DateType()),
    ("valid_to", T.DateType()), ("share_pct", T.DecimalType(5, 2)),
)

POSTINGS = _schema(
    ("posting_id", T.LongType()), ("account_id", T.LongType()), ("booked_at", _TS),
    ("value_date", T.DateType()), ("amount", _MONEY), ("currency", T.StringType()),
    ("txn_code", T.StringType()), ("channel", T.StringType()),
    ("counterparty", T.StringType()), ("narrative", T.StringType()),
    ("reversal_of", T.LongType()), ("batch_id", T.LongType()), ("loaded_at", _TS),
)

BALANCES = _schema(
    ("account_id", T.LongType()), ("balance_date", T.DateType()),
    ("ledger_balance", _MONEY), ("available_balance", _MONEY),
    ("currency", T.StringType()), ("reported_at", _TS),
)

LOAN_EVENTS = _schema(
    ("event_id", T.LongType()), ("application_id", T.LongType()),
    ("party_ref", T.StringType()), ("product_code", T.StringType()),
    ("stage", T.StringType()), ("event_ts", _TS), ("amount", _MONEY),
    ("term_months", T.IntegerType()), ("channel", T.StringType()), ("loaded_at", _TS),
)

OFFERS = _schema(
    ("offer_id", T.LongType()), ("campaign_code", T.StringType()),
    ("party_ref", T.StringType()), ("product_code", T.StringType()),
    ("channel", T.StringType()), ("offered_at", _TS), ("expires_on", T.DateType()),
    ("response", T.StringType()),
)

BRANCHES = _schema(
    ("branch_id", T.IntegerType()), ("branch_code", T.StringType()),
    ("parent_id", T.IntegerType()), ("branch_name", T.StringType()),
    ("branch_kind", T.StringType()), ("city", T.StringType()),
    ("opened_on", T.DateType()), ("closed_on", T.DateType()),
)

BRANCH_SUCCESSORS = _schema(
    ("decision_id", T.LongType()), ("branch_code", T.StringType()), ("successor_code", T.StringType()),
    ("effective_on", T.DateType()), ("decided_at", _TS),
)

CODE_MAP = _schema(
    ("source_system", T.StringType()), ("code_domain", T.StringType()),
    ("source_code", T.StringType()), ("target_code", T.StringType()),
    ("target_name", T.StringType()),
)

FX_RATES = _schema(
    ("currency", T.StringType()), ("rate_date", T.DateType()),
    ("rate", T.DecimalType(18, 6)), ("published_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "party_feed": PARTY_FEED,
    "account_feed": ACCOUNT_FEED,
    "account_holders": ACCOUNT_HOLDERS,
    "postings": POSTINGS,
    "balances": BALANCES,
    "loan_events": LOAN_EVENTS,
    "offers": OFFERS,
    "branches": BRANCHES,
    "branch_successors": BRANCH_SUCCESSORS,
    "code_map": CODE_MAP,
    "fx_rates": FX_RATES,
}
