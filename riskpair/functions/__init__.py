"""Column-level building blocks: parsing, flags, scores and reasons."""

from riskpair.functions.rules import (
    AMOUNT_PATTERN,
    contains_any,
    high_value_new_recipient,
    medium_amount_band,
    message_risk_flag,
    normalize_text,
    overall_risk_score,
    parse_amount,
    parse_new_recipient,
    requires_immediate_review,
    risk_reason,
    severity_rank,
    transaction_risk_flag,
    utc_date,
    utc_hour,
)

__all__ = [
    "AMOUNT_PATTERN",
    "contains_any",
    "high_value_new_recipient",
    "medium_amount_band",
    "message_risk_flag",
    "normalize_text",
    "overall_risk_score",
    "parse_amount",
    "parse_new_recipient",
    "requires_immediate_review",
    "risk_reason",
    "severity_rank",
    "transaction_risk_flag",
    "utc_date",
    "utc_hour",
]
