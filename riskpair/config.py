"""Rule parameters, level names and output layouts shared by every job.

The keyword lists, amount limits, level names and reason texts below are the
values the scoring rules are defined with; results only match when they are
kept exactly as written here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Risk levels, from most to least severe.
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"

# Plain-language reasons attached to every scored pair.
REASON_BOTH_HIGH = "High-risk transaction + suspicious messaging"
REASON_TRANSACTION_HIGH = "High-value transaction with new recipient"
REASON_MESSAGE_HIGH = "Suspicious or urgent language detected"
REASON_NORMAL = "Normal activity"

# Raw input columns, bound by name.
TRANSACTION_COLUMNS = ("user_id", "transaction_id", "amount", "is_new_recipient")
MESSAGE_COLUMNS = ("user_id", "message_id", "message_text")

# The scored pair table, in column order.
SCORED_COLUMNS = (
    "user_id",
    "transaction_id",
    "message_id",
    "amount",
    "message_text",
    "transaction_risk_flag",
    "message_risk_flag",
    "overall_risk_score",
    "requires_immediate_review",
    "risk_reason",
)

SCORED_SCHEMA_DDL = (
    "user_id STRING, transaction_id STRING, message_id STRING, amount DOUBLE, "
    "message_text STRING, transaction_risk_flag STRING, message_risk_flag STRING, "
    "overall_risk_score STRING, requires_immediate_review BOOLEAN, risk_reason STRING"
)


@dataclass(frozen=True)
class RiskRules:
    """Tunable scoring rule; the defaults are the production rule.

    high_keywords / medium_keywords are literal substrings looked for in the
    lowercased message text.  A transaction is HIGH when its amount is strictly
    above ``high_amount`` and the recipient is new, else MEDIUM when the amount
    lies in ``[band_low, band_high]`` (both ends included), else LOW.
    """

    high_keywords: tuple[str, ...] = ("urgent", "wire", "immediately", "payment")
    medium_keywords: tuple[str, ...] = ("verify", "action required")
    band_low: float = 300.0
    band_high: float = 1000.0
    high_amount: float = 1000.0

    def with_high_amount(self, limit: float) -> "RiskRules":
        return RiskRules(self.high_keywords, self.medium_keywords, self.band_low, self.band_high, float(limit))


DEFAULT_RULES = RiskRules()


@dataclass(frozen=True)
class SkewSettings:
    """How the user join spreads keys that hold a large share of the rows or pairs.

    A key is hot when it holds more than a quarter of an even task's share of
    either side's rows or of all pairs (t x m), since a key with a moderate
    number of rows on both sides can still produce a huge output. Its rows on
    the heavier side are spread over one salt bucket for each such quarter, and
    its rows on the lighter side are copied to every bucket.

    Shares add up to 1, so there are never more than 12 hot keys for each task
    and no key has more than 4 buckets for each task, whatever the input's size.
    ``tasks`` is the number of tasks that an even input would be dealt over; by
    default the session's shuffle partitions. ``tracked`` is the number of keys
    that the sketch of a side follows, by default enough to find every hot one.
    """

    tasks: int | None = None
    tracked: int | None = None
    enabled: bool = True


DEFAULT_SKEW = SkewSettings()
