"""riskpair: explainable fraud-risk scoring of payments and messages on Spark.

Transactions and messages are flagged by fixed, tunable rules, paired by user,
and every pair gets a risk level, a review flag and a plain-language reason.
Reports, data checks, publishing and incremental (streaming) scoring build on
the same column expressions.
"""

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, SCORED_COLUMNS, RiskRules, SkewSettings
from riskpair.operators.scoring import fraud_risk_dataset, join_user_signals

__all__ = [
    "DEFAULT_RULES",
    "DEFAULT_SKEW",
    "SCORED_COLUMNS",
    "RiskRules",
    "SkewSettings",
    "fraud_risk_dataset",
    "join_user_signals",
]
