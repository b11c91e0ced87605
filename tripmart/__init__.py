"""tripmart: a Spark-native warehouse for monthly taxi trip deliveries.

Monthly Parquet deliveries land in a raw layer that keeps every row and its
origin, are cleaned and typed into a trusted layer by eight plausibility
rules, and are summarised into refined tables that answer the warehouse's
standing questions.  Every step is an ordinary DataFrame transformation, so
Spark plans, partitions and recovers the work.
"""

from tripmart.config import RuleConfig, DEFAULT_RULES

__all__ = ["RuleConfig", "DEFAULT_RULES"]
