"""General-liability insurance analytics on Spark.

Turns carriers' raw policy-and-claim feeds into one canonical GL transaction
fact, and offers premium and loss metrics, reconciliation and data-quality
checks over it, all as lazy DataFrame operations.
"""

from casualty.config import RunConfig

__all__ = ["RunConfig"]
