"""shrinklens: retail shrinkage (unknown stock loss) reporting on Apache Spark.

From stock-movement and sales ledgers it finds each store's latest physical counts,
values the unexplained loss and the sales in the periods between them, breaks both
down by product segment and publishes a store mart and a store x product mart.
"""

from .rules import DEFAULT_AS_OF, RULES, Rules

__all__ = ["DEFAULT_AS_OF", "RULES", "Rules"]
