"""A sim-racing results warehouse on Apache Spark.

Landed JSON is ingested into append-only history tables, from which reporting tables are published
for audits, analytics and models. See ``gridledger.plans`` for the jobs.
"""

__version__ = "0.1.0"
