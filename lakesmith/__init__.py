"""lakesmith: a PySpark library for lakehouse ETL.

It ingests landing files and source tables, applies data-quality rules with
per-rule accounting, loads incrementally with high-water marks and keyed
upserts, and refines data through bronze, silver and gold layers into a star
schema with KPI reports and audit tables.  Every job is a composition of
DataFrame operations, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
