"""Pipelines: the healthcare medallion, the listings landing job and the
incremental shipments load, each built from the operators."""
