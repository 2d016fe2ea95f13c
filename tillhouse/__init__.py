"""Tillhouse: an e-commerce data platform built on Spark.

Batch and streaming jobs ingest rows into seven shop tables. Every insert is recorded in a
change log, which is replicated to feed downstream marts, reports and models.
"""

__version__ = "0.1.0"
