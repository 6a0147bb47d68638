"""Subscription-revenue analytics on Spark.

Billing events and a customer snapshot are combined into a ledger of monthly recurring revenue (MRR)
movements. Every mart, report, check and model is a Spark job over those tables.

``functions``  column expressions: money, dates, text and billing rules
``sources``    input tables, CSV files, stored tables and shared scratch space
``operators``  DataFrame transformations
``models``     fitted models and projections
``streaming``  Structured Streaming jobs that keep stored tables up to date
``plans``      ready-to-run jobs that take a session and a data directory
"""

__version__ = "0.1.0"
