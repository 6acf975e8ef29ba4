"""adlens: ad-exchange log analytics and audience profiling on Spark.

The library turns raw ad logs into typed Parquet, reports request, auction and
spend KPIs by region, device and app, tags events and sums the tags into user
profiles, merges profiles across device identifiers with connected components,
and enriches events with business areas from reverse-geocoder answers.

Every job is a DataFrame plan: functions take and return DataFrames, and the
``plans`` package wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
