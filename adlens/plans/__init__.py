"""Jobs over stored tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that store their
result write it under the shared work folder and return what they read back.
"""
