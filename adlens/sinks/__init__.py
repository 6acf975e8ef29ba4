"""Writers for reports and stores: Parquet, JSON, text lines and JDBC."""
