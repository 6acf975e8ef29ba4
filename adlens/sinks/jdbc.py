"""Database sinks through Spark's JDBC writer.

Connection settings are arguments. Rows are written once each, in batches,
one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the database KPI table, bound by name to the report's columns.
KPI_TABLE_COLUMNS = {
    "raw_requests": "requestcnt",
    "valid_requests": "iseffecnt",
    "ad_requests": "adrequest",
    "bids": "isbillingcnt",
    "wins": "successbid",
    "impressions": "showcnt",
    "clicks": "clickcnt",
    "ad_spend": "adcost",
    "ad_cost": "adpay",
}


def kpi_table_rows(report: DataFrame, keys: list[str]) -> DataFrame:
    """The eleven-column KPI table layout: keys, then the nine KPIs as doubles."""
    order = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions",
             "clicks", "ad_spend", "ad_cost"]
    return report.select(*keys, *[F.col(k).cast("double").alias(KPI_TABLE_COLUMNS[k])
                                  for k in order])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 1000) -> None:
    (df.write.mode(mode).option("batchsize", str(batch_size))
     .jdbc(url=url, table=table, properties=properties))
