"""Request, delivery and auction KPIs.

Nine measures per event: raw, valid and ad requests; impressions and clicks;
bids and wins; ad spend and ad cost in yuan. Two rule sets exist. ``funnel``
(the default) is the strict funnel in which a win must also be a bid and
spend counts only over wins; ``sql`` is the looser variant of the SQL report,
where requests count by ``processnode >= n``, a win need not be a bid, and
spend counts over every billed win.

Reports are one ``groupBy().agg()``: a partial aggregate per task, one
shuffle of at most one row per group and task, and a final aggregate. Hot
groups are therefore harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KPI_COUNTS = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
              "bids", "wins"]
KPI_AMOUNTS = ["ad_spend", "ad_cost"]
KPI_COLUMNS = KPI_COUNTS + KPI_AMOUNTS

RULES = ("funnel", "sql")


def _conditions(rules: str) -> dict[str, Column]:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    col = F.col
    request = col("requestmode") == 1
    billed = (col("iseffective") == 1) & (col("isbilling") == 1)
    if rules == "funnel":
        raw = request & col("processnode").isin(1, 2, 3)
        valid = request & col("processnode").isin(2, 3)
        win = billed & (col("isbid") == 1) & (col("iswin") == 1) & (col("adorderid") != 0)
        paid = win
    else:
        raw = request & (col("processnode") >= 1)
        valid = request & (col("processnode") >= 2)
        win = billed & (col("iswin") == 1) & (col("adorderid") != 0)
        paid = billed & (col("iswin") == 1)
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": request & (col("processnode") == 3),
        "impressions": (col("requestmode") == 2) & (col("iseffective") == 1),
        "clicks": (col("requestmode") == 3) & (col("iseffective") == 1),
        "bids": billed & (col("isbid") == 1),
        "wins": win,
        "paid": paid,
    }


def kpi_flag_columns(rules: str = "funnel") -> list[Column]:
    """Per-event contributions: 0/1 for the counts, yuan for the amounts.

    Expects a cleaned log (no nulls), as ``clean_log`` returns.
    """
    cond = _conditions(rules)
    flags = [F.when(cond[k], F.lit(1)).otherwise(F.lit(0)).cast("long").alias(k)
             for k in KPI_COUNTS]
    flags.append(F.when(cond["paid"], F.col("winprice") / 1000.0).otherwise(F.lit(0.0))
                 .alias("ad_spend"))
    flags.append(F.when(cond["paid"], F.col("adpayment") / 1000.0).otherwise(F.lit(0.0))
                 .alias("ad_cost"))
    return flags


def kpi_flags(log: DataFrame, keys: list[str], rules: str = "funnel") -> DataFrame:
    """Each event with its keys and nine KPI contributions, before grouping."""
    return log.select(*[F.col(k) for k in keys], *kpi_flag_columns(rules))


def sum_kpis() -> list[Column]:
    """Aggregates that add up per-event KPI contributions; empty sums are 0."""
    return ([F.sum(k).cast("long").alias(k) for k in KPI_COUNTS]
            + [F.coalesce(F.sum(k), F.lit(0.0)).alias(k) for k in KPI_AMOUNTS])


def kpi_report(log: DataFrame, keys: list[str], rules: str = "funnel") -> DataFrame:
    """Nine KPIs per group of ``keys``; every group present in the log appears."""
    return kpi_flags(log, keys, rules).groupBy(*keys).agg(*sum_kpis())


def region_counts(log: DataFrame) -> DataFrame:
    """Events per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("cnt"))
