"""Revenue marts by day, cohort and geography.

Orders are pre-aggregated to one row per customer and day or month, so window partition sizes are
bounded by the date range, even for the guest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions.days import start_of_month
from orderdock.functions.money import is_finite
from orderdock.functions.status import net_amount
from orderdock.operators.aggregate import aggregate


def aggregate_by_day(orders: DataFrame) -> DataFrame:
    """Return daily orders, customers, new customers and revenue (daily, 7-day and cumulative)."""
    customer_days = aggregate(
        orders,
        ["customer_id", "date(ordered_at) AS order_day"],
        orders="count(*)",
        revenue=f"sum({net_amount('status', 'amount')})",
    ).selectExpr("*", "min(order_day) OVER (PARTITION BY customer_id) AS first_day")
    daily_totals = aggregate(
        customer_days,
        ["order_day"],
        order_count="sum(orders)",
        customers="count(*)",
        new_customers="count_if(order_day = first_day)",
        revenue="sum(revenue)",
    )
    order_by_day = "ORDER BY unix_date(order_day)"
    return daily_totals.selectExpr(
        "*",
        f"sum(revenue) OVER ({order_by_day} RANGE 6 PRECEDING) AS revenue_7d",
        f"sum(revenue) OVER ({order_by_day}) AS revenue_to_date",
    )


def aggregate_by_cohort(orders: DataFrame) -> DataFrame:
    """Return customer retention by first-order month and number of months since then."""
    customer_months = aggregate(
        orders,
        ["customer_id", f"{start_of_month('ordered_at')} AS month"],
        orders="count(*)",
        amount="sum(amount)",
    ).selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
    cohort_totals = aggregate(
        customer_months,
        ["cohort_month", "int(months_between(month, cohort_month)) AS month_offset"],
        active_customers="count(*)",
        order_count="sum(orders)",
        amount="sum(amount)",
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    with_cohort_size = cohort_totals.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size.selectExpr(
        "*", "active_customers / cohort_size AS retention"
    )


def rollup_by_geography(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up orders, customers and revenue by region, nation and month.

    ``depth`` is the number of levels that aren't '(all)'. Orders with unmatched join keys are
    grouped under '(unknown)'.
    """
    levels = ["region_name", "nation_name", "order_month"]
    customer_months = aggregate(
        orders,
        ["o_custkey", f"{start_of_month('o_orderdate')} AS month"],
        orders="count(*)",
        revenue=f"sum(IF({is_finite('o_totalprice')}, o_totalprice, 0D))",
    )
    geography = nations.join(regions, F.expr("n_regionkey = r_regionkey"))
    customer_geo = customers.join(geography, F.expr("c_nationkey = n_nationkey"))
    joined = customer_months.join(
        customer_geo, F.expr("o_custkey = c_custkey"), "left"
    ).selectExpr(
        "coalesce(r_name, '(unknown)') AS region_name",
        "coalesce(n_name, '(unknown)') AS nation_name",
        "coalesce(date_format(month, 'yyyy-MM'), '(unknown)') AS order_month",
        "o_custkey",
        "orders",
        "revenue",
    )
    totals = joined.rollup(*levels).agg(
        F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(orders) AS order_count"),
        F.expr("count(DISTINCT o_custkey) AS customers"),
        F.expr("sum(revenue) AS revenue"),
    )
    level_exprs = (f"coalesce({level}, '(all)') AS {level}" for level in levels)
    return totals.selectExpr(
        "depth", *level_exprs, "order_count", "customers", "revenue"
    )
