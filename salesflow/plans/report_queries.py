"""Business reports, approximate answers and models over the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import branches, countries, customers, models, recommendations, reports, sketches, tables, windows
from salesflow.operators.messages import distinct_messages
from salesflow.session import configure
from salesflow.sources.tables import LOCATION_TOPIC, SALES_TOPIC, read_messages


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, data_dir, SALES_TOPIC)


def product_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and valid sales per product name per UTC day."""
    return reports.product_daily_totals(_sales(spark, data_dir))


def category_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category per one-minute window."""
    return reports.category_window_totals(_sales(spark, data_dir))


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling product names per UTC hour."""
    return reports.top_products_per_hour(_sales(spark, data_dir))


def revenue_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per country text per UTC day."""
    return reports.revenue_by_country_day(_sales(spark, data_dir))


def category_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category within each country and its share of the country's units."""
    return reports.category_share_by_country(_sales(spark, data_dir))


def hourly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and messages per UTC hour."""
    return reports.hourly_active_customers(_sales(spark, data_dir))


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, spend and first/last order time per customer."""
    return reports.customer_sales_summary(tables.sales_raw_upsert(_sales(spark, data_dir)))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids sent in several messages and whether their payloads differ."""
    return reports.duplicate_orders(_sales(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per country text (HLL)."""
    counted = countries.counted_messages(_sales(spark, data_dir), customer_id=branches.customer_id_text())
    return sketches.approx_distinct(counted, ["country"], "customer_id", "approx_customers")


def approx_distinct_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product names per UTC hour (HLL)."""
    sales = windows.valid_sales(_sales(spark, data_dir))
    hourly = sales.withColumn("hour_start", sketches.hour_of())
    return sketches.approx_distinct(hourly, ["hour_start"], "product_name", "approx_products")


def approx_product_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names holding at least 1% of units, in one bounded-memory pass."""
    sales = distinct_messages(windows.valid_sales(_sales(spark, data_dir)))
    found = sketches.heavy_hitters(sales, "product_name", "quantity", threshold=0.01, error=0.001)
    return found.select("product_name", F.col("estimate").alias("approx_units"))


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message keys holding at least 5% of messages, in one bounded-memory pass."""
    msgs = distinct_messages(_sales(spark, data_dir).select("partition", "offset", "key")).withColumn("w", F.lit(1))
    found = sketches.heavy_hitters(msgs, "key", "w", threshold=0.05, error=0.004)
    return found.select("key", (F.col("estimate") / F.col("N")).alias("approx_share"))


def approx_price_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile price per country text (KLL)."""
    from salesflow.functions import json_fields as jf

    counted = countries.counted_messages(_sales(spark, data_dir), price=jf.json_number("v", "price"))
    priced = counted.where(F.col("price").isNotNull())
    return sketches.approx_quantiles(priced, "country", "price", [0.5, 0.9, 0.99])


def geo_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points grouped into regional clusters."""
    configure(spark)
    from salesflow.operators import tables as t

    docs = t.geo_documents(read_messages(spark, data_dir, LOCATION_TOPIC))
    return models.location_clusters(docs)


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers segmented by orders, units and spend."""
    summary = reports.customer_sales_summary(tables.sales_raw_upsert(_sales(spark, data_dir)))
    return models.spend_segments(summary)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product forecast for the next hours."""
    sales = distinct_messages(windows.valid_sales(_sales(spark, data_dir)))
    return models.demand_forecast(sales)


def sales_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose per-country message rate departs from the country's normal rate."""
    counted = countries.counted_messages(_sales(spark, data_dir))
    return models.rate_anomalies(counted)



def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most of its customers also bought."""
    return customers.products_bought_together(_sales(spark, data_dir))


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's shopping visits, separated by 30 minutes without a message."""
    return customers.customer_visits(_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer that they have not bought yet."""
    return recommendations.product_recommendations(_sales(spark, data_dir))
