"""The six dimensions of the star schema. Inactive and invalid rows are retained so historical facts still join."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions import dates


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Build the merchant dimension: name, category, location, risk tier and onboarding date."""
    return merchants.select(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "merchant_city",
        "merchant_state",
        "merchant_country",
        "risk_tier",
        "onboarding_date",
        "is_active",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: location and segment."""
    return customers.select(
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_segment",
    )


def dim_payment_method(payment_methods: DataFrame) -> DataFrame:
    """Build the payment method dimension: name and group."""
    return payment_methods.select("payment_method_id", "method_name", "method_group")


def dim_bank(banks: DataFrame) -> DataFrame:
    """Build the dimension of payers' banks."""
    return banks.selectExpr(
        "bank_id", "bank_name", "bank_type", "country AS bank_country"
    )


def dim_failure_code(failure_codes: DataFrame) -> DataFrame:
    """Build the failure code dimension for gateway attempts."""
    return failure_codes.select(
        "failure_code", "failure_category", "failure_description", "is_retryable"
    )


def dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row per day from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar ends on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return _derive_date_attributes(
        offsets.select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
        )
    )


def dim_date_covering(days: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension from `start_date` to `end_date`, extended to cover every value in the `day` column."""
    date_range = F.sequence(
        F.least(F.min("day"), F.lit(start_date)),
        F.greatest(F.max("day"), F.lit(end_date)),
    )
    return _derive_date_attributes(
        days.agg(date_range.alias("span")).select(F.explode("span").alias("full_date"))
    )


def _derive_date_attributes(days: DataFrame) -> DataFrame:
    return days.select(
        dates.date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        dates.month_name("full_date").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofweek("full_date").alias("day_of_week"),
        dates.day_name("full_date").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add `month_start`, `month_label`, `year` and `month`, derived from a date or timestamp column."""
    return df.withColumns(
        {
            "month_start": dates.month_start(date_col),
            "month_label": dates.month_label(date_col),
            "year": F.year(date_col),
            "month": F.month(date_col),
        }
    )
