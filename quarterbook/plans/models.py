"""Plans for expense forecasting, company segmentation and claim classification."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import claim_classifier, forecast, segments
from quarterbook.sources.inputs import read_input
from quarterbook.sources.store import Store


def forecast_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on the latest quarter and compare its error with a last-value baseline."""
    return forecast.publish_backtest(
        read_input(spark, data_dir, "expenses"), Store(spark, out_dir)
    )


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment companies into five peer groups by the size and volatility of their expenses."""
    return segments.segment_companies(read_input(spark, data_dir, "expenses"))


def classify_undescribed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each line without a description is a claim missed by keyword matching."""
    return claim_classifier.classify_undescribed(
        read_input(spark, data_dir, "ledger_lines")
    )
