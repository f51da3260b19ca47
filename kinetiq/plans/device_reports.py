"""Reports on the devices that deliver windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinetiq.operators.device_days import device_days, update_device_days
from kinetiq.plans.training import saved_mlp
from kinetiq.session import fresh_dir
from kinetiq.sources.tables import LANDING_LINES, read_table


def activity_by_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each device's wearer did each day, by the saved perceptron's classes; delivered activities are ignored.

    Keeps the report and the rejected lines in a new job folder. To keep one
    report up to date, call ``update_device_days`` with a folder of your own.
    """
    path = fresh_dir(spark, "device-days")
    update_device_days(read_table(spark, data_dir, LANDING_LINES), path, saved_mlp(spark, data_dir))
    return device_days(spark, path)
