"""Evaluation reports for trained models."""

import logging

from pyspark.sql import SparkSession

from wakeline.sinks.files import CommitLog

log = logging.getLogger(__name__)


def add_report(spark: SparkSession, output_dir: str, **metrics: object) -> None:
    """Log the metrics of a training run and append them to the report history in `output_dir`."""
    log.info("trained into %s: %s", output_dir, metrics)
    CommitLog(spark, f"{output_dir}/reports").add(metrics)


def get_latest_report(spark: SparkSession, output_dir: str) -> dict:
    return CommitLog(spark, f"{output_dir}/reports").current()
