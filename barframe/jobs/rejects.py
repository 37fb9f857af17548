"""Quarantine rejected records for later inspection."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barframe.sources.tables import publish_table

logger = logging.getLogger(__name__)


def quarantine_rejects(rejected_rows: DataFrame, path: str) -> int:
    """Write the rejected rows to a table, log a warning if there are any, and return the row count."""
    observation = Observation()
    publish_table(rejected_rows.observe(observation, F.count("*").alias("rows")), path)
    count = observation.get["rows"]
    if count:
        logger.warning("Set aside %d rows in %s", count, path)
    return count
