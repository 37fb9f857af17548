"""Monitor the delta feed for malformed rows and missing tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.dates import parse_utc_date
from barframe.operators.audits import feed_health
from barframe.schemas import BOOLEAN, DATE, LONG, TEXT, UTC_TIME, build_schema
from barframe.scratch import workspace
from barframe.sources.incremental import IncrementalTable
from barframe.streaming.base import StreamJob

_DAY_KEY_COLUMNS = ("basket_id", "fetch_date")
_DELIVERIES_SCHEMA = build_schema(
    delta_id=LONG,
    basket_id=LONG,
    fetch_date=DATE,
    fetched_at=UTC_TIME,
    ticker=TEXT,
    is_undated=BOOLEAN,
)
_HEALTH_SCHEMA = build_schema(
    basket_id=LONG,
    fetch_date=DATE,
    delta_rows=LONG,
    undated_rows=LONG,
    tickers=LONG,
    missing_tickers=LONG,
    last_fetched_at=UTC_TIME,
)


class FetchMonitor(StreamJob):
    """Maintains one feed health row per basket and day, recomputed whenever new deliveries arrive for that day."""

    def __init__(self, spark: SparkSession, folder: str, members: DataFrame):
        super().__init__(spark, folder)
        self._members = members
        self._deliveries = IncrementalTable(
            spark,
            f"{folder}/deliveries",
            _DELIVERIES_SCHEMA,
            located_by=["basket_id"],
            dated_by="fetch_date",
        )
        self._health = IncrementalTable(
            spark, f"{folder}/feed_health", _HEALTH_SCHEMA, _DAY_KEY_COLUMNS
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched = batch.withColumns(
            {
                "fetch_date": F.col("fetched_at").cast("date"),
                "is_undated": parse_utc_date(F.col("date_text")).isNull(),
            }
        )
        with workspace(self.spark) as persist:
            incoming = persist(enriched.select(_DELIVERIES_SCHEMA.names).distinct())
            existing = persist(
                self._deliveries.read(
                    before=batch_id, matching=incoming.select(*_DAY_KEY_COLUMNS)
                )
            )
            new_deliveries = incoming.join(existing, "delta_id", "left_anti")
            self._deliveries.upsert(batch_id, new_deliveries)
            self._health.upsert(
                batch_id,
                feed_health(existing.unionByName(new_deliveries), self._members),
            )

    def result(self) -> DataFrame:
        return self._health.read()
