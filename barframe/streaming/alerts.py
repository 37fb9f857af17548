"""Generate tier upgrade alerts from a stream of tier records."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators.tier_moves import list_upgrades, tier_records
from barframe.schemas import BAR_KEY_COLUMNS, DATE, TEXT, TIER_LOG_SCHEMA, build_schema
from barframe.scratch import workspace
from barframe.sources.incremental import IncrementalTable
from barframe.streaming.base import StreamJob

_ALERTS_SCHEMA = build_schema(
    ticker=TEXT, bar_date=DATE, previous_date=DATE, from_tier=TEXT, to_tier=TEXT
)


class UpgradeAlerts(StreamJob):
    """Maintains the active alerts. A late-arriving or updated record may insert, update or delete an alert."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = IncrementalTable(
            spark, f"{folder}/tier_records", TIER_LOG_SCHEMA, BAR_KEY_COLUMNS
        )
        self._alerts = IncrementalTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, BAR_KEY_COLUMNS
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as persist:
            incoming = persist(tier_records(batch))
            tickers = incoming.select("ticker")
            records = persist(
                tier_records(
                    self._records.read(before=batch_id, matching=tickers).unionByName(
                        incoming
                    )
                )
            )
            self._records.upsert(
                batch_id, records.join(incoming, list(BAR_KEY_COLUMNS), "left_semi")
            )
            self._alerts.revise(
                batch_id,
                self._alerts.read(before=batch_id, matching=tickers),
                list_upgrades(records),
            )

    def result(self) -> DataFrame:
        return self._alerts.read()
