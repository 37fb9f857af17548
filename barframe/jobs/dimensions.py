"""Convert a slowly changing dimension (SCD) table from Type 1 to Type 2."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.operators.dimensions import (
    VersioningSpec,
    convert_like_legacy,
    convert_to_type2,
)
from barframe.scratch import materialize
from barframe.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

_ARRIVAL_COLUMN = "_arrival"


def convert_to_scd2(
    versions: DataFrame,
    dimension: VersionedTable,
    keys: Sequence[str],
    loaded_at: str = "load_timestamp",
    tie_break: str | None = None,
    like_legacy: bool = False,
    origin: str = "origin",
) -> DataFrame:
    """Atomically overwrite the dimension with its SCD Type 2 form and return the written table.

    Payload columns are preserved. ``tie_break`` orders versions with the same load timestamp;
    by default, read order is used. ``like_legacy`` reproduces the legacy procedure and records the step
    that produced each row in the ``origin`` column. Like that procedure, it must run only once per table.
    """
    if tie_break is None:
        versions = materialize(
            versions.withColumn(_ARRIVAL_COLUMN, F.monotonically_increasing_id())
        )
    convert = (
        partial(convert_like_legacy, origin=origin) if like_legacy else convert_to_type2
    )
    converted_df = convert(
        versions,
        dimension.read(),
        VersioningSpec(tuple(keys), loaded_at, tie_break or _ARRIVAL_COLUMN),
    )
    written_df = dimension.replace(converted_df.drop(_ARRIVAL_COLUMN))
    logger.info("Converted the dimension in %s to type 2", dimension.path)
    return written_df
