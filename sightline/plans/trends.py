"""Day-over-day item counts per location.

Per known location, item and UTC day of detection (the day of each
detection's earliest copy): the deduplicated count, the count of the day
before (0 when the item was not detected there that day) and the change.
The previous day's count comes from a one-day range window over the day
number, so days without detections are handled without a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import utc_date
from sightline.operators.counts import count_by
from sightline.plans.top_items import DETECTION_DATE, earliest_detections, in_known_locations

PREVIOUS = "previous_day_count"
CHANGE = "change"


def daily_item_trend(detections: DataFrame, locations: DataFrame) -> DataFrame:
    kept = in_known_locations(earliest_detections(detections), locations)
    dated = kept.where(F.col(S.DETECTED_AT).isNotNull()).withColumn(DETECTION_DATE, utc_date(S.DETECTED_AT))
    counts = count_by(dated, [DETECTION_DATE, S.LOCATION, S.ITEM], S.COUNT)
    day = F.unix_date(F.col(DETECTION_DATE))
    day_before = Window.partitionBy(S.LOCATION, S.ITEM).orderBy(day).rangeBetween(-1, -1)
    previous = F.coalesce(F.sum(S.COUNT).over(day_before), F.lit(0)).cast("bigint")
    return counts.select(
        DETECTION_DATE, S.LOCATION, S.ITEM, S.COUNT, previous.alias(PREVIOUS)
    ).withColumn(CHANGE, F.col(S.COUNT) - F.col(PREVIOUS))
