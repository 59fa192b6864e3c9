"""Top items per location: the central ranking and its variants.

Every variant follows the same rules:

1. Keep one whole row per ``detection_oid`` (null ids form one id): the copy
   with the smallest ``timestamp_detected``; ties go to the smaller location,
   then item, then camera; nulls last.
2. Only then drop rows whose location the dimension does not list. Filtering
   first would let a later copy in a known location replace an earliest copy
   in an unknown one.
3. Count the kept rows per location and item.
4. Rank per location by count descending, then item ascending by code point;
   ranks run 1..k without gaps or sharing.

Names are compared exactly: case, spaces and Unicode form all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import ascending, utc_date
from sightline.operators.counts import DEFAULT_SPLITS, count_by, hot_keys, salted_count
from sightline.operators.dedup import keep_first
from sightline.operators.joins import distinct_keys, enrich, keep_listed, one_row_per_key
from sightline.operators.ranking import top_n_rows

DEFAULT_TOP_X = 5
DEFAULT_HOT_SHARE = 0.05


def earliest_order() -> list[Column]:
    """Which copy of a detection wins: earliest time, then location, item, camera."""
    return ascending(S.DETECTED_AT, S.LOCATION, S.ITEM, S.CAMERA)


def earliest_detections(detections: DataFrame) -> DataFrame:
    """One whole row per detection id: its earliest copy."""
    return keep_first(detections, [S.DETECTION], earliest_order())


def known_locations(locations: DataFrame) -> DataFrame:
    """Distinct non-null location ids of the dimension."""
    return distinct_keys(locations, S.LOCATION)


def in_known_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows whose location the dimension lists."""
    return keep_listed(rows, known_locations(locations), S.LOCATION)


def detection_counts(detections: DataFrame) -> DataFrame:
    """Deduplicated detections per location and item, all locations."""
    return count_by(earliest_detections(detections), [S.LOCATION, S.ITEM], S.COUNT)


def hot_locations(detections: DataFrame, min_share: float = DEFAULT_HOT_SHARE, fraction: float = 1.0) -> DataFrame:
    """Locations holding at least ``min_share`` of the raw detection rows."""
    return hot_keys(detections, S.LOCATION, min_share=min_share, fraction=fraction)


def measured_hot_locations(detections: DataFrame, min_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """:func:`hot_locations`, measured now and held as a table of at most ``1 / min_share`` rows.

    A plan that uses it does not read the detections again to find them.
    """
    hot = hot_locations(detections, min_share)
    return detections.sparkSession.createDataFrame(hot.collect(), hot.schema)


def detection_counts_salted(
    detections: DataFrame,
    hot: DataFrame | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Same as :func:`detection_counts`, with hot locations spread over ``splits`` sub-keys."""
    if splits < 1:
        raise ValueError(f"splits must be at least 1, got {splits}")
    if hot is None:
        hot = measured_hot_locations(detections)
    kept = earliest_detections(detections)
    return salted_count(kept, [S.LOCATION, S.ITEM], hot, S.LOCATION, S.DETECTION, splits, S.COUNT)


def known_location_counts(
    detections: DataFrame,
    locations: DataFrame,
    hot: DataFrame | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Deduplicated counts per location and item, for listed locations only.

    With ``hot`` given, those locations are counted with salting.
    """
    kept = in_known_locations(earliest_detections(detections), locations)
    if hot is None:
        return count_by(kept, [S.LOCATION, S.ITEM], S.COUNT)
    return salted_count(kept, [S.LOCATION, S.ITEM], hot, S.LOCATION, S.DETECTION, splits, S.COUNT)


def rank_items(counts: DataFrame, top_x: int = DEFAULT_TOP_X, keys: tuple[str, ...] = (S.LOCATION,)) -> DataFrame:
    """Ranked rows ``(*keys, item_rank, item_name, item_count)`` from counts."""
    ranked = top_n_rows(counts, list(keys), S.ITEM, S.COUNT, top_x, rank=S.RANK)
    return ranked.select(*keys, S.RANK, S.ITEM, S.COUNT)


def top_items_counted(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int = DEFAULT_TOP_X,
    hot: DataFrame | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Top ``top_x`` items per known location, with the count behind each rank."""
    if top_x < 1:
        raise ValueError(f"top_x must be at least 1, got {top_x}")
    return rank_items(known_location_counts(detections, locations, hot, splits), top_x)


def top_items(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int = DEFAULT_TOP_X,
    hot: DataFrame | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """The ranking: ``(geographical_location_oid, item_rank, item_name)``."""
    return top_items_counted(detections, locations, top_x, hot, splits).select(S.LOCATION, S.RANK, S.ITEM)


def top_items_salted(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int = DEFAULT_TOP_X,
    min_share: float = DEFAULT_HOT_SHARE,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """The ranking with locations over ``min_share`` of the rows counted with salting."""
    return top_items(detections, locations, top_x, measured_hot_locations(detections, min_share), splits)


def top_items_with_names(detections: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X) -> DataFrame:
    """Dashboard rows: ranking plus location label and count.

    The label comes from a one-row-per-id view of the dimension (the smallest
    label when an id is listed with several), joined to at most ``top_x`` rows
    per location.
    """
    ranked = top_items_counted(detections, locations, top_x)
    labels = one_row_per_key(locations, S.LOCATION, S.LABEL)
    return enrich(ranked, labels, S.LOCATION).select(S.LOCATION, S.LABEL, S.RANK, S.ITEM, S.COUNT)


def global_top_items(detections: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X) -> DataFrame:
    """The ``top_x`` items over all known locations together.

    The item counts are cut to ``top_x`` with a distributed top-k (each task
    keeps its best rows), and only those few rows are ranked.
    """
    if top_x < 1:
        raise ValueError(f"top_x must be at least 1, got {top_x}")
    kept = in_known_locations(earliest_detections(detections), locations)
    counts = count_by(kept, [S.ITEM], S.COUNT)
    best = counts.orderBy(F.col(S.COUNT).desc_nulls_last(), F.col(S.ITEM).asc_nulls_last()).limit(top_x)
    return rank_items(best.withColumn("_all", F.lit(0)), top_x, keys=("_all",)).select(S.RANK, S.ITEM, S.COUNT)


DETECTION_DATE = "detection_date"


def daily_top_items(detections: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X) -> DataFrame:
    """Top items per known location for each UTC day of detection.

    Dedup covers the whole table before days are formed, so a detection whose
    copies straddle midnight counts once, on the day of its earliest copy.
    """
    if top_x < 1:
        raise ValueError(f"top_x must be at least 1, got {top_x}")
    kept = in_known_locations(earliest_detections(detections), locations)
    dated = kept.where(F.col(S.DETECTED_AT).isNotNull()).withColumn(DETECTION_DATE, utc_date(S.DETECTED_AT))
    counts = count_by(dated, [DETECTION_DATE, S.LOCATION, S.ITEM], S.COUNT)
    ranked = top_n_rows(counts, [DETECTION_DATE, S.LOCATION], S.ITEM, S.COUNT, top_x, rank=S.RANK)
    return ranked.select(DETECTION_DATE, S.LOCATION, S.RANK, S.ITEM)


def project_result(ranked: DataFrame) -> DataFrame:
    """The fixed three-column result; a null in any column fails the query.

    Spark reads Parquet columns back as nullable, so the guard checks values,
    not schema flags. It is a filter, so it also runs where no column is read.
    """
    types = {S.LOCATION: "bigint", S.RANK: "int", S.ITEM: "string"}
    result = ranked.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in types.items()])
    complete = F.lit(True)
    for name in types:
        refused = F.raise_error(F.lit(f"result column {name} is null")).cast("boolean")
        complete = F.when(F.col(name).isNull(), refused).otherwise(complete)
    return result.where(complete)
