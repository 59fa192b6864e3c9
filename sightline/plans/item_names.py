"""Item names that differ in writing only and so split an item's count."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sightline import schemas as S
from sightline.plans.top_items import earliest_detections


@F.pandas_udf(StringType())
def caseless(names: pd.Series) -> pd.Series:
    """Equal for strings that are a canonical caseless match in Unicode's sense."""
    return names.map(lambda name: unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold()))


def item_name_variants(detections: DataFrame) -> DataFrame:
    """Names with another spelling that differs in case, white space or Unicode form only.

    Counts are of deduplicated detections; ``main_name`` is the most frequent
    spelling, the first by code point among equals. Spark has no Unicode
    normalisation, so that step runs in Python, on distinct names only.
    """
    names = (
        earliest_detections(detections)
        .where(F.col(S.ITEM).isNotNull())
        .groupBy(S.ITEM)
        .agg(F.count(F.lit(1)).alias("item_count"))
    )
    same = W.partitionBy("written_alike")
    return (
        names.withColumn("written_alike", caseless(F.regexp_replace(S.ITEM, r"\p{IsWhite_Space}", "")))
        .withColumn("main_name", F.first(S.ITEM).over(same.orderBy(F.desc("item_count"), S.ITEM)))
        .withColumn("spellings", F.count(F.lit(1)).over(same))
        .where("spellings > 1")
        .select("main_name", S.ITEM, "item_count")
    )
