"""Small frames built inside the tests."""

from __future__ import annotations

from sightline import schemas as S


def detections(spark, rows):
    """Rows are (location, camera, detection id, item, time)."""
    return spark.createDataFrame(rows, S.DETECTION_SCHEMA)


def sightings(spark, rows):
    """Rows are (detection id, time, location, item); the camera is left null."""
    return detections(spark, [(loc, None, det, item, t) for det, t, loc, item in rows])


def locations(spark, ids, label="somewhere"):
    return spark.createDataFrame([(i, f"{label} {i}") for i in ids], S.LOCATION_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
