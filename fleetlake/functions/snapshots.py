"""Camera snapshot naming and image choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.placeholder import placeholder_jpeg


def snapshot_key(image_id: Column) -> Column:
    """Object key of an image: traffic_<id>.jpg, the id used exactly as stored."""
    return F.concat(F.lit("traffic_"), image_id, F.lit(".jpg"))


def object_url(object_key: Column, bucket: str, region: str) -> Column:
    """Public URL of an object in a bucket of an object store region."""
    return F.concat(F.lit(f"https://{bucket}.s3.{region}.amazonaws.com/"), object_key)


def snapshot_url(image_id: Column, bucket: str, region: str) -> Column:
    return object_url(snapshot_key(image_id), bucket, region)


def chosen_image(primary: Column, secondary: Column, placeholder: bytes | None = None) -> Column:
    """Primary bytes, else secondary bytes, else the placeholder; empty bytes count."""
    ph = placeholder_jpeg() if placeholder is None else placeholder
    return F.coalesce(primary, secondary, F.lit(bytearray(ph)))


def chosen_source(primary: Column, secondary: Column) -> Column:
    return (F.when(primary.isNotNull(), F.lit("primary"))
            .when(secondary.isNotNull(), F.lit("secondary"))
            .otherwise(F.lit("placeholder")))


def named_image(snapshot: Column) -> Column:
    """The image id a snapshot URL names (text after '/traffic_' before a final
    '.jpg', holding no '/'), or NULL when it names none."""
    pattern = r"/traffic_([^/]*)\.jpg\z"
    return F.when(snapshot.rlike(pattern), F.regexp_extract(snapshot, pattern, 1))
