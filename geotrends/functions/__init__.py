"""Column -> Column helpers shared by batch and streaming jobs.

All of them are compositions of Spark's built-in expressions, so they stay inside
whole-stage code generation and push nothing through Python.
"""

from geotrends.functions.geo import (
    EARTH_RADIUS_KM,
    Box,
    box_predicate,
    format_location,
    haversine_km,
    parse_location,
    radius_box,
    usable_point,
)
from geotrends.functions.ids import format_id, parse_id
from geotrends.functions.sampling import key_hash_sampled
from geotrends.functions.text import field_or_default, join_tags, split_tokens

__all__ = [
    "EARTH_RADIUS_KM",
    "Box",
    "box_predicate",
    "field_or_default",
    "format_id",
    "format_location",
    "haversine_km",
    "join_tags",
    "key_hash_sampled",
    "parse_id",
    "parse_location",
    "radius_box",
    "split_tokens",
    "usable_point",
]
