"""Declared schemas of the five review-data entities, and the raw layouts they arrive in.

The declared schemas are the typed contract every operator works against: ids and free
text as strings, counters and flags as 32-bit integers, coordinates and ratings as
32-bit floats, and dates as dates. Raw deliveries carry the dates as text (and the
check-in history as one comma-separated text), which the loaders in
``revlens.sources.tables`` turn into the declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, F, D = T.StringType(), T.IntegerType(), T.FloatType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESS_SCHEMA = _schema(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", F), ("longitude", F), ("stars", F),
    ("review_count", I), ("is_open", I), ("attributes", S), ("categories", S), ("hours", S),
)

REVIEW_SCHEMA = _schema(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", F), ("date", D),
    ("text", S), ("useful", I), ("funny", I), ("cool", I),
)

COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
               "writer", "photos")

REVIEWER_SCHEMA = _schema(
    ("user_id", S), ("name", S), ("review_count", I), ("member_since", D), ("friends", S),
    ("useful", I), ("funny", I), ("cool", I), ("fans", I), ("elite", S), ("average_stars", F),
    *[(f"compliment_{kind}", I) for kind in COMPLIMENTS],
)

TIP_SCHEMA = _schema(
    ("text", S), ("date", D), ("compliment_count", I), ("business_id", S), ("user_id", S),
)

CHECKIN_SCHEMA = _schema(("business_id", S), ("date", D))


def as_raw(schema: T.StructType) -> T.StructType:
    """The delivered layout of a declared schema: date columns arrive as text."""
    return T.StructType([
        T.StructField(f.name, S if isinstance(f.dataType, T.DateType) else f.dataType, True)
        for f in schema.fields
    ])


RAW_BUSINESS_SCHEMA = as_raw(BUSINESS_SCHEMA)
RAW_REVIEW_SCHEMA = as_raw(REVIEW_SCHEMA)
RAW_REVIEWER_SCHEMA = as_raw(REVIEWER_SCHEMA)
RAW_TIP_SCHEMA = as_raw(TIP_SCHEMA)
RAW_CHECKIN_SCHEMA = as_raw(CHECKIN_SCHEMA)
RAW_FEED_SCHEMA = _schema(("line_no", T.LongType()), ("line", S))

# Table name -> declared schema, in the order the entities are usually listed.
DECLARED = {
    "businesses": BUSINESS_SCHEMA,
    "reviewers": REVIEWER_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "tips": TIP_SCHEMA,
    "checkins": CHECKIN_SCHEMA,
}

# Table name -> raw delivered layout, used when a table arrives as JSON Lines.
RAW = {
    "businesses": RAW_BUSINESS_SCHEMA,
    "reviewers": RAW_REVIEWER_SCHEMA,
    "reviews": RAW_REVIEW_SCHEMA,
    "tips": RAW_TIP_SCHEMA,
    "checkins": RAW_CHECKIN_SCHEMA,
}
