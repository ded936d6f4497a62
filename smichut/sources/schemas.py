"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

GRAM_LINES = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BIGRAM_YEARS = T.StructType(
    [
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occ", T.LongType()),
        T.StructField("pages", T.LongType()),
        T.StructField("volumes", T.LongType()),
    ]
)

STOP_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("lang", T.StringType())]
)

VOLUMES = T.StructType(
    [
        T.StructField("volume_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("scanned_at", T.TimestampNTZType()),
    ]
)

PAGE_TEXTS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("volume_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

SCORE_SETTINGS = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("min_npmi", T.DoubleType()),
        T.StructField("rel_min_npmi", T.DoubleType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("min_count", T.LongType()),
        T.StructField("alphabet", T.StringType()),
        T.StructField("period_years", T.IntegerType()),
    ]
)

# Typed pairs after ingest: one row per well-formed raw line.
TYPED_LINES = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occ", T.LongType()),
    ]
)

REJECTED_LINES = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Job stages. `decade` is the period column; it is also the partition column
# on disk, so it comes last in file layouts and first in query results.
COUNTS = T.StructType(
    [
        T.StructField("decade", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("c", T.LongType()),
        T.StructField("c1", T.LongType()),
        T.StructField("c2", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

SCORES = T.StructType(
    COUNTS.fields
    + [
        T.StructField("pmi", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("npmi", T.DoubleType()),
    ]
)

COLLOCATIONS = T.StructType(
    [
        T.StructField("decade", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("c", T.LongType()),
        T.StructField("npmi", T.DoubleType()),
    ]
)

STAGES = {"counts": COUNTS, "scores": SCORES, "collocations": COLLOCATIONS}
