"""Readers of the corpus tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.sources import schemas, stages


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read a named Parquet table of a data folder, with its declared schema
    when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has
    task slots (a small file stored as one row group) over all of them.

    Large inputs already scan in many splits and are returned unchanged, so
    the round-robin shuffle only ever happens on small data.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_gram_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw 2-gram records (shard, rec_key, line, loaded_at) stored as Parquet."""
    return spark.read.schema(schemas.GRAM_LINES).parquet(path)


def read_text_shards(spark: SparkSession, path: str) -> DataFrame:
    """Raw 2-gram records delivered as text shard files, one record per line.

    Returns ``shard`` (the file name) and ``line``. Any Hadoop file system URI
    or glob works; compressed files are decompressed by Hadoop codecs.
    """
    return (
        spark.read.format("text")
        .load(path)
        .select(
            F.col("_metadata.file_name").alias("shard"),
            F.col("value").alias("line"),
        )
    )


def read_sequence_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Values of a Hadoop SequenceFile corpus (keys are discarded) as ``line``.

    SequenceFiles have no DataFrame reader, so this is the one place an RDD is
    used; :func:`converted_sequence_files` reads such a corpus only once.
    """
    rdd = spark.sparkContext.sequenceFile(path).map(lambda kv: (kv[1],))
    return spark.createDataFrame(rdd, "line string")


def converted_sequence_files(spark: SparkSession, path: str, converted: str) -> DataFrame:
    """The lines of a SequenceFile corpus, converted to Parquet in the folder
    ``converted`` unless it already holds those of the same files."""
    # The binary reader lists the files; it does not open them here.
    origin = stages.origin_of(spark.read.format("binaryFile").load(path))
    if not stages.stage_is_complete(spark, converted, origin):
        stages.write_stage(read_sequence_file_lines(spark, path), converted, "parquet", (), origin)
    return spark.read.schema("line string").parquet(converted)


def read_bigram_years(spark: SparkSession, path: str) -> DataFrame:
    """Typed yearly pair counts (w1, w2, year, occ, pages, volumes)."""
    return spark.read.schema(schemas.BIGRAM_YEARS).parquet(path)


def read_stop_words(spark: SparkSession, path: str, lang: str | None = None) -> DataFrame:
    """Distinct stop words (column ``word``), optionally of one list only.

    Entries are compared exactly: a capitalised copy or an entry with a
    surrounding space is a different word.
    """
    df = spark.read.schema(schemas.STOP_WORDS).parquet(path)
    if lang is not None:
        df = df.where(F.col("lang") == lang)
    return df.where(F.col("word").isNotNull()).select("word").distinct()
