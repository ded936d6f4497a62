"""Incremental maintenance of counts and scores as shards arrive.

Tables are kept in versions. A version is one small file that names, for every
decade, the folder with its current rows. A change writes the decades that it
touches into a new folder and then adds the next version file; all other
decades stay where they are. Readers see the old or the new version in full,
and a change that stops midway leaves a folder that no version names.

A merge adds the cleaned pair sums of new shards to the counts and recomputes
``c1``, ``c2`` and ``n`` of the decades those shards touch. Scores remember
which folders of the counts they were made from, so rescoring finds what is out
of date by itself, even if an earlier run stopped before it.

A table has one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smichut.operators.counting import contingency_from_pairs, pair_counts
from smichut.operators.scoring import score_pairs
from smichut.operators.sizing import saved, small_side
from smichut.sources import stages, storage
from smichut.sources.schemas import COUNTS, SCORES

_VERSION = re.compile(r"v(\d+)\.json")


class DecadeTable:
    """A table with a ``decade`` column, kept in versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def version(self) -> int:
        """The newest version; 0 before the first change."""
        names = storage.list_names(self.spark, f"{self.root}/versions")
        return max((int(m[1]) for m in map(_VERSION.fullmatch, names) if m), default=0)

    def state(self) -> dict:
        """What the newest version file says."""
        version = self.version()
        if not version:
            return {"decades": {}}
        file = self.spark.read.text(f"{self.root}/versions/v{version}.json", wholetext=True)
        return json.loads(file.first().value)

    def read(self, decades: Iterable[str] | None = None) -> DataFrame:
        """The current rows, or those of some ``decades``, given as the keys of
        ``state()["decades"]``."""
        folders = self.state()["decades"]
        wanted = folders if decades is None else decades
        paths = [f"{self.root}/data/{folders[decade]}/{decade}" for decade in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, **facts: object) -> int:
        """Put ``rows`` in place of all rows of their decades. ``facts`` are
        kept in the version file. Returns the new version."""
        decades, version = self.state()["decades"], self.version() + 1
        folder = f"write=w{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/data/{folder}"
        stages.write_stage(rows, path)
        written = [name for name in storage.list_names(self.spark, path) if name.startswith("decade=")]
        state = {"decades": decades | dict.fromkeys(written, folder), **facts}
        storage.write_text(self.spark, f"{self.root}/versions/v{version}.json", json.dumps(state))
        return version


class CountsTable(DecadeTable):
    """Contingency counts, kept current by merging shards."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, COUNTS)

    def shards(self) -> DataFrame:
        """Names of the shards merged so far (column ``shard``)."""
        folders = self.state().get("shards", [])
        if not folders:
            return self.spark.createDataFrame([], "shard string")
        return self.spark.read.schema("shard string").parquet(*(f"{self.root}/shards/{f}" for f in folders))

    def merge(self, cleaned: DataFrame, shards: DataFrame | None = None) -> int:
        """Merge the cleaned rows of new shards (``shard, decade, w1, w2,
        occ``) and return the version that holds them.

        ``shards`` names all shards that arrived, also those without a cleaned
        row; by default it is those in ``cleaned``. Shards merged before are
        skipped, so merge a shard once it is complete.
        """
        arrived = cleaned if shards is None else shards
        known = small_side(self.shards().select(F.col("shard").alias("known")))
        is_known = F.col("shard").eqNullSafe(F.col("known"))
        new = saved(arrived.select("shard").distinct().join(known, is_known, "left_anti"))
        if new.isEmpty():
            return self.version()

        delta = saved(pair_counts(cleaned.join(known, is_known, "left_anti")))
        touched = small_side(delta.select("decade").distinct())
        old = self.read().join(touched, "decade", "left_semi").select("decade", "w1", "w2", "c")
        pairs = old.unionByName(delta).groupBy("decade", "w1", "w2").agg(F.sum("c").alias("c"))
        counts = contingency_from_pairs(saved(pairs)).select(*COUNTS.fieldNames())
        name = uuid.uuid4().hex[:12]
        stages.write_stage(new, f"{self.root}/shards/{name}", "parquet", ())
        return self.replace(counts, shards=[*self.state().get("shards", []), name])


class ScoresTable(DecadeTable):
    """Scores of all pairs in a counts table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCORES)

    def rescore(self, counts: CountsTable) -> list[str]:
        """Score the decades whose counts changed since they were last scored,
        in full, and return their names. Other decades are not read."""
        current, made_from = counts.state()["decades"], self.state().get("made_from", {})
        changed = sorted(decade for decade, folder in current.items() if made_from.get(decade) != folder)
        if changed:
            self.replace(score_pairs(counts.read(changed)).select(*SCORES.fieldNames()), made_from=current)
        return changed
