"""The collocation job: clean, count, score, select.

``extract_collocations`` is the whole query as one function. ``CollocationJob``
runs it as three saved stages (counts, scores, selection plus report), reusing
complete stages after a stop and replacing stage outputs atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.operators.counting import contingency, contingency_from_pairs
from smichut.operators.scoring import score_pairs, with_relative_npmi
from smichut.operators.selection import select_collocations
from smichut.operators.sizing import saved
from smichut.sources import stages

SCORE_COLUMNS = ("c", "c1", "c2", "n", "pmi", "p", "npmi")


def score_table(bigrams: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """Every distinct pair of every group with its counts and scores:
    ``keys, w1, w2, c, c1, c2, n, pmi, p, npmi``."""
    return score_pairs(contingency(bigrams, keys))


def collocations_from_scores(
    scores: DataFrame,
    min_npmi: float,
    rel_min_npmi: float,
    *,
    k: int = 10,
    min_count: int = 1,
    keys: Sequence[str] = ("decade",),
) -> DataFrame:
    """Select each group's strongest pairs from a score table."""
    return select_collocations(
        with_relative_npmi(scores, keys), min_npmi, rel_min_npmi, k, min_count, keys
    )


def extract_collocations(
    bigrams: DataFrame,
    min_npmi: float,
    rel_min_npmi: float,
    *,
    k: int = 10,
    min_count: int = 1,
    keys: Sequence[str] = ("decade",),
) -> DataFrame:
    """Each group's first ``k`` pairs by descending NPMI among those with
    ``c >= min_count`` and ``npmi >= min_npmi`` or ``npmi / S >= rel_min_npmi``.

    ``bigrams`` is a cleaned corpus with the ``keys`` columns, ``w1``, ``w2``
    and ``occ``. Pairs below ``min_count`` still count in the marginals, the
    totals and ``S``. The scores are saved once because both the per-group
    sums and the selection read them, without the words of pairs below
    ``min_count``, which only count in ``S``.
    """
    words = [F.when(F.col("c") >= min_count, F.col(word)).alias(word) for word in ("w1", "w2")]
    scores = saved(score_table(bigrams, keys).select(*keys, *words, "c", "npmi"))
    return collocations_from_scores(
        scores, min_npmi, rel_min_npmi, k=k, min_count=min_count, keys=keys
    )


@dataclass
class CollocationJob:
    """The staged job over one output folder.

    ``out_dir/counts``
        contingency counts, partitioned by period;
    ``out_dir/scores``
        the counts plus pmi, p and npmi, partitioned by period;
    ``out_dir/collocations``
        the selected pairs;
    ``out_dir/report``
        the text report, ``period<TAB>npmi w1 w2`` in period and rank order.

    A complete (committed) stage is reused if the same ``source`` and
    parameters made it: the selection and the report depend on the thresholds,
    ``k`` and ``min_count``, the counts and scores do not. Any other stage is
    redone from scratch in a fresh attempt folder and swapped in. ``source``
    stands for the corpus, see :func:`smichut.sources.stages.origin_of`.
    """

    spark: SparkSession
    out_dir: str
    min_npmi: float
    rel_min_npmi: float
    k: int = 10
    min_count: int = 1
    period_col: str = "decade"
    stage_format: str = "parquet"
    source: str = ""

    def origin(self, stage: str) -> str:
        """What makes a stage, as a digest."""
        made_by = [self.source, self.period_col, self.stage_format]
        if stage in ("collocations", "report"):
            made_by += [float(self.min_npmi), float(self.rel_min_npmi), self.k, self.min_count]
        return stages.origin_of(*made_by)

    def path(self, stage: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{stage}"

    def is_complete(self, stage: str) -> bool:
        return stages.stage_is_complete(self.spark, self.path(stage), self.origin(stage))

    def _read(self, stage: str) -> DataFrame:
        return stages.read_stage(
            self.spark, self.path(stage), stage, self.stage_format, self.period_col
        )

    def counts(self, bigrams: DataFrame | None, pairs: DataFrame | None = None) -> DataFrame:
        """Stage 1: contingency counts of a cleaned corpus, or of an already
        aggregated pair table ``period, w1, w2, c``."""
        if not self.is_complete("counts"):
            if pairs is not None:
                counts = contingency_from_pairs(pairs, [self.period_col])
            elif bigrams is None:
                raise ValueError("the counts stage is incomplete and no corpus was given")
            else:
                counts = contingency(bigrams, [self.period_col])
            stages.write_stage(
                counts, self.path("counts"), self.stage_format, (self.period_col,), self.origin("counts")
            )
        return self._read("counts")

    def scores(self, bigrams: DataFrame | None = None) -> DataFrame:
        """Stage 2: scores of every counted pair."""
        if not self.is_complete("scores"):
            scored = score_pairs(self.counts(bigrams))
            stages.write_stage(
                scored, self.path("scores"), self.stage_format, (self.period_col,), self.origin("scores")
            )
        return self._read("scores")

    def select(self, bigrams: DataFrame | None = None) -> DataFrame:
        """Stage 3: the selection and the text report."""
        if not self.is_complete("collocations"):
            chosen = collocations_from_scores(
                self.scores(bigrams),
                self.min_npmi,
                self.rel_min_npmi,
                k=self.k,
                min_count=self.min_count,
                keys=(self.period_col,),
            )
            stages.write_stage(chosen, self.path("collocations"), "parquet", (), self.origin("collocations"))
        result = self.spark.read.parquet(self.path("collocations")).select(
            self.period_col, "rank", "w1", "w2", "c", "npmi"
        )
        if not self.is_complete("report"):
            stages.write_report(result, self.path("report"), self.period_col, self.origin("report"))
        return result

    def run(self, bigrams: DataFrame | None) -> DataFrame:
        """Run or resume every stage and return the selected pairs."""
        return self.select(bigrams)


def rejects_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/rejects"
