"""Command line: run the staged collocation job on a raw 2-gram line corpus.

    python -m smichut OUT MIN_NPMI REL_MIN_NPMI --lines PATH --stop-words PATH

``--lines`` is a Parquet table of records (``shard, rec_key, line,
loaded_at``), with ``--text`` a folder of text shards, one record per line, or
with ``--sequence`` a folder of Hadoop SequenceFiles whose values are records;
these are converted to Parquet in ``OUT/lines`` first. The output folder receives the counts, scores, collocations and report
stages; an interrupted run resumes from its complete stages.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from smichut.plans.hebrew import run_hebrew_job
from smichut.sources import corpus


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="smichut", description=__doc__.splitlines()[0])
    p.add_argument("out", help="output folder on a shared file system")
    p.add_argument("min_npmi", type=float, help="absolute score threshold, inclusive")
    p.add_argument("rel_min_npmi", type=float, help="threshold on a pair's share of its decade's summed score")
    p.add_argument("--lines", required=True, help="raw 2-gram records")
    kind = p.add_mutually_exclusive_group()
    kind.add_argument("--text", action="store_true", help="--lines is a folder of text shards")
    kind.add_argument("--sequence", action="store_true", help="--lines is a folder of SequenceFiles")
    p.add_argument("--stop-words", required=True, help="stop list table (word, lang)")
    p.add_argument("--stop-list", default="he", help="lang of the stop list to use (default he)")
    p.add_argument("--k", type=int, default=10, help="pairs kept per decade (default 10)")
    p.add_argument("--min-count", type=int, default=1, help="least pair count to select (default 1)")
    p.add_argument(
        "--on-error",
        choices=("fail", "quarantine"),
        default="fail",
        help="stop at a malformed line (default) or write it to OUT/rejects",
    )
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("smichut").getOrCreate()
    if args.text:
        lines = corpus.read_text_shards(spark, args.lines)
    elif args.sequence:
        lines = corpus.converted_sequence_files(spark, args.lines, f"{args.out.rstrip('/')}/lines")
    else:
        lines = corpus.read_gram_lines(spark, args.lines)
    stops = corpus.read_stop_words(spark, args.stop_words, args.stop_list)
    result = run_hebrew_job(
        spark,
        lines,
        stops,
        args.out,
        args.min_npmi,
        args.rel_min_npmi,
        k=args.k,
        min_count=args.min_count,
        on_error=args.on_error,
    )
    print(f"selected {result.count()} pairs; report in {args.out.rstrip('/')}/report")
    return 0


if __name__ == "__main__":
    sys.exit(main())
