"""The command line requires the output path and both thresholds."""

from __future__ import annotations

import os

import pytest

from smichut.__main__ import parse_args


def test_missing_threshold_fails():
    with pytest.raises(SystemExit):
        parse_args(["/out", "0.8", "--lines", "x", "--stop-words", "y"])


def test_arguments_parse():
    a = parse_args(["/out", "0.8", "0.5", "--lines", "x", "--stop-words", "y", "--on-error", "quarantine"])
    assert (a.out, a.min_npmi, a.rel_min_npmi, a.on_error, a.k) == ("/out", 0.8, 0.5, "quarantine", 10)


def test_command_line_run(spark, sf_small, tmp_path):
    from smichut.__main__ import main

    out = str(tmp_path / "job")
    code = main(
        [
            out,
            "0.8",
            "0.5",
            "--lines",
            os.path.join(sf_small, "gram_lines.parquet"),
            "--stop-words",
            os.path.join(sf_small, "stop_words.parquet"),
            "--on-error",
            "quarantine",
        ]
    )
    assert code == 0
    report = [f for f in os.listdir(os.path.join(out, "report")) if f.startswith("part-")]
    lines = open(os.path.join(out, "report", report[0]), encoding="utf-8").read().splitlines()
    assert lines and all(line.count("\t") == 1 for line in lines)
    assert spark.read.parquet(os.path.join(out, "rejects")).count() > 0


def test_sequence_files_give_the_same_report(spark, sf_small, tmp_path):
    from smichut.__main__ import main

    table = os.path.join(sf_small, "gram_lines.parquet")
    values = spark.read.parquet(table).select("line").rdd.map(lambda row: (None, row.line))
    values.saveAsSequenceFile(str(tmp_path / "sequence"))

    def report(name, *source):
        out = str(tmp_path / name)
        stops = os.path.join(sf_small, "stop_words.parquet")
        main([out, "0.8", "0.5", "--lines", *source, "--stop-words", stops, "--on-error", "quarantine"])
        return [row.value for row in spark.read.text(f"{out}/report").collect()]

    assert report("a", str(tmp_path / "sequence"), "--sequence") == report("b", table)
