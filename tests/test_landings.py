"""Landed files: line numbers of files read in parts, and the release of complete ones."""

from __future__ import annotations

import os
from datetime import datetime

from slopekit.plans.landing_jobs import release_complete_landings
from slopekit.sources.text import read_landed_text


def test_lines_are_numbered_across_the_parts_of_a_file(spark, scratch_dir):
    texts = {
        "a=1/long.txt": "".join(f"line {i}{'x' * (i % 90)}\n" for i in range(2000)),
        "a=1/open end.txt": "one\n\ntwo\r\nthree ü",
        "b/short.txt": "\n",
        "b/empty.txt": "",
    }
    for name, text in texts.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_landed_text(spark, scratch_dir)
        assert lines.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wanted = []
    for name, text in texts.items():
        parts = text.split("\n")
        wanted += [(name, i, part) for i, part in enumerate(parts, 1) if i < len(parts) or part]
    assert got == sorted(wanted)


def test_a_truncated_landing_never_replaces_a_complete_one(spark, scratch_dir):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    landed = {
        ("whole", early): [1, 2, 3], ("whole", late): [1, 2], ("again", early): [1, 2, 2], ("again", late): [2, 1],
        ("gap", early): [1, 3], ("long", early): [1, 2, 3], ("stray", early): [1],
    }
    rows = [(f, n, f"{f} {n} {at.day}", at) for (f, at), numbers in landed.items() for n in numbers]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, value string, landed_at timestamp").repartition(3)
    manifests = spark.createDataFrame(
        [("whole", 3), ("again", 2), ("gap", 2), ("long", 2), ("never", 5)], "file_path string, line_count bigint")
    released, quarantine = os.path.join(scratch_dir, "released"), os.path.join(scratch_dir, "quarantine")
    got = {r["file_path"]: tuple(r)[1:] for r in release_complete_landings(lines, manifests, released, quarantine).collect()}
    assert got == {
        "whole": (3, 2, early, "complete"), "again": (2, 2, late, "complete"), "gap": (2, 1, None, "mismatch"),
        "long": (2, 1, None, "mismatch"), "stray": (None, 1, None, "unannounced"), "never": (5, 0, None, "missing"),
    }
    assert sorted(r["value"] for r in spark.read.parquet(released).collect()) == ["again 1 2", "again 2 2", "whole 1 1", "whole 2 1", "whole 3 1"]
    assert {r["file_path"] for r in spark.read.parquet(quarantine).collect()} == {"gap", "long", "stray"}
