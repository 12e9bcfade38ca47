"""Raw-file readers give the same columns as the landed tables."""

from __future__ import annotations

import json
import os

from tunepulse.operators.dictionary import genre_members
from tunepulse.sources.files import read_archive, read_genre_map, read_lines


def test_lines_are_numbered_per_file(spark, scratch_dir):
    # Made-up file contents for the test.
    with open(os.path.join(scratch_dir, "a.txt"), "w") as f:
        f.write("first\nsecond\n\nfourth")
    with open(os.path.join(scratch_dir, "b.txt"), "w") as f:
        f.write("only\n")
    got = sorted((r["source_file"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                 for r in read_lines(spark, scratch_dir).collect())
    assert got == [("a.txt", 1, "first"), ("a.txt", 2, "second"), ("a.txt", 3, ""), ("a.txt", 4, "fourth"),
                   ("b.txt", 1, "only"), ("b.txt", 2, "")]
    archive = sorted((r["source_file"].rsplit("/", 1)[-1], r["line_no"], r["value"])
                     for r in read_archive(spark, scratch_dir).collect())
    assert archive == [("a.txt", 1, "first"), ("a.txt", 2, "second"), ("a.txt", 3, ""), ("a.txt", 4, "fourth"),
                       ("b.txt", 1, "only")]


def test_blocks_of_large_files_are_numbered_in_place(spark, scratch_dir):
    sizes = {"a.txt": 3000, "b.txt": 40, "c.txt": 700, "d.txt": 1}
    for name, count in sizes.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.writelines(f"{name} {i} {'x' * (i % 90)}\n" for i in range(1, count + 1))
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "100"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = read_archive(spark, scratch_dir)
        assert lines.rdd.getNumPartitions() > len(sizes)
        rows = lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == sum(sizes.values())
    for r in rows:
        assert r["value"].split()[:2] == [r["source_file"].rsplit("/", 1)[-1], str(r["line_no"])]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_genre_map_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "genre.json")
    with open(path, "w") as f:
        json.dump({"rnb": ["Nova", "nova", "ash"], "pop": [], "rock": ["2Pac "]}, f)
    got = sorted(tuple(r) for r in genre_members(read_genre_map(spark, path)).collect())
    assert got == [("rnb", "ash"), ("rnb", "nova"), ("rock", "2pac")]
