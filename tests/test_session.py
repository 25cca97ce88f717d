"""Tables that jobs write between their steps."""

from __future__ import annotations

from pathlib import Path

from notecoder.session import checkpoint_root, written


def test_writing_a_table_leaves_no_shuffle_files(spark):
    def shuffles() -> set[Path]:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    checkpoint_root(spark)
    before = shuffles()
    table = written(spark.range(1000).repartition(3, "id"), "numbers")
    assert shuffles() <= before
    assert table.count() == 1000
