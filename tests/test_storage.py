from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from starloom.sources.outputs import (
    IncompleteTableError,
    read_csv,
    read_committed_parquet,
    create_small_df,
    write_csv,
    write_parquet,
    write_report_csv,
)
from starloom.sources.scratch import (
    lasting_scratch,
    materialize,
    scratch_scope,
    ensure_checkpoint_dir,
    stage,
)
from tests.shops import EDGE_CASE_TITLES
from tests.support import assert_rows_equal, read_csv_files

ENTRIES_SCHEMA = "key string, value bigint"


def create_entries_df(spark, **values):
    return create_small_df(spark, values.items(), ENTRIES_SCHEMA)


def create_failing_entries_df(spark):
    return spark.range(0, 4, 1, 4).select(
        lit("a").alias("key"), expr("1 div (id - 3) AS value")
    )


def test_csv_preserves_edge_case_text_for_spark_and_other_readers(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TITLES))
    write_report_csv(
        create_small_df(spark, rows, "at int, title string").repartition(3),
        str(tmp_path),
        ["at"],
    )
    assert read_csv_files(tmp_path) == [
        [["at", "title"], *([str(i), title or ""] for i, title in rows)]
    ]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "at int, title string"),
        [(i, title or None) for i, title in rows],
    )


def test_large_csv_is_sorted_across_part_files(spark, tmp_path, as_if_large):
    write_csv(spark.range(500).repartition(5), str(tmp_path), ["id"])
    files = read_csv_files(tmp_path)
    assert len(files) > 1
    assert [int(row[0]) for file in files for row in file[1:]] == list(range(500))


def test_write_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_parquet(create_entries_df(spark, old=1), str(tmp_path))
    assert_rows_equal(
        write_parquet(create_entries_df(spark, new=2), str(tmp_path)), [("new", 2)]
    )
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_parquet(create_entries_df(spark, newer=3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_rejects_table_without_success_marker(spark, tmp_path):
    write_parquet(create_entries_df(spark, a=1), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        read_committed_parquet(spark, str(tmp_path), ENTRIES_SCHEMA)


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        scoped_table = stage(spark.range(10), highest=F.max("id"))
        with lasting_scratch():
            persistent_df = materialize(spark.range(3))
        assert scoped_table.figures == {"n_rows": 10, "highest": 9}
        assert Path(scoped_table.folder.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert Path(scoped_table.folder.path).exists()
    assert not Path(scoped_table.folder.path).exists()
    assert persistent_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
