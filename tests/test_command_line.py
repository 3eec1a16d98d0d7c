"""Jobs started as commands."""

import pytest

from marketlake.__main__ import main
from marketlake.plans.bronze import copy_job
from marketlake.sources.sinks import read_current


def test_copy_replaces_what_the_output_held(spark, tmp_path, capsys):
    source, target = f"{tmp_path}/source", f"{tmp_path}/target"
    for rows in (3, 2):
        spark.range(rows).write.parquet(f"{source}-{rows}")
        main(["copy", "--input", f"{source}-{rows}", "--output", target])
    assert read_current(spark, target).count() == 2
    assert "copied 2 rows" in capsys.readouterr().out


def test_refresh_builds_the_dimensions_and_can_be_retried(spark, sf0001, tmp_path):
    batch = ["refresh", "--users", f"{sf0001}/user_dumps.parquet", "--listings", f"{sf0001}/listing_dumps.parquet",
             "--lake", f"{tmp_path}/lake", "--run-ts", "2024-07-01T00:00:00"]
    main(batch)
    landed = spark.read.parquet(f"{tmp_path}/lake/bronze/user_dumps").count()
    users = read_current(spark, f"{tmp_path}/lake/gold/dim_user").count()
    main(batch)
    assert spark.read.parquet(f"{tmp_path}/lake/bronze/user_dumps").count() == landed
    assert read_current(spark, f"{tmp_path}/lake/gold/dim_user").count() == users > 0


def test_a_job_needs_its_folders():
    with pytest.raises(SystemExit):
        main(["copy", "--input", "somewhere"])


def test_export_merges_matching_files_into_a_plain_dataset(spark, tmp_path, capsys):
    spark.range(3).write.parquet(f"{tmp_path}/in/day=1.parquet")
    spark.sql("SELECT 'x' AS name, 7L AS id").write.parquet(f"{tmp_path}/in/day=2.parquet")
    job = ["export", "--input", f"{tmp_path}/in/*.parquet", "--output", f"{tmp_path}/out"]
    main(job)
    assert sorted((r["id"], r["name"]) for r in spark.read.parquet(f"{tmp_path}/out").collect() if r["name"]) == [(7, "x")]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4 and "exported 4 rows" in capsys.readouterr().out
    with pytest.raises(Exception, match="(?i)exists"):
        main(job)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_copy_job_describes_what_a_plain_reader_sees(spark, sf0001):
    got = copy_job(spark, sf0001).collect()
    expected = []
    for name in ("user_dumps", "listing_dumps"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        expected += [(name, c, i, kind, table.count()) for i, (c, kind) in enumerate(table.dtypes, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
