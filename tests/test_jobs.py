"""The command-line job runner and the file-to-file jobs."""

from __future__ import annotations

import json
import os

import pytest

from marquee.plans import jobs, pipelines
from marquee.sources import landing
from tests.helpers import same_rows, spark_rows


def write_config(folder, data_dir, **extra):
    config = {
        "input_format": "parquet",
        "inputs": {
            "ratings": landing.table_path(data_dir, landing.RATING_LINES),
            "movies": landing.table_path(data_dir, landing.MOVIE_LINES),
        },
        "outputs": {name: os.path.join(folder, name) for name in jobs.JOB_INPUTS},
    }
    config.update(extra)
    path = os.path.join(folder, "config.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(config, fh)
    return path, config


def test_default_job_is_genre_counts(spark, sf001, tmp_folder):
    path, config = write_config(tmp_folder, sf001)
    out = jobs.run_job(spark, jobs.load_config(path))
    assert out == config["outputs"]["genre_movie_counts"]
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    from marquee.functions.records import parse_movies
    from marquee.plans.analyses import genre_movie_counts

    expected = genre_movie_counts(parse_movies(landing.movie_lines(spark, sf001)))
    assert same_rows(spark_rows(pipelines.read_genre_counts_csv(spark, out)), spark_rows(expected))


@pytest.mark.parametrize("job", ["user_rating_summary", "top_rated_movies"])
def test_named_jobs_write_single_files(spark, sf001, tmp_folder, job):
    path, config = write_config(tmp_folder, sf001)
    out = jobs.run_job(spark, jobs.load_config(path), job)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_unknown_job_and_missing_config_write_nothing(spark, sf001, tmp_folder, monkeypatch):
    monkeypatch.delenv("MARQUEE_CONFIG", raising=False)
    path, config = write_config(tmp_folder, sf001)
    with pytest.raises(jobs.JobConfigError):
        jobs.run_job(spark, jobs.load_config(path), "no_such_job")
    with pytest.raises(jobs.JobConfigError):
        jobs.load_config(os.path.join(tmp_folder, "missing.yml"))
    with pytest.raises(jobs.JobConfigError):
        jobs.run_job(spark, {"inputs": {}}, None)
    assert not any(os.path.exists(p) for p in config["outputs"].values())
    assert jobs.main(["no_such_job", "--config", path]) == 2
    assert jobs.main([]) == 2


def test_rerun_replaces_partial_output(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "ranked")
    ratings, movies = landing.rating_lines(spark, sf001), landing.movie_lines(spark, sf001)
    pipelines.etl_top_rated_movies(ratings, movies, out)
    clean = spark_rows(spark.read.parquet(out))
    # A stray part file such as a stopped run could leave behind.
    spark.read.parquet(out).write.mode("append").parquet(out)
    assert len(spark_rows(spark.read.parquet(out))) == 2 * len(clean)
    pipelines.etl_top_rated_movies(ratings, movies, out)
    assert same_rows(spark_rows(spark.read.parquet(out)), clean)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_bad_line_fails_job_before_writing(spark, tmp_folder):
    # Made-up catalogue lines; the second has no genre field.
    lines = spark.createDataFrame([("1::A (2000)::Drama",), ("2::B (2001)",)], "line string")
    out = os.path.join(tmp_folder, "genres")
    with pytest.raises(Exception):
        pipelines.etl_genre_movie_counts(lines, out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    assert not [f for f in (os.listdir(out) if os.path.exists(out) else []) if f.startswith("part-")]
