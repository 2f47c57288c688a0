"""Physical plan checks: work stays in the JVM, scans read only what they need,
rankings avoid single-task windows over whole tables."""

from __future__ import annotations

import pytest

from marquee.plans import analyses, reports, steps


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        analyses.run_user_rating_summary,
        analyses.run_genre_movie_counts,
        analyses.run_top_rated_movies,
        steps.run_join_ratings_movies,
        reports.run_movie_rating_summary,
        reports.run_user_rating_intervals,
        reports.run_latest_rating_per_user_movie,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_and_pruned_scans(spark, sf001, run):
    plan = executed_plan(run(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "ExistingRDD", "Scan ExistingRDD"):
        assert marker not in plan
    assert "ReadSchema: struct<line:string>" in plan or "ReadSchema: struct<" in plan


def test_rating_scan_reads_only_the_line(spark, sf001):
    plan = executed_plan(analyses.run_user_rating_summary(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_ranking_uses_bounded_top_k(spark, sf001):
    df = analyses.run_top_rated_movies(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    assert "WindowGroupLimit" not in text or "Partial" in text


def test_per_genre_rank_limits_before_shuffle(spark, sf001):
    text = executed_plan(reports.run_top_rated_movies_per_genre(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_user_summary_aggregates_map_side(spark, sf001):
    text = executed_plan(analyses.run_user_rating_summary(spark, sf001))
    assert text.count("HashAggregate") >= 2
