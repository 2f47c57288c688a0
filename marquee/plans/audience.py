"""What users do over time: session lengths, retention, weekly trends and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.records import parse_ratings
from marquee.operators.joins import tasks_for
from marquee.plans.analyses import movie_rating_totals
from marquee.plans.reports import SECONDS_PER_DAY, catalogue_ids, rating_day
from marquee.plans.sql import PARSED_RATING_POSITIONS, with_views
from marquee.sources import landing, scratch

SESSION_QUANTILES = (0.5, 0.9, 0.99, 0.999)
TREND_DAYS = 7


def session_lengths(ratings: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """First and last rating time of every session; more than ``idle_seconds`` without a rating end one.

    Sessions are first formed within each day of a user, where at most 86,400
    times are ordered, and then joined across days. A day has at most
    86,400 / ``idle_seconds`` of them, so no task orders all times of an active user.
    """
    seconds, tasks = F.col("Timestamp").cast("bigint"), tasks_for(ratings)
    times = ratings.select("UserID", F.floor(seconds / SECONDS_PER_DAY).alias("day"), seconds.alias("first"), seconds.alias("last"))

    def joined(spans: DataFrame, keys: list[str]) -> DataFrame:
        spans = spans.repartition(tasks, *keys).distinct()
        order = Window.partitionBy(*keys).orderBy("first")
        is_new = F.coalesce(F.col("first") - F.lag("last").over(order) > idle_seconds, F.lit(True))
        numbered = spans.withColumn("is_new", is_new.cast("int")).withColumn("session", F.sum("is_new").over(order))
        return numbered.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("session")

    return joined(joined(times, ["UserID", "day"]), ["UserID"])


def session_length_distribution(ratings: DataFrame, probs=SESSION_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of session length in seconds; each is a real length, off by 1 / ``accuracy`` of all positions at most."""
    lengths = session_lengths(ratings).select((F.col("last") - F.col("first")).alias("length"))
    found = lengths.agg(F.percentile_approx("length", list(probs), accuracy).alias("v"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("v").alias("v"))
    return found.where("v IS NOT NULL").select(F.explode(rows).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.v").cast("bigint").alias("length_seconds")
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating: users who rate in each later month, and their share of the cohort."""
    months = ratings.select("UserID", F.trunc(rating_day(), "month").alias("month")).distinct()
    # A user has one row per month, so the window is bounded by the calendar.
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("UserID")))
    active = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = active.where("month = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return active.join(sizes, "cohort").select(
        "cohort", since.alias("months_since"), "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def trending_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """For every day with ratings, the movies that most people rated in the week that ends then.

    A user counts for a movie on each day until a week after, or until they
    rate it again, so nobody counts twice and no distinct count is needed.
    """
    tasks = tasks_for(ratings)
    rated = ratings.select("MovieID", "UserID", rating_day().alias("day")).repartition(tasks, "MovieID", "UserID").distinct()
    again = F.lead("day").over(Window.partitionBy("MovieID", "UserID").orderBy("day"))
    # date_add could pass the last day that Spark has, so days are counted as numbers.
    day = F.unix_date("day").cast("bigint")
    until = F.least(day + TREND_DAYS - 1, F.unix_date(again).cast("bigint") - 1)
    counted = rated.withColumn("until", until).select("MovieID", F.explode(F.sequence(day, F.col("until"))).alias("number"))
    counted = counted.repartition(TREND_DAYS * tasks, "number", "MovieID")
    users = counted.groupBy("number", "MovieID").agg(F.count(F.lit(1)).alias("n_users"))
    days = rated.select(day.alias("number")).distinct()
    ranked = users.join(days, "number", "left_semi").withColumn("rank", F.rank().over(Window.partitionBy("number").orderBy(F.desc("n_users"))))
    return ranked.where(F.col("rank") <= n).select(F.date_from_unix_date(F.col("number").cast("int")).alias("day"), "rank", "MovieID", "n_users")


def recommend_movies(ratings: DataFrame, movie_lines: DataFrame, n: int = 10, prior: int = 20) -> DataFrame:
    """For every user the ``n`` best movies they haven't rated, by mean rating shrunk towards the mean of all.

    Movies are placed from best to worst once. A user's rated movies cut that
    list, and what they leave free at its top is recommended: between two rated
    places lie only unrated ones. So a user costs as many rows as they rated
    movies, never one for each movie of the catalogue.
    """
    totals = movie_rating_totals(ratings).join(catalogue_ids(movie_lines), "MovieID", "left_semi")
    mean = ratings.agg(F.avg("Ratings")).first()[0] or 0.0
    scored = totals.select("MovieID", ((F.col("total") + prior * mean) / (F.col("n") + prior)).alias("score"))
    # The catalogue is bounded (tens of thousands of movies), so one task can place it.
    placed = scored.withColumn("place", F.row_number().over(Window.orderBy(F.desc("score"), "MovieID"))).checkpoint()
    size = placed.count()
    rated = ratings.select("UserID", "MovieID").distinct()
    taken = rated.join(placed.select("MovieID", "place"), "MovieID").select("UserID", "place")
    ends = rated.select("UserID").distinct().select("UserID", F.lit(size + 1).alias("place"))
    order = Window.partitionBy("UserID").orderBy("place")
    gaps = taken.union(ends).select(
        "UserID",
        (F.coalesce(F.lag("place").over(order), F.lit(0)) + 1).alias("begin"),
        F.col("place").alias("end"),
        (F.col("place") - F.row_number().over(order)).alias("free"),  # unrated places up to the end
    )
    size_of_gap = F.col("end") - F.col("begin")
    before = F.col("free") - size_of_gap
    wanted = gaps.where((size_of_gap > 0) & (before < n)).select(
        "UserID", "begin", before.alias("before"), F.explode(F.sequence(F.lit(0), F.least(size_of_gap, n - before) - 1)).alias("i")
    )
    found = wanted.select("UserID", (F.col("before") + F.col("i") + 1).cast("int").alias("rank"), (F.col("begin") + F.col("i")).alias("place"))
    return found.join(placed, "place").select("UserID", "rank", "MovieID", "score")


# ---------------------------------------------------------------- runners


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(landing.rating_lines(spark, data_dir))


def run_session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_distribution(_ratings(spark, data_dir))


def run_rater_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_retention(_ratings(spark, data_dir))


def run_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_movies(_ratings(spark, data_dir))


def run_recommend_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch.shared_root(spark)
    return recommend_movies(_ratings(spark, data_dir), landing.movie_lines(spark, data_dir))


# ---------------------------------------------------------------- SQL definitions (DuckDB)

_DAY = "CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE)"

RETENTION_SQL = with_views(
    """
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM months JOIN firsts USING (UserID) JOIN (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort) USING (cohort)
GROUP BY cohort, month, cohort_users
""",
    ratings=PARSED_RATING_POSITIONS,
    months=f"SELECT DISTINCT UserID, CAST(date_trunc('month', {_DAY}) AS DATE) AS month FROM ratings",
    firsts="SELECT UserID, min(month) AS cohort FROM months GROUP BY UserID",
)

TRENDING_SQL = with_views(
    """
SELECT day, CAST(rank AS INTEGER) AS rank, MovieID, n_users
FROM (SELECT *, rank() OVER (PARTITION BY day ORDER BY n_users DESC) AS rank
      FROM (SELECT d.day, MovieID, count(DISTINCT UserID) AS n_users
            FROM (SELECT DISTINCT day FROM rated) d JOIN rated r ON r.day BETWEEN d.day - 6 AND d.day GROUP BY ALL))
WHERE rank <= 10
""",
    ratings=PARSED_RATING_POSITIONS,
    rated=f"SELECT DISTINCT UserID, MovieID, {_DAY} AS day FROM ratings",
)
