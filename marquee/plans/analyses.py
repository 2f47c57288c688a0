"""The three headline analyses and their building blocks.

* per-user rating summary: rating rows and rounded mean rating per user;
* genre movie counts: distinct movie records per genre token;
* movie ranking: dense rank of movies by (rounded) mean rating, best ranks kept.

Transforms take typed DataFrames and return DataFrames; the ``run_*``
functions read the landed tables under a data folder and apply them.

Plans are shaped for large inputs: ratings are reduced to one row per key
with partial (map-side) aggregation before any join, so a very active user or
a very popular movie never becomes a hot join key, and global rankings rank
distinct scores instead of funnelling every row through one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import GENRE_DELIMITER, parse_movies, parse_ratings
from marquee.functions.text import round_half_up, split_literal
from marquee.operators.ranking import dense_rank_all, top_dense_ranks
from marquee.plans.sql import PARSED_MOVIES, PARSED_RATINGS, with_views
from marquee.sources import landing

# ---------------------------------------------------------------- building blocks


def count_and_mean(ratings: DataFrame, key: str = "UserID", count_col: str = "n", mean_col: str = "mean_rating") -> DataFrame:
    """Rating rows and unrounded mean rating per key, in one aggregation."""
    return ratings.groupBy(key).agg(
        F.count("MovieID").alias(count_col),
        F.avg("Ratings").alias(mean_col),
    )


def publish_user_summary(counted: DataFrame, count_col: str = "cnt", mean_col: str = "avg", scale: int | None = 0) -> DataFrame:
    """Final projection of the user summary: published names, rounded mean."""
    return counted.select(
        F.col("UserID"),
        F.col(count_col).alias("No_of_Movies"),
        round_half_up(F.col(mean_col), scale).alias("Average_Rating"),
    )


def explode_genres(movies: DataFrame, distinct_tokens: bool = False) -> DataFrame:
    """One row per genre token of each movie row, empty tokens kept.

    ``Genres`` is split on the literal ``|``; an empty string yields one ``''``
    token. With ``distinct_tokens`` a token repeated within one string is
    emitted once.
    """
    tokens = split_literal("Genres", GENRE_DELIMITER)
    if distinct_tokens:
        tokens = F.array_distinct(tokens)
    return movies.select(*movies.columns, F.explode(tokens).alias("Genre"))


def movie_genres(movies: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Each catalogue id's genre set: distinct (MovieID, Genre) over all its lines.

    Tokens repeated within a line are dropped before exploding, and a single
    distinct (combined map-side) removes repeats across lines.
    """
    tokens = F.array_distinct(split_literal("Genres", GENRE_DELIMITER))
    exploded = movies.select("MovieID", F.explode(tokens).alias("Genre"))
    if drop_empty:
        exploded = exploded.where(F.col("Genre") != "")
    return exploded.distinct()


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per MovieID: rating rows ``n`` and rating sum ``total`` (map-side combined)."""
    return ratings.groupBy("MovieID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Ratings").alias("total"),
    )


def exact_mean(total: str = "total", n: str = "n") -> Column:
    """The mean as a decimal, for ranking: different means stay different, which doubles don't grant for many ratings."""
    return F.col(total).cast("decimal(18,0)") / F.col(n).cast("decimal(18,0)")


def movie_scores(ratings: DataFrame, movies: DataFrame, scale: int | None = 0) -> DataFrame:
    """Mean rating per (MovieID, Title) over the inner join of ratings and movies.

    The mean over joined rows equals the mean over the id's ratings, since a
    repeated movie line repeats every rating equally. Aggregating first means
    the join sees one row per movie instead of one per rating.
    """
    totals = movie_rating_totals(ratings)
    titles = movies.select("MovieID", "Title").distinct()
    return totals.join(titles, "MovieID").select(
        "MovieID",
        "Title",
        round_half_up(F.col("total") / F.col("n"), scale).alias("AverageRating"),
        *([exact_mean().alias("exact")] if scale is None else []),
    )


# ---------------------------------------------------------------- analyses


def user_rating_summary(ratings: DataFrame, scale: int | None = 0) -> DataFrame:
    """Rating rows (re-ratings and repeats included) and rounded mean per user."""
    counted = ratings.groupBy("UserID").agg(
        F.count("MovieID").alias("cnt"),
        F.avg("Ratings").alias("avg"),
    )
    return publish_user_summary(counted, scale=scale)


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Distinct (MovieID, Title, Genres, Genre) records counted per genre token.

    De-duplicating the three movie columns before exploding, then dropping
    repeated tokens within a string, yields exactly the distinct four-column
    tuples while the shuffle carries one row per movie line, not per token.
    """
    distinct_movies = movies.select("MovieID", "Title", "Genres").distinct()
    exploded = explode_genres(distinct_movies, distinct_tokens=True)
    return exploded.groupBy("Genre").agg(F.count("Title").alias("Total_Movies"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 100, scale: int | None = 0) -> DataFrame:
    """Movies in the best ``n`` dense ranks of mean rating (rounded to ``scale``)."""
    scored = movie_scores(ratings, movies, scale)
    return top_dense_ranks(scored, "exact" if scale is None else "AverageRating", n, "dense_rank").drop("exact")


def ranked_movies(ratings: DataFrame, movies: DataFrame, scale: int | None = 0) -> DataFrame:
    """Every rated (MovieID, Title) with the dense rank of its mean rating."""
    scored = movie_scores(ratings, movies, scale)
    return dense_rank_all(scored, "exact" if scale is None else "AverageRating", "dense_rank").drop("exact")


# ---------------------------------------------------------------- runners


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(landing.rating_lines(spark, data_dir))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_movies(landing.movie_lines(spark, data_dir))


def run_user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_summary(_ratings(spark, data_dir))


def run_genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_movie_counts(_movies(spark, data_dir))


def run_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_top_rated_movies_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir), scale=None)


def run_window_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_top_n_with_ties(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return top_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir), n=n)


# ---------------------------------------------------------------- SQL definitions (DuckDB)

USER_RATING_SUMMARY_SQL = with_views(
    """
SELECT UserID, count(MovieID) AS No_of_Movies, round(avg(Ratings), 0) AS Average_Rating
FROM ratings GROUP BY UserID
""",
    ratings=PARSED_RATINGS,
)

GENRE_MOVIE_COUNTS_SQL = with_views(
    """
SELECT Genre, count(Title) AS Total_Movies
FROM (SELECT DISTINCT MovieID, Title, Genres, unnest(string_split(Genres, '|')) AS Genre FROM movies)
GROUP BY Genre
""",
    movies=PARSED_MOVIES,
)


def _ranking_sql(n: int | None, rounded: bool) -> str:
    score = "round(avg(Ratings), 0)" if rounded else "avg(Ratings)"
    cut = f"WHERE dense_rank <= {n}" if n is not None else ""
    return with_views(
        f"""
SELECT MovieID, Title, AverageRating, dense_rank FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY AverageRating DESC NULLS LAST) AS INTEGER) AS dense_rank
  FROM (SELECT MovieID, Title, {score} AS AverageRating
        FROM ratings JOIN movies USING (MovieID) GROUP BY MovieID, Title))
{cut}
""",
        ratings=PARSED_RATINGS,
        movies=PARSED_MOVIES,
    )


TOP_RATED_MOVIES_SQL = _ranking_sql(100, True)
TOP_RATED_MOVIES_UNROUNDED_SQL = _ranking_sql(100, False)
MOVIES_DENSE_RANKED_SQL = _ranking_sql(None, True)
TOP_TWO_RANKS_SQL = _ranking_sql(2, True)
