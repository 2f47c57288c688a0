"""Movies beyond their catalogue lines: entries that are the same movie, and scores that allow for who rated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import parse_movies, parse_ratings
from marquee.operators.graph import bipartite_components
from marquee.operators.joins import join_spread
from marquee.operators.tiles import pair_tiles
from marquee.plans.sql import PARSED_MOVIES, PARSED_RATINGS, with_views
from marquee.sources import landing, scratch

# ---------------------------------------------------------------- entries of the same movie


def merged_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie with all its catalogue ids and the ratings of all of them.

    Ids are the same movie when they share a title, directly or through other
    ids. Case and the amount of white space in titles don't matter; an empty
    title connects nothing. A user who rated several of the ids is one user.
    """
    titles = movies.select("MovieID", F.trim(F.regexp_replace(F.lower("Title"), r"\s+", " ")).alias("title"))
    same, _ = bipartite_components(titles.where("title != ''"), "MovieID", "title")
    ids = movies.select("MovieID").distinct().join(same, "MovieID", "left")
    ids = ids.select("MovieID", F.coalesce("label", "MovieID").alias("first_id")).checkpoint()
    members = ids.groupBy("first_id").agg(F.array_sort(F.collect_set("MovieID")).alias("member_ids"))

    sums = lambda n, total: [F.sum(n).alias("n"), F.sum(total).alias("total")]
    of_user = ratings.groupBy("MovieID", "UserID").agg(*sums(F.lit(1), "Ratings"))
    merged = join_spread(of_user, ids, "MovieID").groupBy("first_id", "UserID").agg(*sums("n", "total"))
    rated = merged.groupBy("first_id").agg(F.count(F.lit(1)).alias("n_users"), *sums("n", "total"))
    return members.join(rated, "first_id", "left").select(
        F.col("first_id").alias("MovieID"),
        "member_ids",
        F.coalesce("n", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        (F.col("total") / F.col("n")).alias("mean_rating"),
    )


# ---------------------------------------------------------------- fair scores


def fair_movie_scores(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """Mean ratings corrected for how generous each movie's raters are.

    A rating is taken as a common level plus an offset of its user and one of
    its movie. Level and offsets minimise the squared errors plus ``penalty``
    times the squared offsets. For given movie offsets, the best level and user
    offsets follow directly; what remains is linear in the movie offsets and
    solved by conjugate gradients. A step adds up one number per movie for each
    user, and then one per user for each movie. The ratings are packed once for
    all steps.

    No score is further than ``2 * tolerance`` from the exact one: the equations
    amplify an offset at least ``penalty`` times, so the remaining error of
    all offsets is at most the length of the residual over ``penalty``.
    """
    scratch.shared_root(ratings.sparkSession)
    rated = ratings.groupBy("UserID", "MovieID").agg(F.avg("Ratings").alias("rating"))
    tiles = pair_tiles(rated, "UserID", "MovieID", "rating", ratings.count())
    raters = tiles.totals("UserID").checkpoint()
    shrunk = F.col("n") + penalty

    def response(movies: DataFrame, offset: str, weight: int) -> tuple[DataFrame, float]:
        """The movies with `out`, what their raters leave unexplained at these offsets, and the best level.

        With weight 0 all ratings count as 0, which gives the linear part alone.
        """
        users = raters.join(tiles.partner_sums("UserID", movies, offset), "UserID")
        users = users.select("UserID", "n", (weight * F.col("total") - F.col("sum")).alias("sum")).checkpoint()
        level = users.agg(F.sum(F.col("sum") / shrunk) / F.sum(F.col("n") / shrunk)).first()[0] or 0.0
        users = users.select("UserID", ((F.col("sum") - F.col("n") * level) / shrunk).alias("user"))
        left = weight * F.col("total") - F.col("n") * level - F.col("sum")
        moved = movies.join(tiles.partner_sums("MovieID", users, "user"), "MovieID")
        return moved.withColumn("out", left - shrunk * F.col(offset)).drop("sum"), level

    # Conjugate gradients, scaled by the number of ratings: `x` are the offsets, `r` what is left, `p` the next direction.
    scaled = F.col("r") / (F.col("n") + penalty)
    start, _ = response(tiles.totals("MovieID").withColumn("x", F.lit(0.0)).checkpoint(), "x", 1)
    state = start.withColumnRenamed("out", "r").withColumn("p", scaled).checkpoint()
    norms = lambda rows: rows.agg(F.sum(F.col("r") * scaled), F.sum(F.col("r") * F.col("r"))).first()
    power, left = norms(state)
    while left and left**0.5 > penalty * tolerance:
        moved = response(state, "p", 0)[0].checkpoint()  # `out` is minus the equations' answer to `p`
        step = power / -moved.agg(F.sum(F.col("p") * F.col("out"))).first()[0]
        state = moved.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") + step * F.col("out")}).drop("out").checkpoint()
        before, (power, left) = power, norms(state)
        state = state.withColumn("p", scaled + power / before * F.col("p"))
    _, level = response(state, "x", 1)
    movie = F.col("MovieID").cast(ratings.schema["MovieID"].dataType)
    return state.select(movie.alias("MovieID"), F.col("n").alias("n_users"), (level + F.col("x")).alias("score"))


# ---------------------------------------------------------------- runners


def run_merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = parse_movies(landing.movie_lines(spark, data_dir))
    return merged_movies(movies, parse_ratings(landing.rating_lines(spark, data_dir)))


def run_fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair_movie_scores(parse_ratings(landing.rating_lines(spark, data_dir)))


# ---------------------------------------------------------------- SQL definitions (DuckDB)

MERGED_MOVIES_SQL = with_views(
    """
SELECT first_id AS MovieID, list(DISTINCT g.MovieID ORDER BY g.MovieID) AS member_ids, count(r.UserID) AS n_ratings,
       count(DISTINCT r.UserID) AS n_users, avg(r.Ratings) AS mean_rating
FROM (SELECT MovieID, min(other) AS first_id FROM reached GROUP BY MovieID) g LEFT JOIN ratings r ON r.MovieID = g.MovieID
GROUP BY first_id
""",
    movies=PARSED_MOVIES,
    ratings=PARSED_RATINGS,
    titles=r"SELECT DISTINCT MovieID, trim(regexp_replace(lower(Title), '\s+', ' ', 'g')) AS title FROM movies",
    links="SELECT DISTINCT a.MovieID, b.MovieID AS other FROM titles a JOIN titles b ON a.title = b.title AND a.title != ''",
    reached="""SELECT DISTINCT MovieID, MovieID AS other FROM movies
               UNION SELECT r.MovieID, l.other FROM reached r JOIN links l ON l.MovieID = r.other""",
).replace("WITH ", "WITH RECURSIVE ", 1)
