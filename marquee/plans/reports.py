"""Reports over ratings, the movie catalogue and the user demographics.

Each report is a DataFrame plan built to stay balanced on skewed data:

* ratings are pre-aggregated to one row per join key before they meet the
  catalogue or the users table, so one user holding a large share of all
  ratings contributes one row per key, not millions, to a join;
* rankings keep the best distinct scores with bounded top-k steps;
* ordered per-key logic (gaps, running means) runs over per-day summaries,
  whose count per key is bounded by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.records import parse_movies, parse_ratings, parse_users
from marquee.functions.text import fail_unless, int_or_null, split_literal
from marquee.operators.joins import tasks_for
from marquee.operators.ranking import dense_rank_within, top_dense_ranks
from marquee.plans.analyses import exact_mean, movie_genres, movie_rating_totals
from marquee.plans.sql import (
    PARSED_MOVIE_POSITIONS,
    PARSED_MOVIES,
    PARSED_RATING_POSITIONS,
    PARSED_RATINGS,
    PARSED_USERS,
    with_views,
)
from marquee.sources import landing

SECONDS_PER_DAY = 86400
# Spark counts the days of a date from 1970 in 32 bits.
MAX_DAYS = 2**31 - 1


def _ratings(spark, data_dir, keep=()):
    return parse_ratings(landing.rating_lines(spark, data_dir), keep=keep)


def _movies(spark, data_dir, keep=()):
    return parse_movies(landing.movie_lines(spark, data_dir), keep=keep)


def _users(spark, data_dir):
    return parse_users(landing.user_lines(spark, data_dir), keep=("file_name", "line_no"))


def rating_day(ts: str = "Timestamp"):
    """UTC calendar date of epoch seconds, whatever the session time zone.

    Days since the epoch come from integer division, so no time-zone rule is
    involved. Times beyond the last date that Spark has, such as microseconds
    taken for seconds, count as that date, and likewise before the first.
    """
    seconds = F.col(ts).cast("bigint")
    days = F.floor(seconds / SECONDS_PER_DAY)
    return F.date_from_unix_date(F.greatest(F.least(days, F.lit(MAX_DAYS)), F.lit(-MAX_DAYS)).cast("int"))


def catalogue_ids(movie_lines: DataFrame) -> DataFrame:
    """Distinct catalogue ids: the strict integer before the first ``::``."""
    first = F.get(split_literal("line", "::", 2), 0)
    movie_id = int_or_null(first, "int")
    checked = movie_lines.where(fail_unless(movie_id.isNotNull(), F.concat(F.lit("malformed movie line: "), F.col("line"))))
    return checked.select(movie_id.alias("MovieID")).distinct()


def current_users(users: DataFrame) -> DataFrame:
    """One demographic line per user.

    A line from a ``-changes.dat`` file wins over others, then the greater
    line number (then the greater file name, so the choice is deterministic).
    ``max`` over a struct compares field by field and aggregates partially.
    """
    best = users.groupBy("UserID").agg(
        F.max(
            F.struct(
                F.col("file_name").endswith("-changes.dat").alias("from_changes"),
                F.col("line_no").alias("line_no"),
                F.col("file_name").alias("file_name"),
                F.col("Gender").alias("Gender"),
                F.col("Age").alias("Age"),
                F.col("Occupation").alias("Occupation"),
                F.col("Zip").alias("Zip"),
            )
        ).alias("w")
    )
    return best.select("UserID", "w.Gender", "w.Age", "w.Occupation", "w.Zip")


# ---------------------------------------------------------------- movie reports


def movie_rating_summary(ratings: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Per catalogued movie: rating rows, distinct raters, mean and five-star rows.

    Two explicit aggregation levels: (movie, user) first, which also collapses
    a very active user's repeats map-side, then movie, where each row is one
    distinct rater.
    """
    per_pair = ratings.groupBy("MovieID", "UserID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Ratings").alias("total"),
        F.count_if(F.col("Ratings") == 5).alias("five"),
    )
    per_movie = per_pair.groupBy("MovieID").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.sum("five").alias("n_five"),
    )
    ids = catalogue_ids(movie_lines)
    joined = ids.join(per_movie, "MovieID", "left")
    return joined.select(
        "MovieID",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        "mean_rating",
        F.coalesce("n_five", F.lit(0)).alias("n_five"),
    )


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows and mean rating per genre, each rating once per genre of its movie."""
    totals = movie_rating_totals(ratings)
    joined = totals.join(movie_genres(movies), "MovieID")
    return joined.groupBy("Genre").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def top_rated_movies_per_genre(ratings: DataFrame, movies: DataFrame, n: int = 10, min_ratings: int = 20) -> DataFrame:
    """Within each genre, movies in the best ``n`` dense ranks of mean rating."""
    totals = movie_rating_totals(ratings).where(F.col("n") >= min_ratings)
    scored = totals.select(
        "MovieID", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("mean_rating"), exact_mean().alias("exact")
    )
    in_genres = scored.join(movie_genres(movies), "MovieID")
    ranked = dense_rank_within(in_genres, ["Genre"], "exact", n, "genre_rank")
    return ranked.select("Genre", "MovieID", "n_ratings", "mean_rating", F.col("genre_rank").cast("int"))


def top_rated_movies_min_votes(ratings: DataFrame, movies: DataFrame, min_ratings: int = 100, n: int = 100) -> DataFrame:
    """Global dense ranking of unrounded means among movies with enough ratings."""
    totals = movie_rating_totals(ratings).where(F.col("n") >= min_ratings)
    titles = movies.select("MovieID", "Title").distinct()
    scored = totals.join(titles, "MovieID").select(
        "MovieID",
        "Title",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("AverageRating"),
        exact_mean().alias("exact"),
    )
    return top_dense_ranks(scored, "exact", n, "dense_rank").drop("exact")


def orphan_ratings_report(ratings: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Ratings of ids missing from the catalogue, per unknown id.

    The anti-join runs first so only orphan rows reach the distinct count.
    """
    orphans = ratings.join(catalogue_ids(movie_lines), "MovieID", "left_anti")
    per_pair = orphans.groupBy("MovieID", "UserID").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("MovieID").agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"))


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct catalogue (MovieID, Title) whose id no rating names."""
    rated = ratings.select("MovieID").distinct()
    return movies.select("MovieID", "Title").distinct().join(rated, "MovieID", "left_anti")


def movie_catalogue_conflicts(movies_with_positions: DataFrame) -> DataFrame:
    """Catalogue ids with more than one distinct (Title, Genres) pair."""
    per_id = movies_with_positions.groupBy("MovieID").agg(
        F.count_distinct("Title", "Genres").alias("n_variants"),
        F.count_distinct("Title").alias("n_titles"),
        F.count_distinct("file_name", "line_no").alias("n_lines"),
    )
    return per_id.where(F.col("n_variants") > 1)


def shared_movie_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct catalogue ids."""
    pairs = movies.select("Title", "MovieID").distinct()
    per_title = pairs.groupBy("Title").agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("MovieID").alias("min_id"), F.max("MovieID").alias("max_id")
    )
    return per_title.where(F.col("n_ids") >= 2)


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Catalogue ids per unordered pair of different genre tokens.

    A movie's pairs come from its own sorted genre set, which is bounded by the
    text of its catalogue lines; there is no join between movies.
    """
    sets = movie_genres(movies, drop_empty=True).groupBy("MovieID").agg(
        F.array_sort(F.collect_set("Genre")).alias("g")
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda x, i: F.transform(F.slice("g", i + 2, F.size("g")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("n_movies")
    )


def release_year(title: str = "Title"):
    """Four-digit year of a trailing `` (YYYY)`` after trailing white space is removed."""
    trimmed = F.regexp_replace(F.col(title), r"\s+$", "")
    year = F.regexp_extract(trimmed, r" \(([0-9]{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def movies_per_release_year(ratings: DataFrame, movies_with_positions: DataFrame) -> DataFrame:
    """Catalogue ids and their rating rows per release year (null year included)."""
    dated = movies_with_positions.select(
        "MovieID",
        F.struct(
            release_year("Title").isNotNull().alias("has_year"),
            F.col("file_name"),
            F.col("line_no"),
            release_year("Title").alias("year"),
        ).alias("k"),
    )
    per_movie = dated.groupBy("MovieID").agg(F.max("k").alias("k")).select(
        "MovieID", F.col("k.year").alias("release_year")
    )
    counts = movie_rating_totals(ratings).select("MovieID", "n")
    joined = per_movie.join(counts, "MovieID", "left")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings")
    )


# ---------------------------------------------------------------- rating reports


def latest_rating_per_user_movie(rating_lines: DataFrame) -> DataFrame:
    """The current rating per (UserID, MovieID) and how many positions rated it.

    Rows at one file position are copies, so positions are de-duplicated first,
    on the parsed columns. One aggregation then takes, per pair, the latest rating by
    rating time, then later arrival, then greater file name, then greater
    line number (``max`` over that struct), and counts the positions.
    """
    positions = parse_ratings(rating_lines, keep=("file_name", "line_no", "arrived_at")).distinct()
    per_pair = positions.groupBy("UserID", "MovieID").agg(
        F.max(
            F.struct(
                F.col("Timestamp").cast("bigint").alias("ts"),
                F.col("arrived_at"),
                F.col("file_name"),
                F.col("line_no"),
                F.col("Ratings").alias("r"),
            )
        ).alias("k"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_pair.select(
        "UserID", "MovieID", F.col("k.r").alias("Ratings"), F.col("k.ts").alias("Timestamp"), "n_versions"
    )


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Rating rows, distinct raters and mean rating per UTC calendar month.

    Two aggregation levels, (month, user) and then month, so each row of the
    second is one distinct rater.
    """
    month = F.trunc(rating_day(), "month")
    per_user = ratings.groupBy(month.alias("month"), "UserID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Ratings").alias("total")
    )
    return per_user.groupBy("month").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def rating_distribution_per_movie(ratings: DataFrame) -> DataFrame:
    """Rating rows per star value 1..5, one column per star, in one aggregation."""
    return ratings.groupBy("MovieID").agg(
        *[F.count_if(F.col("Ratings") == s).alias(f"stars_{s}") for s in range(1, 6)]
    )


def most_active_users(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Users in the ``n`` highest distinct rating counts, ties kept."""
    counts = ratings.groupBy("UserID").agg(F.count(F.lit(1)).alias("n_ratings"))
    return top_dense_ranks(counts, "n_ratings", n, "activity_rank")


def movie_running_average(ratings: DataFrame) -> DataFrame:
    """Per movie and rating day: that day's rows and the mean to date.

    Ratings are first reduced to one row per (movie, day); the running window
    then orders at most one row per calendar day for each movie.
    """
    day = rating_day()
    daily = ratings.groupBy("MovieID", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_day"), F.sum("Ratings").alias("sum_day")
    )
    w = Window.partitionBy("MovieID").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "MovieID",
        "day",
        "n_day",
        F.sum("n_day").over(w).alias("n_to_date"),
        (F.sum("sum_day").over(w) / F.sum("n_day").over(w)).alias("mean_to_date"),
    )


def rating_gaps(ratings: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Per user: distinct rating times, and the gaps between consecutive ones.

    Each day of a user is reduced to one row first: a day holds at most 86,400
    distinct seconds, however active the user is. One pass over these rows then
    adds the gaps across days. Returns ``n_times``, ``first``, ``last``,
    ``min_gap``, ``max_gap`` and ``n_breaks``, the gaps over ``idle_seconds``.
    """
    seconds = F.col("Timestamp").cast("bigint")
    times = ratings.groupBy("UserID", F.floor(seconds / SECONDS_PER_DAY).alias("day")).agg(F.array_sort(F.collect_set(seconds)).alias("t"))
    inner = F.transform(F.slice("t", F.lit(2), F.size("t")), lambda later, i: later - F.get("t", i))
    across = Window.partitionBy("UserID").orderBy("day")
    days = times.select("UserID", "day", F.size("t").alias("n"), F.get("t", F.lit(0)).alias("first"), F.element_at("t", -1).alias("last"), inner.alias("gaps"))
    days = days.select(
        "UserID",
        "day",
        "n",
        "first",
        "last",
        F.array_min("gaps").alias("least"),
        F.array_max("gaps").alias("most"),
        F.size(F.filter("gaps", lambda gap: gap > idle_seconds)).alias("breaks"),
    ).withColumn("gap", F.col("first") - F.lag("last").over(across))
    return days.groupBy("UserID").agg(
        F.sum("n").alias("n_times"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min(F.least("least", "gap")).alias("min_gap"),
        F.max(F.greatest("most", "gap")).alias("max_gap"),
        (F.sum("breaks") + F.count_if(F.col("gap") > idle_seconds)).alias("n_breaks"),
    )


def user_rating_intervals(ratings: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct rating times per user, summarised.

    The mean gap telescopes to (last - first) / (n - 1).
    """
    n_gaps = F.col("n_times") - 1
    return rating_gaps(ratings).select(
        "UserID",
        "n_times",
        n_gaps.alias("n_gaps"),
        "min_gap",
        "max_gap",
        F.when(n_gaps > 0, (F.col("last") - F.col("first")) / n_gaps).alias("mean_gap"),
    )


def rating_sessions(ratings: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Rating sessions per user: a new session starts after more than
    ``idle_seconds`` without a rating (distinct rating times)."""
    n_sessions = F.col("n_breaks") + 1
    return rating_gaps(ratings, idle_seconds).select(
        "UserID", "n_times", n_sessions.alias("n_sessions"), (F.col("n_times") / n_sessions).alias("times_per_session")
    )


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: rating rows of movies carrying the genre, and their
    share of the user's rating rows of catalogued movies."""
    pairs = ratings.select("UserID", "MovieID").repartition(tasks_for(ratings), "MovieID").groupBy("UserID", "MovieID").agg(F.count(F.lit(1)).alias("n"))
    catalogued = pairs.join(movies.select("MovieID").distinct(), "MovieID", "left_semi")
    totals = catalogued.groupBy("UserID").agg(F.sum("n").alias("total"))
    per_genre = catalogued.join(movie_genres(movies), "MovieID").groupBy("UserID", "Genre").agg(
        F.sum("n").alias("n_ratings")
    )
    return per_genre.join(totals, "UserID").select(
        "UserID", "Genre", F.col("n_ratings").cast("bigint").alias("n_ratings"),
        (F.col("n_ratings") / F.col("total")).alias("share"),
    )


def movie_reception_by_year(ratings: DataFrame) -> DataFrame:
    """Rating rows and mean rating per movie and UTC calendar year of rating time."""
    year = F.year(rating_day())
    return ratings.groupBy("MovieID", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("Ratings").alias("mean_rating")
    )


# ---------------------------------------------------------------- demographics


def demographic_rating_summary(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows, distinct raters and mean rating per (Age, Gender)."""
    per_user = ratings.groupBy("UserID").agg(F.count(F.lit(1)).alias("n"), F.sum("Ratings").alias("total"))
    people = current_users(users).select(
        "UserID", "Age", F.upper(F.trim(F.col("Gender"))).alias("Gender")
    )
    joined = per_user.join(people, "UserID")
    return joined.groupBy("Age", "Gender").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def occupation_genre_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows and mean rating per (Occupation, Genre).

    Ratings shrink to one row per (user, movie), then to one row per
    (occupation, movie), before the genre sets fan them out.
    """
    pairs = ratings.groupBy("UserID", "MovieID").agg(F.count(F.lit(1)).alias("n"), F.sum("Ratings").alias("total"))
    occupations = current_users(users).select("UserID", "Occupation")
    by_occupation = pairs.join(occupations, "UserID").groupBy("Occupation", "MovieID").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    joined = by_occupation.join(movie_genres(movies), "MovieID")
    return joined.groupBy("Occupation", "Genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def zip_region_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows, raters and mean rating per leading zip digit.

    The region is the first character of the winning demographic line's zip
    code when it is a digit, else null. Ratings are reduced to one row per
    user before the join.
    """
    per_user = ratings.groupBy("UserID").agg(F.count(F.lit(1)).alias("n"), F.sum("Ratings").alias("total"))
    first = F.substring(F.col("Zip"), 1, 1)
    regions = current_users(users).select("UserID", F.when(first.rlike("^[0-9]$"), first).alias("region"))
    joined = per_user.join(regions, "UserID")
    return joined.groupBy("region").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def users_without_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ids with a user line but no rating, and raters with no user line."""
    raters = ratings.groupBy("UserID").agg(F.count(F.lit(1)).alias("n"))
    known = users.select("UserID").distinct().withColumn("known", F.lit(True))
    both = raters.join(known, "UserID", "full_outer")
    return both.where(F.col("n").isNull() | F.col("known").isNull()).select(
        "UserID",
        F.when(F.col("n").isNull(), F.lit("no_ratings")).otherwise(F.lit("no_demographics")).alias("side"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def duplicate_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Line texts found at two or more distinct file positions.

    Positions are de-duplicated first (copies of a listed-twice file collapse
    map-side); counting per (line, file) and then per line gives positions
    and files without a distinct-count aggregation.
    """
    per_file = landing.physical_lines(rating_lines).groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("c"))
    per_line = per_file.groupBy("line").agg(
        F.sum("c").alias("n_positions"), F.count(F.lit(1)).alias("n_files")
    )
    return per_line.where(F.col("n_positions") >= 2)


# ---------------------------------------------------------------- runners


def run_movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_summary(_ratings(spark, data_dir), landing.movie_lines(spark, data_dir))


def run_genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_top_rated_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies_per_genre(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_top_rated_movies_min_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies_min_votes(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_demographic_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_rating_summary(_ratings(spark, data_dir), _users(spark, data_dir))


def run_occupation_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupation_genre_ratings(_ratings(spark, data_dir), _movies(spark, data_dir), _users(spark, data_dir))


def run_orphan_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_ratings_report(_ratings(spark, data_dir), landing.movie_lines(spark, data_dir))


def run_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return unrated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_movie_catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_catalogue_conflicts(_movies(spark, data_dir, keep=("file_name", "line_no")))


def run_shared_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_movie_titles(_movies(spark, data_dir))


def run_genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_cooccurrence(_movies(spark, data_dir))


def run_movies_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_release_year(_ratings(spark, data_dir), _movies(spark, data_dir, keep=("file_name", "line_no")))


def run_latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rating_per_user_movie(landing.rating_lines(spark, data_dir))


def run_ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_month(_ratings(spark, data_dir))


def run_rating_distribution_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution_per_movie(_ratings(spark, data_dir))


def run_most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active_users(_ratings(spark, data_dir))


def run_movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_running_average(_ratings(spark, data_dir))


def run_user_rating_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_intervals(_ratings(spark, data_dir))


def run_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_sessions(_ratings(spark, data_dir))


def run_user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_genre_profile(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_movie_reception_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_reception_by_year(_ratings(spark, data_dir))


def run_zip_region_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_region_ratings(_ratings(spark, data_dir), _users(spark, data_dir))


def run_users_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_without_ratings(_ratings(spark, data_dir), _users(spark, data_dir))


def run_duplicate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rating_lines(landing.rating_lines(spark, data_dir))


# ---------------------------------------------------------------- SQL definitions (DuckDB)

_R = {"ratings": PARSED_RATINGS}
_RM = {"ratings": PARSED_RATINGS, "movies": PARSED_MOVIES}

_GENRE_SETS = "SELECT DISTINCT MovieID, unnest(string_split(Genres, '|')) AS Genre FROM movies"

_CURRENT_USERS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID
            ORDER BY ends_with(file_name, '-changes.dat') DESC, line_no DESC, file_name DESC) AS rn
  FROM users) WHERE rn = 1
"""

MOVIE_RATING_SUMMARY_SQL = with_views(
    """
SELECT c.MovieID, count(r.MovieID) AS n_ratings, count(DISTINCT r.UserID) AS n_users,
       avg(r.Ratings) AS mean_rating, count(*) FILTER (WHERE r.Ratings = 5) AS n_five
FROM (SELECT DISTINCT MovieID FROM movies) c LEFT JOIN ratings r USING (MovieID)
GROUP BY c.MovieID
""",
    **_RM,
)

GENRE_RATING_SUMMARY_SQL = with_views(
    f"""
SELECT Genre, count(*) AS n_ratings, avg(Ratings) AS mean_rating
FROM ratings JOIN ({_GENRE_SETS}) g USING (MovieID) GROUP BY Genre
""",
    **_RM,
)

TOP_RATED_MOVIES_PER_GENRE_SQL = with_views(
    f"""
SELECT Genre, MovieID, n_ratings, mean_rating, genre_rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY Genre ORDER BY mean_rating DESC) AS INTEGER) AS genre_rank
  FROM (SELECT MovieID, count(*) AS n_ratings, avg(Ratings) AS mean_rating FROM ratings GROUP BY MovieID
        HAVING count(*) >= 20) s
  JOIN ({_GENRE_SETS}) g USING (MovieID))
WHERE genre_rank <= 10
""",
    **_RM,
)

TOP_RATED_MOVIES_MIN_VOTES_SQL = with_views(
    """
SELECT MovieID, Title, n_ratings, AverageRating, dense_rank FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY AverageRating DESC) AS INTEGER) AS dense_rank
  FROM (SELECT MovieID, count(*) AS n_ratings, avg(Ratings) AS AverageRating FROM ratings GROUP BY MovieID
        HAVING count(*) >= 100) s
  JOIN (SELECT DISTINCT MovieID, Title FROM movies) t USING (MovieID))
WHERE dense_rank <= 100
""",
    **_RM,
)

DEMOGRAPHIC_RATING_SUMMARY_SQL = with_views(
    """
SELECT u.Age, upper(trim(u.Gender)) AS Gender, count(*) AS n_ratings, count(DISTINCT r.UserID) AS n_users,
       avg(r.Ratings) AS mean_rating
FROM ratings r JOIN current_users u USING (UserID)
GROUP BY u.Age, upper(trim(u.Gender))
""",
    ratings=PARSED_RATINGS,
    users=PARSED_USERS,
    current_users=_CURRENT_USERS,
)

OCCUPATION_GENRE_RATINGS_SQL = with_views(
    f"""
SELECT u.Occupation, g.Genre, count(*) AS n_ratings, avg(r.Ratings) AS mean_rating
FROM ratings r JOIN current_users u USING (UserID) JOIN ({_GENRE_SETS}) g USING (MovieID)
GROUP BY u.Occupation, g.Genre
""",
    ratings=PARSED_RATINGS,
    movies=PARSED_MOVIES,
    users=PARSED_USERS,
    current_users=_CURRENT_USERS,
)

ORPHAN_RATINGS_SQL = with_views(
    """
SELECT MovieID, count(*) AS n_ratings, count(DISTINCT UserID) AS n_users
FROM ratings WHERE MovieID NOT IN (SELECT MovieID FROM movies) GROUP BY MovieID
""",
    **_RM,
)

UNRATED_MOVIES_SQL = with_views(
    "SELECT DISTINCT MovieID, Title FROM movies WHERE MovieID NOT IN (SELECT MovieID FROM ratings)",
    **_RM,
)

CATALOGUE_CONFLICTS_SQL = with_views(
    """
SELECT MovieID, count(DISTINCT (Title, Genres)) AS n_variants, count(DISTINCT Title) AS n_titles,
       count(DISTINCT (file_name, line_no)) AS n_lines
FROM movies GROUP BY MovieID HAVING count(DISTINCT (Title, Genres)) > 1
""",
    movies=PARSED_MOVIE_POSITIONS,
)

SHARED_TITLES_SQL = with_views(
    """
SELECT Title, count(DISTINCT MovieID) AS n_ids, min(MovieID) AS min_id, max(MovieID) AS max_id
FROM movies GROUP BY Title HAVING count(DISTINCT MovieID) >= 2
""",
    movies=PARSED_MOVIES,
)

GENRE_PAIRS_SQL = with_views(
    f"""
SELECT a.Genre AS genre_a, b.Genre AS genre_b, count(*) AS n_movies
FROM ({_GENRE_SETS}) a JOIN ({_GENRE_SETS}) b ON a.MovieID = b.MovieID AND a.Genre < b.Genre
WHERE a.Genre <> '' AND b.Genre <> ''
GROUP BY 1, 2
""",
    movies=PARSED_MOVIES,
)

RELEASE_YEAR_SQL = with_views(
    """
SELECT release_year, count(*) AS n_movies, coalesce(sum(n), 0)::BIGINT AS n_ratings FROM (
  SELECT m.MovieID, arg_max(y, (y IS NOT NULL, file_name, line_no)) AS release_year
  FROM (SELECT MovieID, file_name, line_no,
               CAST(nullif(regexp_extract(regexp_replace(Title, '\\s+$', ''), ' \\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS y
        FROM movies) m
  GROUP BY m.MovieID) t
LEFT JOIN (SELECT MovieID, count(*) AS n FROM ratings GROUP BY MovieID) c USING (MovieID)
GROUP BY release_year
""",
    ratings=PARSED_RATINGS,
    movies=PARSED_MOVIE_POSITIONS,
)

LATEST_RATING_SQL = with_views(
    """
SELECT UserID, MovieID,
       arg_max(Ratings, (ts, arrived_at, file_name, line_no)) AS Ratings,
       max(ts) AS Timestamp,
       count(DISTINCT (file_name, line_no)) AS n_versions
FROM ratings GROUP BY UserID, MovieID
""",
    ratings=PARSED_RATING_POSITIONS,
)

RATINGS_PER_MONTH_SQL = with_views(
    """
SELECT CAST(date_trunc('month', to_timestamp(CAST(Timestamp AS BIGINT))) AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT UserID) AS n_users, avg(Ratings) AS mean_rating
FROM ratings GROUP BY 1
""",
    **_R,
)

RATING_DISTRIBUTION_SQL = with_views(
    """
SELECT MovieID, count(*) FILTER (WHERE Ratings = 1) AS stars_1, count(*) FILTER (WHERE Ratings = 2) AS stars_2,
       count(*) FILTER (WHERE Ratings = 3) AS stars_3, count(*) FILTER (WHERE Ratings = 4) AS stars_4,
       count(*) FILTER (WHERE Ratings = 5) AS stars_5
FROM ratings GROUP BY MovieID
""",
    **_R,
)

MOST_ACTIVE_USERS_SQL = with_views(
    """
SELECT * FROM (
  SELECT UserID, n_ratings, CAST(dense_rank() OVER (ORDER BY n_ratings DESC) AS INTEGER) AS activity_rank
  FROM (SELECT UserID, count(*) AS n_ratings FROM ratings GROUP BY UserID))
WHERE activity_rank <= 10
""",
    **_R,
)

MOVIE_RUNNING_AVERAGE_SQL = with_views(
    """
SELECT MovieID, day, n_day,
       sum(n_day) OVER w AS n_to_date, sum(s) OVER w / sum(n_day) OVER w AS mean_to_date
FROM (SELECT MovieID, CAST(to_timestamp(CAST(Timestamp AS BIGINT)) AS DATE) AS day,
             count(*) AS n_day, sum(Ratings) AS s FROM ratings GROUP BY 1, 2)
WINDOW w AS (PARTITION BY MovieID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""",
    **_R,
)

USER_RATING_INTERVALS_SQL = with_views(
    """
SELECT UserID, count(*) AS n_times, count(*) - 1 AS n_gaps, min(gap) AS min_gap, max(gap) AS max_gap,
       avg(gap) AS mean_gap
FROM (SELECT UserID, ts - lag(ts) OVER (PARTITION BY UserID ORDER BY ts) AS gap
      FROM (SELECT DISTINCT UserID, CAST(Timestamp AS BIGINT) AS ts FROM ratings))
GROUP BY UserID
""",
    **_R,
)

USERS_WITHOUT_RATINGS_SQL = with_views(
    """
SELECT coalesce(r.UserID, u.UserID) AS UserID,
       CASE WHEN r.UserID IS NULL THEN 'no_ratings' ELSE 'no_demographics' END AS side,
       coalesce(r.n, 0) AS n_ratings
FROM (SELECT UserID, count(*) AS n FROM ratings GROUP BY UserID) r
FULL OUTER JOIN (SELECT DISTINCT UserID FROM users) u USING (UserID)
WHERE r.UserID IS NULL OR u.UserID IS NULL
""",
    ratings=PARSED_RATINGS,
    users=PARSED_USERS,
)

DUPLICATE_RATING_LINES_SQL = """
SELECT line, count(*) AS n_positions, count(DISTINCT file_name) AS n_files
FROM (SELECT DISTINCT file_name, line_no, line FROM rating_lines)
GROUP BY line HAVING count(*) >= 2
"""

RATING_SESSIONS_SQL = with_views(
    """
SELECT UserID, count(*) AS n_times, 1 + count(*) FILTER (WHERE gap > 1800) AS n_sessions,
       count(*) / (1 + count(*) FILTER (WHERE gap > 1800)) AS times_per_session
FROM (SELECT UserID, ts - lag(ts) OVER (PARTITION BY UserID ORDER BY ts) AS gap
      FROM (SELECT DISTINCT UserID, CAST(Timestamp AS BIGINT) AS ts FROM ratings))
GROUP BY UserID
""",
    **_R,
)

USER_GENRE_PROFILE_SQL = with_views(
    f"""
SELECT r.UserID, g.Genre, count(*) AS n_ratings, count(*) / any_value(t.total) AS share
FROM ratings r JOIN ({_GENRE_SETS}) g USING (MovieID)
JOIN (SELECT UserID, count(*) AS total FROM ratings WHERE MovieID IN (SELECT MovieID FROM movies) GROUP BY UserID) t
  USING (UserID)
GROUP BY r.UserID, g.Genre
""",
    **_RM,
)

MOVIE_RECEPTION_BY_YEAR_SQL = with_views(
    """
SELECT MovieID, CAST(year(CAST(to_timestamp(CAST(Timestamp AS BIGINT)) AS DATE)) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(Ratings) AS mean_rating
FROM ratings GROUP BY 1, 2
""",
    **_R,
)

ZIP_REGION_RATINGS_SQL = with_views(
    """
SELECT CASE WHEN regexp_full_match(left(u.Zip, 1), '[0-9]') THEN left(u.Zip, 1) END AS region,
       count(*) AS n_ratings, count(DISTINCT r.UserID) AS n_users, avg(r.Ratings) AS mean_rating
FROM ratings r JOIN current_users u USING (UserID)
GROUP BY 1
""",
    ratings=PARSED_RATINGS,
    users=PARSED_USERS,
    current_users=_CURRENT_USERS,
)
