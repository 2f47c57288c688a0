"""Command-line entry point: run one of the three jobs from a configuration file.

    python -m marquee.plans.jobs [JOB] --config CONFIG

JOB is ``genre_movie_counts`` (the default), ``user_rating_summary`` or
``top_rated_movies``. CONFIG is a YAML or JSON file::

    input_format: text          # raw line files; or parquet for landed tables
    inputs:
      ratings: /data/landing/ratings
      movies: /data/landing/movies
    outputs:
      genre_movie_counts: /data/out/genre_movie_counts
      user_rating_summary: /data/out/user_rating_summary
      top_rated_movies: /data/out/top_rated_movies

An unknown job name or a missing or incomplete configuration stops the run
before any Spark work starts, so nothing is written.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from marquee.plans import pipelines

DEFAULT_JOB = "genre_movie_counts"
JOB_INPUTS = {
    "genre_movie_counts": ("movies",),
    "user_rating_summary": ("ratings",),
    "top_rated_movies": ("ratings", "movies"),
}


class JobConfigError(ValueError):
    """The job name or the configuration cannot be used."""


def load_config(path: str | None) -> dict:
    if not path:
        raise JobConfigError("no configuration file given")
    if not os.path.isfile(path):
        raise JobConfigError(f"configuration file not found: {path}")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if path.endswith(".json"):
        return json.loads(text)
    import yaml

    return yaml.safe_load(text) or {}


def resolve(config: dict, job: str | None) -> tuple[str, dict[str, str], str, str]:
    """Check the job name and pull its input paths and output folder."""
    name = job or DEFAULT_JOB
    if name not in JOB_INPUTS:
        raise JobConfigError(f"unknown job {name!r}; choose one of {', '.join(sorted(JOB_INPUTS))}")
    inputs = config.get("inputs") or {}
    outputs = config.get("outputs") or {}
    missing = [k for k in JOB_INPUTS[name] if not inputs.get(k)]
    if missing or not outputs.get(name):
        raise JobConfigError(f"configuration lacks {', '.join(missing + ([] if outputs.get(name) else ['outputs.' + name]))}")
    return name, {k: inputs[k] for k in JOB_INPUTS[name]}, outputs[name], config.get("input_format", "text")


def run_job(spark: SparkSession, config: dict, job: str | None = None) -> str:
    """Run the named job (default: genre counts) and return its output folder."""
    name, inputs, output, input_format = resolve(config, job)
    lines = {k: pipelines.read_landed_lines(spark, p, input_format) for k, p in inputs.items()}
    if name == "genre_movie_counts":
        pipelines.etl_genre_movie_counts(lines["movies"], output)
    elif name == "user_rating_summary":
        pipelines.etl_user_rating_summary(lines["ratings"], output)
    else:
        pipelines.etl_top_rated_movies(lines["ratings"], lines["movies"], output)
    return output


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default=None)
    parser.add_argument("--config", default=os.environ.get("MARQUEE_CONFIG"))
    args = parser.parse_args(argv)
    try:
        config = load_config(args.config)
        resolve(config, args.job)
    except JobConfigError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"marquee-{args.job or DEFAULT_JOB}").getOrCreate()
    out = run_job(spark, config, args.job)
    print(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
