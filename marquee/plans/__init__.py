"""Jobs built from the sources, functions and operators.

``analyses`` (user summary, genre counts, movie ranking), ``steps`` (each
step alone), ``reports`` (catalogue, demographic, calendar and activity
reports), ``exports`` (format round trips), ``pipelines`` (file-to-file and
incremental jobs), ``jobs`` (the command-line runner), ``estimates``
(sketches, similarity, components, the rating model) and ``models``. Each
query has a ``run_*(spark, data_dir)`` entry and, where SQL can state its
result, a DuckDB definition in a ``*_SQL`` constant beside it.
"""
