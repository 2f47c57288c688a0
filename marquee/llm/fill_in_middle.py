"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix. The middle goes to
the end, with a mark before each part: prefix, suffix, middle (`psm`) or, for a
fifth of them, suffix, prefix, middle (`spm`). A tenth of the documents stay
`plain`, as do empty texts and those that hold one of the marks themselves, so
every text can be restored exactly.

The cuts lie between units, which are runs of ASCII letters or other single
characters, and are drawn evenly from all such places. They and the form depend
on the seed and the document's id alone, so a repeated run, or another split of
the table, gives the same result. A skip list over the text finds the cuts
without listing its units.

Defined results: a null text counts as empty. Rows that share an id share
their draws; a null id draws like the text `null`.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.skip_list import UnitIndex

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
PARTS = (
    T.StructType()
    .add("n", T.LongType())
    .add("form", T.StringType())
    .add("prefix_chars", T.LongType())
    .add("middle_chars", T.LongType())
    .add("output", T.StringType())
)
PARTS_ARROW = pa.struct(
    {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
)
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]


def rearranged(text: bytes, name: str, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the new text."""
    index = UnitIndex(np.frombuffer(text, np.uint8))
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    first, second, keep, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or any(mark in text for mark in MARKS) or keep % 100 >= 100 - PLAIN_PERCENT:
        return index.units, "plain", None, None, text
    ranks = sorted((first % (index.units + 1), second % (index.units + 1)))
    (begin, before), (end, through) = map(index.beginning, ranks)
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < SPM_PERCENT:
        return index.units, "spm", before, through - before, b"".join([MARKS[1], suffix, MARKS[0], prefix, MARKS[2], middle])
    return index.units, "psm", before, through - before, b"".join([MARKS[0], prefix, MARKS[1], suffix, MARKS[2], middle])


def fill_in_middle(text: Column, name: Column, seed: int = 1) -> Column:
    """A struct with the number of units `n`, the `form`, `prefix_chars`, `middle_chars` and the new text, `output`."""

    @F.arrow_udf(PARTS)
    def parts(texts: pa.Array, names: pa.Array) -> pa.Array:
        rows = [rearranged(t.as_py() or b"", n.as_py(), seed) for t, n in zip(texts, names)]
        columns = [pa.array(c, pa.binary() if f.name == "output" else f.type) for c, f in zip(zip(*rows), PARTS_ARROW)]
        return pa.StructArray.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], fields=list(PARTS_ARROW)) if rows else pa.array([], PARTS_ARROW)

    return parts(text.cast("binary"), F.coalesce(name.cast("string"), F.lit("null")))


def restored(output: Column, form: Column) -> Column:
    """The original text."""
    middle = F.substring_index(output, MIDDLE, -1)
    both = F.substring(F.substring_index(output, MIDDLE, 1), F.lit(len(PREFIX) + 1), F.length(output))
    between = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    left, right = F.split_part(both, between, F.lit(1)), F.split_part(both, between, F.lit(2))
    return F.when(form == "psm", F.concat(left, middle, right)).when(form == "spm", F.concat(right, middle, left)).otherwise(output)


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged; digests stand for the new and the restored texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("f")).select("doc_id", "f.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
