"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are lower-cased, everything but letters becomes a space, and runs of one
to three characters are hashed to buckets. A bucket's weight in a text is its
share of the text's n-grams times its inverse document frequency, which counts
every training document. The regression is trained by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at zero, and then calibrated by a temperature on texts it has not seen.

Only the fit takes a sample: at most about `per_language` distinct texts of each
language, whole texts, chosen by a hash of the text. Copies of a text count once,
so a text that fills much of a language neither swells nor empties the sample.

Defined results: a text that is null or has no letter gets `und` and a score of
0, and so does every text when there is nothing to learn from. Ties go to the
language that comes first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.memory import releasing, releasing_at_end
from marquee.llm.token_counts import LETTER, character_kinds

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
#: Distinct texts of a language that the regression learns from.
PER_LANGUAGE = 1500
BLOCK_CHARS = 500_000
UNKNOWN = "und"
PREDICTION = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())


def gram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: buckets of n-grams by place and size, each text's first place, and whether it has a letter.

    A text stands between spaces of its own, so its n-grams depend on no other.
    """
    parts, size = [], 0
    for i, text in enumerate(texts):
        parts.append(f" {(text or '').lower()}  ")
        size += len(parts[-1])
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            letters = character_kinds()[codes] == LETTER
            codes = np.append(np.where(letters, codes, 32), [32, 32]).astype(np.uint32)
            grams, buckets = np.zeros(len(letters), np.uint32), []
            for n in SIZES:
                grams = grams * np.uint32(0x01000193) + codes[n - 1 : n - 1 + len(letters)]
                buckets.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
            starts = np.cumsum([0, *map(len, parts[:-1])])
            yield np.stack(buckets, 1), starts, np.logical_or.reduceat(letters, starts)
            parts, size = [], 0


def text_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """How often each bucket occurs in each text."""
    for buckets, starts, _ in gram_buckets(texts):
        for own in np.split(buckets, starts[1:]):
            yield np.bincount(own.ravel(), minlength=BUCKETS)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that each bucket occurs in; its last entry is the number of texts."""

    @releasing_at_end
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                for counts in text_counts(batch.column(0).slice(begin, 256).to_pylist()):
                    total[:-1] += counts > 0
                    total[-1] += 1
        yield pa.record_batch([np.arange(BUCKETS + 1), total], names=["bucket", "texts"])

    found = np.zeros(BUCKETS + 1, np.int64)
    sums = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    rows = sums.toArrow()
    found[rows["bucket"].to_numpy()] = rows["texts"].to_numpy()
    return found


@dataclass
class LanguageModel:
    """Weights per bucket and language, with inverse document frequencies and the temperature folded in."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for buckets, starts, has_letter in gram_buckets(texts):
            sums = sum(np.add.reduceat(self.weights[column], starts, axis=0, dtype=np.float64) for column in buckets.T)
            sizes = np.diff(np.append(starts, len(buckets)))[:, None] * len(SIZES)
            chances = softmax(sums / sizes)
            for letters, best, row in zip(has_letter, chances.argmax(1), chances):
                yield (self.languages[best], float(row[best])) if letters else (UNKNOWN, 0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Follow the regularised leader over rows of (buckets, values, class). Returns weights per bucket and class."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for buckets, values, label in rows:
            own_z, own_n = z[buckets], n[buckets]
            now = weights(own_z, own_n)
            error = softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(own_n + slope**2) - np.sqrt(own_n)) / alpha
            z[buckets] = own_z + slope - step * now
            n[buckets] = own_n + slope**2
    return weights(z, n)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-back rows are most likely."""
    choices = np.geomspace(0.05, 20, 200)
    rows = np.arange(len(labels))
    return float(min(choices, key=lambda t: -np.log(softmax(scores / t)[rows, labels] + 1e-12).sum()))


@F.arrow_udf(T.StructType().add("buckets", T.BinaryType()).add("counts", T.BinaryType()))
def sparse_counts(texts: pa.Array) -> pa.Array:
    found = [(np.flatnonzero(c), c) for c in text_counts(texts.to_pylist())]
    return pa.StructArray.from_arrays(
        [
            pa.array([places.astype(np.uint16).tobytes() for places, _ in found], pa.binary()),
            pa.array([c[places].astype(np.uint32).tobytes() for places, c in found], pa.binary()),
        ],
        ["buckets", "counts"],
    )


def training_sample(labelled: DataFrame, distinct: dict[str, int], per_language: int) -> DataFrame:
    """About `per_language` distinct texts of each language, given how many it has."""
    share = F.create_map(*(F.lit(x) for lang, n in distinct.items() for x in (lang, min(1.0, per_language / max(n, 1)))))
    chance = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(chance < share[F.col("lang")]).select("lang", "text").distinct()


def distinct_texts(labelled: DataFrame) -> dict[str, int]:
    """About how many distinct texts each language has."""
    return {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the columns `text` and `lang`; None if no row has both."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    distinct = distinct_texts(labelled)
    if not distinct:
        return None
    languages = sorted(distinct)
    texts = document_frequencies(labelled.select("text"))
    inverse = np.log((1 + texts[-1]) / (1 + texts[:-1])) + 1

    sample = training_sample(labelled, distinct, per_language).select("lang", sparse_counts("text").alias("c")).select("lang", "c.*")
    rows = []
    for row in sorted(sample.toArrow().to_pylist(), key=lambda row: tuple(row.values())):  # any order of arrival gives one model
        buckets = np.frombuffer(row["buckets"], np.uint16).astype(np.int64)
        counts = np.frombuffer(row["counts"], np.uint32)
        rows.append((buckets, 20 * counts / counts.sum() * inverse[buckets], languages.index(row["lang"])))
    if not rows:
        return None
    order = np.random.default_rng(0).permutation(len(rows))
    held = set(order[: len(rows) // 5].tolist())
    weights = fit_leader([rows[i] for i in order if i not in held], len(languages))
    temperature = 1.0
    if held:
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in sorted(held)])
        temperature = best_temperature(scores, np.array([rows[i][2] for i in sorted(held)]))
    return LanguageModel(languages, (20 * weights * inverse[:, None] / temperature).astype(np.float32))


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct for each text: the most likely language `lang` and its probability `score`."""

    @F.arrow_udf(PREDICTION)
    @releasing
    def predict(texts: pa.Array) -> pa.Array:
        plain = texts.to_pylist()
        found = list(model.predict(plain)) if model else [(UNKNOWN, 0.0)] * len(plain)
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; `held_out` marks the other third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
