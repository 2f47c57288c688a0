"""Sharding under changing splits, links of pseudonyms, and untidy pages."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.html_text import main_text
from marquee.llm.pseudonyms import pseudonymized
from marquee.llm.sharding import dealt_at_random, run_sharding, shuffled_into_shards


def test_sizes_hold_when_files_are_split_anew(spark, tmp_folder):
    spark.range(0, 4001, 1, 3).select("id", F.repeat(F.col("id").cast("string"), 50).alias("text")).write.parquet(tmp_folder + "/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    shards = shuffled_into_shards(spark.read.parquet(tmp_folder + "/t"), shards=4, block_rows=300)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        again = shuffled_into_shards(spark.read.parquet(tmp_folder + "/t"), shards=4, block_rows=300)
        rows = [{r["row"]["id"]: (r["shard"], r["slot"]) for r in df.collect()} for df in (shards, again)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows[0] == rows[1] and sorted(Counter(shard for shard, _ in rows[0].values()).values()) == [1000, 1000, 1000, 1001]
    assert len(set(rows[0].values())) == 4001


def test_draws_have_the_right_mean_and_spread():
    random, blocks = np.random.default_rng(3), np.array([5, 0, 20, 15])
    draws = np.array([dealt_at_random(random, blocks, 12) for _ in range(4000)])
    assert (draws.sum(1) == 12).all() and (draws <= blocks).all()
    share = blocks / 40
    assert np.allclose(draws.mean(0), 12 * share, atol=0.1)
    assert np.allclose(draws.var(0), 12 * share * (1 - share) * 28 / 39, rtol=0.12)
    large = dealt_at_random(random, np.array([10**12, 3 * 10**12]), 10**12)
    assert large.sum() == 10**12 and abs(large[0] - 25 * 10**10) < 10**7


def test_shards_of_documents(spark, tmp_folder):
    texts = [None, "", "é", "some text"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(tmp_folder + "/documents.parquet")
    rows = run_sharding(spark, tmp_folder).collect()
    sizes = {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == sizes
    docs.limit(0).write.parquet(tmp_folder + "/empty/documents.parquet")
    assert run_sharding(spark, tmp_folder + "/empty").collect() == []


@pytest.mark.parametrize(
    "forms",  # made up for the test
    [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["+1 555 010 9999", "+15550109999", "+1-555-010-9999"],
    ],
)
def test_numbers_stay_linked_however_they_are_written(spark, forms):
    found = [r[0] for r in spark.createDataFrame([(f"no. {f}.",) for f in forms], "t string").select(pseudonymized(F.col("t"), "key")).collect()]
    digits = {re.sub(r"\D", "", text) for text in found}
    assert len(digits) == 1 and digits != {re.sub(r"\D", "", forms[0])}
    assert [re.sub(r"\d", "0", text) for text in found] == [re.sub(r"\d", "0", f"no. {f}.") for f in forms]


def test_old_and_far_dates_get_pseudonyms(spark):
    dates = ["1799-12-31", "1500-02-28", "2200-01-01", "9000-06-30"]
    found = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "t string").select(pseudonymized(F.col("t"), "key")).collect()]
    assert all(new != old and re.fullmatch(r"\d{4}-\d\d-\d\d", new) for new, old in zip(found, dates))


def test_stray_quotes_and_inline_names():
    words = " ".join(["word"] * 30)
    assert main_text(f"""<article><p>{words}<img alt="19" screen"> end</p></article>""") == f"{words} end"
    assert main_text(f"<article><p>{words} <span class='main'>half</span>way <em class='ad-hoc'>there</em></p></article>") == f"{words} halfway there"
    assert main_text(f"""<article><p title='a > b' class="x">{words}</p></article>""") == words


def test_long_untidy_pages_take_time_in_proportion():
    begin = time.process_time()
    for piece in ("<a ", "<p class=\"", "<svg>", "<!-", "<b x='"):
        main_text(piece * 40_000 + '"')
    assert time.process_time() - begin < 20
