"""The training-data operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import datetime
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from marquee.llm import near_duplicates as near
from marquee.llm.components import connected_components
from marquee.llm.decontamination import benchmark_hits, is_contaminated
from marquee.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from marquee.llm.html_text import main_text
from marquee.llm.language_id import distinct_texts, fit_languages, language, training_sample
from marquee.llm.packing import capacities, packed_sequences
from marquee.llm.pseudonyms import luhn_sum, pseudonymized
from marquee.llm.quality import document_quality
from marquee.llm.radix_trie import RadixTrie
from marquee.llm.sharding import shuffled_into_shards
from marquee.llm.token_counts import count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("ban", "del", "fir", "gos", "hum", "jat", "lek")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, digest string"


def sentence(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def changed(words: list[str], places: range) -> str:
    return " ".join("changed" + str(i) if i in places else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Copies, near copies, ties, repeated rows, nulls, a long text, and columns whose names operators use themselves."""
    base = sentence(1, 200)
    texts = [
        " ".join(base), " ".join(base), "  ".join(base), changed(base, range(100, 103)), changed(base, range(50, 53)),
        None, "", " \n", "one two", "one two", "123 !!", " ".join(sentence(2, 30_000)), " ".join(sentence(3, 40)), "x" * 5000,
    ]
    rows = [(i, t, "xx", f"s{i % 2}", None, i, "d") for i, t in enumerate(texts)]
    rows += [(8, "one two", "xx", "s0", None, 8, "d"), (None, "no id here", None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_token_counts_equal_the_library():
    texts = [
        None, "", " ", "don't we'll ''s x's's 12", "a" * 3000, "x<|endoftext|>y<|startoftext|>", "ΑΣ été İs 漢字 😀!", "1½ a\x85b",
        " ".join(sentence(4, 5000)), "Mixed CASE, punctuation... and\ttabs",
    ]
    library = Tokenizer.from_file(TOKENIZER)
    assert count_tokens(texts, TOKENIZER).tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_components_equal_union_find(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (50, 70), (71, 71), (70, 100), (5, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in [*range(41), 200]}, 50: 50, 70: 50, 100: 50}


def brute_groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_equal_brute_force(spark, percent):
    texts: dict[int, str | None] = {900: None, 901: "", 902: "a b", 903: "A  b", 904: "a b c"}
    for group in range(4):
        base = sentence(10 + group, 120)
        for copy in range(15):  # chains of copies that drift away from the first
            texts[group * 100 + copy] = changed(base, range(copy * (group + 1), copy * (group + 2)))
    rows = near.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(texts, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_rows_with_a_repeated_id_are_dropped_by_their_own_text(spark):
    rows = [(1, " ".join(sentence(30, 90))), (2, " ".join([*sentence(30, 90), "end"])), (2, " ".join(sentence(31, 90))), (None, " ".join(sentence(30, 90)))]
    kept = near.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], *rows[2:]]))


def test_documents_are_not_shuffled_to_drop_a_few_near_duplicates(spark, capsys):
    docs = spark.createDataFrame([(i, " ".join(sentence(40 + i % 3, 90))) for i in range(9)], "doc_id long, text string")
    kept = near.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]
    kept.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_hits_equal_brute_force(spark):
    items = [("b1", " ".join(sentence(20, 40))), ("a2", "Tiny item here"), (None, None), ("c3", " ".join(sentence(21, 13))), ("e", "")]
    w = sentence(20, 40)
    texts = [
        " ".join([*sentence(22, 50), *w[5:18], *sentence(23, 9)]), " ".join(w[5:17]), "a TINY, item-here. tiny item", None, "",
        " ".join(w), " ".join([*sentence(21, 13), "and", *w[20:40]]), " ".join([*sentence(24, 900), *w[:13]]),
    ]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hits = benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), F.col("text"))
    for row in docs.select("text", hits.alias("h")).withColumn("bad", is_contaminated(F.col("h"))).collect():
        words, hit, found = re.findall(pattern, (row["text"] or "").lower()), set(), set()
        for name, text in items:
            own = re.findall(pattern, (text or "").lower())
            n = min(13, len(own))
            for i in range(len(own) - n + 1 if own else 0):
                for k in range(len(words) - n + 1):
                    if words[k : k + n] == own[i : i + n]:
                        hit.update(range(k, k + n))
                        found.add(name)
        assert (row["h"]["n_words"], row["h"]["n_hit"], row["h"]["items"]) == (len(words), len(hit), sorted(found))
        assert row["bad"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_language_accuracy_on_unseen_texts(spark):
    alphabets = {"aa": "abcde mnop", "bb": "abxyz mnop", "cc": "éàçde mnop"}
    rows = [("".join(random.Random(f"{l}{i}").choices(a, k=80)), l) for l, a in alphabets.items() for i in range(60)]
    model = fit_languages(spark.createDataFrame(rows[::2], "text string, lang string"))
    seen = spark.createDataFrame([*rows[1::2], (None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    found = seen.select("lang", language(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.95
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    assert fit_languages(seen.where("text = 'none'")) is None


def test_language_sample_counts_copies_once(spark):
    for copied in ("one", "two", "three", "four"):
        rows = spark.range(2000).select(F.lit("aa").alias("lang"), F.when(F.col("id") < 1000, copied).otherwise(F.col("id").cast("string")).alias("text"))
        sample = training_sample(rows, distinct_texts(rows), 500).collect()
        assert 400 < len(sample) == len(set(sample)) < 600


def test_quality_follows_labels_and_sites(spark):
    good = [(i, " ".join(sentence(i, 60)) + ".", "good.site", "/a") for i in range(40)]
    poor = [(100 + i, "BUY!! NOW!! " * 30, "poor.site", None) for i in range(40)]
    docs = spark.createDataFrame([*good, *poor, (200, None, None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(0, 40, 2), *range(100, 140, 2)]], "doc_id long, quality int")
    found = {r["doc_id"]: r["quality"] for r in document_quality(docs, labels, F.col("host"), F.col("path")).collect()}
    assert len(found) == 81
    assert min(found[i] for i in range(40)) > 0.5 > max(found[i] for i in range(100, 140))
    assert {r["quality"] for r in document_quality(docs, labels.limit(0), F.col("host"), F.col("path")).collect()} == {0.5}


def test_packing_is_an_exact_round_trip(spark, docs):
    library = Tokenizer.from_file(TOKENIZER)
    rows = packed_sequences(docs, TOKENIZER, end_token=2, length=256).orderBy("sequence_id", "offset").collect()
    filled: dict[int, int] = {}
    parts: dict[int | None, dict[int, bytes]] = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        parts.setdefault(r["doc_id"], {})[r["start"]] = bytes(r["ids"])
    assert all(n == 256 or n & (n - 1) == 0 for n in filled.values())
    for r in docs.where("doc_id IS NOT NULL AND doc_id != 8").collect():  # row 8 repeats
        own = parts[r["doc_id"]]
        ids = np.frombuffer(b"".join(own[start] for start in sorted(own)), "<u4").tolist()
        assert ids == [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    assert capacities(1000, 256).tolist() == [256, 256, 256, 128, 64, 32, 8]


def test_shards_have_exact_sizes_and_all_rows(docs):
    rows = shuffled_into_shards(docs, shards=5, block_rows=2).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 3, 3, 4]
    assert sorted(map(repr, (r["row"] for r in rows))) == sorted(map(repr, docs.collect()))


def test_shuffle_is_uniform(spark, tmp_folder):
    spark.range(0, 4000, 1, 7).write.parquet(tmp_folder + "/t")
    counts = np.zeros((4, 4))
    for r in shuffled_into_shards(spark.read.parquet(tmp_folder + "/t"), shards=4, seed=5).collect():
        counts[r["row"]["id"] // 1000, r["shard"]] += 1
    assert ((counts - 250) ** 2 / 250).sum() < 35  # chi-squared with 9 degrees of freedom


def test_pseudonyms_keep_formats_and_links(spark):
    # All of these are made up for the test.
    texts = [
        "pay 4111 1111 1111 1111 or 4111111111111112.", "call +1 (555) 010-9999, again +1 (555) 010-9999", "ssn 123-45-6789",
        "born 1980-02-29 not 1980-02-30", "from 10.0.255.1 not 300.1.1.1", "Ann.Doe1@mail.example.com!", None, "", "no numbers",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    new = [r[0] for r in rows.select(pseudonymized(F.col("t"), "key")).collect()]
    card = re.fullmatch(r"pay (\d{4} \d{4} \d{4} \d{4}) or 4111111111111112\.", new[0])[1]
    assert card != "4111 1111 1111 1111"
    assert spark.range(1).select(luhn_sum(F.lit(card.replace(" ", "")))).first()[0] % 10 == 0
    first, second = re.findall(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[1])
    assert first == second != "+1 (555) 010-9999"
    assert re.fullmatch(r"ssn \d{3}-\d\d-\d{4}", new[2]) and new[2] != texts[2]
    datetime.date.fromisoformat(re.fullmatch(r"born (\S+) not 1980-02-30", new[3])[1])
    assert all(int(x) < 256 for x in re.fullmatch(r"from (\S+) not 300\.1\.1\.1", new[4])[1].split("."))
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com!", new[5]) and new[5] != texts[5]
    assert new[6:] == [None, "", "no numbers"]
    addresses = spark.range(3000).select(F.format_string("10.0.%d.%d", F.floor(F.col("id") / 256), F.col("id") % 256).alias("t"))
    assert addresses.select(pseudonymized(F.col("t"), "key")).distinct().count() == 3000


def test_cards_beside_other_numbers_get_pseudonyms(spark):
    # All of these are made up for the test.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"]
    beside = ["%s 12/27", "%s 123", "12 %s", "no. 7 %s 2027-12", "%s 4111 1111 1111 1112", "555 010 9999 %s"]
    rows = spark.createDataFrame([(c, b % c) for c in cards for b in beside], "card string, t string")
    found = rows.select("card", "t", pseudonymized(F.col("card"), "key").alias("new"), pseudonymized(F.col("t"), "key").alias("out")).collect()
    assert all(r["new"] != r["card"] and r["new"] in r["out"] and r["card"] not in r["out"] for r in found)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1><nav><a href=/>Home</a></nav>
    </header><div id="cookie-notice">We use cookies</div><article><h1>Real title</h1><p>First <a href=x>li</a>nked, caf&eacute; &amp;
    more<p>Second<br>line<script>var t="</p>";</script><div class="ad">Buy now</div><form>Name</form></article><section class="comments">
    <p>A long comment by a reader who liked the text very much</p></section><footer>&copy; us</footer>"""
    assert main_text(page) == "Real title First linked, café & more Second line"
    assert [main_text(t) for t in (None, "", "<p", "<!-- x", "</div></p>")] == [""] * 5
    plain = "<div><a href=1>Home</a></div><h1>A title</h1><p>" + "word " * 40 + "</p><p>" + "more " * 30 + "</p><div>Copyright us</div>"
    assert main_text(plain) == "A title" + " word" * 40 + " more" * 30


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='content-sidebar-wrap'", "div class='site has-sidebar'", "div id=modal-root"])
@pytest.mark.parametrize("holder", ["article", "main", "div class=content"])
def test_wrappers_of_the_whole_page_mark_nothing(wrapper, holder):
    text = " ".join(["word"] * 40)
    page = f"""<body><{wrapper}><nav><a href=/>Home</a></nav><{holder}><h1>Title</h1><p>{text}</p><form>Your name</form></{holder.split()[0]}>
    <div class=sidebar><article>A teaser of something else</article></div><div class=comments><article>{text}</article></div></{wrapper.split()[0]}>"""
    assert main_text(page) == f"Title {text}"
    assert main_text(f"<form><div><h1>Title</h1><p>{text}</p></div></form>") == f"Title {text}"


@pytest.mark.parametrize("tag", ["<svg class='icon'/>", "<math/>", "<iframe src=a />", "<video src=a>", "<audio>", "<canvas>", "<object data=a>"])
def test_hidden_elements_without_end_tag_hide_no_text(tag):
    text = " ".join(["word"] * 40)
    assert main_text(f"<article><p>{text}</p>{tag}<p>{text}</p><video>old browser</video><p>{text}</p></article>") == " ".join([text] * 3)


def test_exact_duplicates_equal_grouping(docs):
    rows = docs.collect()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r["text"] or ""), []).append(r)
    expected = []
    for key, own in groups.items():
        keep = min(own, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"]))["doc_id"]
        expected += [(r["doc_id"], keep, len(own), r["doc_id"] == keep, hashlib.sha256(key.encode()).hexdigest()) for r in own]
    assert sorted(map(repr, map(tuple, exact_duplicates(docs).collect()))) == sorted(map(repr, expected))
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_trie_keeps_distinct_strings():
    trie, keys = RadixTrie(), [b"", b"a", b"ab", b"abc", b"b", b"abd", b"ab", b"", b"xyz"]
    for i, key in enumerate(keys):
        trie.add(key, (-i,))
    early = list(trie.take(ord("a")))
    assert sorted(early) == [(b"a", (-1,), 1), (b"ab", (-6,), 2), (b"abc", (-3,), 1), (b"abd", (-5,), 1)]
    assert sorted(trie.take()) == [(b"", (-7,), 2), (b"b", (-4,), 1), (b"xyz", (-8,), 1)]
    for key in keys:
        trie.add(key, (0,))
    for first in b"abx":
        assert list(trie.take(first))
    assert trie.size == 0
