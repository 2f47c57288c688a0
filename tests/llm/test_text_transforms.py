"""Token alignment, fill-in-middle and repeated passages against brute force on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import fill_in_middle as middle
from marquee.llm import repeated_passages as passages
from marquee.llm import sorted_runs, token_alignment
from marquee.llm.packing import token_ids
from marquee.llm.token_counts import run_token_counts
from marquee.llm.transducer import TokenCounter

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, groups string, row int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices("the quick brown fox naïve 東京 42 jumps, over lazy! dogs".split(), k=n))


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    """Nulls, copies, shared passages, long texts, repeated rows, and columns whose names operators use themselves."""
    shared = prose(1, 30)
    rows = [None, "", " ", "x", "a▁b", "<P>x", "tab\tand\r\nlines  twice", prose(2, 40_000), "z" * 3000, "z" * 200, shared, shared]
    rows += [prose(i, 20) + shared + prose(i + 50, 20) for i in range(3, 9)] + [f"é{shared[1:80]}", "no <|endoftext|> here"]
    rows = [(i, t, "i", "g", 0) for i, t in enumerate(rows)] + [(11, shared, "i", "g", 0), (None, shared, None, None, None)]
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path + "/documents.parquet")
    return path


def collected(spark, path):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(path + "/documents.parquet").collect()]


def test_merged_runs_are_sorted_and_know_their_prefixes():
    for seed in range(200):
        draw = random.Random(seed)
        runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(0, 6))) for _ in range(draw.randint(0, 9))) for _ in range(draw.randint(0, 6))]
        found = list(sorted_runs.merged([sorted_runs.decoded(*sorted_runs.front_coded(run)) for run in runs]))
        assert [string for _, string, _ in found] == sorted(string for run in runs for string in run)
        before = b""
        for same, string, run in found:
            assert same == sorted_runs.common_prefix(before, string) and string in runs[run]
            before = string


@pytest.mark.parametrize("group_bytes", [3000, 16 << 20])
def test_repeated_passages_equal_brute_force(spark, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(passages, "GROUP_BYTES", group_bytes)
    docs = [(passages.NO_ID if i is None else i, i, t.encode()) for i, t in collected(spark, texts)]
    owners: dict[bytes, int] = {}
    for order, _, text in sorted(docs, key=lambda d: d[0]):
        for i in range(len(text) - 49):
            owners.setdefault(text[i : i + 50], order)
    expected = []
    for order, name, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if owners[text[i : i + 50]] != order:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((name, len(text), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    found = passages.run_repeated_passages(spark, texts).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_passages_of_an_empty_table(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fill_in_middle_equals_brute_force(spark, texts):
    expected = []
    for name, text in collected(spark, texts):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        draws = hashlib.sha256(f"1:{'null' if name is None else name}".encode()).hexdigest()
        first, second, keep, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
        begin, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, inner, suffix = ("".join(part) for part in (units[:begin], units[begin:end], units[end:]))
        form, sizes, output = "psm", (len(prefix), len(inner)), f"<P>{prefix}<S>{suffix}<M>{inner}"
        if order % 100 < 20:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{inner}"
        if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
            form, sizes, output = "plain", (None, None), text
        expected.append((name, len(units), form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text))))
    found = middle.run_fill_in_middle(spark, texts).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_token_alignment_equals_brute_force(spark, texts):
    library = Tokenizer.from_file(PATHS[0])
    library.encode_special_tokens = True
    both = token_alignment.aligner(*PATHS)
    links, rows = Counter(), []
    for name, text in collected(spark, texts):
        a, b = library.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
        pieces = [both.b.id_to_piece(i) for i in b]
        spelled = b"".join(bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces)
        if not text or spelled != (" " + text).encode():
            rows.append((name, [], [], [], []))
            continue
        ends = [list(accumulate(len(own[i]) for i in ids)) for own, ids in ((both.bytes_a, a), (both.bytes_b, b))]
        at_a, at_b = ({end: i for i, end in enumerate(own)} for own in ends)
        groups, own, i, j = [], [], 0, 0
        for end in sorted(at_a.keys() & at_b.keys()):
            groups.append(",".join(map(str, a[i : at_a[end] + 1])) + "|" + ",".join(map(str, b[j : at_b[end] + 1])))
            i, j = at_a[end] + 1, at_b[end] + 1
            own.append((a[i - 1], b[j - 1]))
        links.update(own)
        rows.append((name, a, b, groups, own))
    most: dict[int, int] = {}
    for (_, b), n in links.items():
        most[b] = max(most.get(b, 0), n)
    expected = [
        (name, len(a), len(b), len(groups), len(own), sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for name, a, b, groups, own in rows
    ]
    found = token_alignment.run_token_alignment(spark, texts).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_token_counts_have_sizes_and_limits(spark, texts):
    library = Tokenizer.from_file(WORD_BPE)
    expected = []
    for name, text in collected(spark, texts):
        n = len(library.encode(text, add_special_tokens=False).ids)
        expected.append((name, len(text.encode()), n, n > 2048))
    assert sorted(map(repr, map(tuple, run_token_counts(spark, texts).collect()))) == sorted(map(repr, expected))


def test_long_words_stay_within_the_table():
    library, compiled = Tokenizer.from_file(WORD_BPE), TokenCounter(WORD_BPE, table_bytes=4 << 20)
    letters = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=60_000))
    largest = 0
    for word in ("a" * 5000, "ab" * 3000, letters, "the" * 2000):
        ids = library.encode(word, add_special_tokens=False).ids
        stream = np.frombuffer(word.encode() + b"\n", np.uint8)
        assert np.frombuffer(token_ids([word], WORD_BPE)[0], "<u4").tolist() == ids
        assert compiled.emissions(stream).sum() == len(ids)
        largest = max(largest, compiled.next.nbytes)
    assert largest < 16 << 20


def test_characters_of_newer_unicode_versions():
    library = Tokenizer.from_file(WORD_BPE)
    texts = [f"x{chr(code)}y{chr(code)}1 {chr(code)}" for code in (0xA7CB, 0xA7DC, 0x13808, 0x1385C, 0x13988, 0x378)]
    ids = [b"".join(i.to_bytes(4, "little") for i in library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_ids(texts, WORD_BPE) == ids
