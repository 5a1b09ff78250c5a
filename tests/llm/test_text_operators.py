"""Corpus operators against brute force, on small rows made up for the tests:
nulls, empty texts, ties, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from bidlens.llm.imatch import fingerprint, learn_band, likeness
from bidlens.llm.overlap import benchmark_overlap
from bidlens.llm.packing import pack, pack_documents
from bidlens.llm.privacy import redact, sanitize
from bidlens.llm.simhash import near_duplicates
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, n_words string, items string"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = [a + b for a in ("ba", "Ko", "ré", "tu", "x9") for b in ("na", "li", "ß", "", "so")]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 12, 60, 300]))), "clash", None) for i in range(60)]
    rows += [(60 + i, rows[i % 3][1], None, "clash") for i in range(20)]  # copies
    rows += [(80, None, "a", "b"), (81, "", "a", "b"), (82, " \n\t ", "a", "b"), (83, "!!! ...", "a", "b"), rows[5], rows[5]]
    return rows + [(84, " ".join(pick.choices(words, k=20_000)), "a", "b")]


def test_overlap(spark, rows):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [r[1] for r in rows if r[1]]
    items = [("i1", " ".join(texts[3].split()[:40])), ("i2", "ba na, BA"), ("i3", None), ("i4", "..."), ("i1", texts[10]),
             ("i5", texts[-1][5_000:5_400])]
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    windows = [(i, tuple(w[k:k + 10])) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))]

    def expected(text):
        words, hit, found = split(text), set(), set()
        for item, window in set(windows):
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        return len(words), sorted(hit), sorted(found)

    exp = sorted((r[0] or 0, *expected(r[1])) for r in rows)
    for block_bytes in (32 << 20, 1_000):  # in one block, and in several
        got = benchmark_overlap(docs, bench, block_bytes=block_bytes).collect()
        assert sorted((r["doc_id"], r["n_words"], r["hit_words"], r["items"]) for r in got) == exp
    assert benchmark_overlap(docs, bench.limit(0)).where("size(items) > 0").count() == 0
    assert benchmark_overlap(docs.limit(0), bench).count() == 0


def test_repetitive_texts_take_no_longer(spark):
    """Every place of the text matches every place of the item."""
    docs = spark.createDataFrame([(1, "la " * 300_000)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{i}", "la " * 3_000) for i in range(3)], "item_id string, text string")
    row = benchmark_overlap(docs, items).select("n_words", F.size("hit_words"), "items").first()
    assert tuple(row) == (300_000, 300_000, ["i0", "i1", "i2"])


def test_near_duplicates(spark, rows):
    def simhash(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(r[1]) for r in rows]
    for radius in (2, 20):
        names = list(range(len(rows)))
        for _ in rows:  # spreads the least member over all links
            for i, a in enumerate(prints):
                near = [j for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius]
                least = min(names[j] for j in near)
                for j in near:
                    names[j] = min(names[j], least)
        first = {n: min(r[0] for r, m in zip(rows, names) if m == n) for n in names}
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), radius=radius).collect()
        assert sorted(tuple(r) for r in got) == sorted(
            (r[0], p - (1 << 64) if p >> 63 else p, first[n]) for r, p, n in zip(rows, prints, names))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packing(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = rows + [(85, "İ ΣΑΣ <|endoftext|>x it's 12,3 á \x1c", "", "")]
    tokenizer = Tokenizer.from_file(path)
    got = pack_documents(spark.createDataFrame(texts, SCHEMA), path, window=64, block_tokens=5_000).collect()
    whole = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in texts}
    copies = {i: sum(r[0] == i for r in texts) for i in whole}
    seen = {i: np.zeros(len(ids), int) for i, ids in whole.items()}
    sequences = {}
    for r in got:
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert ids == whole[r["doc_id"]][r["start"]:r["start"] + r["length"]] and r["doc_tokens"] == len(whole[r["doc_id"]])
        seen[r["doc_id"]][r["start"]:r["start"] + r["length"]] += 1
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all((n == copies[i]).all() for i, n in seen.items())
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 64 or at & (at - 1) == 0 and at < 64
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0
    assert pack([1], 4096) == [(0, 0, 1, 0, 0)]


def test_personal_data(spark):
    # addresses, numbers and names are made up
    texts = ["write to a.b@mail.example.com, or +1 (327) 555-0182.", "card 4111 1111 1111 1111 from 10.0.0.255",
             "10.0.0.256, 4111 1111 1111 1112, a@b @c.d", None, "", "x" * 100_000 + "1" * 100_000]
    texts += [f"{w} {w}x Zorblatt uses zed@mail.example.com {w}y {w}z" for w in ("one", "two", "six", "ten")]
    texts += ["common words uses uses uses " * 50]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = sanitize(docs)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert [s[0] for s in spans[0]] == ["email", "phone"] and [s[0] for s in spans[1]] == ["ip", "card"]
    assert all(spans[i] == [] for i in (2, 3, 4, 5, 10))
    assert {texts[6][a:b] for k, a, b in spans[6] if k != "email"} == {"Zorblatt"}  # gives the address away
    clean = {r["doc_id"]: r["text"] for r in redact(found).collect()}
    assert clean[0] == "write to [EMAIL], or [PHONE]." and clean[3] is None and clean[2] == texts[2]
    assert "Zorblatt" not in clean[6] and "zed@" not in clean[6] and "uses" in clean[6]
    assert sanitize(docs.limit(0)).count() == 0


def test_disclosing_terms_are_marked_everywhere(spark):
    # the name and the address are made up
    texts = [f"{w} Zorblatt {'and so on ' * 20} {w} {w}x zed@mail.example.com" for w in ("one", "two", "six", "ten")]
    texts += ["Later zorblatt left."] + ["and so on"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in sanitize(docs).collect()}
    assert all(spans[i] == ["zed@mail.example.com", "Zorblatt"] for i in range(4))
    assert spans[4] == ["zorblatt"] and not any(spans[i] for i in range(5, 205))


def test_fingerprints(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text").distinct()
    lexicon = learn_band(docs, most=0.9)
    got = fingerprint(docs, lexicon, ["doc_id"]).collect()
    assert sorted(got) == sorted(fingerprint(docs, lexicon, ["doc_id"], most_broadcast=0).collect())
    by_id, texts = {r["doc_id"]: r["prints"] for r in got}, {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(by_id) == len(texts)
    assert all(by_id[60 + i] == by_id[i % 3] for i in range(20)) and by_id[80] == by_id[81] != by_id[83]
    # brute force: which terms are kept, and which subset each of them falls into
    terms = {i: set(re.split(r"\s+", t.lower())) - {""} for i, t in texts.items()}
    n = {t: sum(t in some for some in terms.values()) for t in set().union(*terms.values())}
    kept = {i: sorted((h + 2 ** 63) % 2 ** 64 - 2 ** 63 for h in (xxhash.xxh64_intdigest(t, 42) for t in some
                      if 2 <= n[t] <= 0.9 * len(texts))) for i, some in terms.items()}
    for i, some in kept.items():
        subsets = {0: some} if some else {0: texts[i]}
        for h in some:
            for subset, member in ((33 + (h >> 58), True), (65 + h % 256, h % 256 < 24), (89 + (h >> 8) % 1024, (h >> 8) % 1024 < 24)):
                if member:
                    subsets.setdefault(subset, []).append(h)
        assert sorted(p >> 32 for p in by_id[i]) == sorted(subsets)
        for j in kept:
            if kept[j]:
                assert (by_id[i][0] == by_id[j][0]) == (some == kept[j])
    pair = spark.createDataFrame([([1, 3 << 32], [1, 3 << 32 | 4]), ([5], [5])], "a array<long>, b array<long>")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0]


def test_every_kept_term_is_in_a_subset(spark):
    docs = spark.createDataFrame([(i, f"term{i // 2}") for i in range(200)], "doc_id long, text string")
    got = fingerprint(docs, learn_band(docs), ["doc_id"]).collect()
    assert len(got) == 200 and all(any(p >> 32 for p in r["prints"]) for r in got)
