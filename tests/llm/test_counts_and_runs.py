"""Token counts, whitening and repeated stretches against brute force, on small
rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.llm.periodic import find_runs, runs
from bidlens.llm.token_counts import count_tokens
from bidlens.llm.whitening import whiten


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\t ", "　", "\x1c", "\x85", "a", "the", "Hello", "'s", "!", "12", "é", "中", "՘", "࢏",
             "<|endoftext|>", "<|endof", "\U0001F600", "́", ",", "ing", "\r\n", "Donaudampfschiff"]
    texts = ["".join(pick.choices(parts, k=pick.choice([0, 1, 2, 5, 30]))) for _ in range(2000)]
    texts += ["long " * 50_000, "x" * 20_000, texts[3], texts[3]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(-1, None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string")
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    expected = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [got.pop(i) for i in range(len(texts))] == expected and got == {-1: 0}
    assert count_tokens(docs.limit(0), path).count() == 0


def test_whitening(spark):
    make = np.random.default_rng(3)
    x = (make.normal(size=(300, 5)) @ make.normal(size=(5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(300, x[0].tolist(), "clash")] * 2
    rows.sort(key=lambda r: r[0])
    odd = [(301, None, ""), (302, [], ""), (303, [1.0, None, 1.0, 1.0, 1.0], ""), (304, [float("nan")] * 5, ""),
           (305, [float("-inf")] * 5, ""), (306, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")
    got = whiten(table, components=3).orderBy("vec_id", "component").collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(int) + 1_000_000
    n, centred = len(whole), whole - whole.mean(axis=0)
    strength, axes = np.linalg.eigh(centred.T @ centred / n)
    wanted = centred @ axes[:, ::-1][:, :3] / np.sqrt(strength[::-1][:3])
    white = np.array([r["whitened"] for r in sorted(got, key=lambda r: r["vec_id"] * 10 + r["component"])])
    white = np.r_[white[:900].reshape(300, 3), white[[900, 902, 904]][None], white[[901, 903, 905]][None]]
    assert np.allclose(np.abs(white), np.abs(wanted), atol=1e-8)
    assert [r["component"] for r in got[:3]] == [1, 2, 3] and {r["n"] for r in got} == {n}
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert [int(r["deviation"]) for r in got[::3]] == exact
    assert np.allclose([r["explained"] for r in got[:3]], strength[::-1][:3] / strength.sum())
    assert got[0]["identity_error"] < 1e-9
    assert whiten(table.limit(0)).count() == 0
    same = whiten(table.where("vec_id = 300")).collect()  # no variance at all
    assert len(same) == 10 and {r["whitened"] for r in same} == {None}
    large = spark.createDataFrame([(i, [s * 1e9, i * 1e8]) for i, s in enumerate([1.0, -1.0, 1.0])], "vec_id long, embedding array<double>")
    found = whiten(large).orderBy("vec_id", "component").collect()
    whole = [[int(s * 64e9), int(i * 64e8)] for i, s in enumerate([1, -1, 1])]
    sums = [sum(c) for c in zip(*whole)]
    assert [int(r["deviation"]) for r in found[::2]] == [sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]


def brute_runs(words, least, times):
    found = set()
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            shorter = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, p))
            if length >= max(least, times * p) and not shorter:
                found.add((start, length, p))
            i += 1
    return sorted(found)


def test_runs_equal_brute_force():
    pick = random.Random(2)
    for _ in range(800):
        words = [pick.randrange(pick.choice([1, 2, 4])) for _ in range(pick.randrange(30))]
        words = words[:9] + words[2:6] * pick.choice([0, 4]) + words[9:]
        for least, times in ((2, 2), (7, 3)):
            assert [tuple(r) for r in runs(words, least, times).tolist()] == brute_runs(words, least, times)


def test_find_runs(spark):
    pick = random.Random(5)
    word = lambda: pick.choice(["a", "A", "ß", "x y", "long" * 300, "b", "c"])
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24]
    for _ in range(150):
        body = [word() for _ in range(pick.choice([1, 2, 5, 9, 30]))]
        text = [word() for _ in range(pick.randrange(30))] + body * pick.choice([1, 3, 4, 13]) + body[:pick.randrange(9)]
        texts.append(pick.choice([" ", "\r\n", " \x0b "]).join(text + [word() for _ in range(pick.randrange(30))] + body * 2))
    texts += [texts[-1]] * 2 + [" ".join([word() for _ in range(500)] * 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("Runs", F.lit("clash"))
    for row in find_runs(docs).collect():
        words = [w for w in (row["text"] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        expected = brute_runs(words, 24, 3) if len(words) < 3000 else [(0, 10_000, 500)]
        assert [tuple(r) for r in row["runs"]] == expected and row["n_words"] == len(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(docs.limit(0)).count() == 0
