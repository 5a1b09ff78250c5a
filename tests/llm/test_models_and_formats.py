"""Learned scores on held-out rows, and exact round trips of chat texts and web
archives. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import tempfile
import zlib

from pyspark.sql import functions as F

from bidlens.llm.chat import format_conversations, read_learned, read_turns
from bidlens.llm.pitman_yor import score_texts
from bidlens.llm.quality import fit_quality, score_quality
from bidlens.llm.toxicity import fold, learn_lexicon, score_toxicity
from bidlens.llm.warc import make_record, read_archives, read_records, write_archives


def _texts(n: int, spoil, seed: int = 1) -> list[tuple]:
    pick = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "re", "tu", "mi") for b in ("na", "li", "do", "so", "ra", "ve")]
    rows = []
    for i in range(n):
        text = [pick.choice(words) for _ in range(pick.choice([20, 80, 300]))]
        bad = i % 4 == 0
        rows.append((i, " ".join(spoil(text, pick) if bad else text), int(bad)))
    return rows


def _held_out(scored, label: int) -> float:
    rows = scored.where(F.col("doc_id") % 5 == 1).collect()
    return sum((r["score"] >= 0.5) == (r["label"] == label) for r in rows) / len(rows)


def test_quality(spark):
    rows = _texts(300, lambda t, p: t[:10] + [w.upper() + "!!" for w in t[10:]])
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], docs.schema)
    labels = docs.where("doc_id % 5 <> 1").select("doc_id", (1 - F.col("label")).alias("quality"))
    model = fit_quality(docs, labels)
    assert _held_out(score_quality(docs, model), 0) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd, fit_quality(docs, labels.limit(0))).first()["score"] == 0.5


def test_toxicity(spark):
    spoil = lambda t, p: [w for x in t for w in ([x, p.choice(["Zlurbs", "zlurb5", "zIurbs".replace("I", "l")])] if p.random() < 0.1 else [x])] + ["zlurbs"]
    docs = spark.createDataFrame(_texts(400, spoil), "doc_id long, text string, label int")
    labels = docs.where("doc_id % 5 <> 1").select("doc_id", F.col("label").alias("toxic"))
    lexicon = learn_lexicon(docs, labels, odds=20)
    assert _held_out(score_toxicity(docs, lexicon), 1) >= 0.95
    assert fold("ZLURB5, zlurbѕ!") == " zlurbs zlurbs "
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r["score"] < 0.5 for r in score_toxicity(odd, lexicon).collect())
    lexicon.exceptions, lexicon._automaton = ["nice zlur"], None
    assert lexicon.score("nice zlurbs") == lexicon.score("nice words")


def test_language_model(spark):
    pick, order = random.Random(2), ["bana", "koli", "redo", "tuso", "mira"]
    rows = [(i, " ".join(order[(i + k) % 5] + "xyzuv"[(i + k) % 5] for k in range(pick.choice([0, 3, 40]))), i % 7 == 2)
            for i in range(300)] + [(300, None, True), (300, None, True), (301, "never seen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = score_texts(docs).collect()
    long = [r for r in got if r["held_out"] and r["n_tokens"] > 30]
    assert len(got) == len(rows) and long and all(r["score"] > r["base_score"] for r in long)
    assert [(r["n_tokens"], r["n_known"]) for r in got if r["doc_id"] >= 300].count((1, 1)) == 2
    unseen = next(r for r in got if r["doc_id"] == 301)
    assert unseen["n_known"] == 1 and unseen["score"] < 0


def test_language_model_with_several_blocks(spark):
    # long enough for several blocks, whose bounds must not depend on the other columns
    docs = spark.range(0, 8_000, 1, 1).select(F.col("id").alias("doc_id"), (F.col("id") % 7 == 2).alias("held_out"), F.concat(
        F.lpad(F.col("id").cast("string"), 7, "w"), F.lit(" "), F.repeat(F.lit("x"), 2500)).alias("text"))
    got = score_texts(docs).agg(F.count("*"), F.min("n_tokens"), F.max("n_tokens"), F.sum("n_known")).first()
    assert tuple(got) == (8_000, 3, 3, 24_000 - docs.where("held_out").count())


def test_language_model_knows_the_word_before(spark):
    # 200 words of one ending, each always followed by the same other one
    rows = [(i, " ".join(f"w{(i * 7 + k) % 200}xyz" for k in range(50)), i % 7 == 2) for i in range(400)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    mean, base = got.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert base < -2 and mean > -0.5


def test_chat_round_trip(spark):
    odd = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "", None, "a\\", "<", "|end|>", "[\\INST]", "<|and|>\n<|", "<<SYS>>"]
    turns = [(1, i, ("user", "user", "assistant")[i % 3], t, "x") for i, t in enumerate(odd)]
    turns += [(1, 0, "user", "<|end|>", "x"), (2, None, None, None, None), (None, 1, "a|>b", "<|role|>", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string")
    done = format_conversations(df)
    got = {r["conv_id"]: r for r in done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                                read_learned(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    order = sorted((t for t in turns if t[0] == 1), key=lambda t: (t[1], t[2], t[3] or ""))
    assert [tuple(t) for t in got[1]["turns"]] == [(t[2], t[3] or "") for t in order]
    assert got[1]["learned"] == "".join(t[3] or "" for t in order if t[2] == "assistant")
    assert "</s>" not in got[1]["formatted"] and "[INST]" not in got[1]["formatted"]
    assert [tuple(t) for t in got[None]["turns"]] == [("a|>b", "<|role|>")] and [tuple(t) for t in got[2]["turns"]] == [("", "")]
    assert format_conversations(df.limit(0)).count() == 0


def test_archives_round_trip_and_salvage(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, "http://b", "WARC/1.1\r\nx\r\n\r\n" * 3), (3, "c\r\nd", "<p>é</p>"),
             (4, None, None), (5, "e", ""), (6, "f", "y" * 300_000)]
    folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=500)
    got = {int(r["record_id"]): r for r in read_archives(spark, folder, files).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("response", None), 5: ("revisit", "4"), 6: ("response", None)}
    assert all(r["payload"] == (pages[i - 1][2] or "").encode() for i, r in got.items() if r["record_type"] == "response")
    assert got[3]["payload_bytes"] == len("<p>é</p>".encode()) and got[3]["payload_digest"] == got[1]["payload_digest"]
    records = [make_record(i, "u", f"page {i} ".encode() * 40, None, "2020-01-01T00:00:00Z") for i in range(4)]
    for parts in (records, [gzip.compress(r) for r in records]):
        damaged = bytearray(b"".join(parts))
        at = len(parts[0]) + len(parts[1]) // 2
        damaged[at:at + 9] = b"\x00" * 9
        found = list(read_records(bytes(damaged)))
        assert [r and r["record_id"] for *_, r in found] == ["0", None, "2", "3"]
        assert found[1][:2] == (len(parts[0]), len(parts[0]) + len(parts[1]))
        assert [r and r["record_id"] for *_, r in read_records(b"".join(parts)[:-5])] == ["0", "1", "2", None]
    assert list(read_records(b"")) == [] and [r for *_, r in read_records(b"junk")] == [None]


def test_salvage_inside_a_member():
    pick = random.Random(3)
    records = [make_record(i, "u", pick.randbytes(50_000), None, "2020-01-01T00:00:00Z") for i in range(5)]
    ids = lambda data: [r and r["record_id"] for *_, r in read_records(data)]
    spoiled = bytearray(b"".join(records))
    spoiled[len(records[0]) + 1000] ^= 1  # made-up damage, before and after compression
    assert ids(gzip.compress(bytes(spoiled)) + gzip.compress(records[0])) == ["0", None, "2", "3", "4", "0"]
    member = gzip.compress(b"".join(records))
    assert ids(member[:len(member) // 2]) == ["0", "1", None]
    broken = bytearray(zlib.compress(b"".join(records), wbits=31))
    broken[-8] ^= 1  # the checksum
    assert ids(bytes(broken) + gzip.compress(records[0])) == ["0", "1", "2", "3", None, "0"]


def test_long_conversation(spark):
    # made-up turns without a conversation id, all of one conversation
    turns = spark.range(8_000).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.lit("t"), F.col("id").cast("string")).alias("text"))
    done = format_conversations(turns)
    row = done.select(read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert [t["text"] for t in row["turns"]] == [f"t{i}" for i in range(8_000)]
    assert row["learned"] == "".join(f"t{i}" for i in range(8_000) if i % 3)
