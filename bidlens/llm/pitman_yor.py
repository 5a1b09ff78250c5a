"""A hierarchical Pitman-Yor language model.

A word is drawn in the restaurant of its context, the word before. All these
restaurants share one parent, which holds the words whatever their context and
itself falls back on the uniform distribution. Seatings are sampled by Gibbs
sweeps; scores average over the sampled seatings.

A word that occurs once in a context has one table there in every seating, so
only the others are sampled. What the model knows of a word, of a context and
of a word in its context stands in one table, looked up by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.scan import SPACES, byte_slices, find_words, release_memory, stored, word_bytes

START, END = np.uint64(0x9D39247E33776D41), np.uint64(0x5DEECE66D2B79F85)
BLOCK_BYTES = 8 << 20


def context_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of every word, and of one end per text; those of the words
    before them; and the texts' offsets."""
    parts = [find_words(part.column(0), word_bytes(SPACES)) for part in
             byte_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")]
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.offsets) for p in parts)])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)])
    words = np.insert(hashes, np.cumsum(sizes), END)
    offsets = np.r_[0, np.cumsum(sizes + 1)]
    contexts = np.r_[START, words[:-1]][:words.size]
    contexts[offsets[:-1]] = START
    return words, contexts, offsets


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts << np.uint64(1) | contexts >> np.uint64(63)) ^ words


def pair_key() -> Column:
    """``pair_keys`` of the columns ``context`` and ``word``."""
    return (F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63))).bitwiseXOR(F.col("word"))


def number_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``block`` for every ``BLOCK_BYTES`` of text, stored: all
    later steps must find the same texts in a block."""
    def number(batches):
        size, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            # a few bytes more per row bound the rows of a block, too
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            ends = size + np.cumsum(lengths.astype(np.int64) + 16)
            size = int(ends[-1]) if ends.size else size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + ends // BLOCK_BYTES)],
                                             names=[*batch.schema.names, "block"])

    return stored(docs.mapInArrow(number, T.StructType([*docs.schema.fields, T.StructField("block", T.LongType())])), "language")


def _blocks(batches):
    """The rows of each block in one table, with the block's number."""
    held, n = [], None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            if held and blocks[start] != n:
                yield n, pa.Table.from_batches(held).combine_chunks()
                held = []
            n = int(blocks[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield n, pa.Table.from_batches(held).combine_chunks()
    del held
    release_memory()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks or [pa.array([], column.type)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def block_counts(docs: DataFrame) -> DataFrame:
    """(``context``, ``word``, ``n``): each word in context once per block of
    texts, with its occurrences in texts to learn from."""
    def count(batches):
        for _, table in _blocks(batches):
            learn = pc.invert(pc.fill_null(_column(table, "held_out"), False))
            words, contexts, _ = context_words(_column(table, "text").filter(learn))
            _, first, n = np.unique(pair_keys(contexts, words), return_index=True, return_counts=True)
            for at in range(0, first.size, 1 << 18):
                part = first[at:at + (1 << 18)]
                yield pa.RecordBatch.from_arrays([_signed(contexts[part]), _signed(words[part]),
                                                  pa.array(n[at:at + (1 << 18)].astype(np.int32))], names=["context", "word", "n"])

    return docs.select("block", "text", "held_out").mapInArrow(count, "context long, word long, n int")


def block_keys(docs: DataFrame) -> DataFrame:
    """(``block``, ``key``): all that the texts of a block ask the model for."""
    def find(batches):
        for block, table in _blocks(batches):
            words, contexts, _ = context_words(_column(table, "text"))
            for keys in (np.unique(pair_keys(contexts, words)), np.unique(np.r_[words, START])):
                for at in range(0, keys.size, 1 << 18):
                    part = keys[at:at + (1 << 18)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(part.size, block)), _signed(part)], names=["block", "key"])

    return docs.select("block", "text").mapInArrow(find, "block long, key long")


def seat(count: np.ndarray, new: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that ``count`` customers of each dish take when they are seated
    one after another; ``new`` is the weight of opening a table. The first 16
    are seated singly, later ones in runs of up to an eighth of those seated."""
    tables = np.minimum(count, 1)
    seated = 1
    active = np.flatnonzero(count > 1)
    while active.size:
        run = np.minimum(max(1, seated // 8) if seated >= 16 else 1, count[active] - seated)
        weight = new[active]
        chance = weight / (weight + seated - discount * tables[active])
        tables[active] += random.binomial(run, chance)
        seated += max(1, seated // 8) if seated >= 16 else 1
        active = active[count[active] > seated]
    return tables


def _whole_words(batches):
    """Rows sorted by word, joined so that no word is cut. The first row of a
    word has no ``types``."""
    held = []
    for batch in batches:
        heads = np.flatnonzero(batch.column("types").is_null().to_numpy(zero_copy_only=False))
        if heads.size:
            held.append(batch.slice(0, heads[-1]))
            yield pa.Table.from_batches(held)
            held = []
            batch = batch.slice(heads[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def learn_seatings(pairs: DataFrame, contexts: DataFrame, words: DataFrame, totals: dict, sweeps: int, burn_in: int,
                   seed: int) -> DataFrame:
    """Sampled table counts, averaged over the sweeps after ``burn_in``: a row
    with ``tables`` for each word that occurs repeatedly in a ``context``, and
    one without context for each word, with its ``guests`` and tables
    (``above``) in the parent. Contexts count with one table per word."""
    d, parent_d, strength = totals["discount"], totals["parent_discount"], totals["strength"]
    uniform = (strength + parent_d * totals["words"]) / (totals["words"] + 1)

    def run(batches):
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for table in _whole_words(batches):
            if not table.num_rows:
                continue
            word, context, n = (_column(table, c).to_numpy(zero_copy_only=False) for c in ("word", "context", "n"))
            types = pc.fill_null(_column(table, "types"), 0).to_numpy(zero_copy_only=False)
            head = types == 0
            of = (np.cumsum(head) - 1)[~head]
            once, count, weight = n[head].astype(np.int64), n[~head].astype(np.int64), strength + d * types[~head]
            gather = lambda tables: once + np.bincount(of, weights=tables, minlength=once.size).astype(np.int64)
            guests, above = gather(np.ones(count.size)), np.ones(once.size, np.int64)
            sums = [np.zeros(count.size), np.zeros(once.size), np.zeros(once.size)]
            for sweep in range(sweeps):
                chance = (guests - parent_d * above + uniform) / (strength + totals["types"])
                tables = seat(count, weight * chance[of], d, random)
                guests = gather(tables)
                above = seat(guests, np.full(once.size, uniform), parent_d, random)
                if sweep >= burn_in:
                    for total, now in zip(sums, (tables, guests, above)):
                        total += now / (sweeps - burn_in)
            columns = [np.zeros(n.size) for _ in range(3)]
            for column, rows, values in zip(columns, (~head, head, head), sums):
                column[rows] = values
            yield pa.RecordBatch.from_arrays([_column(table, "word"), _column(table, "context"), _column(table, "n"),
                                              *map(pa.array, columns)], names=["word", "context", "n", "tables", "guests", "above"])

    repeated = pairs.where("n > 1").join(contexts.select("context", "types"), "context").select("word", "context", "n", "types")
    single = words.select("word", F.lit(None).cast("long").alias("context"), F.col("once").cast("int").alias("n"),
                          F.lit(None).cast("long").alias("types"))
    return (repeated.unionByName(single).repartition("word").sortWithinPartitions("word", "types")
            .mapInArrow(run, "word long, context long, n int, tables double, guests double, above double"))


def learn_model(docs: DataFrame, sweeps: int, burn_in: int, strength: float, seed: int) -> tuple[DataFrame, dict]:
    """What is known by ``key``, and totals. For a word in context: its ``own``
    customers less discounts. For a word: ``n`` and its ``chance`` in the
    parent. For a context: its ``tables`` and its customers (``size``)."""
    pairs = stored(block_counts(docs).repartition("context", "word").groupBy("context", "word")
                   .agg(F.sum("n").cast("int").alias("n")), "language")
    contexts = stored(pairs.groupBy("context").agg(F.count("*").alias("types"), F.sum("n").alias("size"),
                                                   F.count_if(F.col("n") == 1).alias("ones"),
                                                   F.count_if(F.col("n") == 2).alias("twos")), "language")
    words = stored(pairs.groupBy("word").agg(F.count("*").alias("contexts"), F.sum("n").alias("n"),
                                             F.count_if(F.col("n") == 1).alias("once")), "language")
    of = contexts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("types", "size", "ones", "twos")]).first()
    single = words.agg(F.count("*").alias("words"), F.count_if(F.col("contexts") == 1).alias("ones"),
                       F.count_if(F.col("contexts") == 2).alias("twos")).first()
    share = lambda ones, twos: min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
    totals = {"types": of["types"], "trained": of["size"], "words": single["words"], "strength": strength,
              "discount": share(of["ones"], of["twos"]), "parent_discount": share(single["ones"], single["twos"])}
    seated = stored(learn_seatings(pairs, contexts, words, totals, sweeps, burn_in, seed), "language")
    repeated, parents = seated.where("context is not null"), seated.where("context is null")
    parent = parents.agg(F.sum("guests").alias("guests"), F.sum("above").alias("above")).first()
    d, parent_d = totals["discount"], totals["parent_discount"]
    totals["unseen"] = ((strength + parent_d * (parent["above"] or 0)) / (totals["words"] + 1)) / (strength + (parent["guests"] or 0))
    chance = (F.col("guests") - parent_d * F.col("above")) / (strength + (parent["guests"] or 0)) + totals["unseen"]

    known = [words.select(F.col("word").alias("key"), "n"), parents.select(F.col("word").alias("key"), chance.alias("chance")),
             contexts.select(F.col("context").alias("key"), F.col("types").cast("double").alias("tables"), "size"),
             repeated.groupBy(F.col("context").alias("key")).agg(F.sum(F.col("tables") - 1).alias("tables"))]
    table = known[0]
    for more in known[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    table = table.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "chance", "tables", "size")])
    own = [pairs.where("n = 1").select(pair_key().alias("key"), F.lit(1 - d).alias("own")),
           repeated.select(pair_key().alias("key"), (F.col("n") - d * F.col("tables")).alias("own"))]
    return table.unionByName(own[0].unionByName(own[1]), allowMissingColumns=True), totals


def score_texts(docs: DataFrame, column: str = "text", held_out: str = "held_out", sweeps: int = 5,
                burn_in: int = 2, strength: float = 1.0, seed: int = 5) -> DataFrame:
    """``docs`` less its text, with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words counted alone, plus one) and ``score``, both log10
    probabilities of the whole text, its end included.

    The model learns from the rows whose boolean ``held_out`` is false. Null
    texts are empty: one token, the end. Without rows to learn from, every
    token has the same probability.
    """
    docs = docs.withColumnsRenamed({column: "text", held_out: "held_out"})
    kept = [f for f in docs.schema if f.name != "text"]
    docs = number_blocks(docs)
    model, totals = learn_model(docs, sweeps, burn_in, strength, seed)
    answers = block_keys(docs).join(model, "key")
    trained, known, d = totals["trained"], totals["words"], totals["discount"]

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        words, contexts, offsets = context_words(_column(texts, "text"))
        keys = found.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]

        def look_up(asked: np.ndarray, **missing: float) -> list[np.ndarray]:
            at = np.searchsorted(keys, asked)
            hit = np.flatnonzero(at < keys.size)
            hit = hit[keys[at[hit]] == asked[hit]]
            out = []
            for name, value in missing.items():
                values = pc.fill_null(found.column(name), value).to_numpy()
                out.append(np.full(asked.size, value, float))
                out[-1][hit] = values[order[at[hit]]]
            return out

        n, above = look_up(words, n=0, chance=totals["unseen"])
        tables, size = look_up(contexts, tables=0, size=0)
        own, = look_up(pair_keys(contexts, words), own=0)
        score = np.log10((own + (strength + d * tables) * above) / (strength + size))
        total = lambda x: np.add.reduceat(x.astype(float), offsets[:-1])
        base = total(np.log10(n + 1.0)) - np.diff(offsets) * np.log10(trained + known + 1)
        out = texts.select([f.name for f in kept])
        for name, values in (("n_tokens", np.diff(offsets)), ("n_known", total(n > 0).astype(np.int64)),
                             ("train_tokens", np.full(offsets.size - 1, trained)), ("base_score", base), ("score", total(score))):
            out = out.append_column(name, pa.array(values))
        return out

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"{columns}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
