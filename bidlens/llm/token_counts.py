"""Counts the tokens of whole texts for byte-level BPE tokenizers.

Most words are one token. Which strings of the vocabulary encode alone as
exactly one token is found out once, on the driver; in the texts these are
looked up and counted, and only the rest is merged. A text is cut before every
single space in front of a word, where a pre-token always starts, so that a
word's count never depends on its neighbours.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from bidlens.llm.scan import append_columns

PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BEFORE_WORD = regex.compile(r" (?=\S)")
WIDE_SPACE = regex.compile(r" \s")
# From here on, Unicode versions differ in which characters are letters.
DISPUTED = regex.compile(r"[՘-\U0010FFFF]")


def single_tokens(definition: str) -> list[str]:
    """The strings of the vocabulary that encode alone as one token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and t not in special]
    return [t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter:
    def __init__(self, definition: str, single: list[str], most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.definition, self.most_words = definition, most_words
        self.single = dict.fromkeys(single, 1)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.merger = Tokenizer.from_str(json.dumps(json.loads(definition) | {"added_tokens": []}))
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._clear()

    def _clear(self) -> None:
        """Starts with what is known without merging: ``words`` lack the space
        in front of them, ``tokens`` are pre-tokens."""
        self.words = {t[1:]: 1 for t in self.single if t[0] == " " and not t[1:2].isspace() and len(t) > 1}
        self.tokens = self.single.copy()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer as it is, for words with disputed characters."""
        return Tokenizer.from_str(self.definition)

    def _count(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece; a piece starts and ends where pre-tokens do."""
        disputed = {i for i, p in enumerate(pieces) if not p.isascii() and DISPUTED.search(p)}
        split = [PRE_TOKENS.findall(p) for p in pieces]
        rest = list(set().union(*split).difference(self.tokens))
        self.tokens.update(zip(rest, map(len, self.merger.encode_batch_fast(rest, add_special_tokens=False))))
        counts = [sum(map(self.tokens.__getitem__, tokens)) for tokens in split]
        for i in disputed:
            counts[i] = len(self.tokenizer.encode(pieces[i], add_special_tokens=False))
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        totals, heads, owners, tails = [0] * len(texts), [], [], []
        for i, text in enumerate(texts):
            parts = [text or ""]
            if self.special.search(parts[0]):
                parts = self.special.split(parts[0])
                totals[i] = len(parts) - 1
            for part in filter(None, parts):
                head, *tail = BEFORE_WORD.split(part) if WIDE_SPACE.search(part) else part.removesuffix(" ").split(" ")
                if part[-1] == " " and tail and not WIDE_SPACE.search(part):
                    tail[-1] += " "
                elif part[-1] == " " and not tail:
                    head = part
                heads.append(head if head or not tail else "")
                owners.append(i)
                tails.append(tail)
        if max(len(self.words), len(self.tokens)) > self.most_words:
            self._clear()
        new = list(set().union(*tails).difference(self.words))
        self.words.update(zip(new, self._count([" " + w for w in new])))
        for i, head, tail in zip(owners, self._count(heads), tails):
            totals[i] += head + sum(map(self.words.__getitem__, tail))
        return totals


def count_tokens(docs: DataFrame, tokenizer: str, column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``name``, which
    replaces a column of that name. ``tokenizer`` is the path of a byte-level
    BPE definition that the caller can read. Null and empty texts have no
    tokens. The strings of special tokens count as one token each, as the
    tokenizer has it by default."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, single_tokens(definition)))
    made = []

    def compute(texts: pa.Array) -> list:
        if not made:
            made.append(TokenCounter(*shared.value))
        return [made[0].count(texts.to_pylist())]

    return append_columns(docs, column, [T.StructField(name, T.LongType())], compute)
