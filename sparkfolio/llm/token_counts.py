"""Token counts of a word-end BPE vocabulary, without encoding every word.

Most words of a text are vocabulary entries. Before the job starts, every
entry that ends a word is encoded alone; those that come back as one token
are *whole tokens*. A word found among them counts one. Only the other words
go through the merges, and their counts are remembered by each task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The vocabulary's own split pattern, without and with letters beyond ASCII.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

# Words whose counts one task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 400_000


def byte_letters() -> str:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters stand for themselves, the rest are numbered
    from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(spare)) for b in range(256))


class WordCounts(dict):
    """Token count of each word, computed on first use."""

    def __init__(self, model, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole, self.letters = model, whole, byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = len(self.model.tokenize(word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)))
        if len(word) < 64:
            self[word] = n
        return n


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Words that the vocabulary encodes alone as exactly one token."""
    to_byte = {c: b for b, c in enumerate(byte_letters())}
    words = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith("</w>") and len(tokenizer.model.tokenize(entry[:-4])) == 1:
            try:
                words.append(bytes(to_byte[c] for c in entry[:-4]).decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character: no word of a text equals it
    return words


def text_counter(config: str, whole: list[str]) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    tokenizer = Tokenizer.from_str(config)
    counts = WordCounts(tokenizer.model, whole).__getitem__
    special = [t["content"] for t in json.loads(config)["added_tokens"]]
    splitter = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(text: str) -> int:
        if splitter and (parts := splitter.split(text))[1:]:
            return len(parts) - 1 + sum(map(count, parts))
        if text.isascii():
            return sum(map(counts, ASCII_WORDS.findall(text.lower())))
        return sum(map(counts, WORDS.findall(tokenizer.normalizer.normalize_str(text))))

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out``, the number of tokens of column ``text``.

    Counts equal those of the tokenizers library for the same file, without
    begin or end tokens; a special token's string inside a text counts as
    that token. Null and empty texts have 0 tokens. Other columns pass
    unchanged, and a column already named ``out`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        config = f.read()
    # The vocabulary is a file of fixed size, so its broadcast doesn't grow.
    shared = docs.sparkSession.sparkContext.broadcast((config, whole_tokens(Tokenizer.from_str(config))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(*shared.value)
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(out, n_tokens(F.col(text)))
