"""License notices in running text, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a block matches a template when it
holds at least a given share of the template's distinct words (its containment). Words
are ranked by their frequency in the whole corpus, rarest first. A block that meets the
threshold must hold one of the first words of the template in that order (prefix filter),
must have enough distinct words (length filter), and both template and block must hold
enough words from the first shared one on, in that order (positional filter). Only blocks
that pass are compared, so common words such as "the" never make a candidate, and no match is
missed.

Templates are a small parameter; they travel to the tasks, and texts are not shuffled.
"""

from __future__ import annotations

import dataclasses
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a block, and from one block's start to the next: every stretch of at most
# BLOCK_WORDS - BLOCK_STEP + 1 words lies whole in some block.
BLOCK_WORDS = 32
BLOCK_STEP = 16


@dataclasses.dataclass(frozen=True)
class Template:
    """A notice to look for.

    With ``phrase`` set, the words must also stand next to each other, in order; every
    such place counts. Otherwise the share of words found in a block decides.
    """

    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", 1.0, phrase=True),
    Template("gpl", "general public license", 1.0, phrase=True),
    Template("reserved", "all rights reserved", 1.0, phrase=True),
)
# Customary short notices of common licenses.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "this work is licensed under the gnu general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 1.0),
)

# ASCII letters and digits and everything beyond ASCII make words; A-Z become lower case.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words of a whole text as UTF-8; null counts as empty."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class TemplateIndex:
    """Templates with their words in corpus order, and an index over their prefixes."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int]):
        self.templates = list(templates)
        self.words = [text_words(t.text) for t in templates]
        self.needed = []
        known = sorted({w for words in self.words for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.ranks = {word: rank for rank, word in enumerate(known)}
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words) in enumerate(zip(self.templates, self.words)):
            order = sorted(set(words), key=self.ranks.__getitem__)
            need = math.ceil(template.containment * len(order) - 1e-9)
            self.needed.append(need)
            for place, word in enumerate(order[: len(order) - need + 1]):
                self.prefixes[word].append((number, len(order) - place))

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(template, block) wherever the prefix and positional filters allow a match."""
        # The first word that a block shares with a template, and the template's words from it on.
        shared: dict[tuple[int, int], tuple[int, int]] = {}
        for place in [i for i, w in enumerate(words) if w in self.prefixes]:
            rank = self.ranks[words[place]]
            last = place // BLOCK_STEP
            first = max(0, -(-(place - BLOCK_WORDS + 1) // BLOCK_STEP))
            for number, left in self.prefixes[words[place]]:
                for block in range(first, last + 1):
                    shared[number, block] = min(shared.get((number, block), (rank, left)), (rank, left))
        held: dict[int, list[int]] = {}
        for (number, block), (rank, left) in shared.items():
            if block not in held:
                start = block * BLOCK_STEP
                held[block] = sorted({self.ranks[w] for w in words[start : start + BLOCK_WORDS] if w in self.ranks})
            if min(left, len(held[block]) - bisect_left(held[block], rank)) >= self.needed[number]:
                yield number, block

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """(label, first word, last word, containment, is a phrase) of every match."""
        found = set()
        for number, block in self.candidates(words):
            start = block * BLOCK_STEP
            held = words[start : start + BLOCK_WORDS]
            wanted = set(self.words[number])
            distinct = set(held)
            if len(distinct) < self.needed[number]:
                continue
            share = len(wanted & distinct) / len(wanted)
            if share < self.templates[number].containment - 1e-9:
                continue
            template, target = self.templates[number], self.words[number]
            if template.phrase:
                for i in range(len(held) - len(target) + 1):
                    if held[i : i + len(target)] == target:
                        found.add((template.label, start + i, start + i + len(target) - 1, 1.0, True))
            else:
                places = [start + i for i, w in enumerate(held) if w in wanted]
                found.add((template.label, places[0], places[-1], share, False))
        return sorted(found, key=lambda m: (m[1], m[2], m[0], m[4]))


def word_frequencies(docs: DataFrame, templates: Sequence[Template], text_column: str = "text") -> dict[bytes, int]:
    """How often each word of the templates occurs in all texts.

    Every task counts its own texts first, and the result has one row per template word.
    """
    wanted = {w for t in templates for w in text_words(t.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(wanted.__contains__, text_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": list(total), "many": list(total.values())}, pa.schema(
            [("word", pa.binary()), ("many", pa.int64())]))

    counts = docs.select(text_column).mapInArrow(count, "word binary, many long")
    return {bytes(r.word): r.total for r in counts.groupBy("word").agg(F.sum("many").alias("total")).collect()}


MATCHES_TYPE = (
    "n_words long, matches array<struct<label: string, first_word: long, last_word: long, "
    "containment: double, phrase: boolean>>"
)


def license_matches(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, text_column: str = "text"
) -> Column:
    """Column of a struct with the number of words and every match in the whole text.

    Counts the templates' words in ``docs`` when called. Words are numbered from 0. A null
    or empty text has no words and no matches; each row stands for itself, repeated or not.
    """
    frequency = word_frequencies(docs, templates, text_column)

    @F.arrow_udf(MATCHES_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        index = TemplateIndex(templates, frequency)
        names = ("label", "first_word", "last_word", "containment", "phrase")
        rows = []
        for text in texts:
            words = text_words(text.as_py())
            rows.append({"n_words": len(words), "matches": [dict(zip(names, m)) for m in index.matches(words)]})
        match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                           ("containment", pa.float64()), ("phrase", pa.bool_())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(match))]))

    return scan(F.col(text_column))
