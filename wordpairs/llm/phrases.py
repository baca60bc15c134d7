"""Frequent phrases and the strongest collocations among them, by Toivonen's mining.

A phrase is a run of words inside one piece of a text. Every part of a frequent phrase is
frequent too, so the frequent words are counted first and numbered, and longer phrases need
counting only where their parts are frequent. A sample of the texts is mined first and proposes
phrases. One pass over all texts then counts these and their negative border: every phrase that
occurs and whose two longest parts were proposed. If a phrase of the border turns out frequent,
the sample has missed it, and a further pass counts all that may extend it, at every length at
once, so nothing is left open. Whatever the sample holds, the result is the same; it only
decides whether that pass runs.

Phrases are counted as the numbers of their words, packed into a few integers. That is as small
as a hash but exact, and the words of a frequent phrase are looked up once, after counting.
Proposed phrases reach the tasks as a table of bits of fixed size, one for each hash. Two phrases
that share a bit make the tasks count more, never less.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.batches import portions
from wordpairs.llm.stored import stored
from wordpairs.operators.joins import skew_safe_lookup
from wordpairs.operators.ranking import top_k

MAX_WORDS = 5
MIN_COUNT = 100
# Share of the texts that is mined first.
SAMPLE_SHARE = 0.25
# Bits of the table of proposed phrases: 16 MB, whatever the corpus.
TABLE_BITS = 1 << 27
# Longest stretch of text that a task works on at a time, in bytes.
STRETCH_BYTES = 3_000_000

UNKNOWN_LANGUAGE = "und"
_PIECE_END = b"\n"
# Bytes as they count: A-Z in lower case, ends of pieces as line feeds, tabs as spaces.
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + _PIECE_END * 9 + b" "
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _stretches(data: bytes, size: int = STRETCH_BYTES) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes, each ending with a piece."""
    start = 0
    while start < len(data):
        end = data.rfind(_PIECE_END, start, start + size)
        if end <= start:
            end = data.find(_PIECE_END, start + size)
        end = len(data) if end < 0 else end + 1
        yield data[start:end]
        start = end


def _in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(8 * len(table) - 1)
    return (table[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _extended(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """The hashes of runs of words with one more word at the end."""
    return (hashes ^ hashes >> np.uint64(29)) * _MIX + word_hashes


class Vocabulary:
    """The frequent words of all languages, numbered from 1 in the order of their hashes."""

    def __init__(self, langs: list[str], words: list[str]):
        for self.salt in itertools.count():
            seeds = {lang: self.seed(lang) for lang in set(langs)}
            hashes = np.array([xxhash.xxh3_64_intdigest(w.encode(), seeds[l]) for l, w in zip(langs, words)], np.uint64)
            order = np.argsort(hashes)
            self.hashes = hashes[order]
            if (self.hashes[1:] != self.hashes[:-1]).all():
                break
        self.langs = pa.array(langs, pa.string()).take(pa.array(order))
        self.words = pa.array(words, pa.string()).take(pa.array(order))

    def seed(self, lang: str) -> int:
        return xxhash.xxh3_64_intdigest(lang.encode(), self.salt)

    def find(self, lang: str, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The numbers of ``words``; 0 for those that are not in the vocabulary."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = pa.array(at)
        same = pc.and_(
            pc.equal(self.words.take(places), pa.array(words, pa.binary()).cast(pa.string())),
            pc.equal(self.langs.take(places), lang),
        )
        return np.where(same.to_numpy(zero_copy_only=False), at + 1, 0)

    def packing(self) -> tuple[int, int]:
        """Bits of a word's number, and how many numbers fit into one integer."""
        bits = len(self.hashes).bit_length()
        return bits, 63 // bits

    def pack(self, numbers: np.ndarray, at: np.ndarray, size: int, columns: int) -> list[np.ndarray]:
        """The ``size`` numbers from each place of ``at`` on, packed into ``columns`` integers."""
        bits, each = self.packing()
        packed = [np.zeros(len(at), np.int64) for _ in range(columns)]
        for k in range(size):
            packed[k // each] |= numbers[at + k] << k % each * bits
        return packed

    def phrases(self, packed: list[np.ndarray]) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
        """Language, size, text and hash of each packed phrase."""
        bits, each = self.packing()
        columns, size, hashes = [], np.zeros(len(packed[0]), np.int32), None
        for k in range(len(packed) * each):
            numbers = packed[k // each] >> k % each * bits & (1 << bits) - 1
            there = numbers > 0
            columns.append(pa.array(numbers - 1, mask=~there))
            size += there
            word_hashes = self.hashes[numbers - 1]
            hashes = word_hashes if hashes is None else np.where(there, _extended(hashes, word_hashes), hashes)
        text = pc.binary_join_element_wise(*(self.words.take(c) for c in columns), " ", null_handling="skip")
        return self.langs.take(columns[0]), size, text, hashes


class Stretch:
    """The words of some folded text, with the hash of every run of words.

    With a vocabulary, ``known`` holds the number of each word in it.
    """

    def __init__(self, data: bytes, lang: str, vocabulary: Vocabulary | None = None):
        self.words = data.split()
        seen = _Numbers()
        self.numbers = np.fromiter(map(seen.__getitem__, self.words), np.int64, len(self.words))
        seed = vocabulary.seed(lang) if vocabulary else 0
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in seen), np.uint64, len(seen))
        self.word_hashes = hashes[self.numbers]
        if vocabulary:
            self.known = vocabulary.find(lang, list(seen), hashes)[self.numbers]
        raw = np.frombuffer(data, np.uint8)
        ends = raw == _PIECE_END[0]
        gaps = ends | (raw == 32)
        starts = ~gaps
        starts[1:] &= gaps[:-1]
        self.piece = np.cumsum(ends, dtype=np.int32)[starts]

    def runs(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, hashes, inside): for each place, the run of ``size`` words that starts there.

        ``inside`` is false where the run crosses the end of a piece.
        """
        hashes = self.word_hashes
        for size in range(1, min(max_words, len(self.words)) + 1):
            if size > 1:
                hashes = _extended(hashes[:-1], self.word_hashes[size - 1 :])
            yield size, hashes, self.piece[: len(hashes)] == self.piece[size - 1 :]

    def places(self, at: np.ndarray, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A place of each phrase of ``size`` words that starts at ``at``, and how often it does.

        Phrases are sorted by hash; where the words differ under one hash, a new row starts,
        so a phrase may come in several rows but no row mixes phrases.
        """
        order = at[np.argsort(hashes[at])]
        starts = np.ones(len(order), bool)
        starts[1:] = hashes[order[1:]] != hashes[order[:-1]]
        for k in range(size):
            words = self.numbers[order + k]
            starts[1:] |= words[1:] != words[:-1]
        first = np.flatnonzero(starts)
        return order[first], np.diff(np.append(first, len(order)))

    def distinct(self, at: np.ndarray, size: int, hashes: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The phrases of ``places`` as texts, and how often each starts there."""
        places, counts = self.places(at, size, hashes)
        return [b" ".join(self.words[i : i + size]).decode() for i in places.tolist()], counts


def _narrowed(runs: np.ndarray, hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``runs`` where they are in ``table`` as well."""
    found = runs.copy()
    found[runs] = _in_table(hashes[runs], table)
    return found


def runs_to_count(
    stretch: Stretch, table: np.ndarray, before: np.ndarray | None, max_words: int, ahead: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, hashes, places) of the proposed phrases of several words and their border.

    A phrase counts when its parts without the last and without the first word are in
    ``table``, but not when both were in the table ``before`` already. Words of the vocabulary
    are in every table. With ``ahead``, a part that is counted only now is taken for frequent
    as well.
    """
    possible = counted = None
    for size, hashes, inside in stretch.runs(max_words):
        if size == 1:
            possible = stretch.known > 0
            counted = possible & (before is not None)
            continue
        possible = inside & possible[:-1] & possible[1:]
        counted = inside & counted[:-1] & counted[1:]
        wanted = possible & ~counted
        yield size, hashes, np.flatnonzero(wanted)
        possible = _narrowed(possible, hashes, table)
        if ahead:
            possible |= wanted
        if before is not None:
            counted = _narrowed(counted, hashes, before)


def _merged(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same sums of ``n`` in fewer rows; about ``most`` rows are held at a time."""
    held, rows = [], 0

    def merge() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        keys = [name for name in table.column_names if name != "n"]
        summed = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return summed.rename_columns([*keys, "n"]).select(table.column_names).to_batches()

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > most:
            held = merge()
            rows = sum(part.num_rows for part in held)
            if rows > most // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from merge()


def _over_stretches(
    texts: DataFrame, vocabulary: Broadcast | None, work: Callable, schema: str, min_count: int
) -> DataFrame:
    """What ``work`` counts in the stretches of all texts, where ``min_count`` is reached.

    ``work`` takes pairs of a language and a Stretch. Rows that are equal in all columns but
    ``n`` add up.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Stretch]]:
        words = vocabulary.value if vocabulary else None
        for part in portions(batches):
            for lang in pc.unique(part["lang"]).to_pylist():
                mine = part["text"].filter(pc.equal(part["lang"], lang)).to_pylist()
                for data in _stretches("\n".join(mine).encode().translate(_FOLD)):
                    yield lang, Stretch(data, lang, words)

    counted = texts.mapInArrow(lambda batches: work(stretches(batches)), schema)
    sums = counted.groupBy(*[c for c in counted.columns if c != "n"]).agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") >= min_count)


def _frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, size, phrase, n) of the frequent words; size 0 holds the number of all words."""

    def counted(stretches) -> Iterator[pa.RecordBatch]:
        for lang, stretch in stretches:
            words, counts = stretch.distinct(np.arange(len(stretch.words)), 1, stretch.word_hashes)
            rows = len(words) + 1
            yield pa.record_batch(
                [
                    pa.repeat(pa.scalar(lang), rows),
                    pa.array(np.arange(rows) > 0).cast(pa.int32()),
                    pa.array(["", *words], pa.string()),
                    pa.array(np.append(len(stretch.words), counts), pa.int64()),
                ],
                names=["lang", "size", "phrase", "n"],
            )

    def work(stretches):
        return _merged(counted(stretches))

    frequent = _over_stretches(texts, None, work, "lang string, size int, phrase string, n long", min_count)
    return stored(frequent, "word-counts")


def _marked(phrases: DataFrame, table: np.ndarray) -> np.ndarray:
    """``table`` with the bits of ``phrases`` set; the bits are gathered in blocks of 4 KiB."""
    slot = F.col("hash").bitwiseAND(F.lit(8 * len(table) - 1)) + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    marked = table.copy()
    for row in blocks.toLocalIterator():
        block = np.frombuffer(bytes(row.bits), np.uint8)
        start = (row.block - 1) * len(block)
        marked[start : start + len(block)] |= block[: len(marked) - start]
    return marked


def _frequent_runs(
    texts: DataFrame,
    vocabulary: Broadcast,
    min_count: int,
    max_words: int,
    table: np.ndarray,
    before: np.ndarray | None,
    ahead: bool = False,
) -> DataFrame:
    """(lang, size, phrase, n, hash) of the phrases that ``runs_to_count`` names, where frequent.

    The tables hold few bits while a corpus is small, so they travel compressed.
    """
    sent = texts.sparkSession.sparkContext.broadcast([b"" if t is None else zlib.compress(t, 1) for t in (table, before)])
    packed = [f"words_{k}" for k in range(math.ceil(max_words / vocabulary.value.packing()[1]))]

    def work(stretches):
        now, earlier = (np.frombuffer(zlib.decompress(t), np.uint8) if t else None for t in sent.value)
        for _, stretch in stretches:
            for size, hashes, at in runs_to_count(stretch, now, earlier, max_words, ahead):
                places, counts = stretch.places(at, size, hashes)
                columns = vocabulary.value.pack(stretch.known, places, size, len(packed))
                yield pa.record_batch([*map(pa.array, columns), pa.array(counts)], names=[*packed, "n"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, size, phrase, hashes = vocabulary.value.phrases([batch[name].to_numpy() for name in packed])
            yield pa.record_batch(
                [lang, pa.array(size), phrase, batch["n"], pa.array(hashes.view(np.int64))],
                names=["lang", "size", "phrase", "n", "hash"],
            )

    schema = ", ".join(f"{name} long" for name in [*packed, "n"])
    counted = _over_stretches(texts, vocabulary, work, schema, min_count)
    frequent = stored(counted.mapInArrow(named, "lang string, size int, phrase string, n long, hash long"), "phrase-counts")
    sent.destroy()
    return frequent


def _proposed(sample: DataFrame, vocabulary: Broadcast, min_count: int, max_words: int, empty: np.ndarray) -> np.ndarray:
    """The table of the phrases that are frequent in a sample, found length by length."""
    table, before = empty, None
    for _ in range(max_words - 1):
        marked = _marked(_frequent_runs(sample, vocabulary, min_count, max_words, table, before), table)
        if np.array_equal(marked, table):
            break
        before, table = table, marked
    return table


def frequent_phrases(
    docs: DataFrame,
    text: Column,
    lang: Column,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    sample_share: float = SAMPLE_SHARE,
    table_bits: int = TABLE_BITS,
) -> DataFrame:
    """(lang, size, phrase, n): each phrase of up to ``max_words`` words seen ``min_count`` times.

    A-Z count as lower case. Pieces end at ``.,;:!?`` and line breaks; words are parted by
    spaces and tabs. The row of size 0 holds the number of all words of a language. Languages
    are counted apart, null as ``und``. Null and empty texts hold no words, repeated rows
    count each time, and an empty table gives no rows. ``table_bits`` is a power of two.
    """
    texts = docs.select(
        F.coalesce(lang.cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(text, F.lit("")).alias("text")
    )
    # In the sample, a phrase at the limit is seen about this often; three standard
    # deviations below, few phrases are missed.
    expected = sample_share * min_count
    enough = max(1, math.floor(expected - 3 * math.sqrt(expected)))
    empty = np.zeros(table_bits // 8, np.uint8)
    words = _frequent_words(texts, min_count)
    known = words.where("size = 1").select("lang", "phrase").toArrow()
    if not known.num_rows:
        return words
    vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(known["lang"].to_pylist(), known["phrase"].to_pylist()))
    # Phrases of the greatest length are never extended, so the sample need not propose any.
    proposed = _proposed(texts.sample(False, sample_share, seed=1), vocabulary, enough, max_words - 1, empty)
    passes = [_frequent_runs(texts, vocabulary, min_count, max_words, proposed, None)]
    extended = _marked(passes[0].where(F.col("size") < max_words), proposed)
    if not np.array_equal(extended, proposed):
        passes.append(_frequent_runs(texts, vocabulary, min_count, max_words, extended, proposed, ahead=True))
    vocabulary.destroy()
    for found in passes:
        words = words.unionByName(found.drop("hash"))
    return words


def _wide(count: Column) -> Column:
    return count.cast("decimal(16,0)")


def collocations(phrases: DataFrame, top: int = 2000, covered: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the strongest phrases of several words.

    ``phrases`` comes from ``frequent_phrases``. A phrase seen ``a`` times is cut in two at
    its weakest place: there 1000 * a * n / (l * r), rounded down, is smallest, ``l`` and
    ``r`` being the counts of the two parts and ``n`` all words of the language. Phrases of
    which ``covered`` percent or more stand inside one longer phrase are dropped. The first
    ``top`` of each language are kept, by score, then count, then phrase.
    """
    counts = phrases.where("size > 0").select("lang", "size", "phrase", F.col("n").alias("a"))
    several = counts.where("size > 1")

    cut = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")
    })
    for side, value in (("left", "l"), ("right", "r")):
        part = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("a").alias(value))
        cut = skew_safe_lookup(cut, part, ["lang", side], ["_lang", "_part"], ["phrase", "cut"])
    total = phrases.where("size = 0").select("lang", "n")
    cut = cut.join(total, "lang").withColumns({
        "above": _wide(F.col("a")) * _wide(F.col("n")) * F.lit(1000).cast("decimal(4,0)"),
        "below": _wide(F.col("l")) * _wide(F.col("r")),
    })
    weakest = cut.groupBy("lang", "phrase").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "cut", "a", "l", "r", "n")).alias("w")
    ).select("lang", "phrase", "w.*")

    # Every run of words inside a longer phrase, with the largest count of such a phrase.
    inner = several.where("size > 2").withColumn("words", F.split("phrase", " ")).select(
        "lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))
    )
    order = [-F.col("score"), -F.col("a"), F.col("phrase")]
    return top_k(kept, ["lang"], order, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
