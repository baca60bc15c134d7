"""Near-duplicate texts by improved consistent weighted sampling, banded and verified.

A text is the weighted set of its word shingles (runs of five words). A shingle weighs its
frequency in the text times its inverse document frequency, so passages that a good part
of the corpus shares count for little. Documents are counted once per group of near copies,
so that a text weighs the same however often it was copied. Consistent weighted sampling draws from each set so
that two sets draw the same shingle with a probability equal to their weighted Jaccard
similarity. Texts that agree in a whole band of draws become candidates, and candidates
are kept only if their weighted Jaccard similarity, computed from the texts, is high
enough. Texts with the same words are grouped first and take part once.

Candidates are compared in two steps. First each text meets two texts of its band, which
links most groups at little cost. Then the texts of a band that are still in different
classes are all compared with each other, in blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.batches import portions
from wordpairs.llm.components import components
from wordpairs.llm.stored import stored
from wordpairs.llm.substrings import run_hasher, text_words, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, ten bands of three draws miss one pair in 1,300.
BANDS, DRAWS = 10, 3

# Document frequencies are kept in a count-min sketch of fixed size. Its error is below
# one percent of the documents, so frequencies under that share all count as that share.
SKETCH_ROWS, SKETCH_SLOTS = 2, 1 << 18
SKETCH_BLOCK = 2048
RARE_SHARE = 0.01
LEAST_WEIGHT = 0.05

# Shingles of an outline, which estimates the similarity of unweighted sets to about 0.035.
OUTLINE_BITS = 7

# Texts of a block, and columns of the table that a pair of blocks is compared in at a time.
BLOCK_TEXTS = 256
COMPARE_COLUMNS = 4096

# Hash bits that choose the random numbers of a draw, and shingles sampled at a time.
TABLE_BITS = 16
SAMPLE_ROWS = 1 << 15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, and how often each occurs.

    A text of fewer than five words is one shingle; without words it has none.
    """
    words = text_words(text)
    hashes = window_hashes(words, min(SHINGLE_WORDS, len(words))) if words else np.empty(0, np.uint64)
    return np.unique(hashes, return_counts=True)


def outlines_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(words, outlines) of texts that all have words, given as lists of them.

    ``words`` holds one hash of all words of each text. An outline is the smallest shingle
    hash of each of 128 equal ranges; an empty range takes the next one's. Two texts agree at
    a place with a probability equal to the Jaccard similarity of their shingles. All texts
    are worked on as one run of words, in which shingles across two texts are passed over.
    """
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    hash_of = run_hasher([word for words in texts for word in words])
    whole = hash_of(ends - sizes, ends)
    # A text of fewer than five words is one shingle.
    many = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    rows = np.repeat(np.arange(len(texts)), many)
    starts = np.arange(len(rows)) + np.repeat(ends - sizes - np.cumsum(many) + many, many)
    hashes = hash_of(starts, np.minimum(starts + SHINGLE_WORDS, ends[rows]))
    ranges = 1 << OUTLINE_BITS
    least = np.full(len(texts) * ranges, np.iinfo(np.uint64).max)
    np.minimum.at(least, (rows << OUTLINE_BITS) + (hashes >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64), hashes)
    least = least.reshape(-1, ranges)
    # The place of the next filled range, in a circle.
    places = np.where(least != np.iinfo(np.uint64).max, np.arange(ranges), 2 * ranges)
    twice = np.concatenate([places, places + ranges], axis=1)
    following = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :ranges] % ranges
    return whole, np.take_along_axis(least, following, axis=1)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Place of each shingle in each row of the sketch, as one flat index."""
    mixed = hashes * _MIX
    shift = np.uint64(64 - 18)
    return np.stack([mixed >> shift, ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> shift) + np.uint64(SKETCH_SLOTS)]).astype(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count-min sketch over the distinct shingles of every text: SKETCH_ROWS x SKETCH_SLOTS.

    Each task adds up its own texts; the parts are then summed block by block.
    """
    blocks = SKETCH_ROWS * SKETCH_SLOTS // SKETCH_BLOCK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_ROWS * SKETCH_SLOTS, np.int64)
        waiting, held = [], 0
        for batch in portions(batches):
            for text in batch.column(0):
                slots = _slots(shingles(text.as_py())[0]).ravel()
                waiting.append(slots)
                held += len(slots)
                if held > 1 << 20:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        lane = TaskContext.get().partitionId() // 256
        data = [part.astype("<i8").tobytes() for part in total.reshape(blocks, -1)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(blocks), pa.int32()), "lane": pa.array([lane] * blocks, pa.int32()), "counts": pa.array(data)})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in parts.column("counts").to_pylist())
        return parts.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()]))

    schema = "block int, lane int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).groupBy("block", "lane").applyInArrow(add, schema)
    rows = sums.groupBy("block").applyInArrow(add, schema).collect()  # of fixed size
    result = np.zeros((blocks, SKETCH_BLOCK), np.int64)
    for row in rows:
        result[row.block] = np.frombuffer(row.counts, "<i8")
    return result.ravel()


class Weights:
    """Weighted shingles of a text, given the corpus's document frequencies."""

    def __init__(self, frequencies: np.ndarray, documents: int):
        share = np.clip(frequencies / max(documents, 1), RARE_SHARE, 1)
        self.factors = np.maximum(np.log(share) / np.log(RARE_SHARE), LEAST_WEIGHT).astype(np.float32)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingles(text)
        return hashes, counts * self.factor(hashes)

    def factor(self, hashes: np.ndarray) -> np.ndarray:
        # The smallest count is the closest, so the largest factor is the right one.
        return self.factors[_slots(hashes)].max(axis=0)

    def similarity(self, one: str, other: str) -> float:
        """Weighted Jaccard similarity: sum of smaller weights over sum of larger ones."""
        (a, wa), (b, wb) = self.of(one), self.of(other)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.minimum(wa[i], wb[j]).sum()
        total = wa.sum() + wb.sum() - shared
        return float(shared / total) if total else 0.0

    def similarities(self, texts: list[str]) -> np.ndarray:
        """Weighted Jaccard similarity of every two texts, which all have words."""
        found = [shingles(text) for text in texts]
        hashes, counts = (np.concatenate(part) for part in zip(*found))
        rows = np.repeat(np.repeat(np.arange(len(texts)), [len(h) for h, _ in found]), counts)
        # A shingle's n-th occurrence is an element of its own, so that sets of elements
        # share as much as the smaller counts say.
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        elements = np.repeat(hashes, counts) + nth.astype(np.uint64) * _MIX
        weights = np.repeat(self.factor(hashes), counts).astype(float)
        sizes = np.bincount(rows, weights, len(texts))
        _, columns, held = np.unique(elements, return_inverse=True, return_counts=True)
        common = held[columns] > 1
        rows, weights = rows[common], weights[common]
        _, columns = np.unique(columns[common], return_inverse=True)
        order = np.argsort(columns, kind="stable")
        rows, weights, columns = rows[order], weights[order], columns[order]
        shared = np.zeros((len(texts), len(texts)))
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COMPARE_COLUMNS):
            part = slice(*np.searchsorted(columns, [first, first + COMPARE_COLUMNS]))
            table = np.zeros((len(texts), COMPARE_COLUMNS), np.float32)
            table[rows[part], columns[part] - first] = np.sqrt(weights[part])
            shared += table @ table.T
        np.fill_diagonal(shared, sizes)
        return shared / (sizes[:, None] + sizes[None, :] - shared)


@functools.lru_cache(maxsize=1)
def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """r, log c and beta of the sampling scheme, and the cost of weight 1, for every draw and hash value."""
    rng = np.random.default_rng(11)
    shape = (BANDS * DRAWS, 1 << TABLE_BITS)
    r, c = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape)
    r, log_c, beta = r.astype(np.float32), np.log(c).astype(np.float32), rng.random(shape, np.float32)
    return r, log_c, beta, log_c - r * (1 - beta)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit sample per draw from a non-empty weighted set.

    Most shingles are rare and occur once, so they weigh 1. Their level is 0 and their cost
    stands in a table; the other shingles are worked out one by one.
    """
    r, log_c, beta, unit_cost = _random_tables()
    best = np.full(len(r), np.inf, np.float32)
    chosen = np.zeros(len(r), np.uint64)
    spread = _MIX * (2 * np.arange(1, len(r) + 1, dtype=np.uint64) + np.uint64(1))
    draws = np.arange(len(r))
    for start in range(0, len(hashes), SAMPLE_ROWS):
        part = hashes[start : start + SAMPLE_ROWS]
        at = (part[None, :] * spread[:, None] >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        at += draws[:, None] << TABLE_BITS
        cost = unit_cost.take(at)
        level = np.zeros(len(r), np.int64)
        others = np.flatnonzero(weights[start : start + SAMPLE_ROWS] != 1)
        if len(others):
            places = at[:, others]
            own_r, shift = r.take(places), beta.take(places)
            levels = np.floor(np.log(weights[start + others]).astype(np.float32) / own_r + shift)
            cost[:, others] = log_c.take(places) - own_r * (levels - shift + 1)
        first = cost.argmin(axis=1)
        if len(others):
            near = np.minimum(np.searchsorted(others, first), len(others) - 1)
            level = np.where(others[near] == first, levels[draws, near], 0).astype(np.int64)
        better = cost[draws, first] < best
        best = np.where(better, cost[draws, first], best)
        chosen = np.where(better, (part[first] ^ level.view(np.uint64)) * _MIX, chosen)
    return chosen


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band of draws; the last axis of ``samples`` holds all draws of a set."""
    samples = samples.reshape(*samples.shape[:-1], BANDS, DRAWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for draw in range(DRAWS):
        keys = (keys ^ samples[..., draw]) * _MIX
        keys = keys ^ keys >> np.uint64(31)
    return keys.view(np.int64)


def _centers(keys: DataFrame) -> DataFrame:
    """(key, first, last) of every key that more than one id has."""
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return stored(shared.where("first < last"), "near-centers")


def _star_pairs(banded: DataFrame) -> DataFrame:
    """(id, center): every text with the texts of smallest and largest id that share a key."""
    return stored(
        banded.join(_centers(banded), "key")
        .select("id", F.explode(F.array("first", "last")).alias("center"))
        .where("id <> center")
        .select(F.greatest("id", "center").alias("id"), F.least("id", "center").alias("center"))
        .distinct(),
        "near-pairs",
    )


def _outlines(source: DataFrame) -> DataFrame:
    """(id, words, bands, outline) of every text with words; ``words`` is a hash of them all."""
    schema = "id long, words long, bands array<long>, outline binary"

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            split = [text_words(text) for text in batch.column("text").to_pylist()]
            rows = [i for i, words in enumerate(split) if words]
            if not rows:
                continue
            whole, places = outlines_of([split[i] for i in rows])
            # Draws of a band lie apart, as neighbours in a short text are often equal.
            apart = places[:, : 4 * BANDS * DRAWS : 4].reshape(-1, DRAWS, BANDS).transpose(0, 2, 1)
            bands = band_keys(apart.reshape(len(rows), -1))
            offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)), pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1))),
                    pa.array([row.tobytes() for row in places.astype("<u2")], pa.binary()),
                ],
                names=["id", "words", "bands", "outline"],
            )

    # An id that several rows repeat is one text.
    return stored(source.mapInArrow(draw, schema).dropDuplicates(["id"]), "near-outlines")


def _copies(outlines: DataFrame) -> DataFrame:
    """(id, center) of every text with the same words as that of a smaller id."""
    words = outlines.select("id", F.col("words").alias("key"))
    return stored(
        words.join(_centers(words), "key").where("id <> first").select("id", F.col("first").alias("center")),
        "near-copies",
    )


def _outline_links(outlines: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links between texts whose outlines are alike; all shingles weigh the same there."""

    @F.arrow_udf("double")
    def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
        sides = (np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(len(side), -1) for side in (one, other))
        return pa.array(np.equal(*sides).mean(axis=1))

    single = outlines.join(copies, "id", "left_anti")
    pairs = _star_pairs(single.select("id", F.explode("bands").alias("key")))
    own = outlines.select("id", "outline")
    both = pairs.join(own, "id").join(own.toDF("center", "other"), "center")
    near = both.select("id", "center", agreement("outline", "other").alias("alike")).where(F.col("alike") >= similarity)
    return near.select(F.col("id").alias("a"), F.col("center").alias("b"))


def outline_classes(source: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id): texts alike by their outlines alone, for counting texts once.

    This takes one pass over the texts (columns id and text) and compares 256 bytes for each.
    The similarity is an estimate, good to about 0.035, in which all shingles weigh the same;
    ``near_duplicates`` decides by the texts themselves. Texts without a like are left out.
    """
    outlines = _outlines(source)
    copies = _copies(outlines)
    links = _outline_links(outlines, copies, similarity).union(copies.select("id", "center"))
    return components(links).toDF("id", "class_id")


def _repeats(outlines: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """Ids of the texts whose group of copies and near copies holds a smaller id."""
    groups = components(_outline_links(outlines, copies, similarity))
    return stored(copies.select("id").union(groups.where("id <> component").select("id")).distinct(), "near-repeats")


def _links_between_classes(
    banded: DataFrame, classes: DataFrame, texts: DataFrame, weights: Weights, similarity: float
) -> DataFrame:
    """(a, b): links that join all near texts of a key which are in different classes.

    The texts of a key outside its largest class are dealt into blocks, and each of these
    is compared with every other block of the key. The largest class is not compared with
    itself, so a text beside a large class costs one comparison per text of the class.
    """
    placed = banded.join(classes.toDF("id", "class"), "id", "left").withColumn("class", F.coalesce("class", "id"))
    placed = stored(placed, "near-placed")
    # Up to three texts have all met in the first step.
    mixed = (
        placed.groupBy("key", "class").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
        .where("n > 3 and most < n")
        .select("key", "main", F.ceil((F.col("n") - F.col("most")) / BLOCK_TEXTS).alias("blocks"),
                F.ceil(F.col("most") / BLOCK_TEXTS).alias("main_blocks"))
    )
    inside = F.col("class") == F.col("main")
    spread = F.xxhash64("id", "key")
    dealt = (
        placed.join(stored(mixed, "near-mixed"), "key")
        .withColumn("block", F.when(inside, F.col("blocks") + F.pmod(spread, "main_blocks")).otherwise(F.pmod(spread, "blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1 + F.when(inside, 0).otherwise(F.col("main_blocks")))))
        .where("block <> other")
        .select("id", "class", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("job"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, own = (rows.column(c).to_numpy() for c in ("id", "class"))
        roots = ids
        if (own != own[0]).any():
            near = weights.similarities(rows.column("text").to_pylist()) >= similarity
            near &= own[:, None] != own[None, :]
            while True:
                lower = np.minimum(np.where(near, roots[None, :], roots[:, None]).min(axis=1), roots)
                if (lower == roots).all():
                    break
                roots = lower
        some = roots != ids
        return pa.table({"a": ids[some], "b": roots[some]})

    both = dealt.join(texts.hint("merge"), "id").select("job", "id", "class", "text")
    return stored(both.groupBy("job").applyInArrow(compare, "a long, b long"), "near-late-links")


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, class_id) of every text that has a near duplicate; class_id is the smallest id.

    Classes are connected over links. Texts with the same words are linked; other texts
    are linked when they agree in a band and their weighted Jaccard similarity is at least
    ``similarity``. Every two texts of a band are compared unless they are in one class
    already.

    Texts without words, null texts and rows without an id have no duplicates. Rows that
    repeat an id count as one document. The id must be an integer.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "id is not null and text is not null"
    )
    outlines = _outlines(source)
    copies = _copies(outlines)
    repeats = _repeats(outlines, copies, similarity)
    groups = outlines.join(repeats, "id", "left_anti").count()
    weights = Weights(document_frequencies(source.join(repeats, "id", "left_anti")), groups)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                hashes, weighted = weights.of(text)
                if len(hashes):
                    rows.append((number, band_keys(weighted_samples(hashes, weighted)).tolist()))
            columns = zip(*rows) if rows else [[]] * 2
            types = [pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "bands"])

    signed = stored(source.mapInArrow(sign, "id long, bands array<long>"), "near-signatures")
    banded = signed.join(copies, "id", "left_anti").select("id", F.explode("bands").alias("key"))
    pairs = _star_pairs(banded)
    needed = pairs.select("id").union(pairs.select(F.col("center").alias("id"))).distinct()
    # Candidates grow with the corpus: plan their joins as shuffles at every size.
    texts = stored(source.join(needed.hint("merge"), "id", "left_semi"), "near-texts")

    @F.arrow_udf("double")
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([weights.similarity(a.as_py(), b.as_py()) for a, b in zip(one, other)], pa.float64())

    others = texts.select(F.col("id").alias("center"), F.col("text").alias("other"))
    both = pairs.join(texts.hint("merge"), "id").join(others.hint("merge"), "center")
    near = both.select("id", "center", compare("text", "other").alias("alike")).where(F.col("alike") >= similarity)
    links = copies.union(near.select("id", "center")).toDF("a", "b")
    classes = components(links)
    late = _links_between_classes(banded, classes, texts, weights, similarity)
    if not late.isEmpty():
        classes = components(classes.toDF("a", "b").union(late))
    return classes.toDF(id_column, "class_id")
