"""Removal of repeated passages: every window of words is hashed and counted.

A window is a fixed number of consecutive words. Windows are hashed with a rolling
(Rabin-Karp) polynomial modulo 2**64. A window of a document is repeated when the same
window also starts in a document with a smaller id; overlapping repeated windows merge
into maximal intervals, whose words are removed.

A corpus has nearly as many windows as words, so they travel packed: a task sorts the
windows of a stretch of documents, keeps each window once with the smallest id that has
it, and sends them in one binary row for each share of the hash range. Sorted hashes are
stored as differences, split into byte planes, which shuffle compression shrinks well. A
passage that very many documents share so costs one entry per stretch, not per document.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# Windows that a task sorts at a time.
STRETCH_WINDOWS = 2_000_000
# An odd number, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII spaces, tabs and line breaks, as UTF-8; null has none."""
    return (text or "").encode().split()


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, exponents 0 to size - 1."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
        for b in (BASE, inverse)
    )


def run_hasher(words: list[bytes]) -> Callable[..., np.ndarray]:
    """A function of (starts, ends), index arrays or slices, that hashes runs of ``words``: the sum of hash times BASE**place.

    Running sums of all words give each run by one subtraction, which is then shifted so that
    equal runs have equal hashes wherever they start.
    """
    up, down = _powers(1 << max(12, len(words).bit_length()))
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) * up[: len(words)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def hash_of(starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = (sums[ends] - sums[starts]) * down[starts]
        hashes ^= hashes >> np.uint64(32)
        return hashes * np.uint64(BASE)

    return hash_of


def window_hashes(words: list[bytes], size: int = WINDOW_WORDS) -> np.ndarray:
    """Polynomial hash of every window of ``size`` words, in order."""
    many = len(words) - size + 1
    if many <= 0:
        return np.empty(0, np.uint64)
    return run_hasher(words)(slice(0, many), slice(size, None))


def _planes(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


_PACKED = pa.schema([("share", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary())])


def _home(number: int, homes: int) -> int:
    """The task that cleans a document; the same as the ``crc32`` of its id in SQL."""
    return zlib.crc32(str(number).encode()) % homes


def _by_home(owners: np.ndarray, hashes: np.ndarray, homes: int) -> pa.Table:
    """One row per home with the repeated windows of its documents."""
    documents, places = np.unique(owners, return_inverse=True)
    home = np.array([_home(d, homes) for d in documents.tolist()], np.int64)[places]
    order = np.argsort(home, kind="stable")
    home, owners, hashes = home[order], owners[order], hashes[order]
    cuts = np.flatnonzero(np.diff(home)) + 1
    parts = list(zip(np.split(owners, cuts), np.split(hashes, cuts))) if len(home) else []
    return pa.table(
        {
            "home": pa.array(home[np.r_[0, cuts]] if len(home) else [], pa.int32()),
            "owners": pa.array([_planes(o) for o, _ in parts], pa.binary()),
            "hashes": pa.array([_planes(h) for _, h in parts], pa.binary()),
        }
    )


def _smallest(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash; also which entries start a hash, and which have a smaller owner."""
    order = np.argsort(owners, kind="stable")
    order = order[np.argsort(hashes[order], kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = owners[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return hashes, owners, new, owners != first


def _pack_stretch(ids: list[int], found: list[np.ndarray], shares: int, turn: int) -> pa.RecordBatch:
    """One row per share of the hash range, and one of the repeats within the stretch.

    The latter only have to reach their documents, so their share numbers lie above the
    hash range and take turns.
    """
    owners = np.repeat(np.array(ids, np.int64), [len(f) for f in found])
    hashes, owners, new, later = _smallest(np.concatenate(found), owners)
    rows = [(shares + turn % shares, hashes[later], owners[later])]
    hashes, owners = hashes[new], owners[new]
    width = (1 << 64) // shares + 1
    cuts = np.searchsorted(hashes, np.array([i * width for i in range(1, shares)], np.uint64))
    rows += zip(range(shares), np.split(hashes, cuts), np.split(owners, cuts))
    packed = [(s, _planes(np.diff(h, prepend=np.uint64(0))), _planes(o)) for s, h, o in rows if len(h)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), _PACKED.types)], schema=_PACKED)


def repeated_windows(docs: DataFrame, homes: int, size: int = WINDOW_WORDS) -> DataFrame:
    """(home, owners, hashes): windows that also start in a document with a smaller id.

    ``docs`` has the columns id (long) and text. Entries are packed by home, the task that
    will clean their documents, so there are no rows per document.
    """
    shares = 2 * homes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held, turn = [], [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                hashes = window_hashes(text_words(text.as_py()), size)
                if len(hashes):
                    ids.append(number)
                    found.append(hashes)
                    held += len(hashes)
                if held >= STRETCH_WINDOWS:
                    yield _pack_stretch(ids, found, shares, turn)
                    ids, found, held, turn = [], [], 0, turn + 1
        if found:
            yield _pack_stretch(ids, found, shares, turn)

    def compare(packed: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [np.cumsum(_from_planes(h), dtype=np.uint64) for h in packed.column("hashes").to_pylist()]
        )
        owners = np.concatenate([_from_planes(o) for o in packed.column("owners").to_pylist()]).view(np.int64)
        if packed.column("share")[0].as_py() < shares:
            hashes, owners, _, later = _smallest(hashes, owners)
            hashes, owners = hashes[later], owners[later]
        return _by_home(owners, hashes, homes)

    packed = docs.where(F.col("id").isNotNull()).mapInArrow(pack, "share int, hashes binary, owners binary")
    return packed.groupBy("share").applyInArrow(compare, "home int, owners binary, hashes binary")


def removal_mask(hashes: np.ndarray, repeated: np.ndarray, many: int, size: int = WINDOW_WORDS) -> np.ndarray:
    """Which of ``many`` words lie in a repeated window: overlapping windows merged."""
    starts = np.flatnonzero(np.isin(hashes, repeated))
    edges = np.zeros(many + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated(
    docs: DataFrame, size: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the texts as given. Returns the id column, ``n_words``,
    ``n_removed`` and ``kept_text``, the words left, joined by single spaces.

    The id must be an integer. Rows with equal ids do not repeat each other; rows without
    an id are kept whole and nothing is removed on their account. Null texts have no
    words. Other columns are ignored, and an empty table gives no rows.
    """
    homes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    replies = repeated_windows(source, homes, size)
    home = F.coalesce(F.crc32(F.col("id").cast("string")) % homes, F.lit(0)).cast("int")
    sent = source.select(home.alias("home"), "id", "text").unionByName(replies, allowMissingColumns=True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, hashes, known = [], [], None
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("id", "text", "owners", "hashes"))
            for number, text, some_owners, some_hashes in zip(*columns):
                if some_owners.is_valid:  # these come first
                    owners.append(_from_planes(some_owners.as_py()))
                    hashes.append(_from_planes(some_hashes.as_py()))
                    continue
                if known is None:
                    known = np.concatenate([*owners, np.empty(0, np.uint64)]).view(np.int64)
                    order = np.argsort(known)
                    known = known[order]
                    repeated = np.concatenate([*hashes, np.empty(0, np.uint64)])[order]
                    owners, hashes = [], []
                number, words = number.as_py(), text_words(text.as_py())
                low, high = np.searchsorted(known, [number, number + 1]) if number is not None else (0, 0)
                kept = words
                if low < high:
                    mask = removal_mask(window_hashes(words, size), repeated[low:high], len(words), size)
                    kept = [w for w, gone in zip(words, mask.tolist()) if not gone]
                rows.append((number, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "n_removed", "kept_text"])

    return (
        sent.repartitionById(homes, "home").sortWithinPartitions(F.col("owners").isNull())
        .mapInArrow(clean, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )
