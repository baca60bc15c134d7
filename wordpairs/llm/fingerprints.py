"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, lane by lane modulo a power of two. The order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector, without
reading the rest of the document.

A vector has two kinds of lanes. The exact lanes (64 bits each) are a cryptographic hash of
the paragraph, so equal sums mean equal multisets. The likeness lanes count the paragraph's
byte sequences with random signs; inner products of such counts estimate how much two
documents share, also when an edit changed part of a paragraph. They too have 64 bits each,
so that no text is long enough to overflow them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordpairs.llm.ordered import in_order_with_next

EXACT_LANES = 16
LIKENESS_LANES = 256
# Likeness is judged on sequences of this many bytes within a paragraph.
SEQUENCE_BYTES = 8
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint:
    """Sum of paragraph vectors; supports ``+`` and ``-``."""

    def __init__(self, exact: np.ndarray, counts: np.ndarray):
        self.exact, self.counts = exact, counts

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Fingerprint of the paragraphs (lines) of ``text``."""
        data = text.encode()
        digests = b"".join(
            hashlib.blake2b(p, digest_size=64, key=k).digest() for p in data.split(b"\n") for k in (b"a", b"b")
        )
        exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
        return cls(exact, cls._counts(data))

    @staticmethod
    def _counts(data: bytes) -> np.ndarray:
        # Zero bytes between paragraphs keep every sequence inside one of them.
        gap = bytes(SEQUENCE_BYTES - 1)
        padded = gap + data.replace(b"\n", gap)
        many = len(padded) - SEQUENCE_BYTES + 1
        total = np.zeros(LIKENESS_LANES, np.int64)
        for start in range(0, many, 1 << 20):
            size = min(1 << 20, many - start)
            sequences = np.ndarray(size, "<u8", padded, start, (1,))
            sequences = sequences[sequences >> np.uint64(56) != 0] * _SPREAD
            sequences ^= sequences >> np.uint64(32)
            lanes = (sequences * _SPREAD >> np.uint64(55)).astype(np.int64)
            signed = np.bincount(lanes, minlength=2 * LIKENESS_LANES)
            total += signed[:LIKENESS_LANES] - signed[LIKENESS_LANES:]
        return total

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.counts + other.counts)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.counts - other.counts)

    def __str__(self) -> str:
        return (self.exact.astype("<u8").tobytes() + self.counts.astype("<i8").tobytes()).hex()

    def likeness(self, other: Fingerprint) -> float:
        """0 (nothing shared) to 1 (the same paragraphs), from the fingerprints alone."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = self.counts.astype(float), other.counts.astype(float)
        size = a @ a + b @ b
        return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


def replace_tail(text: str, print_: Fingerprint, keep: int, tail: str) -> tuple[str, Fingerprint]:
    """``text[:keep] + tail`` and its fingerprint, touching only the changed paragraphs."""
    start = text.rfind("\n", 0, keep) + 1
    old, new = text[start:], text[start:keep] + tail
    return text[:keep] + tail, print_ - Fingerprint.of(old) + Fingerprint.of(new)


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document, and an edited copy that borrows from the next document.

    The edited copy ends in the first quarter's worth of the next document (in id order,
    the last is followed by the first) instead of its own last quarter. Its fingerprint is
    updated from the original's, not computed anew. Returns the id column, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited copy and to the next document, 0 to 1).

    Null texts count as empty. Null ids come first, and repeated ids follow each other in
    the order of their texts. Other columns are ignored; an empty table gives no rows.
    """
    source = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    names = ("id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    types = (None, T.LongType(), T.StringType(), T.StringType(), T.StringType(), T.DoubleType(), T.DoubleType())
    schema = T.StructType([T.StructField(n, t or source.schema["id"].dataType) for n, t in zip(names, types)])

    def compare(text: str, own: Fingerprint, after: str, following: Fingerprint) -> tuple:
        moved = len(text) // 4
        edited, changed = replace_tail(text, own, len(text) - moved, after[:moved])
        return (len(text), edited, str(own), str(changed), own.likeness(changed), own.likeness(following))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            ids, rows = [], []
            for number, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "borrowed"))):
                own = Fingerprint.of(text)
                if before:
                    ids.append(before[0])
                    rows.append(compare(before[1], before[2], text, own))
                before = None if borrowed else (number, text, own)
            arrow = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            columns = [ids, *(zip(*rows) if rows else [[]] * 6)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow)], list(names))

    return in_order_with_next(source, "id", "text").mapInArrow(run, schema).withColumnRenamed("id", id_column)
