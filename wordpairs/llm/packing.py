"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Packing is planned over the histogram of piece lengths, not over documents: there are at
most ``capacity`` different lengths, so the plan stays small however many documents there
are, and it equals best-fit decreasing on the documents themselves. The plan hands out
slots by length and rank; every piece then finds its own slot from its rank among the
pieces of its length, so no step sees all documents in one place.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wordpairs.llm.batches import portions
from wordpairs.llm.bpe import encoder
from wordpairs.llm.stored import stored

# Ranks within one length stay below this, so (length, rank) fits one 64-bit key.
RANK_SPAN = 1 << 44


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` (pieces per length).

    Returns rows (key, per_sequence, first_sequence, offset), sorted by key, where key is
    ``length * RANK_SPAN + first rank``. Pieces from that rank on fill consecutive
    sequences, ``per_sequence`` in each, side by side from ``offset``.
    """
    rows, opened = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs (first sequence, how many)
    rooms: list[int] = []  # the keys of free, ascending

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                bisect.insort(rooms, room)
            free.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                many = -(-left // (capacity // length))
                put(capacity, opened, many)
                opened += many
                continue
            room = rooms[at]
            first, many = free[room].pop()
            if not free[room]:
                del free[room]
                rooms.pop(at)
            each = min(room // length, left)
            used = min(many, left // each)
            rows.append((length * RANK_SPAN + rank, each, first, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, many - used)
            rank += each * used
            left -= each * used
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(docs: DataFrame, id_column: str, text_column: str, spec: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenized pieces, numbered by length within the task that made them."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType(
        [
            source.schema["id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.LongType()),
        ]
    )
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in portions(batches):
            origin, rows = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder(spec).encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    length = stop - start
                    origin.append(row)
                    rows.append((piece, start, length, ids[4 * start : 4 * stop], part, places[length]))
                    places[length] += 1
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            owners = batch.column("id").take(pa.array(origin, pa.int32()))
            yield pa.RecordBatch.from_arrays([owners, *arrays], schema.names)

    return source.mapInArrow(cut, schema)


def pack(
    docs: DataFrame, spec: str, capacity: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack it into sequences.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from 0).

    Only documents longer than ``capacity`` are cut; their first piece takes the remainder
    and the others are full. A null or empty text is the single end id. Repeated rows and
    null ids are packed like any other row, other columns are ignored, and an empty table
    gives no pieces.
    """
    pieces = stored(_pieces(docs, id_column, text_column, spec, capacity, end_id), "packing-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        counts.withColumn("base", F.coalesce(F.sum("many").over(earlier), F.lit(0))), "packing-ranks"
    )
    # One row per length, so at most ``capacity`` rows reach the driver.
    histogram = {r.length: r.many for r in bases.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = plan_slots(histogram, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        key = length * RANK_SPAN + rank
        start, each, first, offset = plan[np.searchsorted(plan[:, 0], key, "right") - 1].T
        sequence, place = np.divmod(key - start, each)
        return pa.StructArray.from_arrays(
            [pa.array(first + sequence), pa.array(offset + place * length)], ["sequence_id", "offset"]
        )

    placed = pieces.join(bases.select("length", "part", "base"), ["length", "part"])
    return placed.withColumn("slot", slot("length", F.col("base") + F.col("place"))).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids", "slot.sequence_id", "slot.offset"
    )
