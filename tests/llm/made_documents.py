"""Small tables made up for the tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

# Columns beyond the text carry names that the operators use for their own columns.
SCHEMA = "doc_id long, text string, id string, length string, key string, home string, source string"

WORDS = "river stone cloud market paper engine garden winter signal bridge copper letter".split()


def made_text(seed: int, words: int = 60) -> str:
    """Words drawn at random, so that different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and long texts, repeated rows and ids."""
    texts = [
        (1, made_text(1)), (2, None), (3, ""), (None, made_text(3)), (None, None), (4, " \n\t "),
        (5, made_text(5)), (5, made_text(5)), (6, made_text(1)), (7, "naïve café 東京 🙂\r\nlast line"),
        (8, made_text(8, 20_000)), (9, "x" * 50_000), (10, made_text(5)),
    ]
    return [(number, text, "a", None, "k", "h", "site" if (number or 0) % 2 else None) for number, text in texts]


def table(spark, rows: list[tuple]):
    """``rows`` of (doc_id, text), or of the whole schema, as a DataFrame."""
    whole = [row if len(row) > 2 else (*row, "a", None, "k", "h", "site") for row in rows]
    return spark.createDataFrame(whole, SCHEMA)
