"""Byte-pair encoding and decoding of whole texts, split at forced token boundaries.

A token can only span two neighbouring bytes if that byte pair occurs inside some token of
the vocabulary. Every other pair is a certain boundary: the text can be cut there, the
fragments encoded on their own and the ids concatenated, with the same result as encoding
the whole text. A text of any length, with or without spaces, so becomes fragments of
bounded size, and the merging of bytes never runs over more than one of them.

Token ids travel as binary columns of little-endian unsigned 32-bit integers, which Spark
can hash, measure and store without Python.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are cut at the first forced boundary after every so many bytes.
FRAGMENT_BYTES = 256

# How byte-level tokenizers of this family split text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space: ASCII codes, and code points beyond ASCII.
ASCII_SPACES = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE_BYTES = [bytes([c]) for c in ASCII_SPACES] + [chr(c).encode() for c in WIDE_SPACES]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job is built and shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentEncoder:
    """Encodes and decodes with one byte-level BPE tokenizer, fragment by fragment."""

    def __init__(self, spec: str):
        import tiktoken

        model = json.loads(spec)
        byte_of = _byte_of_symbol()
        added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in model["model"]["vocab"].items()
            if token not in added
        }
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
        order = [model["model"]["vocab"][m.replace(" ", "")] for m in merges]
        if order != sorted(order) or model.get("normalizer"):
            raise ValueError("expected a byte-level BPE whose ids follow its merges, without normalizer")
        self.tokenizer = tiktoken.Encoding(
            "fragments", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )
        pieces = {number: token for token, number in ranks.items()}
        pieces.update((number, token.encode()) for token, number in added.items())
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.free = self._free_pairs()
        self.wide_ends = np.zeros(65536, bool)
        self.wide_ends[[int.from_bytes(s[-2:], "big") for s in SPACE_BYTES if len(s) > 1]] = True

    def _free_pairs(self) -> np.ndarray:
        """Flat 256 x 256 table: may the text be cut between these two bytes?

        Besides pairs inside tokens, three kinds of pairs are kept together because the
        tokenizer's word splitting looks across them: bytes of one character, white space
        before anything, and anything before an apostrophe.
        """
        free = np.ones((256, 256), bool)
        for piece in self.pieces:
            codes = np.frombuffer(piece, np.uint8)
            free[codes[:-1], codes[1:]] = False
        free[:, 0x80:0xC0] = False
        free[:, ord("'")] = False
        free[ASCII_SPACES, :] = False
        return free.ravel()

    def fragments(self, data: bytes, size: int = FRAGMENT_BYTES) -> list[bytes]:
        """``data`` (UTF-8) cut at the first forced boundary after every ``size`` bytes."""
        if len(data) < 3:
            return [data]
        codes = np.frombuffer(data, np.uint8)
        pairs = codes[:-1].astype(np.uint16) * np.uint16(256) + codes[1:]
        forced = np.flatnonzero(self.free[pairs]) + 1
        forced = forced[~self.wide_ends[pairs[np.maximum(forced - 2, 0)]]]
        after = np.searchsorted(forced, np.arange(size, len(data), size))
        cuts = np.unique(forced[after[after < len(forced)]]).tolist()
        return [data[i:j] for i, j in zip([0, *cuts], [*cuts, len(data)])]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = [part.decode() for part in self.fragments(text.encode())]
        ids = [self.tokenizer.encode_to_numpy(part, allowed_special="all") for part in parts]
        return b"".join(i.astype("<u4", copy=False).tobytes() for i in ids)

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, numbers)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> FragmentEncoder:
    """One encoder per tokenizer and Python worker, kept between tasks."""
    return FragmentEncoder(spec)


def encode_text(text: Column, spec: str) -> Column:
    """Binary column of token ids of the whole text; a null text has no ids.

    ``spec`` is the tokenizer file's text, see ``read_tokenizer``.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        one = encoder(spec).encode
        return pa.array([one(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column, spec: str) -> Column:
    """Text of a binary column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        one = encoder(spec).decode
        return pa.array([one(r.as_py() or b"") for r in rows], pa.string())

    return decode(ids)
