"""Personal data in running text: fixed patterns, and a conditional random field.

Patterns find what is written in full: e-mail addresses, IPv4 addresses, payment card
numbers that pass their checksum and international phone numbers. A linear-chain
conditional random field over word shapes adds what the patterns leave, such as local phone
numbers or numbers run together with others. It is trained in a moment from a small labelled table and
decoded by the Viterbi algorithm, many runs of words at a time.

Only words with a digit or an "@" can be part of personal data of these kinds, so all other
words are fixed as outside. A chain falls apart at fixed words, which makes the runs
between them independent, and text without such words needs no decoding.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A small labelled table: invented sentences with the personal data in [kind ...] brackets.
EXAMPLES = (
    "write to [email ana.ruiz@example.org] or call later",
    "mail [email j_doe99@mail.example.com] and [email info@example.net] today",
    "contact: [email sales@shop.example], thank you",
    "the server at [ip 10.20.30.40] answered, [ip 192.0.2.17] did not",
    "login from [ip 203.0.113.9] failed 3 times in 2019",
    "paid with [card 4111111111111111] on 12.05.2020",
    "card [card 5500 0000 0000 0004] was charged 25.00 euros",
    "number [card 4000-1234-5678-9017] expires 11/27",
    "record 4539578763621487 and record 9807915762804490 are old",
    "parcel 1234567890123456 left on 3 may, parcel 7000000000000002 did not",
    "see 8812.1200450078123 or 6500123412341235.",
    "old card 4: [card 378282246310005]",
    "call [phone +1 (202) 555-0143] before 9",
    "phone [phone +49 30 1234567] or [phone +44 20 7946 0958]",
    "fax: [phone (030) 555-7788], room 12",
    "ring [phone (212) 555-0187] after 5",
    "our desk is [phone 555-0199] on weekdays",
    "dial [phone 202-555-0175] and ask for extension 42",
    "reach me on [phone +1 (303) 555-0100] [ip 198.51.100.7] now",
    "card [card 6011000990139424] [phone +1 (404) 555-0122] noted",
    "mail [email k.lee@example.org] [card 4012888888881881] received",
    "version 2.0 of 2007 has 1,024 pages",
    "under CC BY-NC 4.0. see section 3.2.1 for details",
    "the years 1999-2003 saw 35% growth",
    "order 20240117 with 12 parts, item 7734, was sent",
    "token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\" expired",
    "id 3f2b8c1d9e7a and commit 5a1c0ff were built in 2021",
    "chapter 12, verse 5-7, page 301.",
    "price 1.299,00 or $45.50 for 3 items",
    "at 10:45 on 2020-02-29 it was 21.5 degrees",
    "follow @example and #100days since 2015",
    "isbn 978-3-16-148410-0 in 2nd edition",
    "he scored 102 94 88 71 in 4 games",
    "results 3.5 4.25 5.125 6.0 were measured",
    "sum 1000000 2000000 3000000 in 2010",
)

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED_WORD = re.compile(r"[0-9@]\S*")

Span = tuple[int, int, str]


def _emails(text: str) -> list[Span]:
    """Around each "@": the longest run of allowed characters before it, a domain after it."""
    found, low = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            found.append((start, low, "email"))
        at = text.find("@", low)
    return found


def passes_checksum(digits: str) -> bool:
    """The Luhn checksum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything the patterns find, by start and kind."""
    found = _emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_checksum(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def word_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an "@", as (start, end) pairs."""
    runs: list[list[tuple[int, int]]] = []
    low = 0
    for m in MARKED_WORD.finditer(text):
        between = text[low : m.start()]
        start = low + len(between) - len(between.split()[-1]) if between and not between[-1].isspace() else m.start()
        if runs and text[low:start].isspace() and "\n" not in text[low:start]:
            runs[-1].append((start, m.end()))
        else:
            runs.append([(start, m.end())])
        low = m.end()
    return runs


def word_shape(word: str) -> str:
    """Letters become a, digits 9, and repeats collapse: "+1" is "+9", "mail7" is "a9"."""
    core = word.rstrip(".,;:!?*#$%&|\"'").lstrip("\"'")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", core))
    return "mixed" if "a9a9a" in shape or "9a9a9" in shape else shape


def _digits(word: str) -> str:
    """How many digits a word has and, for long numbers, whether their checksum holds."""
    digits = re.sub(r"[^0-9]", "", word)
    size = next((f"digits<{top}" for top in (1, 4, 5, 8, 10, 14, 20) if len(digits) < top), "digits<99")
    return f"{size} checked" if size == "digits<20" and passes_checksum(digits) else size


def word_features(words: Sequence[str]) -> list[list[str]]:
    """Features of each word of a run: its own shape and size, and its neighbours' shapes."""
    shapes = ["edge", *map(word_shape, words), "edge"]
    sizes = ["edge", *map(_digits, words), "edge"]
    return [
        ["bias", f"shape {shapes[i]}", sizes[i], f"{sizes[i]} {shapes[i]}", f"at {'@' in shapes[i]}",
         f"before {shapes[i - 1]}", f"after {shapes[i + 1]}", f"sizes {sizes[i - 1]} {sizes[i]} {sizes[i + 1]}"]
        for i in range(1, len(words) + 1)
    ]


def parse_example(marked: str) -> tuple[str, list[Span]]:
    """The text of a labelled example and its spans."""
    text, spans, low = "", [], 0
    for m in re.finditer(r"\[(\w+) ([^\]]+)\]", marked):
        text += marked[low : m.start()]
        spans.append((len(text), len(text) + len(m[2]), m[1]))
        text += m[2]
        low = m.end()
    return text + marked[low:], spans


# State 0 is outside; each kind has one state for its first word and one for the others.
STATES = 1 + 2 * len(KINDS)


class ChainModel:
    """A linear-chain conditional random field over runs of words."""

    def __init__(self, examples: Sequence[str] = EXAMPLES, steps: int = 400, rate: float = 0.1):
        runs, labels = [], []
        for text, spans in map(parse_example, examples):
            for run in word_runs(text):
                runs.append([text[i:j] for i, j in run])
                labels.append([self._state(i, j, spans) for i, j in run])
        self.names: dict[str, int] = {}
        for run in runs:
            for name in (n for names in word_features(run) for n in names):
                self.names.setdefault(name, len(self.names))
        self.weights = np.zeros((len(self.names) + 1, STATES))
        self.moves = np.zeros((STATES, STATES))
        for kind in range(len(KINDS)):  # a later word needs an earlier one of its kind
            inside = 2 + 2 * kind
            banned = [s for s in range(STATES) if s not in (inside, inside - 1)]
            self.moves[banned, inside] = -1e4
        self._fit(runs, labels, steps, rate)

    @staticmethod
    def _state(start: int, end: int, spans: Sequence[Span]) -> int:
        for low, high, kind in spans:
            if low < end and start < high:
                return 1 + 2 * KINDS.index(kind) + (start > low)
        return 0

    def _table(self, runs: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers (padded with the last, whose weight is 0) and a mask of words."""
        length = max(map(len, runs))
        table = np.full((len(runs), length, 8), len(self.names))
        mask = np.zeros((len(runs), length), bool)
        for i, run in enumerate(runs):
            table[i, : len(run)] = [[self.names.get(n, len(self.names)) for n in w] for w in word_features(run)]
            mask[i, : len(run)] = True
        return table, mask

    def _fit(self, runs: list, labels: list, steps: int, rate: float) -> None:
        """Maximise the labels' likelihood by gradient steps scaled per weight (Adam)."""
        table, mask = self._table(runs)
        gold = np.zeros(mask.shape, int)
        for i, states in enumerate(labels):
            gold[i, : len(states)] = states
        before = np.concatenate([np.zeros((len(runs), 1), int), gold[:, :-1]], axis=1)
        averages = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            word_odds, move_odds = self._expected(table, mask)
            slopes = [np.zeros_like(self.weights), -move_odds]
            error = np.eye(STATES)[gold] - word_odds
            np.add.at(slopes[0], table[mask], error[mask][:, None, :])
            np.add.at(slopes[1], (before[mask], gold[mask]), 1)
            for value, slope, (mean, square) in zip((self.weights, self.moves), slopes, averages):
                slope = slope - 0.02 * np.where(value > -1e3, value, 0)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights[-1] = 0

    def _expected(self, table: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of states for every word, and summed over moves (forward-backward)."""
        scores = self.weights[table].sum(axis=2)
        many, length, _ = scores.shape
        forward = np.zeros((length, many, STATES))
        backward = np.zeros((length, many, STATES))
        for t in range(length):
            step = self.moves[0][None] if t == 0 else _log_sum(forward[t - 1][:, :, None] + self.moves[None], 1)
            forward[t] = np.where(mask[:, t, None], step + scores[:, t], forward[t - 1] if t else 0)
        for t in range(length - 2, -1, -1):
            after = (backward[t + 1] + scores[:, t + 1])[:, None, :] + self.moves[None]
            backward[t] = np.where(mask[:, t + 1, None], _log_sum(after, 2), 0)
        total = _log_sum(forward[-1], 1)
        odds = np.exp(forward + backward - total[None, :, None]).transpose(1, 0, 2) * mask[:, :, None]
        moves = np.zeros_like(self.moves)
        moves[0] += odds[:, 0].sum(axis=0)
        for t in range(1, length):
            joint = forward[t - 1][:, :, None] + self.moves[None] + (scores[:, t] + backward[t])[:, None, :]
            moves += (np.exp(joint - total[:, None, None]) * mask[:, t, None, None]).sum(axis=0)
        return odds, moves

    def decode(self, runs: Sequence[Sequence[str]]) -> list[list[int]]:
        """The most likely states of each run (Viterbi), runs of similar length together."""
        result: list[list[int]] = [[] for _ in runs]
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        while order:
            longest = 2 * len(runs[order[0]])
            batch = [i for i in order[:4096] if len(runs[i]) <= longest]
            order = order[len(batch) :]
            table, mask = self._table([runs[i] for i in batch])
            scores = self.weights[table].sum(axis=2)
            best = self.moves[0][None] + scores[:, 0]
            back = np.zeros((mask.shape[1], len(batch), STATES), np.int8)
            for t in range(1, mask.shape[1]):
                ways = best[:, :, None] + self.moves[None]
                live = mask[:, t, None]
                back[t] = np.where(live, ways.argmax(axis=1), np.arange(STATES))
                best = np.where(live, ways.max(axis=1) + scores[:, t], best)
            states = np.zeros(mask.shape, int)
            states[:, -1] = best.argmax(axis=1)
            for t in range(mask.shape[1] - 1, 0, -1):
                states[:, t - 1] = back[t][np.arange(len(batch)), states[:, t]]
            for row, i in enumerate(batch):
                result[i] = states[row, : len(runs[i])].tolist()
        return result


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@functools.lru_cache(maxsize=4)
def chain_model(examples: tuple[str, ...] = EXAMPLES) -> ChainModel:
    """The trained model, once per Python worker and table of examples."""
    return ChainModel(examples)


def find_spans(texts: Sequence[str], examples: tuple[str, ...] = EXAMPLES) -> list[list[tuple[int, int, str, bool]]]:
    """(start, end, kind, found by a pattern) for each text, by start and kind.

    Spans of the model that touch a pattern's span are left out: the pattern has the
    better borders.
    """
    fixed = [pattern_spans(t) for t in texts]
    places = [(row, run) for row, text in enumerate(texts) for run in word_runs(text)]
    decoded = chain_model(examples).decode([[texts[r][i:j] for i, j in run] for r, run in places])
    found = [[(*span, True) for span in spans] for spans in fixed]
    for (row, run), states in zip(places, decoded):
        entities: list[list] = []
        for (start, end), state in zip(run, states):
            if state and state % 2:
                entities.append([start, end, KINDS[state // 2]])
            elif state:
                entities[-1][1] = end
        for start, end, kind in entities:
            while end > start and not texts[row][end - 1].isalnum():
                end -= 1
            while start < end and not (texts[row][start].isalnum() or texts[row][start] in "+("):
                start += 1
            if start < end and not any(a < end and start < b for a, b, _ in fixed[row]):
                found[row].append((start, end, kind, False))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def personal_spans(text: Column, examples: tuple[str, ...] = EXAMPLES) -> Column:
    """Array of (kind, start, end, by_pattern) in each whole text, by start and kind.

    Positions count characters, the end is exclusive. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": k, "start": i, "end": j, "by_pattern": p} for i, j, k, p in spans]
            for spans in find_spans([t or "" for t in texts.to_pylist()], examples)
        ]
        span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]
        return pa.array(rows, pa.list_(pa.struct(span)))

    return find(text)


def redact(text: Column, examples: tuple[str, ...] = EXAMPLES) -> Column:
    """The text with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are replaced together, named by the first. Null stays null.
    """

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        result = []
        for value, spans in zip(values, find_spans([t or "" for t in values], examples)):
            parts, low = [], 0
            for start, end, kind, _ in spans:
                if start >= low:
                    parts += [value[low:start], f"[{kind.upper()}]"]
                low = max(low, end)
            result.append(value if not spans else "".join(parts) + value[low:])
        return pa.array(result, pa.string())

    return replace(text)
