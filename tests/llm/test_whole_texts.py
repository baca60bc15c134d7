"""Operators that look at one text at a time, against plain versions of the same job."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_documents import made_text, odd_rows, table
from wordpairs.llm import bpe, fingerprints, licenses, packing, pii, quality, queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.TOKENIZER_FILE)
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


@pytest.fixture(scope="module")
def library_tokenizer():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)


@needs_tokenizer
def test_fragments_encode_like_the_whole_text(library_tokenizer):
    encoder = bpe.encoder(bpe.read_tokenizer(TOKENIZER))
    texts = [t or "" for _, t, *_ in odd_rows()]
    texts += ["it's  '' 's　  x\n\n\n y", "a" * 9000 + " " * 9000 + "b", "é" * 5000 + "'ll", "\x00\x7f�"]
    for text in texts:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert b"".join(encoder.fragments(text.encode(), 16)) == text.encode()
        assert encoder.decode(np.array(ids, "<u4").tobytes()) == text


@needs_tokenizer
def test_texts_of_every_length_are_cut_without_changing_ids(library_tokenizer):
    encoder = bpe.encoder(bpe.read_tokenizer(TOKENIZER))
    text = made_text(7, 2000) + " it's 12,5 \u00e9t\u00e9\u3000\n\n" + made_text(8, 2000)
    for length in [*range(0, 600, 7), 8191, 8192, 8193, len(text)]:
        part = text[-length:] if length else ""
        assert np.frombuffer(encoder.encode(part), "<u4").tolist() == library_tokenizer.encode(part, add_special_tokens=False).ids
    assert len(encoder.fragments(text[:2000].encode())) > 1


@needs_tokenizer
def test_encoding_columns_handle_null_texts(spark):
    spec = bpe.read_tokenizer(TOKENIZER)
    ids = table(spark, odd_rows()).select("text", bpe.encode_text(F.col("text"), spec).alias("ids"))
    for row in ids.withColumn("back", bpe.decode_ids(F.col("ids"), spec)).collect():
        assert row.back == (row.text or "")


def test_plan_is_best_fit_decreasing():
    rng = np.random.default_rng(3)
    for _ in range(20):
        capacity = 40
        lengths = sorted(rng.integers(1, capacity + 1, 60).tolist(), reverse=True)
        rooms: list[int] = []
        for length in lengths:
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - length)
        counts = {length: lengths.count(length) for length in set(lengths)}
        plan = packing.plan_slots(counts, capacity)
        ends = []
        for length, many in counts.items():
            for rank in range(many):
                key = length * packing.RANK_SPAN + rank
                start, each, first, offset = plan[np.searchsorted(plan[:, 0], key, "right") - 1]
                sequence, place = divmod(key - start, each)
                ends.append((first + sequence, offset + place * length, length))
        ends.sort()
        for (seq, offset, length), after in zip(ends, [*ends[1:], (None, 0, 0)]):
            assert after[1] == (offset + length if after[0] == seq else 0)
            assert offset + length <= capacity
        assert len({seq for seq, *_ in ends}) == len(rooms)


@needs_tokenizer
def test_packed_pieces_hold_every_token_once(spark, library_tokenizer):
    rows = odd_rows()
    packed = packing.pack(table(spark, rows), bpe.read_tokenizer(TOKENIZER), capacity=512).collect()
    whole: dict = {}
    for row in sorted(packed, key=lambda r: r.start):
        assert row.length == len(row.ids) // 4 <= 512
        whole.setdefault(row.doc_id, []).append(row.ids)
    for number, text, *_ in rows:
        if [r[0] for r in rows].count(number) == 1:
            ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert b"".join(whole[number]) == np.array(ids, "<u4").tobytes()
    filled = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (seq, offset, length), after in zip(filled, [*filled[1:], (None, 0, 0)]):
        assert after[1] == (offset + length if after[0] == seq else 0)
    assert packing.pack(table(spark, []), bpe.read_tokenizer(TOKENIZER)).count() == 0


def test_fingerprints_ignore_order_and_take_changes():
    one = fingerprints.Fingerprint.of("a b c\nsecond line\nthird")
    assert str(one) == str(fingerprints.Fingerprint.of("third\na b c\nsecond line"))
    parts = [fingerprints.Fingerprint.of(p) for p in ("a b c", "second line", "third")]
    assert str(parts[0] + parts[1] + parts[2]) == str(one)
    assert str(one - parts[1]) == str(fingerprints.Fingerprint.of("a b c\nthird"))
    assert str(one) != str(fingerprints.Fingerprint.of("a b c\nsecond line\nthird\nthird"))


def test_long_runs_of_one_character_stay_alike():
    whole = fingerprints.Fingerprint.of("a" * 40_000)
    edited = fingerprints.replace_tail("a" * 40_000, whole, 30_000, made_text(1, 1200))[1]
    assert whole.likeness(edited) > 0.8


def test_edited_documents_borrow_from_the_next(spark):
    rows = [(3, "abcdefgh"), (1, None), (2, "é" * 9 + "\nxyz"), (9, "k")]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(table(spark, rows)).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows)]
    for (number, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]]):
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert (got[number].n_chars, got[number].edited_text) == (len(text), edited)
        assert got[number].fingerprint == str(fingerprints.Fingerprint.of(text))
        assert got[number].edited_fingerprint == str(fingerprints.Fingerprint.of(edited))
    odd = fingerprints.fingerprint_edits(table(spark, odd_rows())).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in odd)
    assert fingerprints.fingerprint_edits(table(spark, [])).count() == 0


def _containment_matches(text: str, template: licenses.Template) -> bool:
    """Is there a block of the text that holds enough of the template's words?"""
    words, wanted = licenses.text_words(text), set(licenses.text_words(template.text))
    blocks = (words[i : i + licenses.BLOCK_WORDS] for i in range(0, max(len(words), 1), licenses.BLOCK_STEP))
    return any(len(wanted & set(b)) >= template.containment * len(wanted) for b in blocks)


def test_license_join_misses_no_block(spark):
    rows = [
        (1, "Released under the MIT License. " + made_text(1)), (2, made_text(2, 300) + " released the mit license"),
        (3, "All Rights  Reserved, all rights reserved; CC-BY"), (4, "rights all reserved cc nothing by"),
        (5, "under the license"), (6, "the apache license version 2 licensed it under"), *[r[:2] for r in odd_rows()],
    ]
    docs = table(spark, rows)
    for row in docs.select("text", licenses.license_matches(docs).alias("found")).collect():
        words, matches = licenses.text_words(row.text), row.found.matches
        assert row.found.n_words == len(words)
        for template in licenses.NOTICES:
            if _containment_matches(row.text, template):
                assert template.label in {m.label for m in matches}
        for template in licenses.PHRASES:
            phrase = licenses.text_words(template.text)
            places = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            assert sorted(m.first_word for m in matches if m.phrase and m.label == template.label) == places


def test_positional_filter_rejects_blocks_but_no_match():
    # "rare" is the rarest word of the template, "b" and "c" are more frequent.
    index = licenses.TemplateIndex([licenses.Template("x", "c rare b d", 0.75)], {b"rare": 1, b"b": 2, b"c": 3, b"d": 4})
    assert list(index.candidates([b"rare", b"b", b"z", b"y"])) == []
    assert list(index.candidates([b"b", b"d", b"rare"])) == [(0, 0)]
    assert list(index.candidates([b"d", b"c", b"b"])) == [(0, 0)]
    assert [m[0] for m in index.matches([b"d", b"c", b"b"])] == ["x"]


# Invented personal data.
PRIVATE = (
    "mail a.b+c@mail.example.org., or x@y or 10.0.0.1 and 300.1.1.1; card 4111 1111 1111 1111 not 4111111111111112, "
    "call +1 (202) 555-0143 or +12"
)


def test_patterns_find_what_is_written_in_full():
    found = [(PRIVATE[i:j], kind) for i, j, kind, by_pattern in pii.find_spans([PRIVATE])[0] if by_pattern]
    assert found == [
        ("a.b+c@mail.example.org", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card"),
        ("+1 (202) 555-0143", "phone"),
    ]


def test_field_learns_its_examples_and_decodes_the_best_path():
    marked = [pii.parse_example(e) for e in pii.EXAMPLES]
    found = pii.find_spans([text for text, _ in marked])
    hits = sum(
        any(i < end and start < j for i, j, *_ in spans)
        for (_, wanted), spans in zip(marked, found) for start, end, _ in wanted
    )
    assert hits >= 0.9 * sum(len(wanted) for _, wanted in marked)


def test_redacted_text_keeps_everything_else(spark):
    docs = table(spark, [(1, PRIVATE), *[r[:2] for r in odd_rows()]])
    for row in docs.select("text", pii.redact(F.col("text")).alias("clean")).collect():
        if row.text == PRIVATE:
            assert "[EMAIL]" in row.clean and "a.b+c" not in row.clean and row.clean.startswith("mail ")
        elif row.text is None or not re.search("[0-9@]", row.text):
            assert row.clean == row.text


def test_quality_scores_separate_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where("quality in (0, 1)")
    scored = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 50
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9


def test_quality_handles_odd_texts_and_missing_labels(spark):
    docs = table(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, None), (None, 1), (9, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = docs.select(quality.quality_score(F.col("text"), quality.train(docs, some))).collect()
        assert len(scores) == len(odd_rows()) and all(0 <= s[0] <= 1 for s in scores)


def test_personal_data_reads_long_words_whole():
    long = "x" * 300
    assert pii.word_shape(f"{long}7") == "a9"
    assert pii.word_shape("-" * 250 + "1") != pii.word_shape("-" * 250)
    assert pii._digits("." * 100 + "12345") == pii._digits("12345")
    assert pii._digits("1" * 500) == pii._digits("1" * 30)


def test_quality_is_learned_from_every_pair_of_labelled_texts(spark):
    rng = np.random.default_rng(3)
    good = np.arange(300) % 3 > 0
    x = rng.normal(size=(300, len(quality.FEATURES))) + 0.7 * good[:, None]
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, x array<double>")
    model = quality.fit_pairs(rows)
    # At the best weights the slope of the loss over all 20,000 pairs is that of the ridge.
    spread = x.std(axis=0) + 1e-3
    better = ((x[good][:, None] - x[~good]) / spread).reshape(-1, x.shape[1])
    weights = model.weights * spread
    slope = better.T @ (1 / (1 + np.exp(better @ weights))) / len(better) - 1e-3 * weights
    assert np.abs(slope).max() < 1e-3
    assert (x @ model.weights < model.cut).sum() == 100
