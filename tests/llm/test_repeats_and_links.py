"""Operators that compare rows with each other, against comparisons of all rows."""

from __future__ import annotations

import collections
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_documents import made_text, odd_rows, table
from wordpairs.llm import components, lines, neardup, substrings, vectors


def _without_repeats(rows: list[tuple], size: int) -> dict[int, tuple]:
    """Words of each document that no window of a smaller id's document covers."""
    first: dict = {}
    words = {number: (text or "").split() for number, text in rows}
    result = {}
    for number in sorted(words):
        own = words[number]
        gone = [False] * len(own)
        for start in range(len(own) - size + 1):
            if first.setdefault(tuple(own[start : start + size]), number) < number:
                gone[start : start + size] = [True] * size
        result[number] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    return result


def test_repeated_passages_leave_only_their_first_place(spark):
    shared, twice = made_text(100, 30), made_text(101, 13)
    rows = [(n, f"{made_text(n, 20)} {shared} {made_text(50 + n, n % 7)} {twice}") for n in range(1, 40)]
    rows += [(40, made_text(1, 20)), (41, None), (42, ""), (43, f"{twice} {twice}"), (44, made_text(100, 12))]
    rows += [(45, " ".join(["same"] * 500)), (46, " ".join(["same"] * 14)), (47, made_text(100, 5000))]
    got = substrings.remove_repeated(table(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _without_repeats(rows, substrings.WINDOW_WORDS)


def test_repeated_passages_of_odd_rows(spark):
    rows = odd_rows()
    got = collections.defaultdict(list)
    for row in substrings.remove_repeated(table(spark, rows)).collect():
        got[row.doc_id].append(row)
    assert sum(map(len, got.values())) == len(rows)
    assert {r.n_removed for r in got[None]} == {0} and {r.n_removed for r in got[5]} == {0}
    assert got[6][0].kept_text == "" and got[10][0].kept_text == ""
    assert substrings.remove_repeated(table(spark, [])).count() == 0


def _changed(text: str, every: int) -> str:
    words = text.split()
    words[::every] = ["changed"] * len(words[::every])
    return " ".join(words)


def test_near_duplicates_form_classes(spark):
    long = {n: made_text(n, 400) for n in range(20)}
    rows = [(n, text) for n, text in long.items()]
    rows += [(100 + n, text + f" tail{n}") for n, text in long.items()]
    rows += [(200 + n, _changed(text, 4)) for n, text in long.items()]  # most shingles differ
    rows += [(300 + n, long[3].replace(" ", "\n")) for n in range(30)]
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(table(spark, rows)).collect()}
    want = {100 + n: n for n in long} | {n: n for n in long} | {300 + n: 3 for n in range(30)}
    assert got == want


def test_near_duplicates_of_odd_rows(spark):
    got = {tuple(r) for r in neardup.near_duplicates(table(spark, odd_rows())).collect()}
    assert got == {(1, 1), (6, 1), (5, 5), (10, 5)}
    assert neardup.near_duplicates(table(spark, [])).count() == 0


def test_near_copies_stay_alike_in_a_large_group(spark):
    words = made_text(1, 400).split()
    rows = [(1000 + n, made_text(n + 2, 100)) for n in range(120)]
    for n in range(60):
        copy = list(words)
        for place in (40 + n, 150 + 2 * n, 300 + n):
            copy[place] = f"changed{n}"
        rows.append((n, " ".join(copy)))
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(table(spark, rows)).collect()}
    assert got == dict.fromkeys(range(60), 0)


def test_near_duplicates_are_found_among_texts_that_share_a_passage(spark):
    rows, want = [], {}
    for group in range(200):
        passage = made_text(group, 100)
        for n in range(4):
            text, number = f"{passage} {made_text(1000 + 4 * group + n, 15)}", 10 * group + n
            rows += [(number, text), (number + 4, text + " more")]
            want |= {number: number, number + 4: number}
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(table(spark, rows)).collect()}
    assert got == want


def test_similarities_of_many_texts_match_those_of_two():
    texts = [made_text(1, 80), made_text(1, 90), made_text(2, 40), "one two " * 30, "one two " * 20, "word"]
    weights = neardup.Weights(np.arange(neardup.SKETCH_ROWS * neardup.SKETCH_SLOTS) % 50, 100)
    alone = [[weights.similarity(a, b) for b in texts] for a in texts]
    assert np.allclose(weights.similarities(texts), alone, atol=1e-5)


def test_hashing_words_keeps_none_of_them():
    words = [b"w%d" % i for i in range(200_000)]
    substrings.window_hashes(words)
    words = [b"x%d" % i for i in range(200_000)]
    tracemalloc.start()
    hashes = substrings.window_hashes(words)
    held = tracemalloc.get_traced_memory()[0] - hashes.nbytes
    tracemalloc.stop()
    assert held < 1_000_000


def test_samples_of_mixed_weights_follow_the_scheme():
    hashes = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.where(np.arange(400) % 3 == 0, np.arange(400) % 7 + 0.5, 1.0)
    r, log_c, beta = neardup._random_tables()[:3]
    for draw, sample in enumerate(neardup.weighted_samples(hashes, weights).tolist()):
        at = (hashes * np.uint64(int(neardup._MIX) * (2 * draw + 3) % 2**64) >> np.uint64(64 - neardup.TABLE_BITS)).astype(int)
        own_r, shift = r[draw][at], beta[draw][at]
        level = np.floor(np.log(weights).astype(np.float32) / own_r + shift)
        first = (log_c[draw][at] - own_r * (level - shift + 1)).argmin()
        assert sample == (int(hashes[first]) ^ int(level[first]) % 2**64) * int(neardup._MIX) % 2**64


def test_weighted_samples_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(5)
    hashes = rng.integers(1, 1 << 63, 300).astype(np.uint64)
    weights = np.ones(300, np.float32)
    agreed = []
    for _ in range(60):
        order = rng.permutation(300)
        one, other = np.sort(hashes[order[:270]]), np.sort(hashes[order[30:]])
        agreed.append(np.mean(
            neardup.weighted_samples(one, weights[:270]) == neardup.weighted_samples(other, weights[30:])
        ))
    assert np.mean(agreed) == pytest.approx(240 / 300, abs=0.05)


def test_components_join_chains_stars_and_rings(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(500, n) for n in range(501, 560)] + [(7, 8), (8, 9), (9, 7), (3, 3)]
    got = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: 100 for n in range(100, 161)} | {n: 500 for n in range(500, 560)} | {7: 7, 8: 7, 9: 7}
    assert got == want


def test_components_keep_neighbours_in_rows_of_their_own(spark, monkeypatch):
    kinds = []
    monkeypatch.setattr(components, "stored", lambda df, kind, store=components.stored: kinds.extend(df.dtypes) or store(df, kind))
    links = spark.createDataFrame([(n, 1000) for n in range(50)], "a long, b long")
    assert {r.component for r in components.components(links).collect()} == {0}
    assert kinds and not any(kind.startswith("array") for _, kind in kinds)


def test_lines_go_by_their_share_of_a_site(spark):
    pages = [(n, f"menu\nstory {n}\n\n menu ", "a", None, "k", "h", "big") for n in range(40)]
    pages += [(100 + n, "menu\nother", "a", None, "k", "h", "small") for n in range(3)]
    pages += [(200, None, "a", None, "k", "h", "big"), (201, "menu", "a", None, "k", "h", None), (202, "", "a", None, "k", "h", "big")]
    docs = table(spark, pages)
    cleaned = lines.drop_boilerplate(docs, "source", "text")
    assert cleaned.columns == docs.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == {n: f"story {n}\n" for n in range(40)} | {100 + n: "menu\nother" for n in range(3)} | {200: None, 201: "menu", 202: ""}
    assert lines.drop_boilerplate(docs.limit(0), "source", "text").count() == 0


def test_lines_of_copied_documents_stay(spark):
    body = "\n".join(made_text(n, 50) for n in range(6))
    texts = {n: made_text(100 + n) for n in range(60)}
    texts |= {100 + n: body for n in range(20)} | {200 + n: f"{body} copy{n}" for n in range(20)}
    docs = table(spark, [(n, f"menu\n{text}") for n, text in texts.items()])
    assert {r.doc_id: r.text for r in lines.drop_boilerplate(docs, "source", "text").collect()} == texts


def test_page_text_leaves_out_markup(spark):
    html = "<html><head><title>t</title><style>p{}</style></head><body><p>One <b>bold</b></p>\n<div>Two</div><script>x</script>"
    frame = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r[0] for r in frame.select(lines.html_text(F.col("html"))).collect()] == ["One bold\nTwo", None, ""]


def _links_by_comparing_all(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    usable = [(i, label, np.array(v, float)) for i, label, v in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = collections.defaultdict(set)
    for i, label, v in usable:
        for j, other, w in usable:
            if i != j and label == other and len(v) == len(w):
                if v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                    near[i].add(j)
    result = {}
    for i, *_ in rows:
        reached, front = {i}, {i}
        while front:
            front = set().union(*(near[n] for n in front)) - reached
            reached |= front
        result[i] = (len(near[i]), min(reached), min(reached) == i)
    return result


def test_linked_vectors_match_all_comparisons(spark):
    rng = np.random.default_rng(9)
    centers = rng.standard_normal((12, 64))
    rows = [
        (n, "ab"[n % 24 // 12], (centers[n % 12] + 0.2 * rng.standard_normal(64)).tolist()) for n in range(360)
    ]
    rows += [(n, "a", rows[0][2]) for n in range(1000, 1700)]  # more copies than one block holds
    rows += [(400, None, rows[0][2]), (401, "a", None), (402, "a", [0.0] * 64), (403, "a", [float("nan")] * 64),
             (404, "a", [None] + rows[0][2][1:]), (405, "a", []), (406, "a", [1.0, 2.0]), (407, "a", [2.0, 4.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in vectors.link_vectors(frame).collect()}
    want = _links_by_comparing_all(rows, 0.93)
    assert set(got) == set(want)
    assert all(got[n][0] <= want[n][0] for n in want)
    assert sum(got[n][0] for n in want) >= 0.995 * sum(want[n][0] for n in want)
    assert {n: g[1:] for n, g in got.items()} == {n: w[1:] for n, w in want.items()}
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_copies_of_a_vector_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "COPIES_PER_SLICE", 1000)
    rng = np.random.default_rng(5)
    common = rng.standard_normal(16)
    near = (common + 0.01 * rng.standard_normal(16)).tolist()
    rows = [(n, "a", common.tolist()) for n in range(10, 20_010)] + [(5, "a", near), (6, "b", near), (7, "a", (-common).tolist())]
    # Two rows of one id, whose vectors would link.
    rows += [(8, "c", near), (8, "c", near), (8, "c", common.tolist()), (9, "c", near), (None, "c", near)]
    schema = "vec_id long, label string, embedding array<double>, copies string, own string"
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    got = vectors.link_vectors(frame).groupBy("n_links", "component_id", "kept").count().collect()
    assert {tuple(r) for r in got} == {
        (20_000, 5, True, 1), (20_000, 5, False, 20_000), (0, 6, True, 1), (0, 7, True, 1),
        (2, 8, True, 3), (3, 8, False, 1), (0, None, True, 1),
    }
