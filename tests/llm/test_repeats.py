"""Removed bytes against looking up every string of every document."""

import random

from quarry.llm.repeats import maximal_repeats, remove_repeats


def plain(docs, length):
    first = {}
    for doc_id, text in docs:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(doc_id, first.get(text[i:i + length], doc_id))
    out = []
    for doc_id, text in docs:
        gone = set()
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc_id:
                gone |= set(range(i, i + length))
        out.append((doc_id, bytes(b for i, b in enumerate(text) if i not in gone), len(text), len(gone),
                    sum(i - 1 not in gone for i in gone)))
    return out


def test_maximal_repeats_have_all_their_places():
    found = {(size, tuple(sorted(places))) for size, places in maximal_repeats([b"xabcdey", b"zabcdew", b"qbcdr"], 3)}
    assert found == {(5, ((0, 1), (1, 1))), (3, ((0, 2), (1, 2), (2, 1)))}


def test_removed_bytes_equal_plain_search(spark):
    draw = random.Random(4)
    words = ["alpha", "béta", "gamma", "delta", "eps", "漢字"]
    passages = [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(6)]
    texts = ["".join(draw.choice([draw.choice(passages), " ".join(draw.choices(words, k=9)) + "."]) for _ in range(draw.randint(0, 6)))
             for _ in range(60)]
    texts += ["", "a" * 400, "b" + "a" * 90, texts[3], passages[0] * 20]
    rows = [(900 - i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (7, None, None), (None, passages[1] * 3, None)], "doc_id long, text string, ranges string")
    got = sorted((r.doc_id or 0, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect())
    whole = (passages[1] * 3).encode()
    assert got == sorted([*plain([(i, t.encode()) for i, t, _ in rows], 50), (7, b"", 0, 0, 0), (0, whole, len(whole), 0, 0)])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
