"""License notices against comparing every run of words with every notice."""

import random

import pytest

from quarry.llm import licenses as L
from quarry.llm.decontamination import words_of


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def close_runs(words, notice, edits):
    """First and past word of every run within the budget."""
    for i in range(len(words)):
        for j in range(i + 1, len(words) + 1):
            run = " ".join(words[i:j])
            if abs(len(run) - len(notice)) <= edits and distance(run, notice) <= edits:
                yield i, j


def misspelt(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "é", " ", text[at] + "q"]) + text[at + rng.randrange(2):]
    return text


@pytest.mark.parametrize("seed", range(8))
def test_finds_what_lies_within_the_budget(seed):
    rng = random.Random(seed)
    notices = [(text, len(text) // 20) for _, text in L.NOTICES]
    finder = L.NoticeFinder(notices)
    for _ in range(12):
        parts = [misspelt(rng, rng.choice(notices)[0], rng.randrange(5)) for _ in range(3)]
        words = words_of(" so ".join(parts).encode())
        text, found = [w.decode() for w in words], finder.find(words)
        for number, first, past, edits in found:
            wording, most = notices[number]
            assert distance(" ".join(text[first:past]), wording) <= edits <= most
        for number, (wording, most) in enumerate(notices):
            places = [(first, past) for n, first, past, _ in found if n == number]
            for i, j in close_runs(text, wording, most):
                assert any(first < j and i < past for first, past in places), (wording, text[i:j])


DOCS = [(1, "Released under the MIT License."), (2, None), (3, ""), (4, "MIT-license, mit LICENSE mit\nlicense; permit license"),
        (5, "Licensed under CC BY-NC 4.0"), (6, "Licenced undr the Apache License, Version 2.0"), (7, "an apache with a license"),
        (8, "ça GNU General Public License " + "word " * 300_000 + "general public license"), (None, "MIT License"), (1, "MIT License")]


def test_documents(spark):
    docs = spark.createDataFrame([(*d, "own") for d in DOCS], "doc_id long, text string, licenses string")
    rows = L.find_licenses(docs).collect()
    assert docs.columns == ["doc_id", "text", "licenses"] and len(rows) == len(DOCS)
    found = {r.text: [(p.label, p.is_name, p.first, p.past, p.edits) for p in r.licenses.places] for r in rows}
    assert ("mit", True, 3, 5, 0) in found[DOCS[0][1]] and ("mit", False, 0, 5, 0) in found[DOCS[0][1]]
    assert found[None] == found[""] == found[DOCS[6][1]] == []
    assert [p for p in found[DOCS[3][1]] if p[1]] == [("mit", True, i, i + 2, 0) for i in (0, 2, 4)]
    assert {p[0] for p in found[DOCS[4][1]]} == {"cc", "cc-nc"}
    assert ("apache", False, 0, 6, 2) in found[DOCS[5][1]]
    assert [p[2] for p in found[DOCS[7][1]] if p[1]] == [2, 300_005]
    assert L.find_licenses(docs.limit(0)).count() == 0


def test_licenses_of_a_folder(spark, small):
    names = [(label, text.split()) for label, text in L.NAMES]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = {r.doc_id: r for r in L.document_licenses(spark, small).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = [w.decode() for w in words_of((text or "").encode())], got[doc_id]
        places = sorted((i, label) for label, parts in names for i in range(len(words)) if words[i:i + len(parts)] == parts)
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if places else 0 <= row.score <= 1
