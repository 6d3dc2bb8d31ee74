"""Contamination reports against looking for each item word by word."""

import pickle
import re

import pytest

from quarry.llm import decontamination
from quarry.llm.decontamination import find_contamination, remove_contaminated

ITEM = "The quick brown fox, which was 7 years old, jumped over one lazy dog at noon today"
SHORT = "ça va bien"
DOCS = [(1, f"Intro. {ITEM.upper()}! End"), (2, "nothing to see"), (3, None), (4, ""), (5, "Oui, ÇA va; ça VA bien."),
        (6, "ça-va bien " + "filler " * 500), (7, " ".join(ITEM.split()[:13])), (None, ITEM), (7, "x")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        length = min(size, len(parts))
        for i in range(len(parts) - length + 1 if parts else 0):
            for j in range(len(own) - length + 1):
                if own[j:j + length] == parts[i:i + length]:
                    hit |= set(range(j, j + length))
                    found.add(str(item_id) if item_id is not None else "")
    return len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("limit", [1 << 20, 40])
def test_report_equals_plain_search(spark, limit):
    items = [(10, ITEM), (9, SHORT), (11, None), (12, ""), (9, SHORT), (None, "to see")]
    docs = spark.createDataFrame([(*d, "own") for d in DOCS], "doc_id long, text string, contamination string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), broadcast_bytes=limit)
    got = sorted(((r.doc_id, r.text, tuple(r.contamination)) for r in found.collect()), key=str)
    assert got == sorted(((d, t, plain(t, items)) for d, t in DOCS), key=str)


def test_removal_keeps_clean_rows_as_they_are(spark):
    docs = spark.createDataFrame([(*d, "own") for d in DOCS], "doc_id long, text string, contamination string")
    kept = remove_contaminated(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.contamination) for r in kept.collect()} == {
        (d, t, "own") for d, t in DOCS if not plain(t, [(1, ITEM)])[3]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).count() == 0
    assert remove_contaminated(spark.createDataFrame(DOCS, "doc_id long, text string"), items).count() == len(DOCS)


def test_equal_hashes_of_other_windows_are_no_hits(monkeypatch):
    monkeypatch.setattr(decontamination, "xxh3_64_intdigest", lambda text: len(text) % 3)
    ids, windows = decontamination.item_windows([("a", b"one two six"), ("b", b"one two six ten"), ("c", b"to be")], 3)
    found = decontamination.match_windows(b"so one two six be to be", ids, windows)
    assert found == {"n_words": 7, "hits": [{"first": 1, "past": 4}, {"first": 5, "past": 7}], "items": ["a", "b", "c"]}


def test_sent_windows_stay_small():
    words = [b"%x" % (i * 7919 % 99991) for i in range(200_000)]
    sent = decontamination.item_windows([("x", b" ".join(words))], 13)
    size = len(pickle.dumps(sent))
    assert size < 8 * len(b" ".join(words))
