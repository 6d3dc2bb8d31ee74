"""Importance resampling against a plain computation over all word runs and a full sort."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from quarry.llm import importance as I
from quarry.sinks import Workspace

WORDS = "the cat sat on a mat and the dog ran to it ça va 7 bien".split()


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in found]


def plain(docs, target):
    """Rows of (doc_id, n_features, weight, score, rank)."""
    held = [(doc_id, *runs(text)) for doc_id, text in docs]
    source, wanted = Counter(b for *_, found in held for b in found), Counter(b for text in target for b in runs(text)[1])
    s_all, t_all = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in source}
    scored = []
    for doc_id, n_words, found in held:
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {}
    for rank, row in enumerate(able[:5 * len(able) // 100], 1):
        ranks.setdefault(row, []).append(rank)
    return sorted(((*(row[i] for i in (0, 2, 3, 4)), ranks[row].pop() if ranks.get(row) else None) for row in scored), key=str)


def drawn(spark, docs, target, **options):
    docs = spark.createDataFrame([(*d, "own", 1) for d in docs], "doc_id long, text string, importance string, row int")
    found = I.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    assert found.columns == ["doc_id", "row", "importance"]
    return sorted(((r.doc_id, r.importance.n_features, r.importance.weight, r.importance.score, r.importance.rank)
                   for r in found.collect()), key=str)


@pytest.mark.parametrize("rest,task_rows", [(1 << 16, 1 << 20), (5, 7)])
def test_equals_plain_computation(spark, rest, task_rows):
    """Long, empty, null and repeated texts, and rows without an id."""
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(rng.choice(WORDS, rng.integers(0, 60)))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, "!?"), (803, "The CAT-sat " * 60_000), (None, "the dog " * 20), (None, "the dog " * 20)]
    docs += [(900, "the dog ran " * 10)] * 40
    target = ["The dog ran to it.", None, "", "the dog"]
    assert drawn(spark, docs, target, rest=rest, task_rows=task_rows) == plain(docs, target)


def test_few_or_no_documents(spark):
    docs = [(1, "a b"), (2, None)]
    assert drawn(spark, docs, []) == plain(docs, [])
    assert drawn(spark, [], ["x"]) == []


def test_cutoff_is_the_key_in_that_place(spark):
    rng = np.random.default_rng(4)
    keys = [(int(a), i) for i, a in enumerate(rng.integers(0, 20, 900))]
    table = spark.createDataFrame(keys, "a long, b long").repartition(7)
    ws = Workspace.fresh(spark, "test-cutoff")
    for count in (1, 450, 900):
        assert I.cutoff(table, count, ws, rest=10) == sorted(keys)[count - 1]


def test_pieces_hold_every_run_once():
    words = [b"%d" % (i * i % 11) for i in range(50)]
    whole = np.sort(np.concatenate(list(I.feature_buckets(words))))
    assert (np.sort(np.concatenate(list(I.feature_buckets(words, piece=7)))) == whole).all()


def test_drawn_documents_of_a_folder(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    docs = [(r.doc_id, r.text) for r in read("documents").collect()]
    got = sorted(map(tuple, I.documents_like_benchmark(spark, small).collect()), key=str)
    assert got == plain(docs, [r.text for r in read("benchmark").collect()])
