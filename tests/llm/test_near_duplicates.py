"""Near-duplicate groups against comparing every pair."""

import re

import numpy as np
import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import keep_one_per_group, link_fingerprints, near_duplicate_groups, simhash, trie_links
from quarry.sinks import Workspace


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, budget):
    """Smallest member of each value's group, by comparing all pairs until nothing changes."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= budget and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def clustered(seed, centres, copies):
    rng = np.random.default_rng(seed)
    prints = set()
    for centre in rng.integers(0, 1 << 63, centres, dtype=np.uint64).tolist():
        for _ in range(copies):
            prints.add(centre ^ sum(1 << b for b in set(rng.integers(0, 64, 2).tolist())))
    return sorted(prints)


@pytest.mark.parametrize("text", [None, "", "a b", "One two three  FOUR\tÄÖ five", "x " * 700, "a b c d e f"])
def test_simhash_matches_counting_each_bit(text):
    assert simhash(None if text is None else text.encode()) == plain_simhash(text)


def test_trie_join_finds_every_close_pair_once():
    values = clustered(1, 12, 12)
    array = np.array(values, np.uint64)
    i, j = trie_links(array, array, 0, 0, 2, chunk=64)
    found = sorted(tuple(sorted(p)) for p in zip(i.tolist(), j.tolist(), strict=True))
    n = len(values)
    assert found == [(a, b) for a in range(n) for b in range(a + 1, n) if (values[a] ^ values[b]).bit_count() <= 2]


def test_crowded_subtrees_are_split_without_losing_links(spark):
    values = clustered(2, 6, 25)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    ws = Workspace.fresh(spark, "test")
    roots = {r.node % 2**64: r.root % 2**64
             for r in connected_components(link_fingerprints(frame, 2, ws, leaf=5), ws).collect()}
    groups, expected = {}, {}
    for v, r in plain_groups(values, 2).items():
        groups.setdefault(roots.get(v, v), set()).add(v)
        expected.setdefault(r, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_groups_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, "a b c d", "x"), (3, "A b\nc d", "x"), (9, None, "x"), (7, "", None), (8, "other words here", "x"),
            (None, "a b c d", "x"), (12, long, "x"), (11, long + " tail", "x"), (8, "other words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    prints = {d: plain_simhash(t) for d, t, _ in rows if d is not None}
    group = plain_groups(sorted(set(prints.values())), 2)
    first = {}
    for d in sorted(prints, reverse=True):
        first[group[prints[d]]] = d
    assert got == sorted([(d, first[group[prints[d]]]) for d, _, _ in rows if d is not None] + [(0, 3)])
    kept = keep_one_per_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


def test_one_row_is_kept_of_copies_without_or_with_the_same_id(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "other words here now"), (4, "other words here now"), (None, "other words here now")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d", "other words here now"]
    assert {r.text: r.doc_id for r in kept} == {"a b c d": None, "other words here now": 4}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
