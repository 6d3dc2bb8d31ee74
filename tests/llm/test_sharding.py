"""Shards must be even, gapless and hold every source in proportion."""

import zlib
from collections import Counter

from quarry.llm.sharding import interleave_shards


def test_shards_match_the_mixture(spark):
    rows = [(i, f"text {i % 50} é", "hot" if i % 3 else f"s{i % 4}") for i in range(1203)]
    rows += [(None, None, None), (5, "text 5 é", "s1"), (5, "text 5 é", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = interleave_shards(docs.selectExpr("*", "1 AS bucket", "2 AS place"), bucket_rows=100).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    for source, n in Counter(s for _, _, s in rows).items():
        share = Counter(r.shard for r in got if r.source == source)
        assert all(abs(share[s] - n / 8) <= 2 for s in range(8))


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "doc_id long, text string, source string")
    assert sorted(r.slot for r in interleave_shards(few).collect()) == [0, 0]
    assert interleave_shards(few.where("doc_id > 2")).count() == 0
