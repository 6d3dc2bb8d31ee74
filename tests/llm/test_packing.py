"""Packed pieces must hold every token once and leave little room."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import default_tokenizer, first_fit_decreasing, load_encoder, pack_documents

TEXTS = ["", "Plain words, it's 12 o'clock.", "two  spaces \n\n and\ttabs   ", "  lead", "Ünï çode 漢字 ½",
         "a <|endoftext|> b", " x  y"]


def plain_first_fit(lengths, capacity):
    room, places = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [capacity] * (at == len(room))
        places[i] = (at, capacity - room[at])
        room[at] -= lengths[i]
    return [places[i] for i in range(len(lengths))]


def test_encoder_gives_the_ids_of_the_vocabulary_file():
    encode, exact = load_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in TEXTS:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids


def test_tournament_tree_equals_plain_first_fit():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 300):
        lengths = rng.integers(1, 65, n)
        assert list(zip(*map(list, first_fit_decreasing(lengths, 64)), strict=True)) == plain_first_fit(lengths, 64)


def test_every_token_has_one_place(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(90, None, 1), (91, "word " * 500, 2), (91, "word " * 500, 2),
                                                        (None, "no id", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = pack_documents(docs, default_tokenizer(), capacity=64, group_docs=4).toPandas()
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, _ in rows[:-3]:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert [t for ids in own.ids for t in ids] == [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in pieces.itertuples())
    repeated = exact.encode("word " * 500, add_special_tokens=False).ids
    assert pieces[pieces.doc_id == 91].length.sum() == 2 * (len(repeated) + 1)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 64


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
