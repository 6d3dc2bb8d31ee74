"""License notices in documents, also where they are misspelt or slightly reworded.

A notice may differ from its wording by a few single-character edits.  Cut into
one piece more than it may have edits, it keeps at least one piece unchanged, so
one pass for all pieces of all notices finds every place worth a closer look.
There the ``regex`` library matches the whole notice within its budget of edits.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.decontamination import words_of
from quarry.sources import scan_table

# Names of licenses, which count only as they stand: label and words.
NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# Opening words of common notices: label and words.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("cc", "creative commons attribution"),
    ("cc", "licensed under cc by"),
    ("cc-nc", "creative commons attribution noncommercial"),
    ("cc-nc", "licensed under cc by nc"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("unlicense", "free and unencumbered software released into the public domain"),
]
FOUND = ("struct<n_words:bigint,places:array<struct<label:string,is_name:boolean,first:bigint,past:bigint,edits:int,"
         "likeness:double>>>")


class NoticeFinder:
    """Finds runs of whole words that are within a number of edits of one of the notices."""

    def __init__(self, notices: list[tuple[str, int]]):
        self.notices, self.seeds, places = notices, ahocorasick.Automaton(), defaultdict(list)
        for number, (text, edits) in enumerate(notices):
            cuts = np.linspace(0, len(text), edits + 2).astype(int).tolist()
            for first, past in zip(cuts, cuts[1:]):
                places[text[first:past]].append((number, past))
        for seed, found in places.items():
            self.seeds.add_word(seed, found)
        self.seeds.make_automaton()
        self.patterns = [regex.compile(f"(?e)(?<= )(?:{regex.escape(text, literal_spaces=True)}){{e<={edits}}}(?= )")
                         for text, edits in notices]

    def find(self, words: list[bytes]) -> list[tuple[int, int, int, int]]:
        """Number of the notice, first word, word past the last, and edits of every place."""
        text = f" {b' '.join(words).decode(errors='replace')} "
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for last, seeds in self.seeds.iter(text):
            for number, past in seeds:
                wording, edits = self.notices[number]
                start = last + 1 - past
                first, end = max(0, start - edits - 1), start + len(wording) + edits + 1
                own = windows[number]
                if own and first <= own[-1][1]:
                    own[-1] = [min(first, own[-1][0]), max(end, own[-1][1])]
                else:
                    own.append([first, end])
        if not windows:
            return []
        borders = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        found = [(number, m.start(), m.end(), sum(m.fuzzy_counts))
                 for number, own in windows.items() for first, end in own for m in self.patterns[number].finditer(text, first, end)]
        if not found:
            return []
        number, first, past, edits = zip(*found, strict=True)
        first, past = (np.searchsorted(borders, np.array(x) - less).tolist() for x, less in ((first, 1), (past, 0)))
        return list(zip(number, first, past, edits, strict=True))


def find_licenses(docs: DataFrame, names: list[tuple[str, str]] = NAMES, notices: list[tuple[str, str]] = NOTICES,
                  one_in: int = 20) -> DataFrame:
    """The documents with a struct column ``licenses`` beside their own columns.

    Its fields: ``n_words``, the text's words; ``places``, ordered by first word.
    A place has the ``label`` of what was found; ``is_name``, whether that is one
    of the ``names``, which must stand there exactly; the words ``first`` to
    before ``past``, from 0; the ``edits`` in which the place differs; and its
    ``likeness``, the share of characters that are unchanged.

    A notice may have one edit in ``one_in`` characters.  All places of a name are
    listed; of overlapping places of one notice, one is.  Null texts are empty and
    have no words; repeated rows are judged alike; a column called ``licenses`` is
    replaced.
    """
    wordings = [(label, True, text, 0) for label, text in names]
    wordings += [(label, False, text, len(text) // one_in) for label, text in notices]
    held: list[NoticeFinder] = []

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(NoticeFinder([(text, edits) for *_, text, edits in wordings]))
        rows = []
        for text in texts:
            words = words_of(text)
            places = []
            for number, first, past, edits in sorted(held[0].find(words), key=lambda place: place[1:3]):
                label, is_name, wording, _ = wordings[number]
                places.append({"label": label, "is_name": is_name, "first": first, "past": past, "edits": edits,
                               "likeness": 1 - edits / len(wording)})
            rows.append((len(words), places))
        return pd.DataFrame(rows, columns=["n_words", "places"])

    return docs.withColumn("licenses", scan(F.col("text").cast("binary")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Places and labels of licenses in all documents of a folder."""
    found = find_licenses(scan_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.col("licenses.places")
    names = F.filter(places, lambda p: p["is_name"])
    labels = lambda some: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(some, lambda p: p["label"]))))
    return found.select(
        "doc_id", "licenses.n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(names, lambda p: p["first"])).alias("last_word"),
        labels(names).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["likeness"])), F.lit(0.0)).alias("score"))
