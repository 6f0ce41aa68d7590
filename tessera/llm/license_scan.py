"""Finding licence notices and licence names in documents.

The notices of common licences are templates, kept in a positional index: for
each licence word, the templates and places where it stands.  A document is
looked up by the licence words in it that are rarest in the corpus.  Where
enough of them stand at the same distances as in a template, the template's
mandatory phrases are verified on the spot, and the rest of its words give the
score.  Reworded notices are thus found too, and common words such as "of"
never start a search.

Names like "mit license" are exact phrases, found by their rarest word in turn.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import words_of
from tessera.session import read_table

#: (label, phrase): a licence is named wherever the phrase stands.
NAMES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: (label, notice, mandatory phrases), as the licences word them.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", ("hereby granted free of charge", "without restriction")),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at", ("apache license", "except in compliance with the license")),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ("free software", "gnu general public license")),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", ("free software", "gnu lesser general public license")),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ("free software", "gnu affero general public license")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("source and binary forms", "following conditions are met")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee is hereby granted",)),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at", ("mozilla public license",)),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software", ("free and unencumbered software",)),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright and related or neighboring rights",)),
    ("cc-by", "Licensed under CC BY 4.0", ("under cc by",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", ("cc by nc sa",)),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", ("cc by nc nd",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
)
RARE_WORDS = 8  # of a template, that are looked up: the rarest of those in the document
AGREEING = 0.5  # part of them that must stand at the template's distances
SHIFT = 6  # words that may have been added or left out before a word
MIN_SCORE = 0.6  # part of the template's words in place, weighted by rarity


@dataclass
class _Template:
    label: str
    words: np.ndarray
    phrases: list[np.ndarray]


class LicenseIndex:
    """Templates by the numbers of their words, and how rare each word is."""

    def __init__(self, names, notices, holders: dict[bytes, int], n_documents: int):
        texts = [t for _, t in names] + [t for _, t, _ in notices] + [p for _, _, phrases in notices for p in phrases]
        self.number = {w: k for k, w in enumerate(dict.fromkeys(w for t in texts for w in words_of(t)), 1)}
        rarity = [0.0] + [math.log((n_documents + 2) / (holders.get(w, 0) + 1)) for w in self.number]
        self.rarity = np.array(rarity)
        self.names = [(label, self._numbers(t)) for label, t in names]
        self.notices = [_Template(label, self._numbers(t), [self._numbers(p) for p in phrases]) for label, t, phrases in notices]

    def _numbers(self, text: str) -> np.ndarray:
        return np.array([self.number[w] for w in words_of(text)])

    def places(self, ids: np.ndarray, present: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where all words of ``phrase`` stand one after another in ``ids``."""
        if not present[phrase].all():
            return np.zeros(0, np.int64)
        rarest = int(np.argmin(present[phrase]))
        starts = np.flatnonzero(ids == phrase[rarest]) - rarest
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(ids))]
        for k, word in enumerate(phrase):
            starts = starts[ids[starts + k] == word]
        return starts

    def _notice_places(self, ids: np.ndarray, present: np.ndarray, notice: _Template) -> list[tuple[int, int, float]]:
        """``(first, end, score)`` of the places where a notice stands, perhaps reworded."""
        phrases = [self.places(ids, present, p) for p in notice.phrases]
        if not all(len(p) for p in phrases):
            return []
        held = np.unique(notice.words[present[notice.words] > 0])
        looked_up = held[np.argsort(-self.rarity[held], kind="stable")[:RARE_WORDS]]
        starts = np.sort(np.concatenate([np.flatnonzero(ids == notice.words[k]) - k for k in np.flatnonzero(np.isin(notice.words, looked_up))]))
        agree = np.searchsorted(starts, starts + SHIFT, "right") - np.arange(len(starts))
        found, end = [], 0
        for start in np.unique(starts[agree >= max(1, AGREEING * len(looked_up))]).tolist():
            if start + SHIFT < end or not all(np.any((p >= start - SHIFT) & (p <= start + len(notice.words) + SHIFT)) for p in phrases):
                continue
            at = start + np.arange(len(notice.words))[:, None] + np.arange(-SHIFT, SHIFT + 1)[None, :]
            inside = (at >= 0) & (at < len(ids))
            in_place = inside & (ids[np.where(inside, at, 0)] == notice.words[:, None])
            weights = self.rarity[notice.words] + 1e-9
            score = float(weights[in_place.any(axis=1)].sum() / weights.sum())
            if score >= MIN_SCORE:
                first, last = at[in_place].min(), at[in_place].max()
                end = int(last) + 1
                found.append((int(first), end, min(score, 1.0)))
        return found

    def search(self, words: list[bytes]) -> list[dict]:
        """Names and notices in a document, in order of their first word."""
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        present = np.bincount(ids, minlength=len(self.number) + 1)
        found = [
            {"label": label, "by": "name", "first": int(k), "end": int(k) + len(name), "score": 1.0}
            for label, name in self.names for k in self.places(ids, present, name)
        ]
        notices = [(score * len(n.words), n.label, first, end, score) for n in self.notices for first, end, score in self._notice_places(ids, present, n)]
        taken = np.zeros(len(ids), bool)
        for _, label, first, end, score in sorted(notices, reverse=True):  # notices resemble each other: the fullest one holds the place
            if not taken[first:end].any():
                taken[first:end] = True
                found.append({"label": label, "by": "notice", "first": first, "end": end, "score": score})
        return sorted(found, key=lambda f: (f["first"], f["end"], f["label"], f["by"]))


def _holders(documents: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How many documents hold each licence word, and how many there are."""

    def count(batches):
        holders, n = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            for text in batch.column(0):
                n += 1
                for word in vocabulary.intersection(words_of(text.as_py())):
                    holders[word] += 1
        yield pa.record_batch([pa.array([*holders, b""], pa.binary()), pa.array([*holders.values(), n], pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r.word): r.n for r in counted.collect()}  # one row for each licence word
    return counts, counts.pop(b"", 0)


def scan_licenses(documents: DataFrame, names=NAMES, notices=NOTICES) -> DataFrame:
    """``(doc_id, n_words, found)`` for every row of ``documents(doc_id, text)``.

    ``found`` lists each licence name and notice with its ``label``, what it was
    recognised ``by`` (``name`` or ``notice``), its word range ``first`` to
    ``end`` and a ``score`` up to 1, which is lower for reworded notices.  A null
    text has no words; repeated rows are scanned each.
    """
    counts, n_documents = _holders(documents, set(LicenseIndex(names, notices, {}, 0).number))
    index = documents.sparkSession.sparkContext.broadcast((names, notices, counts, n_documents))
    kind = documents.schema["doc_id"].dataType.simpleString()
    places = pa.list_(pa.struct([("label", pa.string()), ("by", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches):
        licenses = LicenseIndex(*index.value)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append(licenses.search(words))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, places)], ["doc_id", "n_words", "found"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, found array<struct<label:string,by:string,first:long,end:long,score:double>>"
    )


def license_report(documents: DataFrame) -> DataFrame:
    """One line for each document: its licence names, where they stand, and all licences found.

    Gives ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score)``.  The ``base`` columns and word places speak of licence
    names only, ``labels`` and ``score`` also of notices.
    """
    names = F.filter("found", lambda f: f["by"] == "name")

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scan_licenses(documents).withColumn("_names", names).select(
        "doc_id", "n_words", F.size("_names").cast("long").alias("n_base"),
        F.array_min("_names.first").alias("first_word"), F.array_max("_names.first").alias("last_word"),
        labels(F.col("_names")).alias("base_labels"), labels(F.col("found")).alias("labels"), F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )


def licensed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return license_report(read_table(spark, tables_dir, "documents"))
