"""Licence notices in texts, by an exact set-similarity join with known notices.

Each line of a text is a block, and so is each run of as many words as a notice has,
since notices are often wrapped over several lines. A block matches a notice when it
holds at least the wanted share of the notice's distinct words, and all of those that
tell licences apart, such as their names. Words are ordered from rare to common over
the whole corpus, so most texts are ruled out by a few rare words; length and position
bounds rule out most of the rest before sets are compared. Only notices that the text
as a whole could match are sought in its blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty

#: Phrases that name a licence outright, with its label.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Words of well-known licence notices, with the licence's label.
LICENSE_NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under "
            "the terms of the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("epl", "This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License"),
    ("eupl", "Licensed under the European Union Public Licence EUPL"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
]
#: Words that tell licences apart: a match must hold those that its notice has.
TELLING_WORDS = {
    b"affero", b"apache", b"cc", b"eclipse", b"eupl", b"general", b"gnu", b"lesser", b"mit", b"mozilla", b"nc", b"nd",
    b"sa",
}
#: Labels that a more specific one replaces, if their notice is part of its notice.
LESS_SPECIFIC = {
    "lgpl": {"gpl"}, "agpl": {"gpl"}, "cc-by-sa": {"cc-by"}, "cc-by-nc": {"cc-by"}, "cc-by-nd": {"cc-by"},
    "cc-by-nc-sa": {"cc-by", "cc-by-nc", "cc-by-sa"}, "cc-by-nc-nd": {"cc-by", "cc-by-nc", "cc-by-nd"},
}

#: Lower-cases A to Z and turns every other ASCII character but digits into a space.
_FOLD = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A
    else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80
    else 0x20
    for byte in range(256)
)


def fold(text: str) -> bytes:
    """UTF-8 text in which words (digits, a-z, non-ASCII) are parted by spaces only."""
    return text.encode().translate(_FOLD)


class NoticeIndex:
    """Prefix index over the notices' distinct words, rare words first."""

    def __init__(self, notices: list[tuple[str, str]], counts: dict[bytes, int], share: float):
        self.order = {
            word: place for place, word in enumerate(sorted(
                {word for _, notice in notices for word in fold(notice).split()},
                key=lambda word: (counts.get(word, 0), word),
            ))
        }
        self.notices, self.lengths, self.prefixes = [], [], defaultdict(list)
        for number, (label, notice) in enumerate(notices):
            words = sorted(self.order[word] for word in set(fold(notice).split()))
            needed = max(1, math.ceil(share * len(words) - 1e-9))
            self.notices.append((label, frozenset(words), needed))
            self.lengths.append(len(fold(notice).split()))
            for at, word in enumerate(words[:len(words) - needed + 1]):
                self.prefixes[word].append((number, at))
        self.telling = {self.order[word] for word in TELLING_WORDS if word in self.order}
        places = {place: word for word, place in self.order.items()}
        self.rare = frozenset(places[place] for place in self.prefixes)

    def matches(self, text: str) -> Iterator[tuple[str, float]]:
        """Label and largest contained share of every notice that some block matches."""
        words = [self.order.get(word) for word in fold(text).split()]
        if not (likely := list(self.candidates({word for word in words if word is not None}))):
            return
        lines = [{self.order.get(word) for word in fold(line).split()} for line in text.split("\n")]
        for number in likely:
            label, wanted, needed = self.notices[number]
            telling = wanted & self.telling
            common = max(
                self.most_in_run(words, wanted, telling, self.lengths[number]),
                max((len(wanted & line) for line in lines if telling <= line), default=0))
            if common >= needed:
                yield label, common / len(wanted)

    @staticmethod
    def most_in_run(
        words: list[int | None], wanted: frozenset[int], telling: frozenset[int], length: int,
    ) -> int:
        """Most distinct wanted words among ``length`` words in a row with all telling ones."""
        most, held, run = 0, Counter(), deque()
        for at, word in enumerate(words):
            if word not in wanted:
                continue
            run.append((at, word))
            held[word] += 1
            while run[0][0] <= at - length:
                gone = run.popleft()[1]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            if len(held) > most and telling <= held.keys():
                most = len(held)
        return most

    def candidates(self, present: set[int]) -> Iterator[int]:
        """Numbers of the notices of which the words hold the wanted share."""
        words = sorted(present)
        seen = set()
        for at, word in enumerate(words):
            for number, place in self.prefixes.get(word, ()):
                _, wanted, needed = self.notices[number]
                # Words before a first common one cannot be common as well.
                most = 1 + min(len(words) - at, len(wanted) - place) - 1
                if number in seen or len(words) < needed or most < needed:
                    continue
                seen.add(number)
                if len(wanted & present) >= needed:
                    yield number


def word_frequencies(docs: DataFrame, words: set[bytes], text_column: str) -> dict[bytes, int]:
    """In how many texts of the corpus each of the given words occurs."""

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        found: Counter = Counter()
        for text in text_or_empty(batch[text_column]):
            found.update(words.intersection(fold(text).split()))
        return pd.DataFrame({"word": list(found), "texts": list(found.values())})

    counts = map_rows(docs, [text_column], "word binary, texts long", convert)
    # At most one row for each word of the notices.
    rows = counts.groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    return {bytes(row.word): row.texts for row in rows}


def scan_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] | None = None,
    phrases: dict[str, str] | None = None,
    share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licences named or noted in every text.

    ``n_base`` counts the places where a phrase's words stand in a row, and
    ``first_word`` and ``last_word`` give the smallest and largest word position of
    these, from 0, or null. ``base_labels`` come from phrases; ``labels`` add those
    of notices of which some line, or as many words in a row as the notice has, holds
    ``share`` of the distinct words and all telling ones; of notices that contain one
    another, only the most specific label is added. ``score`` is the largest share held of a matched notice, 1 for a phrase, else 0.

    Null and empty texts have no words and no labels. Rows with repeated ids are
    judged on their own, an empty table gives an empty result, and other columns are
    not read.
    """
    notices = LICENSE_NOTICES if notices is None else notices
    phrases = LICENSE_PHRASES if phrases is None else phrases
    wanted = {word for _, notice in notices for word in fold(notice).split()}
    index = NoticeIndex(notices, word_frequencies(docs, wanted, text_column), share)
    labels_of = {b" ".join(fold(phrase).split()): label for phrase, label in phrases.items()}
    ends = {phrase.split()[-1] for phrase in labels_of}
    # Looking ahead finds places that overlap.
    places = re.compile(rb"(?<!\S)(?=(%s)(?!\S))" % b"|".join(
        rb" +".join(map(re.escape, phrase.split()))
        for phrase in sorted(labels_of, key=len, reverse=True)
    )) if labels_of else None

    def scan(text: str) -> tuple:
        folded = fold(text)
        words = folded.split()
        present = set(words)
        starts, base, labels, score = [], set(), set(), 0.0
        if places and not ends.isdisjoint(present):
            before, counted = 0, 0
            for found in places.finditer(folded):
                before += len(folded[counted:found.start()].split())
                counted = found.start()
                starts.append(before)
                base.add(labels_of[b" ".join(found[1].split())])
                score = 1.0
        if not index.rare.isdisjoint(present):
            for label, held in index.matches(text):
                labels.add(label)
                score = max(score, held)
        labels -= {less for label in labels for less in LESS_SPECIFIC.get(label, ())}
        return (
            len(words), len(starts), starts[0] if starts else None,
            starts[-1] if starts else None, ",".join(sorted(base)),
            ",".join(sorted(base | labels)), score,
        )

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        found = zip(*map(scan, text_or_empty(batch[text_column])), strict=True)
        columns = {name: pd.Series(values, dtype=object)
                   for name, values in zip(names, found, strict=True)}
        return pd.DataFrame({id_column: batch[id_column].reset_index(drop=True), **columns})

    return map_rows(
        docs, [id_column, text_column],
        f"`{id_column}` long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double", convert,
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
