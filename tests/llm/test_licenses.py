"""Licence scans against a plain pass over each text."""

import re
import time

from tillroll.llm.licenses import LESS_SPECIFIC, LICENSE_NOTICES, LICENSE_PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, share=0.8):
    words = WORD.findall(lower(text))
    starts = [
        (k, label) for phrase, label in LICENSE_PHRASES.items() for k in range(len(words))
        if words[k:k + len(phrase.split())] == phrase.split()
    ]
    labels = set()
    lines = [WORD.findall(line) for line in lower(text).split("\n")]
    for label, notice in LICENSE_NOTICES:
        wanted = WORD.findall(lower(notice))
        runs = [words[k:k + len(wanted)] for k in range(len(words))]
        wanted = set(wanted)
        telling = wanted & set("affero apache cc eclipse eupl general gnu lesser mit mozilla nc nd sa".split())
        if any(len(wanted & set(block)) >= share * len(wanted) - 1e-9 and telling <= set(block)
               for block in lines + runs):
            labels.add(label)
    labels -= {less for label in labels for less in LESS_SPECIFIC.get(label, ())}
    labels |= {label for _, label in starts}
    at = [k for k, _ in starts]
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in starts})), ",".join(sorted(labels)))


TEXTS = [
    None, "", "no notice here", "MIT\nLicense! the mit-license", "summit license", "mit licenses",
    "Text.\nLicensed under CC BY-NC 4.0.\nmore", "under the Apache License, Version 2.0",
    "the work is licensed under gnu general public license version 3",
    "GENERAL public\tlicense general public license", "İmit license", "émit license",
    "Redistribution in source and binary forms with or without modification are permitted",
    "apache " * 5000 + "license", "the of and " * 3000 + "\n" + LICENSE_NOTICES[1][1],
]


def test_scan_equals_a_plain_pass(documents):
    docs = documents(list(enumerate(TEXTS))).withColumnRenamed("n_chars", "labels")
    found = {row.doc_id: row for row in scan_licenses(docs).collect()}
    for k, text in enumerate(TEXTS):
        assert tuple(found[k])[1:7] == plain(text), text
        assert 0 <= found[k].score <= 1
        assert (found[k].score > 0) == bool(found[k].labels)


def test_wrapped_notices_are_found(documents):
    texts = [
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions\n * are met:",
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files (the \"Software\"), to deal",
    ]
    found = {row.doc_id: row.labels for row in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert found == {0: "bsd", 1: "mit"}


def test_notices_get_their_own_label_only(documents):
    texts = [notice for _, notice in LICENSE_NOTICES] + [
        "Released under the BSD License", "Licensed under the Educational Community License, Version 2.0"]
    found = {row.doc_id: row.labels for row in scan_licenses(documents(list(enumerate(texts)))).collect()}
    # The phrase "general public license" stays a sign of its own.
    own = [",".join(sorted({"gpl", label})) if "General Public" in notice else label
           for label, notice in LICENSE_NOTICES]
    assert found == dict(enumerate([*own, "", ""]))


def test_many_phrases_in_one_text_take_time_in_proportion(documents):
    start = time.perf_counter()
    row = scan_licenses(documents([(1, "mit license " * 100_000)])).first()
    assert (row.n_base, row.first_word, row.last_word) == (100_000, 0, 199_998)
    assert time.perf_counter() - start < 30


def test_repeated_rows_and_empty_table(documents):
    assert scan_licenses(documents([(1, "mit license")] * 3)).count() == 3
    assert scan_licenses(documents([])).count() == 0
