"""Tests for locating license names and notices in text, including reworded notices."""

import random

from rosterflow.llm.license_templates import LICENSE_NAMES
from rosterflow.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    generate_text,
    uses_python_udf,
    tokenize,
)
from tests.support import collect_rows

# Synthetic license notice used as the template to match.
LICENSE_NOTICE_WORDS = [f"{word}{n}" for n, word in enumerate(generate_words(4, 40))]


def find_license_spans(spark, *word_lists: list[str]) -> list[list[tuple]]:
    docs = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    results = (
        scan_licenses(docs, {" ".join(LICENSE_NOTICE_WORDS): "own"})
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.start, span.stop, span.score) for span in row.spans] for row in results
    ]


def test_merges_nearby_alignment_diagonals_and_ignores_fragments(spark):
    assert find_license_spans(
        spark,
        ["before", *LICENSE_NOTICE_WORDS, "after"],
        [
            *LICENSE_NOTICE_WORDS[:10],
            "two",
            "more",
            *LICENSE_NOTICE_WORDS[10:25],
            "another",
            *LICENSE_NOTICE_WORDS[25:],
        ],
        LICENSE_NOTICE_WORDS[:12] + LICENSE_NOTICE_WORDS[15:],
        [*LICENSE_NOTICE_WORDS[:20], "swapped", *LICENSE_NOTICE_WORDS[21:]],
        LICENSE_NOTICE_WORDS + LICENSE_NOTICE_WORDS,
        LICENSE_NOTICE_WORDS[:20],
        [*LICENSE_NOTICE_WORDS[:20], *["far"] * 30, *LICENSE_NOTICE_WORDS[20:]],
        LICENSE_NOTICE_WORDS[20:] + LICENSE_NOTICE_WORDS[:20],
    ) == [
        [(1, 41, 1.0)],
        [(0, 43, 40 / 43)],
        [(0, 37, 37 / 40)],
        [(0, 40, 39 / 40)],
        [(0, 40, 1.0), (40, 80, 1.0)],
        [],
        [],
        [],
    ]


def test_finds_all_license_name_occurrences_without_false_positives(spark):
    rng = random.Random(5)
    parts = [
        "MIT",
        "License",
        "apache",
        "General",
        "PUBLIC",
        "license",
        "licensé",
        "mİt",
        "x",
    ]
    separators = [" ", "\n", "-", "_", ", ", "", " "]
    rows = [
        (
            n,
            "".join(
                rng.choice(parts) + rng.choice(separators)
                for _ in range(rng.randint(0, 60))
            ),
        )
        for n in range(10, 400)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (9, "mit license"),
        (8, generate_text(1, 150_000) + " Apache License"),
    ]
    scanned = scan_licenses(documents(spark, rows + rows[:30], clashing=True))
    results = collect_rows(scanned)

    assert len(results) == len(rows) and not uses_python_udf(scanned)
    for row in results:
        words = tokenize(dict(rows)[row["doc_id"]], WORD_PATTERN)
        expected = sorted(
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.lower().split()
        )
        assert row["n_words"] == len(words)
        assert [(span["start"], span["label"]) for span in row["spans"]] == expected


def test_labels_rewrapped_notice_without_license_name(spark):
    text = """ * Redistribution and use in source and binary forms, with or without
        * modification, are hereby permitted provided that the following conditions are met:"""
    (span,) = scan_licenses(documents(spark, [(1, text)])).first().spans
    assert (span.label, span.score) == ("bsd", 21 / 22)
