from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, physical_plan, prose
from tickloom.llm import queries
from tickloom.llm.licenses import (
    KNOWN_SENTENCES,
    LEGAL_STEMS,
    LicenseRule,
    scan_licenses,
)

# Abridged sentences from the BSD and MIT licenses, with a fictional copyright holder.
BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software "
    "without specific prior permission.",
    'THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software, subject to:\n#",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
CASES = [
    ("\n * ".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:4] + BSD[5:]), ["BSD-2-Clause"], "permissive"),
    ("\n".join(BSD[1:4] + ["No licence is given to armies."] + BSD[5:]), [], "unknown"),
    ("\n# ".join(MIT), ["MIT"], "permissive"),
    ("\n".join(reversed(MIT)), [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Released under the GNU Lesser General Public Licence v2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later\nint main;",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Licensed under CC BY-NC 4.0. Code released under the MIT License.",
        ["CC-BY-NC", "MIT"],
        "non_commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Released under the MIT License.\n" * 3, ["MIT"], "permissive"),
    ("This is not released under the MIT License.", [], "unknown"),
    (
        f"{prose(1, 100_000)}\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("The cat lay under the mitten.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_expected_licenses_and_categories(spark):
    result = scan_licenses(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
        )
    )
    assert_rows_equal(
        result.drop("sentence_ids"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)],
    )


def test_custom_sentences_and_rules_with_null_and_duplicate_ids(spark):
    sentences = {"ours": "house licen[s]e", "free": "no rights are claimed"}
    rules = [LicenseRule("House", "public_domain", ("ours", "free"))]
    docs = make_documents_df(
        spark,
        [(None, "House licence. Hello there. No rights are claimed. Warranty void.")]
        * 2,
    )
    expected = (None, ["House"], "public_domain", ["ours", "free", "unknown"])
    assert_rows_equal(scan_licenses(docs, sentences, rules), [expected] * 2)


def test_every_known_sentence_has_a_legal_stem():
    assert [
        name
        for name, pattern in KNOWN_SENTENCES.items()
        if not any(stem in pattern for stem in LEGAL_STEMS)
    ] == []


def test_matches_known_sentences_that_do_not_mention_rights(spark):
    texts = [
        "This is free and unencumbered software released into the public\n# domain.",
        "\n".join([*MIT[:2], 'The software is provided "as is".']),
        "You should have received a copy of the GNU GPL.",
    ]
    expected = [
        (0, ["Unlicense"], "public_domain", ["unlicense_release"]),
        (1, ["MIT"], "permissive", ["mit_permission", "mit_notice", "as_is"]),
        (2, [], "unknown", ["gnu_copy"]),
    ]
    assert_rows_equal(
        scan_licenses(make_documents_df(spark, enumerate(texts))), expected
    )


def test_custom_sentences_do_not_require_a_legal_stem(spark):
    # This is a fictional license used only for the test.
    docs = make_documents_df(
        spark, [(1, "Hello there. Do as you please!"), (2, "Hello there."), (3, None)]
    )
    result = scan_licenses(
        docs,
        {"free": "do as you (?:like|please)"},
        [LicenseRule("Free", "permissive", ("free",))],
    )
    assert_rows_equal(
        result,
        [
            (1, ["Free"], "permissive", ["free"]),
            (2, [], "none", []),
            (3, [], "none", []),
        ],
    )


def test_scans_corpus_without_python_udfs_or_shuffle(spark, small_capture):
    report = queries.license_report(spark, small_capture)
    assert "Python" not in physical_plan(report) and "Exchange" not in physical_plan(
        report
    )
    licensed_docs = queries.table(spark, small_capture, "documents").filter(
        "text rlike 'icense|rights reserved'"
    )
    assert_rows_equal(
        report.filter("size(licenses) > 0").select("doc_id"),
        licensed_docs.select("doc_id"),
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
