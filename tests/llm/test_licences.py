"""Test that licence detection tolerates cosmetic differences but rejects substantive changes."""

from __future__ import annotations

import hashlib
import textwrap

from martloom.llm.licence_catalog import (
    APACHE_HEADER,
    MIT,
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    known_licences,
)
from martloom.llm.licences import scan_licences
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

# The copyright holders are fictional, and the licence texts are intentionally modified.
REWRAPPED_MIT = (
    " ".join(MIT.split())
    .replace("copyright notice", "\ncopyright notice")
    .replace('"', "“")
)
CASES = [
    *[(text, licence, [licence]) for licence, text in LICENCE_TEXTS.items()],
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n\r\n{MIT.upper()}",
        "MIT",
        ["MIT"],
    ),
    (
        REWRAPPED_MIT.replace("sublicense", "sub-licence").replace("NONINF", "NON-INF"),
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent(f"© Nobody\n{APACHE_HEADER}", " * ").replace("http:", "https:"),
        "Apache-2.0",
        ["Apache-2.0"],
    ),
    (
        f"{textwrap.indent(APACHE_HEADER, '# ')}\n\n{generate_text(1)}",
        None,
        ["Apache-2.0"],
    ),
    (
        f"{generate_text(2)}\nLicensed under CC BY-NC 4.0.\nALL RIGHTS RESERVED",
        None,
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
    ),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT}It shall not be used on Sundays.", None, []),
    ("This is not released under the MIT License.", None, []),
    ("Copyright 2031 Nobody\n---", None, []),
]


def test_matches_only_equivalent_licence_texts(spark):
    docs_df = documents(spark, enumerate(text for text, _, _ in CASES))
    actual = collect_sorted_rows(
        scan_licences(docs_df, known_licences(spark)).drop("canonical_digest")
    )
    assert actual == [
        (index, full_match, licences, bool(licences))
        for index, (_, full_match, licences) in enumerate(CASES)
    ]


def test_custom_catalog_is_normalised_like_documents(spark):
    catalog_df = spark.createDataFrame(
        [
            ("b", "Use & enjoy"),
            ("a", "use and enjoy!"),
            (None, "use and enjoy"),
            ("blank", None),
        ],
        ["licence", "text"],
    )
    actual = collect_sorted_rows(
        scan_licences(documents(spark, [(1, "USE,\nAND ENJOY"), (2, "")]), catalog_df)
    )
    digests = [
        hashlib.sha256(text).hexdigest()[:32] for text in (b"use and enjoy", b"")
    ]
    assert actual == [
        (1, digests[0], "a", ["a"], True),
        (2, digests[1], None, [], False),
    ]
