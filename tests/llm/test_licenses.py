import math
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from barlake.llm.license_templates import PROPRIETARY, iter_template_texts
from barlake.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import random_text, uses_python_udf, table
from tests.support import collect_sorted_rows

LONGEST_TEMPLATES = dict(
    sorted(iter_template_texts(), key=lambda template: len(template[1]))
)


def files(spark, rows):
    return table(
        spark,
        rows,
        ["license", "match", "directory"],
        repo=pa.string(),
        path=pa.string(),
        text=pa.string(),
    )


def to_comment_block(text):
    lines = ["Copyright 2020 Made Up. All rights reserved.", "", *text.split("\n")]
    return "".join(f"# {line.strip()}\n" for line in lines)


def test_detects_headers_and_inherits_license_from_nearest_directory(spark):
    cases = [
        ("a", "LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "license_file", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            LONGEST_TEMPLATES["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "a",
            "lib/bsd.c",
            to_comment_block(LONGEST_TEMPLATES["BSD-3-Clause"]) + "\nint x;",
            "BSD-3-Clause",
            "header",
            "lib/bsd.c",
        ),
        *[("a", "lib/deep/er/x.c", None, "GPL-2.0", "inherited", "lib/COPYING.txt")]
        * 2,
        (
            "a",
            "lib/odd/LICENCE",
            "Ask me first.",
            UNRECOGNISED,
            "license_file",
            "lib/odd/LICENCE",
        ),
        ("a", "lib/odd/y.c", "", UNRECOGNISED, "inherited", "lib/odd/LICENCE"),
        (
            "a",
            "library/license.py",
            "def check_license(): pass",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "long.md",
            f"{random_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "long.md",
        ),
        ("a", None, "nameless", None, "none", None),
        ("b", "./x/z.c", "z", "Apache-2.0", "inherited", "x/LICENSE-APACHE"),
        (
            "b",
            "own.c",
            "// (c) 2020 Made Up. All rights reserved.",
            PROPRIETARY,
            "header",
            "own.c",
        ),
        ("b", "top.c", "She lost her driving licence in May.", None, "none", None),
        (
            "b",
            "x/LICENSE-APACHE",
            LONGEST_TEMPLATES["Apache-2.0"],
            "Apache-2.0",
            "license_file",
            "x/LICENSE-APACHE",
        ),
        (
            "b",
            "x/LICENSE-MIT",
            "Released under the MIT Licence.",
            "MIT",
            "license_file",
            "x/LICENSE-MIT",
        ),
        (
            None,
            "tag.c",
            "// SPDX-License-Identifier: LGPL-2.1",
            "LGPL-2.1",
            "header",
            "tag.c",
        ),
    ]
    scanned = scan_licenses(files(spark, cases))
    actual = collect_sorted_rows(
        scanned, "repo", "path", "license", "origin", "license_path"
    )
    assert actual == [(repo, path, *expected) for repo, path, _, *expected in cases]
    assert not uses_python_udf(scanned)


def test_cosine_similarities_match_brute_force(spark):
    templates = {
        "A": "license to use and to share",
        "B": "license to read only",
        "C": "no license at all",
    }
    texts = [
        "a license to use and to share and to use",
        "license to read",
        "license",
        "no license to share at all",
    ]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term for text in templates.values() for term in count_terms(text)
    )

    def compute_tfidf(text):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text):
        return max(
            (
                sum(
                    w * compute_tfidf(template)[t]
                    for t, w in compute_tfidf(text).items()
                ),
                name,
            )
            for name, template in templates.items()
        )

    templates_df = table(
        spark, [*templates.items(), ("D", None)], license=pa.string(), text=pa.string()
    )
    scanned = scan_licenses(
        files(spark, [("r", str(i), text) for i, text in enumerate(texts)]),
        templates_df,
        min_cosine=0,
    )
    actual = [
        row[1:] for row in collect_sorted_rows(scanned, "path", "cosine", "license")
    ]
    assert actual == [
        (pytest.approx(cosine), name) for cosine, name in map(find_best_match, texts)
    ]


def test_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
