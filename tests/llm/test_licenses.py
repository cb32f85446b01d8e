"""Test license detection and inheritance on a synthetic file tree."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

from barmill.llm import licenses
from barmill.llm.license_templates import PROPRIETARY, TEMPLATES, LICENSE_TITLES
from tests.llm.corpora import prose

SCHEMA = "doc_id LONG, repository STRING, path STRING, text STRING"


def get_longest_template(license_id):
    return max((text for key, text in TEMPLATES if key == license_id), key=len)


def make_source_file(license_id, comment_prefix):
    lines = [
        "Copyright 2001 Nobody. All rights reserved.",
        "",
        *textwrap.wrap(get_longest_template(license_id), 70),
    ]
    return "\n".join(
        [*(f"{comment_prefix} {line}" for line in lines), "import thing", prose(1, 300)]
    )


# (repository, path, text, expected license, expected evidence type, expected evidence path)
FILES = [
    (
        "a",
        "LICENSE",
        f"Copyright Nobody\n\n{get_longest_template('MIT')}",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    ("a", "main.py", None, "MIT", "inherited", "LICENSE"),
    ("a", None, "", "MIT", "inherited", "LICENSE"),
    (
        "a",
        "lib/COPYING.txt",
        get_longest_template("GPL-2.0"),
        "GPL-2.0",
        "license_file",
        "lib/COPYING.txt",
    ),
    (
        "a",
        "./lib//deep/er/x.c",
        prose(2, 50_000),
        "GPL-2.0",
        "inherited",
        "lib/COPYING.txt",
    ),
    ("a", "library/x.c", "My licence to drive expired.", "MIT", "inherited", "LICENSE"),
    (
        "a",
        "lib/y.c",
        make_source_file("BSD-3-Clause", " *"),
        "BSD-3-Clause",
        "header",
        "lib/y.c",
    ),
    (
        "a",
        "lib/z.c",
        make_source_file("BSD-2-Clause", "//"),
        "BSD-2-Clause",
        "header",
        "lib/z.c",
    ),
    ("a", "g.py", make_source_file("AGPL-3.0", "#"), "AGPL-3.0", "header", "g.py"),
    (
        "a",
        "odd/LICENSE.md",
        "Ask us first.",
        "NOASSERTION",
        "license_file",
        "odd/LICENSE.md",
    ),
    ("a", "odd/license.py", "pass", "NOASSERTION", "inherited", "odd/LICENSE.md"),
    (
        "b",
        "lib/x.c",
        "Licensed under the Foo License, Version 2.0.",
        None,
        "none",
        None,
    ),
    (
        "b",
        "z",
        prose(3, 9000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "z",
    ),
    (
        "b",
        "tag.rs",
        "// SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "header",
        "tag.rs",
    ),
    (
        "b",
        "closed",
        "(c) Nobody. All rights reserved.",
        PROPRIETARY,
        "header",
        "closed",
    ),
    (
        None,
        "LICENSE-MIT",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "LICENSE-MIT",
    ),
    (
        None,
        "LICENSE-ISC",
        "Released under the ISC License.",
        "ISC",
        "license_file",
        "LICENSE-ISC",
    ),
    *(
        (None, f"d{n % 300}/f{n}", "text", "MIT", "inherited", "LICENSE-MIT")
        for n in range(600)
    ),
]


def test_file_uses_own_license_or_inherits_nearest(spark):
    rows = [(n, *file[:3]) for n, file in enumerate(FILES)]
    files = spark.createDataFrame([*rows, rows[0], (None, "a", "nameless", "")], SCHEMA)
    detected = licenses.detect_licenses(
        files.selectExpr("*", "1 AS license", "1 AS directory", "1 AS passage")
    )
    actual = [
        (
            row.license,
            row.evidence,
            None if row.evidence_id is None else FILES[row.evidence_id][1],
        )
        for row in detected.orderBy("doc_id").collect()
    ]
    assert actual == [file[3:] for file in FILES]


def make_long_license(title, notice):
    """Build a license text from a title, many synthetic clauses and a recommended notice."""
    clauses = (f"{n}. This License {prose(n, 30)}." for n in range(30))
    return "\n\n".join([f"\n   {title}", *clauses, notice])


def test_license_variants_are_not_misclassified(spark):
    gpl = get_longest_template("GPL-2.0")
    apache = get_longest_template("Apache-2.0")
    lgpl = gpl.replace("GNU", "GNU Library")
    gpl_v1 = gpl.replace("version 2", "version 1")
    mozilla = apache.replace("Apache", "Mozilla Public").replace("2.0", "1.1")
    expected_by_text = {
        "SPDX-License-Identifier: CC-BY-ND-4.0": "CC-BY-ND-4.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause-Clear": None,
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY 3.0.": None,
        "This file is not released under the MIT License.": None,
        "# This file is not\n# released under the MIT License.": None,
        get_longest_template("MIT")
        + " The Software shall be used for Good, not Evil.": None,
        apache.replace("Apache", "Educational Community"): None,
        **dict.fromkeys((lgpl, gpl_v1, mozilla)),
        make_long_license(
            "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", lgpl
        ): None,
        make_long_license(
            "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", gpl_v1
        ): None,
        make_long_license(LICENSE_TITLES["GPL-2.0"], gpl): "GPL-2.0",
    }
    cases = [
        (path, *case)
        for path in ("LICENSE", "a.c")
        for case in expected_by_text.items()
    ]
    cases += [
        ("LICENSE", make_long_license("The Made-Up License", apache), None),
        (
            "LICENSE",
            f"Copyright Nobody\n\n{get_longest_template('MIT')} {prose(1, 70)}",
            None,
        ),
    ]
    files = spark.createDataFrame(
        [(n, str(n), *case[:2]) for n, case in enumerate(cases)], SCHEMA
    )
    assert [
        row.license
        for row in licenses.detect_licenses(files).orderBy("doc_id").collect()
    ] == [
        name or (licenses.UNRECOGNISED if path == "LICENSE" else None)
        for path, _, name in cases
    ]


def test_different_texts_with_same_id_and_path_are_classified_separately(spark):
    texts = (
        "Released under the MIT License.",
        "Released under the ISC License.",
        "nothing",
    )
    files = spark.createDataFrame([(1, "r", "f", text) for text in texts], SCHEMA)
    license_counts = Counter(
        row.license for row in licenses.detect_licenses(files).collect()
    )
    assert license_counts == {"MIT": 1, "ISC": 1, None: 1}


def test_random_tree_matches_reference_cosine_similarity_and_inheritance(spark):
    rng = random.Random(1)
    templates = {
        name: f"license to {prose(n, 9)} use and use" for n, name in enumerate("ABC")
    }

    def count_terms(passage):
        words = re.findall(r"\w+", passage)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(passage):
        doc_freq = {
            t: sum(t in count_terms(text) for text in templates.values())
            for t in count_terms(passage)
        }
        counts = count_terms(passage).items()
        weights = {
            t: (1 + math.log(n)) * math.log1p(3 / (doc_freq[t] or 1)) for t, n in counts
        }
        return {
            t: weight / math.hypot(*weights.values()) for t, weight in weights.items()
        }

    def match_license(text):
        similarity, name = max(
            (
                sum(
                    w * compute_tfidf(template).get(t, 0)
                    for t, w in compute_tfidf(text).items()
                ),
                name,
            )
            for name, template in templates.items()
        )
        return (name, round(similarity, 6)) if similarity >= 0.7 else (None, None)

    rows = []
    for n in range(150):
        name = rng.choice(["LICENSE", *["file"] * 6])
        path = "/".join([*rng.choices("xy", k=rng.randrange(5)), name])
        text = f"{templates[rng.choice('ABC')]} {prose(n + 9, rng.choice([1, 5, 12, 25, 25]))}"
        rows.append((n, rng.choice("rst"), path, text))
    matches = {doc_id: match_license(text) for doc_id, _, _, text in rows}

    def resolve_license(doc_id, repository, path, _):
        if path.endswith("LICENSE"):
            return (
                matches[doc_id][0] or licenses.UNRECOGNISED,
                matches[doc_id][1],
                doc_id,
            )
        if matches[doc_id][0]:
            return (*matches[doc_id], doc_id)
        for parent in PurePosixPath(path).parents:
            if license_files := [
                row for row in rows if row[1:3] == (repository, str(parent / "LICENSE"))
            ]:
                return resolve_license(
                    *min(
                        license_files,
                        key=lambda row: (-(matches[row[0]][1] or 0), row[0]),
                    )
                )
        return (None, None, None)

    detected = licenses.detect_licenses(
        spark.createDataFrame(rows, SCHEMA), list(templates.items())
    )
    actual = (
        detected.orderBy("doc_id")
        .select("license", "similarity", "evidence_id")
        .collect()
    )
    assert actual == [resolve_license(*row) for row in rows]


def test_empty_input(spark):
    assert licenses.detect_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
