"""Tests for detecting declared, inherited and missing licenses in a synthetic source tree."""

import re
import textwrap

from comeback.llm.licenses.scanning import LICENSE_KEYWORDS, scan_licenses
from comeback.llm.licenses.templates import FULL_TEXTS, NOTICES, TEMPLATES
from comeback.session import create_local_df
from tests.llm.corpora import make_prose, make_words
from tests.support import assert_same_rows, get_executed_plan

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"


def make_license_header(spdx, comment_prefix="#"):
    lines = [
        "Copyright 2020 Example Ltd. All rights reserved.",
        *textwrap.wrap(NOTICES[spdx], 70),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines)


# (path, text, expected license, path of the file that declares it)
SOURCE_TREE = [
    (
        "app/LICENSE",
        f"MIT License\n\n{make_license_header('MIT', '')}",
        "MIT",
        "app/LICENSE",
    ),
    ("app/main.py", make_prose(1), "MIT", "app/LICENSE"),
    ("app/a/b/c/empty.py", "", "MIT", "app/LICENSE"),
    ("/app//./a/null.py", None, "MIT", "app/LICENSE"),
    (
        "app/a/license.py",
        make_license_header("ISC") + make_prose(2),
        "ISC",
        "app/a/license.py",
    ),
    ("app/a/LICENSE.md", "Ask the author.", "MIT", "app/LICENSE"),
    (
        "app/x.c",
        make_license_header("Apache-2.0", " *") + make_prose(3),
        "Apache-2.0",
        "app/x.c",
    ),
    (
        "app/y.c",
        make_license_header("BSD-3-Clause", "//") + "\n" * 3 + make_prose(4),
        "BSD-3-Clause",
        "app/y.c",
    ),
    (
        "app/z.c",
        make_license_header("BSD-2-Clause", "//") + make_prose(5),
        "BSD-2-Clause",
        "app/z.c",
    ),
    (
        "app/vendor/COPYING",
        make_license_header("GPL-2.0", ""),
        "GPL-2.0",
        "app/vendor/COPYING",
    ),
    ("app/vendor/lib/deep.c", make_prose(6), "GPL-2.0", "app/vendor/COPYING"),
    ("app/vendored/other.c", make_prose(7), "MIT", "app/LICENSE"),
    ("apps/loose.txt", "The licence of this text is a matter of debate.", None, None),
    ("apps/german.txt", f"{make_prose(10)}\nMit.", None, None),
    ("apps/unknown.txt", "Released under the Frobnicate License.", None, None),
    ("two/LICENSE-A", "SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "two/LICENSE-A"),
    ("two/LICENSE-B", "SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "two/LICENSE-B"),
    ("two/code.c", make_prose(8), "MPL-2.0", "two/LICENSE-B"),
    (
        "end.txt",
        f"{make_prose(9, 30_000)}\nLicenced under CC BY-NC 4.0",
        "CC-BY-NC-4.0",
        "end.txt",
    ),
    (None, "ALL RIGHTS RESERVED", "LicenseRef-All-Rights-Reserved", None),
    (None, None, None, None),
]


def test_file_uses_own_license_or_inherits_nearest(spark):
    template_entries = [
        (f"t/{n}", text, spdx, f"t/{n}") for n, (spdx, text) in enumerate(TEMPLATES)
    ]
    indexed_entries = [
        *enumerate(SOURCE_TREE + template_entries),
        (1, SOURCE_TREE[1]),
        (None, SOURCE_TREE[6]),
    ]
    files = create_local_df(
        spark, [(n, *entry[:2]) for n, entry in indexed_entries], FILE_SCHEMA
    )
    scanned = scan_licenses(
        files.selectExpr("*", "1 AS license", "2 AS directory", "3 AS file")
    )
    expected = [
        (n, path, spdx, spdx and ("own" if source == path else "inherited"), source)
        for n, (path, _, spdx, source) in indexed_entries
    ]
    assert_same_rows(scanned.drop("cosine"), expected)
    assert {row.cosine for row in scanned.where("path LIKE 't/%'").collect()} == {1}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned)
    )


def assert_detected_licenses(spark, tree, **options):
    files = create_local_df(
        spark, [(n, *entry[:2]) for n, entry in enumerate(tree)], FILE_SCHEMA
    )
    scanned = scan_licenses(files, **options).select("path", "license", "license_path")
    assert_same_rows(scanned, [(path, spdx, source) for path, _, spdx, source in tree])


def test_detects_notices_without_license_keywords(spark):
    custom_terms = " ".join(make_words(20, 80))
    notices = [
        ("Available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("Distributed under GPL v3", "GPL-3.0"),
        ("MIT", "MIT"),
        (
            "Creative Commons\nAttribution-\nNoDerivatives\n4.0 International",
            "CC-BY-ND-4.0",
        ),
        (textwrap.fill(custom_terms, 30), "LicenseRef-Own"),
    ]
    assert not any(
        keyword in notice.lower()
        for keyword in LICENSE_KEYWORDS
        for notice, _ in notices
    )
    with_notice = [
        (
            f"app/{n}",
            f"{make_prose(n)}\n{notice}\n{make_prose(n + 10)}",
            spdx,
            f"app/{n}",
        )
        for n, (notice, spdx) in enumerate(notices)
    ]
    without_notice = [
        (f"app/{n}", make_prose(n), "MIT", "app/LICENSE") for n in range(100, 300)
    ]
    templates = [*TEMPLATES, ("LicenseRef-Own", custom_terms)]
    assert_detected_licenses(
        spark, [SOURCE_TREE[0], *with_notice, *without_notice], templates=templates
    )


def test_full_license_text_is_detected_and_inherited(spark):
    tree = []
    for spdx, text in FULL_TEXTS.items():
        terms = textwrap.fill(text.split("END OF TERMS AND CONDITIONS")[0], 60)
        for n, variant in enumerate([text, f"Copyright 2020 Example Ltd.\n\n{terms}"]):
            path = f"{spdx}/{n}/COPYING"
            tree += [
                (path, variant, spdx, path),
                (f"{spdx}/{n}/src/a.c", make_prose(n), spdx, path),
            ]
    assert {"GPL-3.0", "AGPL-3.0", "CC0-1.0"} <= FULL_TEXTS.keys()
    assert_detected_licenses(spark, tree)


def test_every_template_contains_a_license_keyword():
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, text in TEMPLATES
    )


def test_scan_licenses_handles_empty_input(spark):
    assert scan_licenses(create_local_df(spark, [], FILE_SCHEMA)).isEmpty()
