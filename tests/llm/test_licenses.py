import re
from collections import Counter
from math import hypot, log
from textwrap import fill

import pytest

from swelter.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_NOTICES,
)
from swelter.llm.licenses import scan_licenses
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.rows import make_df, to_sorted_tuples

FILES_SCHEMA = "file_id bigint, path string, text string"


def scan(spark, files: dict[str, str | None]):
    rows = [(file_id, *file) for file_id, file in enumerate(files.items())]
    return scan_licenses(with_colliding_columns(make_df(spark, FILES_SCHEMA, rows)))


def terms(text: str) -> Counter:
    words = re.findall(r"[^\W_]+(?:\.[0-9]+)?", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def reference_closest_license(text: str) -> tuple[str, float]:
    doc_freq = Counter(term for _, template in TEMPLATES for term in terms(template))
    idf = {
        term: 1 + log((1 + len(TEMPLATES)) / (1 + count))
        for term, count in doc_freq.items()
    }

    def vectorize(text: str) -> dict:
        tfidf = {
            term: (1 + log(count)) * idf.get(term, 1)
            for term, count in terms(text).items()
        }
        return {term: value / hypot(*tfidf.values()) for term, value in tfidf.items()}

    similarities = [
        (
            name,
            sum(
                value * vectorize(text).get(term, 0)
                for term, value in vectorize(template).items()
            ),
        )
        for name, template in TEMPLATES
    ]
    return max(similarities, key=lambda match: match[1])


def test_cosine_similarity_matches_reference_tfidf(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Copyright 2020 Some One. Released under the MIT license": "MIT",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Photos licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    }

    result = scan(
        spark, {f"{file_id}.txt": text for file_id, text in enumerate(notices)}
    )

    assert [reference_closest_license(text)[0] for text in notices] == list(
        notices.values()
    )
    assert to_sorted_tuples(result, "file_id", "license", "cosine") == [
        (file_id, name, pytest.approx(reference_closest_license(text)[1]))
        for file_id, (text, name) in enumerate(notices.items())
    ]


def test_file_uses_declared_license_or_inherits_from_nearest_directory(spark):
    header = fill(
        LICENSE_NOTICES["GPL-3.0"][1], 40, initial_indent="# ", subsequent_indent="# "
    )
    files = {
        "r/LICENSE": "Copyright 2020 Some One\n\n" + fill(LICENSE_NOTICES["MIT"][2]),
        "r/a/b/deep.py": "Bring your driving licence and ask for permission.",
        "r/own.py": f"# All rights reserved.\n#\n{header}\n\nx = 1",
        "r/tail.txt": f"{generate_text(100_000, 1)}\nAll rights reserved.",
        "r/vendor/COPYING.md": fill(LICENSE_NOTICES["BSD-2-Clause"][1]),
        "r/vendor/lib/x.c": "",
        "r/vendored/y.c": None,
        "s/alone.py": "x = 1",
    }

    result = to_sorted_tuples(
        scan(spark, files), "path", "license", "origin", "stated_in"
    )

    assert [row[1:] for row in result] == [
        ("MIT", "license_file", "r/LICENSE"),
        ("MIT", "inherited", "r/LICENSE"),
        ("GPL-3.0", "header", "r/own.py"),
        (ALL_RIGHTS_RESERVED, "header", "r/tail.txt"),
        ("BSD-2-Clause", "license_file", "r/vendor/COPYING.md"),
        ("BSD-2-Clause", "inherited", "r/vendor/COPYING.md"),
        ("MIT", "inherited", "r/LICENSE"),
        (None, None, None),
    ]


def test_null_and_duplicate_rows_each_get_a_result(spark):
    mit = LICENSE_NOTICES["MIT"][0]
    isc = LICENSE_NOTICES["ISC"][0]
    rows = [(None, None, mit), (1, None, "x"), (2, "LICENSE", mit), (3, "COPYING", isc)]
    files = make_df(spark, FILES_SCHEMA, rows + [(None, "/a//./b.py", "x")] * 2)

    assert to_sorted_tuples(scan_licenses(files), "file_id", "license", "origin") == [
        *[(None, "ISC", "inherited")] * 2,
        (None, "MIT", "header"),
        (1, None, None),
        (2, "MIT", "license_file"),
        (3, "ISC", "license_file"),
    ]
    assert scan_licenses(files.limit(0)).isEmpty()
