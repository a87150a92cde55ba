"""Licence phrases by a plain search, and expressions by their meaning."""

from __future__ import annotations

import pytest

from kingside.llm import licenses as li


def test_places_and_labels(spark, odd_docs):
    texts = [
        "MIT License. See the mit-license or the Apache License, Version 2.0.",
        "Licensed under the GNU General Public License",
        "permit licenses; summit license",
        "SPDX-License-Identifier: (MPL-2.0 OR MIT) AND Zlib // file",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nmit license mit license",
        "x " * 50_000 + "mit license",
    ]
    got = {r.doc_id: r for r in li.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0].places, got[0].base_labels, got[0].permitted) == ([0, 4, 8], ["apache", "mit"], True)
    assert (got[1].labels, got[1].permitted, got[1].score) == (["gpl"], False, 0.9)
    assert (got[2].labels, got[2].permitted, got[2].score, got[2].places) == ([], None, 0.0, [])
    assert (got[3].labels, got[3].permitted, got[3].score) == (["mit", "mpl-2.0", "zlib"], True, 1.0)
    assert (got[4].labels, got[4].permitted, len(got[4].places)) == (["gpl-2.0-only", "mit"], False, 2)
    assert got[5].places == [50_000]
    odd = li.scan_licenses(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("score > 0").count() == 0
    assert li.scan_licenses(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("expression", "permitted"),
    [
        ("MIT", True),
        ("GPL-3.0-only OR MIT", True),
        ("GPL-3.0-only AND MIT", False),
        ("MIT OR GPL-2.0-only AND GPL-3.0-only", True),
        ("(MIT OR GPL-2.0-only) AND GPL-3.0-only", False),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0", True),
        ("CC-BY-NC-4.0", False),
        ("MIT see the file for details", True),
    ],
)
def test_expressions(expression, permitted):
    assert li.evaluate(li.parse_expression(expression)) is permitted


@pytest.mark.parametrize("expression", ["", "AND MIT", "MIT OR", "(MIT", "MIT)", "()", "OR"])
def test_malformed_expressions(expression):
    assert li.parse_expression(expression) is None
