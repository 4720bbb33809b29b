import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_match_sql,
    assert_no_python_udfs,
    documents,
    collect_sorted,
    get_physical_plan,
)
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.license_signatures import SIGNATURES, Signature
from tillbook.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
    "This is under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "Dual licensed: GPLv2 or the 3-clause BSD licence": ["bsd-3-clause", "gpl-2"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "cc-by-nc-sa"
    ],
    "See https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Licensed under CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Kaffee mit Milch, and with some artistic license the Apache 2 server is a general.": [],
    "thunder the mit licenses": [],
}


def test_binding_phrases_match_sql(spark, odd_folder):
    assert_columns_match_sql(
        queries.license_notices(spark, odd_folder),
        odd_folder,
        "binding_license_phrases",
    )


def test_notices_get_their_most_specific_label(spark):
    rows = collect_sorted(scan_licenses(documents(spark, list(NOTICES))))
    assert dict(zip(NOTICES, [row.labels for row in rows])) == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_resolves_overlapping_matches_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "late": "c d",
        "outer": "a b c",
        "twin": "a b c",
        "next": "e",
    }
    signatures = [
        Signature(label, pattern, pattern, 1.0) for label, pattern in patterns.items()
    ]
    rows = collect_sorted(
        scan_licenses(
            documents(spark, ["b", "A, b-c", "a b c d e", "x a b c x c d"]), signatures
        )
    )
    assert [row.labels for row in rows] == [
        ["inner"],
        ["outer"],
        ["late", "next"],
        ["late", "outer"],
    ]
    assert [
        (match.label, match.start, match.end)
        for match in rows[3].detections
        if not match.suppressed
    ] == [
        ("outer", 1, 4),
        ("late", 5, 7),
    ]


@settings(
    max_examples=1500,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    match = data.draw(
        st.from_regex(re.sub(r"\(\?=.*?\[12]\)", "", signature.pattern), fullmatch=True)
    )
    assert set(match.split()) & set(signature.keywords.split())


def test_finds_all_notices_in_long_text(spark):
    [row] = scan_licenses(
        documents(spark, ["so, under the MIT license " * 40_000])
    ).collect()
    assert [match.start for match in row.detections if match.binding] == list(
        range(1, 200_000, 5)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [None, "", "GPLv3", "GPLv3", "cc0"]
    ids = [1, 2, None, None, None]
    docs = documents(spark, texts, ids, labels=[0] * 5, scan=[0] * 5, id=[0] * 5)
    result = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "concat_ws(',', labels)", "score"
    )
    assert_same_rows(
        result,
        [(1, 0, "", 0), (2, 0, "", 0), (None, 1, "gpl-3", 0.9), (None, 1, "cc0", 0.75)],
    )


def test_plan_has_no_python_udfs_and_one_shuffle(spark, odd_folder):
    result = queries.license_notices(spark, odd_folder)
    assert_no_python_udfs(result)
    assert get_physical_plan(result).count("Exchange") == 1
