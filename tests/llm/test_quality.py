from tests.llm.support import (
    assert_columns_match_sql,
    assert_no_python_udfs,
    documents,
    collect_sorted,
    get_physical_plan,
    random_text,
)
from tests.support import collect_tuples
from tillbook.llm import queries
from tillbook.llm.quality import LineRules, clean_lines, add_text_stats

SENTENCE = "The roaster warms up for an hour before the first batch."


def test_text_stats_match_sql(spark, odd_folder):
    assert_columns_match_sql(
        queries.document_quality(spark, odd_folder), odd_folder, "text_measures"
    )


def test_text_stats_match_expected_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram} i",
        "w " * 9,
        "w " * 8,
        "é# <\n\n\né# <\n \n \né# <\r",
        None,
    ]
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert collect_tuples(
        add_text_stats(documents(spark, texts)).orderBy("doc_id"), *columns
    ) == [
        (18, 18, 0, 0, 16),
        (9, 9, 0, 0, 9),
        (8, 8, 0, 0, 0),
        (6, 9, 6, 1, 0),
        (0, 0, 0, 0, 0),
    ]


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        SENTENCE,
        'She said: "Enough."',
        "今日は晴れです。",
        f"{SENTENCE} Then it is cut off in the",
    ]
    navigation = [
        "Home | Shop | Blog | Contact.",
        "« Back to top »",
        "Shop > Beans > Dark roast",
    ]
    boilerplate = ["This site uses cookies.", "Copyright 2020, ALL RIGHTS RESERVED."]
    punctuation = [
        "Posted in news",
        random_text(30, 1)[:-1],
        "BUY!! THIS!! NOW!!",
        "win$$$ big### today.",
    ]
    text = "\n".join(
        [*navigation, *valid_lines, "", SENTENCE, *boilerplate, *punctuation]
    )
    [row] = clean_lines(documents(spark, [text])).collect()
    assert row.clean_text == "\n".join(valid_lines)
    assert (row.navigation_lines, row.boilerplate_lines, row.punctuation_lines) == (
        3,
        2,
        4,
    )


def test_max_lost_share_threshold_is_inclusive(spark):
    rows = collect_sorted(
        clean_lines(documents(spark, ["Hello.\nmenu", "Hello.\nmenus", None, " \n"]))
    )
    assert [round(row.lost_share, 2) for row in rows] == [0.4, 0.45, 1, 1]
    assert [row.kept for row in rows] == [True, False, False, False]
    assert rows[2].clean_text == rows[3].clean_text == ""
    assert (
        not clean_lines(documents(spark, ["menu"]), LineRules(max_lost_share=1))
        .first()
        .kept
    )


def test_filter_decisions_match_quality_labels(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder(0.01), "labels")
    result = (
        queries.document_quality(spark, sample_folder(0.01))
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    rows = collect_tuples(result, "kept", "quality")
    assert sum(kept == quality for kept, quality in rows) >= 0.98 * len(rows)


def test_long_text_is_not_truncated(spark):
    text = random_text(150_000, 1) + "\nagain" * 50_000
    [row] = clean_lines(add_text_stats(documents(spark, [text]))).drop("text").collect()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (
        200_000,
        49_999,
        50_000,
    )
    assert row.punctuation_lines == 50_000


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = documents(
        spark,
        [SENTENCE] * 2,
        [None] * 2,
        KEPT=["no"] * 2,
        n_words=["?"] * 2,
        **{"a.b": [1, 1]},
    )
    result = clean_lines(add_text_stats(docs))
    assert (
        collect_tuples(result, "doc_id", "kept", "n_words", "`a.b`")
        == [(None, True, 11, 1)] * 2
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, odd_folder):
    result = queries.document_quality(spark, odd_folder)
    assert_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)
