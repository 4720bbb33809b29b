import random
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    collect_sorted,
    random_words,
    get_physical_plan,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_WORDS = random_words(13, seed=1)


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def overlaps_by_brute_force(texts, item_texts):
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, item_texts)):
            width, max_distance = (13, 2) if len(item) >= 13 else (len(item), 0)
            windows = [
                (
                    start,
                    sum(
                        a != b
                        for a, b in zip(words[start : start + width], item[item_start:])
                    ),
                )
                for start in range(len(words) - width + 1)
                for item_start in range(len(item) - width + 1)
            ]
            if len(item) >= 8 and (
                matches := [window for window in windows if window[1] <= max_distance]
            ):
                yield doc_id, item_id, matches[0][0], matches[-1][0] + width, min(
                    distance for _, distance in matches
                )


def assert_matches_brute_force(spark):
    rng = random.Random(1)
    texts, item_texts = (
        [" ".join(rng.choices("ab", k=length)) for length in range(count)]
        for count in (60, 22)
    )
    expected = list(overlaps_by_brute_force(texts, item_texts))
    assert {row[-1] for row in expected} == {0, 1, 2} and min(
        row[1] for row in expected
    ) == 8
    assert_same_rows(
        find_overlaps(documents(spark, texts), items(spark, item_texts)), expected
    )


def test_overlaps_match_brute_force(spark):
    assert_matches_brute_force(spark)


def test_overlaps_match_brute_force_without_broadcasts(spark, as_if_large):
    assert_matches_brute_force(spark)


def test_overlaps_match_brute_force_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_ROWS", 1)
    assert_matches_brute_force(spark)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_ROWS", 2**11)
    seeds = spark.range(110_000).withColumn("seed", xxhash64("id"))
    candidates = decontamination._apply_bloom_filter(seeds, seeds.filter("id < 10000"))
    assert (
        candidates.filter("id < 10000").count() == 10_000
        and candidates.count() < 11_100
    )


def test_salts_join_on_skewed_passage_when_benchmark_is_large(spark, as_if_large):
    passage = " ".join(BENCHMARK_WORDS)
    overlaps = find_overlaps(
        documents(spark, [f"{i} {passage}" for i in range(40)]),
        items(spark, [passage, passage]),
    )
    assert_same_rows(
        overlaps,
        [(doc_id, item_id, 1, 14, 0) for doc_id in range(40) for item_id in (0, 1)],
    )
    assert "_salt" in get_physical_plan(overlaps)
    assert_no_python_udfs(overlaps)


def test_tolerates_two_substitutions_but_not_three(spark):
    edits = [indices for count in (2, 3) for indices in combinations(range(13), count)]
    texts = [
        " ".join(
            "other" if i in indices else word for i, word in enumerate(BENCHMARK_WORDS)
        )
        for indices in edits
    ]
    rows = collect_sorted(
        flag_contaminated(
            documents(spark, texts), items(spark, [" ".join(BENCHMARK_WORDS)])
        )
    )
    assert [row.contaminated for row in rows] == [
        len(indices) == 2 for indices in edits
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))


def test_finds_reformatted_passage_at_end_of_long_text(spark):
    docs = documents(
        spark, [random_text(200_000, 2) + ",\n".join(BENCHMARK_WORDS).upper()]
    )
    benchmark = items(spark, [" ".join(BENCHMARK_WORDS)] * 3, [9, 7, 7])
    assert collect_tuples(flag_contaminated(docs, benchmark)) == [
        (0, True, 2, 7, 200_000, 200_013, 0)
    ]
    assert_no_python_udfs(find_overlaps(docs, benchmark))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    passage = " ".join(BENCHMARK_WORDS)
    extra_columns = {
        name: [0] * 5 for name in ("words", "seed", "digest", "contaminated")
    }
    docs = documents(
        spark,
        [None, "", passage, "clean", "clean"],
        [1, 2, None, None, None],
        **extra_columns,
    )
    benchmark = items(spark, [None, "", passage], [1, 2, None])
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id", "text"),
        [(1, None), (2, ""), *[(None, "clean")] * 2],
    )
    flags = flag_contaminated(docs, benchmark).select("doc_id", "contaminated")
    assert_same_rows(flags, [(1, False), (2, False), *[(None, True)] * 3])
    assert drop_contaminated(docs, items(spark, [])).count() == 5
