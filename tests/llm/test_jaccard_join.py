import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, random_text
from tests.support import assert_same_rows
from tillbook.llm import jaccard_join, queries, shingle_index
from tillbook.llm.arrays import hash_strings
from tillbook.llm.divide_skip import divide_skip
from tillbook.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def links_by_brute_force(shingle_sets):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (overlap := len(left & right)) and 100 * overlap >= 75 * len(left | right):
            yield left_id, right_id, overlap / len(left | right)


def groups_by_brute_force(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _ in links_by_brute_force(shingle_sets):
        low, high = sorted([labels[left_id], labels[right_id]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def generate_near_duplicates():
    """Generate synthetic texts by chaining random edits, so many pairs fall on each side of the Jaccard threshold."""
    rng = random.Random(1)
    texts = [random_words(length, length) for length in (45, 70)]
    for i in range(110):
        words = list(rng.choice(texts[:12] if i % 2 else texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
        texts.append(words)
    at_threshold = random_words(44, 2)
    below_threshold = random_words(44, 3)
    texts += [at_threshold, at_threshold[:34], below_threshold, below_threshold[:33]]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, "SAME", "İSTANBUL"]


def force_splits(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(shingle_index, "PROBE_EVERY", 3)
    monkeypatch.setattr(shingle_index, "MIN_PROBE_HITS", 4)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 19), min_size=1).map(sorted), st.integers(1, 4)
        ),
        max_size=12,
    ),
    st.integers(1, 15),
    st.sets(st.integers(0, 19)),
)
def test_divide_skip_matches_brute_force_counts(posting_lists, threshold, excluded_ids):
    counts = Counter(
        doc_id
        for ids, weight in posting_lists
        for doc_id in ids * weight
        if doc_id not in excluded_ids
    )
    actual = divide_skip(
        posting_lists,
        threshold,
        bytearray(doc_id not in excluded_ids for doc_id in range(20)),
    )
    assert list(actual) == sorted(
        entry for entry in counts.items() if entry[1] >= threshold
    )


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", max_size=30)))
def test_hashes_are_distinct_per_word_and_independent_of_batch(words):
    hashes = hash_strings(pa.array(words, pa.string())).tolist()
    assert hashes == [hash_strings(pa.array([word]))[0] for word in words] and len(
        set(hashes)
    ) == len(set(words))


def test_sample_corpus_groups_match_brute_force(spark, odd_folder):
    docs = pq.read_table(f"{odd_folder}/documents.parquet").to_pydict()
    groups = queries.near_duplicates(spark, odd_folder).drop("class_id")
    assert_same_rows(groups, groups_by_brute_force(zip(docs["doc_id"], docs["text"])))


def test_groups_match_brute_force_when_posting_lists_and_groups_are_split(
    spark, monkeypatch
):
    force_splits(monkeypatch)
    texts = generate_near_duplicates()
    groups = near_duplicate_groups(documents(spark, texts)).drop("class_id")
    assert_same_rows(groups, groups_by_brute_force(enumerate(texts)))


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, as_if_large):
    force_splits(monkeypatch)
    texts = generate_near_duplicates()
    shingle_sets = list(map(shingles, texts))
    class_ids = [
        shingle_sets.index(ngrams) if ngrams else doc_id
        for doc_id, ngrams in enumerate(shingle_sets)
    ]
    pairs, classes = similar_pairs(documents(spark, texts))
    assert_same_rows(classes, list(enumerate(class_ids)))
    assert_same_rows(
        pairs,
        list(
            links_by_brute_force({doc_id: shingle_sets[doc_id] for doc_id in class_ids})
        ),
    )


def test_count_links_handles_exact_duplicates_and_edge_case_rows(spark):
    texts = generate_near_duplicates()
    shingle_sets = list(map(shingles, texts))
    degrees = Counter(
        doc_id
        for *pair, _ in links_by_brute_force(dict(enumerate(shingle_sets)))
        for doc_id in pair
    )
    expected = [
        (i, shingle_sets.index(ngrams) if ngrams else i, degrees[i])
        for i, ngrams in enumerate(shingle_sets)
    ]
    docs = documents(
        spark,
        [*texts, "same", texts[0]],
        [*range(len(texts)), None, 0],
        n_links=[9] * (len(texts) + 2),
    )
    assert_same_rows(count_links(docs), [*expected, (None, None, 0)])


def test_skips_cross_block_comparisons_for_distinct_texts_sharing_a_template(
    spark, monkeypatch
):
    force_splits(monkeypatch)
    original_visits = jaccard_join._visits
    row_counts = []

    def spy_on_visits(query_docs, members):
        cells = original_visits(query_docs, members)
        row_counts.append((query_docs.count(), cells.count()))
        return cells

    monkeypatch.setattr(jaccard_join, "_visits", spy_on_visits)
    texts = [
        f"{random_text(104, 0)} {random_text(12 + doc_id % 20, doc_id + 1)}"
        for doc_id in range(60)
    ]
    groups = near_duplicate_groups(documents(spark, texts)).drop("class_id")
    assert_same_rows(groups, groups_by_brute_force(enumerate(texts)))
    assert row_counts == [(30, 0)]


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    prefix = random_text(50_000, 1)
    suffix = random_text(100_000, 2)
    other_suffix = random_text(100_000, 3)
    rows = [
        (-7, prefix + suffix),
        (2**62, f"{prefix} new {suffix}"),
        (3, prefix + other_suffix),
        (4, "b"),
        (4, "a"),
        (4, "a"),
    ]
    rows += [(5, "A"), (6, None), (7, None), (None, "a"), (None, "a")]
    ids, texts = zip(*rows)
    extra_columns = {
        name: [0] * len(rows)
        for name in ("component_id", "doc", "row", "gone", "count")
    }
    deduplicated = drop_near_duplicates(documents(spark, texts, ids, **extra_columns))
    assert_same_rows(
        deduplicated, [(*rows[i], 0, 0, 0, 0, 0) for i in (0, 2, 4, 7, 8, 9, 10)]
    )
