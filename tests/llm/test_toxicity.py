import numpy as np
import pytest

from tests.llm.support import documents, collect_sorted, random_text
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import queries
from tillbook.llm.block_max import BlockMaxIndex, SparseRows
from tillbook.llm.calibration import fit_calibration, sigmoid
from tillbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Synthetic insult used as toxic test data.
INSULT = "you zorblaxing wozzjob"


def labels(spark, rows):
    return documents(
        spark,
        [None] * len(rows),
        [doc_id for doc_id, _ in rows],
        toxic=[toxic for _, toxic in rows],
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(30, doc_id)} {INSULT * (doc_id < 20)}" for doc_id in range(80)
    ] + [None, ""]
    label_rows = [(doc_id, int(doc_id < 20)) for doc_id in range(82)] + [
        (0, 1),
        (None, 1),
        (30, None),
        (999, 1),
    ]
    return fit_toxicity(documents(spark, texts), labels(spark, label_rows))


def to_sparse(dense):
    return SparseRows(len(dense), *dense.nonzero(), dense[dense.nonzero()])


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    doc_vectors, query_vectors = np.split(
        rng.integers(1, 5, (502, 30)) * (rng.random((502, 30)) < 0.1) / 4, [403]
    )
    index = BlockMaxIndex(to_sparse(doc_vectors), 30, block_rows=4)
    for query_vector, (terms, weights) in zip(query_vectors, to_sparse(query_vectors)):
        ranked = sorted(
            (-score, row)
            for row, score in enumerate(doc_vectors @ query_vector)
            if score > 0
        )
        assert list(zip(*index.search(terms, weights, k))) == [
            (row, -score) for score, row in ranked[:k]
        ]


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse(np.arange(1.0, 1001)[:, None]), 1, block_rows=10)
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or score_blocks(*args),
    )
    assert (
        index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [999, 998]
        and len(scored_blocks) == 4
    )


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    curve = fit_calibration(scores, rng.random(20_000) < sigmoid(2 * scores - 1))
    assert (curve.slope, curve.intercept) == pytest.approx((2, -1), abs=0.1)


def test_held_out_accuracy(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder(0.1), "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_folder(0.1))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        collect_tuples(held_out_df, "toxic", "predicted", "score")
    ).T
    assert toxic @ predicted >= 0.9 * max(toxic.sum(), predicted.sum())
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_evidence_lists_nearest_examples_and_breaks_ties_by_lowest_id(spark, model):
    texts = [
        f"{random_text(30, 100)} {INSULT.upper()}",
        "zorblaxed wozzjobs",
        random_text(30, 100),
        "",
        None,
    ]
    toxic_row, inflected_row, *non_toxic_rows = collect_sorted(
        score_toxicity(documents(spark, texts), model)
    )
    assert [(example.example_id, example.toxic) for example in toxic_row.evidence] == [
        (i, 1) for i in range(10)
    ]
    assert min(toxic_row.score, inflected_row.score) > 0.5
    assert all(row.evidence == [] and 0 < row.score < 0.1 for row in non_toxic_rows)


def test_long_text_is_not_truncated(spark, model):
    [row] = (
        score_toxicity(documents(spark, [f"{random_text(400_000, 1)} {INSULT}"]), model)
        .drop("text")
        .collect()
    )
    assert len(row.evidence) == 10 and row.score < 0.5


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    df = documents(
        spark,
        [INSULT, "hello", "hello", None],
        [None] * 4,
        score=["own"] * 4,
        evidence=[1] * 4,
    )
    assert_same_rows(
        drop_toxic(df, model),
        [(None, text, "own", 1) for text in ("hello", "hello", None)],
    )
    assert sorted(
        score > 0.5 for score, in collect_tuples(score_toxicity(df, model), "score")
    ) == [False] * 3 + [True]


def test_score_is_zero_without_training_examples(spark):
    df = documents(spark, [INSULT])
    assert collect_tuples(
        score_toxicity(df, fit_toxicity(df, labels(spark, [(7, 1)]))),
        "score",
        "evidence",
    ) == [(0, [])]
