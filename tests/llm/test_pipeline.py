import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, random_text
from tests.support import collect_tuples
from tillbook.llm import queries
from tillbook.storage.scratch import stage

# The insult and the email address are synthetic test data.
INSULT = "you zorblaxing wozzjob"
ADDRESS = "jo@example.org"
PASSAGE = random_text(20, 500)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "documents": {
            "doc_id": range(60),
            "text": [f"{random_text(30, i)} {INSULT * (i < 15)}" for i in range(60)],
        },
        "labels": {"doc_id": range(60), "toxic": [int(i < 15) for i in range(60)]},
        "benchmark": {"item_id": [1, 2], "text": [PASSAGE, random_text(30, 59)]},
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_rows(spark, folder):
    rows = [
        (1, f"{random_text(30, 100)} {INSULT}"),
        (2, random_text(60, 101)),
        (3, f"{random_text(60, 101)} More."),
    ]
    rows += [
        (4, f"See {PASSAGE}"),
        (5, f"Ask {ADDRESS}."),
        (6, None),
        (7, ""),
        (8, random_text(100_000, 102)),
    ]
    rows += [(9, "twice"), (9, "twice"), (None, "no id")]
    ids, texts = zip(*rows)
    extra_columns = {
        name: [-1] * len(rows)
        for name in ("n_chars", "score", "component_id", "digest", "spans", "length")
    }
    docs, ids_by_stage = documents(spark, texts, ids, **extra_columns), []
    for _, transform in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = stage(transform(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", *extra_columns]
        ids_by_stage.append(
            sorted(doc_id or 0 for doc_id, in collect_tuples(docs, "doc_id"))
        )
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 7, 8, 9, 9],
        [0, 2, 4, 5, 6, 7, 8, 9],
        *[[0, 2, 5, 6, 7, 8, 9]] * 2,
    ]

    expected = dict(rows) | {5: "Ask <EMAIL>."}
    for doc_id, text, n_chars, *extra_values in collect_tuples(docs):
        assert (text, n_chars, extra_values) == (
            expected[doc_id],
            None if text is None else len(text),
            [-1] * 5,
        )
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert (
        sorted(
            doc_id or 0
            for doc_id, in collect_tuples(packed.filter("piece = 0"), "doc_id")
        )
        == ids_by_stage[-1]
    )


def test_end_to_end_run_packs_only_clean_documents(spark, folder):
    assert sorted(collect_tuples(corpus_pipeline.run(spark, folder), "doc_id")) == [
        (i,) for i in range(15, 59)
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_languages,
        queries.personal_data,
        queries.license_notices,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.document_quality,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
