import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS

_EDGE_CASE_URLS = [
    None,
    "",
    "no scheme",
    "://",
    "HTTP://WWW.Example.COM/en/",
    "http://a.com",
    "http://com/",
    "http://xnet/es/",
    "http://a.org?x=.net/es/",
    "http://a.org/b.net/es/",
    "http://a.net/es#/",
    "http://É.net/fr/é?\n",
    "a://b://c.com/",
]


@pytest.fixture(scope="session")
def odd_folder(sample_folder, tmp_path_factory):
    """Return a directory containing the smallest sample corpus plus synthetic edge-case rows."""
    htmls = [*EDGE_CASE_TEXTS, "é" * 50, "é" * 50, "\r\n\r\nWARC/1.1\r\n" * 20]
    edge_case_rows = {
        "documents": [
            {"doc_id": 2**40 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": -1 - i, "url": url, "html": htmls[i]}
            for i, url in enumerate(_EDGE_CASE_URLS)
        ],
        "labels": [
            {"doc_id": 2**40, "toxic": 0},
            {"doc_id": 2**40 + 1},
            {"doc_id": -5, "toxic": 1},
        ],
        "benchmark": [{"item_id": None, "text": text} for text in EDGE_CASE_TEXTS],
    }
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_folder(0.001)}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(odd_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{odd_folder}/{name}.parquet")[:0],
            folder / f"{name}.parquet",
        )
    return str(folder)
