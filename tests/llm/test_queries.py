"""Check the corpus queries against their definitions using the sample tables."""

import re
from hashlib import sha256

import duckdb
import pytest

from swelter import sql
from swelter.llm import queries
from swelter.llm.tables import read_corpus_table
from swelter.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, words_of

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    docs = collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"))
    return {doc_id: row["text"] for doc_id, row in docs.items()}


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_documents]
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
        expected = conn.sql(sql.load_definition(query.__name__)).to_arrow_table()

    assert_same_rows(query(spark, sample_dir), expected)


def test_source_mix_approximates_budget_with_at_most_two_copies(
    spark, sample_dir, texts
):
    mix = queries.source_mix(spark, sample_dir).toArrow().to_pandas()

    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(words_of(texts[doc_id])) for doc_id in texts
    }
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.05)
    assert (mix.taken <= 2 * mix["size"]).all()


def test_detects_pii_spans_and_ignores_plain_prose(spark, sample_dir, texts):
    pii_by_doc_id = collect_by_doc_id(queries.pii_spans(spark, sample_dir))

    assert pii_by_doc_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        row = pii_by_doc_id[doc_id]
        email_spans = [
            f"email:{match.start()}:{match.end()}" for match in re.finditer(EMAIL, text)
        ]
        assert row["n_email"] == len(email_spans) and row["spans"].startswith(
            ",".join(email_spans)
        )
        assert re.search("[0-9@]", text) or row["spans"] == ""
        for card_match in re.finditer(r"\b[0-9]{16}\b", text):
            assert f"card:{card_match.start()}:{card_match.end()}" in row[
                "spans"
            ].split(",")
        if (
            row["n_spans"]
            == row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"]
        ):
            assert row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()
