"""The email address in the test documents is fictitious."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from swelter.llm.tables import SCHEMAS
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    SYLLABLES,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.rows import make_arrow_table, make_df, to_sorted_tuples

BENCHMARK_ITEM = generate_text(30, 999)


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        docs_df = with_colliding_columns(make_df(spark, SCHEMAS["documents"], rows))
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_table = make_arrow_table(SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
        pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus_of):
    clean_rows = [
        (doc_id, generate_text(150, doc_id, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 4)
    ]
    clean_rows += [
        (None, generate_text(150, 50), None),
        (12, generate_text(200_000, 51), "aa"),
    ]
    pii_row = (
        20,
        f"{generate_text(80, 20)} ka.ti@example.org {generate_text(80, 21)}",
        "aa",
    )
    rows_to_drop = [
        (30, None, "aa"),
        (31, "", None),
        (32, " ".join(generate_text(50, 32, lang) for lang in SYLLABLES), None),
        (33, replace_words(clean_rows[0][1], 1, 0), "aa"),
        (34, f"{generate_text(80, 34)} {replace_words(BENCHMARK_ITEM, 3, 0)}", "aa"),
        clean_rows[1],
    ]

    rows = [(*row, None, None) for row in [*clean_rows, pii_row, *rows_to_drop]]
    mix_df = corpus_pipeline.run(spark, corpus_of(rows))

    expected = {doc_id: text for doc_id, text, _ in clean_rows}
    expected[20] = pii_row[1].replace("ka.ti@example.org", "[EMAIL]")
    first_copies = to_sorted_tuples(
        mix_df.where("copy_no = 0"), "doc_id", "text", "n_chars"
    )
    assert {doc_id: text for doc_id, text, _ in first_copies} == expected and len(
        first_copies
    ) == len(expected)
    assert all(len(text) == n_chars for _, text, n_chars in first_copies)
    assert set(to_sorted_tuples(mix_df, "copy_no")) == {(0,), (1,)}
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert mix_df.columns == [*columns, *COLLIDING_COLUMNS, "copy_no"]


def test_empty_corpus_returns_empty_mix(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).isEmpty()
