import re

import pytest
from pyspark.sql import functions as F

from swelter.llm.mixing import (
    explode_copies,
    named_weights,
    plan_mix,
    round_robin_weights,
    compute_source_targets,
)
from tests.llm.corpus import with_colliding_columns
from tests.rows import make_df, to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_excess_from_capped_source_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 100, "é": 300, None: 190}
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, source, "w " * size) for source, size in sizes.items()],
    )

    targets = to_sorted_tuples(
        compute_source_targets(docs, round_robin_weights((5, 2, 1)), 1.5, 2),
        "source",
        "target",
    )

    assert dict(targets) == pytest.approx({"B": 20, "a": 200, "é": 300, None: 380})


def test_copy_counts_use_reproducible_stochastic_rounding(spark, capsys):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise("rest").alias("source")
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), source, F.lit("a b").alias("text")
    )
    weights = named_weights({"hot": 1, "rest": 1})

    planned_df = plan_mix(docs, weights, budget=0.9, max_repeats=4)

    copy_stats = planned_df.groupBy("source").agg(
        *(f("mix.copies") for f in (F.min, F.max, F.avg))
    )
    assert to_sorted_tuples(copy_stats) == [
        ("hot", 1, 2, pytest.approx(1.35, abs=0.03)),
        ("rest", 0, 1, pytest.approx(0.675, abs=0.03)),
    ]
    replanned_df = plan_mix(docs.repartition(5), weights, budget=0.9, max_repeats=4)
    expected = [
        (doc_id, i)
        for doc_id, n in to_sorted_tuples(planned_df, "doc_id", "mix.copies")
        for i in range(n)
    ]
    assert (
        to_sorted_tuples(explode_copies(replanned_df), "doc_id", "copy_no") == expected
    )
    explode_copies(replanned_df).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z"),
        (2, "a", None),
        (3, "mute", ""),
    ]
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))

    mixed_df = explode_copies(
        plan_mix(docs.withColumn("mix", F.lit(0)), F.lit(1), budget=2)
    )

    assert mixed_df.columns == [*docs.columns, "copy_no"]
    assert (
        to_sorted_tuples(mixed_df, "doc_id") == [(None,)] * 2 + [(1,)] * 4 + [(2,)] * 2
    )
    assert set(to_sorted_tuples(mixed_df, "key", "`a.b`")) == {("theirs", "theirs")}
    assert explode_copies(plan_mix(docs, named_weights({}))).isEmpty()
    assert plan_mix(docs.limit(0), F.lit(1)).isEmpty()
