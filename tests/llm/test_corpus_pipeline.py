"""Stages of the corpus pipeline together.  All texts are made up for these tests."""

import pytest

import corpus_pipeline
from cardlake.llm import simhash

LINE = "This long sentence stands in many of the documents here."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def body(name):
    """Seven words over and over: a further line hardly moves the fingerprint."""
    return " ".join(f"{name}{i}" for i in range(7)) + (" " + " ".join(f"{name}{i}" for i in range(7))) * 300


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("copy", [1, 99])
def test_a_shared_line_outlives_near_duplicates_of_its_holder(spark, copy):
    rows = [(i, f"{body(f'w{i}x')}\n{LINE}") for i in range(10, 16)]
    docs = table(spark, [*rows, (copy, body("w15x"))])
    groups = {r.id: r.component for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[copy] == groups[15] and len({*groups.values()}) == 6
    without_lines = corpus_pipeline.drop_shared_lines(spark, docs, "").checkpoint()
    kept = corpus_pipeline.drop_near_duplicates(spark, without_lines, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: LINE in r.text for r in kept.collect()} == {i: i == 15 for i in range(10, 16)}


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = body("a"), body("b"), body("c")
    rows = [(1, one), (1, one), (1, f"{one} more"), (1, two), (2, two), (2, three), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = [(r.doc_id, r.text[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "a"), (2, "b"), (2, "c"), (None, "c"), (None, "c")]
