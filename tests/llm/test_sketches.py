import random

import pyarrow as pa
import pytest

from ringwright.llm.sketches import ScaledSketcher, sketch_to_hex, estimate_jaccard
from ringwright.llm.words import shingle_sets
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    shingles_of,
    with_conflicting_columns,
)

SKETCHER = ScaledSketcher()


def sketch_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return df.select(SKETCHER.sketch("a").alias("a"), SKETCHER.sketch("b").alias("b"))


def test_hash_counts_match_distinct_shingle_counts():
    texts = EDGE_CASE_TEXTS + ["a b c d e f", "A b c d e", "x a b c d e a b c d e"]
    hashes, sizes = shingle_sets(pa.array(["cut off", *texts])[1:], 5)
    assert sizes.tolist() == [len(shingles_of(text)) for text in texts]
    assert len(set(hashes)) == len(set().union(*map(shingles_of, texts)))


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = EDGE_CASE_TEXTS + [
        random_text(random.Random(size), size) for size in (9, 300, 300, 600_000)
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    sketches = documents.select("doc_id", SKETCHER.sketch("text").alias("sketch"))
    for doc_id, sketch, sketch_hex in sketches.withColumn(
        "written", sketch_to_hex("sketch")
    ).collect():
        hashes = shingle_sets(pa.array([texts[doc_id]], pa.string()), 5)[0].tolist()
        assert sketch == ([value for value in hashes if value < 2**60] or hashes[:1])
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)


def test_sketch_columns_share_one_arrow_eval_python_node(spark, capsys):
    texts = [random_text(random.Random(seed), 200) for seed in range(3)]
    df = spark.createDataFrame([texts], "a string, b string, c string")
    sketches = df.select(*map(SKETCHER.sketch, df.columns))
    sketches.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    hashes_per_text = (shingle_sets(pa.array([text]), 5)[0] for text in texts)
    assert list(sketches.first()) == [
        hashes[hashes < 2**60].tolist() for hashes in hashes_per_text
    ]


def test_containment_between_texts_of_very_different_lengths(spark):
    rng = random.Random(5)
    quote = random_text(rng, 800)
    book = random_text(rng, 100_000)
    unrelated = random_text(rng, 800)
    pairs = [
        (quote, f"{book} {quote}"),
        (f"{quote} {unrelated}", f"{quote} {book}"),
        (unrelated, book),
    ]
    sketches = sketch_pairs(spark, [*pairs, (None, book), ("", None)])
    contained, partial, disjoint, *empty = sketches.select(
        SKETCHER.containment("a", "b"), estimate_jaccard("a", "b")
    ).collect()
    assert contained[0] == 1 and contained[1] == pytest.approx(0.008, abs=0.003)
    assert partial[0] == pytest.approx(0.5, abs=0.1)
    assert [disjoint, *empty] == [(0, 0), (None, 0), (None, 1)]


def test_merged_sketches_equal_sketch_of_union(spark):
    unigram_sketcher = ScaledSketcher(shingle_words=1)
    rng = random.Random(6)
    pairs = [
        (random_text(rng, a), random_text(rng, b))
        for a, b in [(500, 300), (1, 400), (1, 1), (0, 2)]
    ]
    df = spark.createDataFrame(
        [(a, b, f"{a} {b}") for a, b in pairs], "a string, b string, both string"
    )
    sketches = df.select(
        *(unigram_sketcher.sketch(name).alias(name) for name in df.columns)
    )
    assert all(
        merged == union
        for merged, union in sketches.select(
            unigram_sketcher.merge("a", "b"), "both"
        ).collect()
    )


def test_containment_in_a_corpus(spark):
    rng = random.Random(7)
    texts = [random_text(rng, 1_000) for _ in range(4)]
    corpus = SKETCHER.corpus_sketch(
        spark.createDataFrame(list(enumerate(texts[:3])), DOCUMENTS_SCHEMA)
    )
    queries = spark.createDataFrame(
        [(0, texts[1]), (1, f"{texts[0]} {texts[3]}"), (2, texts[3]), (3, None)],
        DOCUMENTS_SCHEMA,
    )
    containment_by_doc = dict(
        SKETCHER.containment_in(queries, corpus)
        .select("doc_id", "containment")
        .collect()
    )
    assert containment_by_doc == {0: 1, 1: pytest.approx(0.5, abs=0.1), 2: 0, 3: None}


def test_empty_table(spark):
    assert sketch_pairs(spark, []).collect() == []
