import random
from functools import cache

import corpus_pipeline
from ringwright.llm.jobs import read_corpus_table
from ringwright.sources.scratch import materialize
from tests.llm.made_up import DOCUMENTS_SCHEMA, random_text, with_conflicting_columns
from tests.support import to_multiset, read_table_rows


def test_each_stage_processes_previous_stage_output(spark, larger_data):
    rng = random.Random(18)
    toxic_ids = {
        doc_id
        for doc_id, is_toxic in read_table_rows(
            larger_data, "labels", "doc_id", "toxic"
        )
        if is_toxic
    }
    sample_rows = read_table_rows(larger_data, "documents", "doc_id", "text", "lang")
    toxic_text = max(
        (
            text
            for doc_id, text, lang in sample_rows
            if doc_id in toxic_ids and lang == "en"
        ),
        key=len,
    )
    base_text = random_text(rng, 200)
    prefix_text = random_text(rng, 50)
    texts = [
        toxic_text,
        base_text,
        base_text,
        f"{prefix_text}\n{base_text}!",
        f"{base_text} and a longer ending",
        None,
        "",
    ]
    texts.append(base_text.replace(" ", "  "))
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, read_corpus_table(spark, larger_data, "documents").schema
        )
    )

    doc_ids_by_stage = []
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, larger_data), name)
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 6],
        [1, 3, 5, 6],
    ]


def test_each_stage_handles_edge_cases_and_empty_input(spark, given_data, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "toxicity_model", cache(corpus_pipeline.toxicity_model)
    )
    long_text = " ".join(map(str, range(100_000)))
    unique_rows = [
        (None, None),
        (None, "10 11 12"),
        (1, ""),
        (2, " \n"),
        (3, long_text),
        (4, "20 21"),
        (4, "30 31"),
        (5, "40 41"),
    ]
    rows = [*unique_rows, (5, "40 41"), (None, "20 21")]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "bigint(NULL) AS n_chars")

    *filtered_dfs, pieces_df = (
        stage(spark, documents_df, given_data) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == documents_df.dtypes for df in filtered_dfs)
    assert [to_multiset(df.select("doc_id", "text")) for df in filtered_dfs] == [
        to_multiset(rows),
        to_multiset(rows[:-1]),
        to_multiset(unique_rows),
    ]
    assert to_multiset(pieces_df.filter("piece = 0").select("doc_id")) == to_multiset(
        [row[:1] for row in rows]
    )
    assert all(
        stage(spark, documents_df.filter("false"), given_data).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_filters_and_packs_sample_documents(spark, given_data):
    pieces_df = corpus_pipeline.run(spark, given_data)
    assert (
        0.7
        < pieces_df.select("doc_id").distinct().count()
        / len(read_table_rows(given_data, "documents", "doc_id"))
        < 1
    )
    assert pieces_df.filter(
        "offset + length > 2048 OR octet_length(ids) != 4 * length"
    ).isEmpty()
