"""Filter toxic documents, remove duplicate lines and near-duplicates, and pack the rest into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages process texts of any length without truncation and return an empty result for empty input.
All but the last pass other columns through unchanged, regardless of their names or null values.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ringwright.llm.jaccard import drop_near_duplicates
from ringwright.llm.jobs import BYTE_PAIR_TOKENIZER, read_corpus_table, toxicity_model
from ringwright.llm.line_dedup import drop_duplicate_lines
from ringwright.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_and_split,
)
from ringwright.llm.tokens import resolve_tokenizer_path
from ringwright.sources.scratch import intermediate_tables, materialize
from ringwright.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Null is scored as an empty string.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that lose all their lines.

    Each line is kept in the document with the lowest ``doc_id`` (nulls last). Null and blank texts
    pass through unchanged. Rows with the same id and text are deduplicated by the next stage.
    """
    return drop_duplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` (nulls last) in each near-duplicate cluster.

    Texts without words never match as near-duplicates. At most one row is kept per id and text.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, and assign each chunk a position in a 2048-token sequence.

    Null and empty texts produce only the end-of-text token. Each input row is chunked separately.
    """
    return pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the tables documents and labels")
    parser.add_argument(
        "output", help="the Parquet table to replace with the sequences"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("ringwright corpus pipeline").getOrCreate()
    with intermediate_tables(spark):
        write_table(build_packed_sequences(run(spark, args.data)), args.output)


if __name__ == "__main__":
    main()
