"""Jobs that run the operators on a folder of Parquet tables with default settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Tokenizer files are read from ``tokenizer_folder``,
which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from ringwright.llm import kneser_ney, toxicity
from ringwright.llm.jaccard import similar_groups
from ringwright.llm.line_dedup import dedup_lines
from ringwright.llm.main_text import extract_main_text
from ringwright.llm.packing import pack_pieces, tokenize_and_split
from ringwright.llm.sentence_pieces import read_piece_model
from ringwright.llm.tokens import resolve_tokenizer_path
from ringwright.llm.top_k import quantize, top_matches
from ringwright.operators.skew import ensure_parallelism

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# One in N documents is held out of training, and one in N vectors is used as a query.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
QUERY_STRIDE = 100

# DuckDB reference query equivalent to nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in the ``data`` folder."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``num_folds``, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def deduplicate_lines(spark: SparkSession, data: str) -> DataFrame:
    """Return all documents with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data, "documents"))


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Fit a trigram model on the training split and return every document's log10 probability and perplexity."""
    documents = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", held_out(LANGUAGE_MODEL_FOLDS))
    model = kneser_ney.train_model(documents.filter("NOT held_out"))
    scored = model.score(documents).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    return scored.select(
        *"doc_id held_out n_tokens n_known train_tokens base_score score perplexity".split()
    )


def sentence_piece_digests(
    spark: SparkSession, data: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and checksums of its token IDs and decoded text."""
    model = read_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder))
    documents = ensure_parallelism(
        read_corpus_table(spark, data, "documents").select("doc_id", "text")
    )
    tokenized = documents.select(
        "doc_id", model.round_trip("text").alias("coded")
    ).select("doc_id", "coded.*")
    return tokenized.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(
    spark: SparkSession, data: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign document chunks to positions in 2048-token sequences, replacing their token IDs with a checksum."""
    documents = read_corpus_table(spark, data, "documents")
    chunks = tokenize_and_split(
        documents, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_folder)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, after quantizing to steps of 1/1024."""
    vectors = read_corpus_table(spark, data, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_matches(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors)


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return similar_groups(read_corpus_table(spark, data, "documents"))


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data, "pages"))


def toxicity_model(spark: SparkSession, data: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, data, "labels").filter(~held_out(TOXICITY_FOLDS))
    return toxicity.train_model(read_corpus_table(spark, data, "documents"), labels)


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = toxicity_model(spark, data).score(
        read_corpus_table(spark, data, "documents").select("doc_id", "text")
    )
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )
