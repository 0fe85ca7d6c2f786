import random
import time
from collections import Counter, defaultdict
from dataclasses import replace
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from ringwright.llm import kneser_ney, tallies
from ringwright.llm.hash_arrays import MappedTable, get_shard_ids, write_shard
from ringwright.llm.jobs import language_model_scores
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, read_table_rows

BEGIN, END = "begin token", "end token"


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if can_estimate
            ]
            self.discounts[length] = [
                0,
                *(estimates if can_estimate and min(estimates) > 0 else [0.5, 1, 1.5]),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in next_token_counts.values()
                ),
            )
            for context, next_token_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text):
        unigram_counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        score = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
        return pytest.approx(
            (
                len(unigram_counts),
                np.count_nonzero(unigram_counts),
                sum(log10((n + 0.1) / smoothed_total) for n in unigram_counts),
                score,
            )
        )


def get_scores(row) -> tuple:
    return row.n_tokens, row.n_known, row.base_score, row.score


def make_documents_df(spark, texts):
    return spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_matches_reference_model(spark, order, monkeypatch):
    monkeypatch.setattr(tallies, "CHUNK_RECORDS", 300)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 2_000)
    rng = random.Random(order)
    train_texts = (
        [random_text(rng, rng.randrange(200)) for _ in range(100)]
        + EDGE_CASE_TEXTS * 2
        + ["hot pair " * 5_000]
    )
    model = kneser_ney.train_model(make_documents_df(spark, train_texts), order)
    reference = ReferenceModel(train_texts, order)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    eval_texts = train_texts + [random_text(rng, 5_000), "never seen before"]
    scored_rows = model.score(
        with_conflicting_columns(make_documents_df(spark, eval_texts)).selectExpr(
            "*", "'old' AS score"
        )
    ).collect()
    assert len(scored_rows) == len(eval_texts)
    assert all(
        get_scores(row) == reference.scores(row.text)
        and row["a.b"] in CONFLICTING_COLUMNS
        for row in scored_rows
    )


def test_probabilities_sum_to_one():
    rng = random.Random(8)
    reference = ReferenceModel([random_text(rng, 300) for _ in range(20)], 3)
    for context in [(BEGIN, BEGIN), ("ba", "ce"), ("unseen", "di")]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)


def test_saved_model_can_be_reloaded_but_not_overwritten(spark, tmp_path):
    documents_df = make_documents_df(spark, ["a b c", "a b d"])
    model_dir = str(tmp_path / "a model")
    scores = (
        kneser_ney.train_model(documents_df, folder=model_dir)
        .score(documents_df)
        .collect()
    )
    assert sorted(
        kneser_ney.load_model(spark, model_dir).score(documents_df).collect()
    ) == sorted(scores)
    with pytest.raises(FileExistsError):
        kneser_ney.train_model(documents_df, folder=model_dir)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_training_cleans_up_shuffle_files(spark):
    documents_df = spark.range(500).selectExpr("concat('one two ', id) AS text")
    existing_files = list_shuffle_files(spark)
    kneser_ney.train_model(documents_df)
    deadline = time.monotonic() + 2
    while (
        remaining_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not remaining_files


def test_scoring_avoids_shuffle_with_one_file_per_core(spark, tmp_path):
    texts_df = spark.range(
        500, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr("string(id) AS text")
    texts_df.write.parquet(f"{tmp_path}/texts")
    documents_df = spark.read.parquet(f"{tmp_path}/texts")
    scored_df = kneser_ney.train_model(documents_df).score(documents_df)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert [row.n_known for row in scored_df.collect()] == [2] * 500


def test_empty_table(spark):
    model = kneser_ney.train_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert get_scores(model.score(make_documents_df(spark, ["a b"])).first()) == (
        3,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("stored", [np.uint32, np.uint64])
def test_hash_arrays_round_trip(tmp_path, stored):
    hashes = np.unique(np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64))
    written_hashes = hashes[::2]
    counts = np.arange(1, 20_001, dtype=np.uint64) ** 3
    for shard in range(3):
        shard_mask = get_shard_ids(written_hashes, 3) == shard
        write_shard(
            tmp_path.as_uri(),
            "table",
            shard,
            written_hashes[shard_mask],
            [counts[shard_mask], counts[shard_mask] % 3],
            stored,
        )
    actual = MappedTable(tmp_path.as_uri(), "table", 3, 2).look_up(hashes)
    assert (actual[::2] == np.column_stack([counts, counts % 3])).all() and not actual[
        1::2
    ].any()


@pytest.mark.parametrize("kinds", [254, 255, 256, 65_535, 65_536])
def test_shard_handles_distinct_row_counts_at_dtype_boundaries(tmp_path, kinds):
    counts = np.arange(1, kinds + 1, dtype=np.uint64)
    write_shard(tmp_path.as_uri(), "table", 0, counts << 44, [counts], np.uint32)
    assert (
        MappedTable(tmp_path.as_uri(), "table", 1, 1).look_up(counts << 44).ravel()
        == counts
    ).all()


def to_fake_remote_uri(folder: str) -> str:
    """Convert a local path to Arrow's alternative ``local:`` scheme so that it is treated like an object store."""
    return "local:///" + folder.removeprefix("file:").lstrip("/")


def test_executors_download_remote_model(spark):
    rng = random.Random(19)
    documents_df = spark.createDataFrame(
        [(doc_id, random_text(rng, 50)) for doc_id in range(30)], DOCUMENTS_SCHEMA
    )
    model = kneser_ney.train_model(documents_df, order=2)
    remote_model = replace(model, folder=to_fake_remote_uri(model.folder))
    assert sorted(remote_model.score(documents_df).collect()) == sorted(
        model.score(documents_df).collect()
    )


def test_table_is_downloaded_once_per_version(tmp_path, monkeypatch):
    executor_dir = tmp_path / "executor"
    remote_uri = to_fake_remote_uri(f"{tmp_path}/store")
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(executor_dir))
    for version, n_entries in enumerate([10, 1_000], 1):
        hashes = np.arange(1, n_entries + 1, dtype=np.uint64) << 50
        counts = np.full(n_entries, version)
        write_shard(remote_uri, "table", 0, hashes, [counts], np.uint32)
        for _ in range(2):
            assert (
                MappedTable(remote_uri, "table", 1, 1).look_up(hashes) == version
            ).all()
        assert len(list(executor_dir.iterdir())) == version


def test_matches_reference_model_on_sample_documents(spark, larger_data):
    texts_by_id = dict(read_table_rows(larger_data, "documents", "doc_id", "text"))
    scored_rows = language_model_scores(spark, larger_data).collect()
    reference = ReferenceModel(
        [texts_by_id[row.doc_id] for row in scored_rows if not row.held_out], 3
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(scored_rows) == len(texts_by_id) and {
        row.train_tokens for row in scored_rows
    } == {reference.tokens.total()}
    assert all(
        get_scores(row) == reference.scores(texts_by_id[row.doc_id])
        for row in held_out_rows + scored_rows[:50]
    )
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
