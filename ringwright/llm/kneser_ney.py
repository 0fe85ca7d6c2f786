"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Each text is tokenized into words (see ``words``) plus an EOS token. Training scans the corpus twice:
once to assign token IDs and once to count the highest-order n-grams. Each lower order is then
aggregated from the order above in one shuffle. The task that aggregates a shard writes it as a
sorted hash array. Scoring memory-maps these arrays on the workers, so lookups need no shuffle.

An n-gram's row holds its count and, below the highest order, its context statistics: the total count
of its successors and the number of successors with counts of 1, 2 and 3+. Lower orders use
continuation counts, the number of distinct tokens that precede the n-gram.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from ringwright.llm import arrays
from ringwright.llm.hash_arrays import MappedTable, downcast_unsigned, write_shard
from ringwright.llm.tallies import Tally, partition_tallies, merge_shard_blocks
from ringwright.llm.words import hash_words
from ringwright.operators.skew import get_shuffle_partitions, ensure_parallelism
from ringwright.sources import files
from ringwright.sources.scratch import releasing_shuffles, new_scratch_path

TOKENS_PER_SHARD = 1_500_000
BASE_SMOOTHING = 0.1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_EOS_HASH = 0
# Token ID of the padding before each text. ID 0 is reserved for unknown tokens.
_BOS_ID = 1
# The vocabulary is stored and summarised as order 0.
_VOCABULARY = 0

# Each intermediate row is either a block of counts for a shard, or a written shard's summary passed downstream.
_ROWS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "order": pa.int32(),
        "summary": pa.list_(pa.int64()),
    }
)
_ROWS_DDL = "shard int, block binary, order int, summary array<bigint>"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate an order's discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Distribute rows across all cores, skipping the shuffle if there is already an input file per core."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if len(documents.inputFiles()) >= num_cores
        else ensure_parallelism(documents)
    )


def _token_hashes(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_hashes, n_words = hash_words(texts)
    return (
        pa.array(
            np.insert(word_hashes, np.cumsum(n_words), _EOS_HASH)
        ).dictionary_encode(),
        n_words + 1,
    )


def _build_shard_batches(
    partial_counts: Iterable[Tally], num_shards: int
) -> Iterator[pa.RecordBatch]:
    for blocks in partition_tallies(partial_counts, num_shards):
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "block": block} for shard, block in blocks.items()],
            _ROWS_SCHEMA,
        )


def _lower_order_counts(ngrams: Tally) -> Iterator[Tally]:
    """Yield the next lower order's counts: continuation counts for suffixes and context statistics for prefixes."""
    is_observed = ngrams.counts[0] > 0
    tokens = [column[is_observed] for column in ngrams.keys]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    yield Tally(tokens[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    yield Tally(
        tokens[:-1],
        [
            zeros,
            counts,
            *(mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)),
        ],
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a stored model. For the vocabulary and then each order, ``summaries`` holds the total
    count, the number of nonzero entries, and the number of entries with counts of 1, 2, 3 and 4.
    """

    folder: str
    order: int
    vocabulary_shards: int
    gram_shards: int = 0
    summaries: tuple[list[int], ...] = ()

    @property
    def train_tokens(self) -> int:
        return self.summaries[_VOCABULARY][0]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[_VOCABULARY][1]

    def _shards(self, order: int) -> int:
        return self.vocabulary_shards if order == _VOCABULARY else self.gram_shards

    def _width(self, order: int) -> int:
        return {_VOCABULARY: 2, self.order: 1}.get(order, 5)

    def _table(self, order: int) -> MappedTable:
        return MappedTable(
            self.folder, f"order{order}", self._shards(order), self._width(order)
        )

    def _numbered(
        self, texts: pa.Array, vocabulary: MappedTable
    ) -> tuple[np.ndarray, ...]:
        """Return the token IDs with BOS padding before each text, the positions of the non-padding
        tokens, their training counts, and the number of tokens per text."""
        tokens, n_tokens = _token_hashes(texts)
        counts, token_ids = vocabulary.look_up(
            arrays.row_hashes(tokens.dictionary.to_numpy())
        ).T
        indices = tokens.indices.to_numpy()
        padding = self.order - 1
        positions = (
            np.arange(len(indices)) + (arrays.parent_indices(n_tokens) + 1) * padding
        )
        padded_ids = np.full(len(indices) + len(n_tokens) * padding, _BOS_ID)
        padded_ids[positions] = token_ids[indices]
        return downcast_unsigned(padded_ids), positions, counts[indices], n_tokens

    def _count_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded = (
            _token_hashes(batch["text"])[0] for batch in arrays.split_batches(batches)
        )
        partial_counts = (
            Tally(
                [tokens.dictionary.to_numpy()],
                [downcast_unsigned(np.bincount(tokens.indices))],
            )
            for tokens in encoded
        )
        return _build_shard_batches(partial_counts, self.vocabulary_shards)

    def _count_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = self._table(_VOCABULARY)
        encoded = (
            self._numbered(batch["text"], vocabulary)
            for batch in arrays.split_batches(batches)
        )
        partial_counts = (
            Tally(
                [token_ids[positions - lag] for lag in reversed(range(self.order))],
                [np.ones(len(positions), np.uint8)],
            )
            for token_ids, positions, *_ in encoded
        )
        return _build_shard_batches(partial_counts, self.gram_shards)

    def _write_vocabulary(self, shard: int, blocks: Iterable[bytes]) -> Tally:
        """Write a vocabulary shard with untruncated hashes, assigning smaller IDs to more frequent tokens."""
        tokens = merge_shard_blocks(blocks, 1, 1)
        rank = np.argsort(np.argsort(-tokens.counts[0].astype(np.int64), kind="stable"))
        columns = [*tokens.counts, _BOS_ID + 1 + rank * self.vocabulary_shards + shard]
        write_shard(
            self.folder,
            f"order{_VOCABULARY}",
            shard,
            arrays.row_hashes(*tokens.keys),
            columns,
            np.uint64,
        )
        return tokens

    def _write_grams(self, order: int, shard: int, blocks: Iterable[bytes]) -> Tally:
        ngrams = merge_shard_blocks(blocks, order, self._width(order))
        write_shard(
            self.folder,
            f"order{order}",
            shard,
            arrays.row_hashes(*ngrams.keys),
            ngrams.counts,
            np.uint32,
        )
        return ngrams

    def _write_order(
        self, order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate and write a task's shard, then yield the blocks for the next lower order and all summaries."""
        write = (
            self._write_vocabulary
            if order == _VOCABULARY
            else partial(self._write_grams, order)
        )
        summaries = []

        def extract_blocks(rows: Iterable[dict]) -> Iterator[bytes]:
            for row in rows:
                if row["summary"]:
                    summaries.append(row)
                elif row["block"]:
                    yield row["block"]

        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            aggregated = write(shard, extract_blocks(rows))
            counts = aggregated.counts[0]
            stats = [
                counts.sum(),
                np.count_nonzero(counts),
                *((counts == k).sum() for k in (1, 2, 3, 4)),
            ]
            summaries.append(
                {"shard": shard, "order": order, "summary": list(map(int, stats))}
            )
            if order > 1:
                yield from _build_shard_batches(
                    _lower_order_counts(aggregated), self.gram_shards
                )
        yield pa.RecordBatch.from_pylist(summaries, _ROWS_SCHEMA)

    def _with_orders(self, rows: DataFrame, orders: Iterable[int]) -> "KneserNeyModel":
        """Write the tables for ``orders`` in one job, starting from the first order's blocks."""
        spark = rows.sparkSession
        for order in orders:
            # Add a placeholder row per shard so that its file is written even if it receives no blocks.
            placeholders = spark.range(self._shards(order), numPartitions=1).selectExpr(
                "int(id) AS shard"
            )
            rows = rows.unionByName(
                placeholders, allowMissingColumns=True
            ).repartitionById(self._shards(order), "shard")
            rows = rows.mapInArrow(partial(self._write_order, order), _ROWS_DDL)
        with releasing_shuffles(spark):
            # Build the DataFrame inside this context because its shuffle cleanup mode is fixed at creation.
            totals = rows.groupBy("order").agg(
                array(*(F.sum(col("summary")[i]) for i in range(6)))
            )
            return replace(
                self,
                summaries=(
                    *self.summaries,
                    *(summary for _, summary in sorted(totals.collect())),
                ),
            )

    def _score_texts(
        self, tables: list[MappedTable], texts: pa.Array
    ) -> pa.StructArray:
        token_ids, positions, train_counts, n_tokens = self._numbered(
            texts, tables[_VOCABULARY]
        )
        total, n_unigrams, n_singletons, n_doubletons, *_ = self.summaries[1]
        context_stats = np.array(
            [
                [
                    total,
                    n_singletons,
                    n_doubletons,
                    n_unigrams - n_singletons - n_doubletons,
                ]
            ]
        )
        probability = np.full(len(positions), 1 / (self.vocabulary_size + 1))
        for order in range(1, self.order + 1):
            rows = tables[order].look_up(
                arrays.row_hashes(
                    *(np.roll(token_ids, lag) for lag in reversed(range(order)))
                )
            )
            counts = rows[positions, 0]
            discounts = np.array([0, *_estimate_discounts(self.summaries[order][2:])])
            numerator = (
                counts
                - discounts[np.minimum(counts, 3)]
                + context_stats @ discounts * probability
            )
            np.divide(
                numerator,
                context_stats[:, 0],
                out=probability,
                where=context_stats[:, 0] > 0,
            )
            context_stats = rows.take(positions - 1, axis=0)[:, 1:]

        base_probability = (train_counts + BASE_SMOOTHING) / (
            self.train_tokens + BASE_SMOOTHING * (self.vocabulary_size + 1)
        )
        per_token = {
            "n_known": np.sign(train_counts),
            "base_score": np.log10(base_probability),
            "score": np.log10(probability),
        }
        sums = [
            np.add.reduceat(values, arrays.counts_to_offsets(n_tokens)[:-1])
            for values in per_token.values()
        ]
        return pa.StructArray.from_arrays([n_tokens, *sums], ["n_tokens", *per_token])

    def _scores(self, text: Column | str) -> Column:
        orders = range(self.order + 1)
        return arrays.map_texts(
            text,
            lambda: partial(self._score_texts, list(map(self._table, orders))),
            _SCORES_SCHEMA,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add score columns for each row's full ``text``, replacing existing columns with the same names.

        ``score`` is the text's log10 probability and ``perplexity`` is its per-token perplexity.
        ``n_known`` counts how many of its ``n_tokens`` were seen in training. ``base_score`` is the log10
        probability under a smoothed unigram model. Null and empty texts contain only the EOS token.
        """
        scores = self._scores("text")
        columns = {
            name: scores[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        scored = _ensure_parallelism(documents).withColumns(columns)
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def train_model(
    documents: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Train a model on the ``text`` column and write it to a new folder, by default under the shared scratch folder.

    Null texts are treated as empty, and duplicate rows are counted each time they occur. A model
    trained on an empty table has only the unknown token and assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = documents.sparkSession
    texts = _ensure_parallelism(documents.select("text"))
    folder = files.resolve_path(
        spark, folder or new_scratch_path(spark, "language-model")
    )[1].toString()
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")

    model = KneserNeyModel(folder, order, get_shuffle_partitions(texts))
    model = model._with_orders(
        texts.mapInArrow(model._count_tokens, _ROWS_DDL), [_VOCABULARY]
    )
    model = replace(
        model,
        gram_shards=max(
            get_shuffle_partitions(texts), ceil(model.train_tokens / TOKENS_PER_SHARD)
        ),
    )
    model = model._with_orders(
        texts.mapInArrow(model._count_grams, _ROWS_DDL), range(order, 0, -1)
    )
    files.write_small_file(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def load_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model written by ``train_model``, even if its folder has since been moved."""
    fields = json.loads(files.read_small_file(spark, f"{folder}/model.json"))
    return KneserNeyModel(
        **fields | {"folder": files.resolve_path(spark, folder)[1].toString()}
    )
