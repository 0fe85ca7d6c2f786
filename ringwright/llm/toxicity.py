"""Score texts for toxicity with a recurrent network over word and character features.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings, so unseen variants of an insult are still detected. A text is split into overlapping
windows whose logits are pooled: an ambiguous word among many clean windows has little effect, while
a clearly toxic window dominates a text of any length. This allows training on document-level labels.

Spark draws a bounded sample of labelled texts, selects the words and n-grams to embed, and
applies the trained network to every window of every text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    ln,
    nvl,
    row_number,
    when,
    xxhash64,
)

from ringwright.llm import arrays
from ringwright.llm.gru import Adam, ForwardPass, Weights, initialize_weights, sigmoid
from ringwright.operators.skew import ensure_parallelism
from ringwright.sources.scratch import intermediate_tables, materialize

WINDOW_WORDS = 48
WINDOW_STRIDE = 40
# A text's logit is the log-mean-exp of its window logits, but at most MAX_DILUTION below their maximum.
POOLING_TEMPERATURE = 2.0
MAX_DILUTION = 3.0

# Character n-grams of these lengths are taken at every position in a word; prefixes go up to LONGEST_STEM.
GRAM_LENGTHS = range(3, 6)
LONGEST_STEM = 9

VECTOR_SIZE = 8
HIDDEN_SIZE = 12
ATTENTION_SIZE = 8

# Embed the features most associated with toxic texts, plus the most frequent words for context.
NUM_DISCRIMINATIVE_FEATURES = 4_096
NUM_COMMON_WORDS = 1_024
# G-test statistic above which a feature is considered discriminative.
MIN_SIGNIFICANCE = 12.0

BATCH_SIZE_PER_CLASS = 16
WINDOWS_PER_TEXT = 3
NETWORK_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.5

_WINDOW_BATCH_SIZE = 256
_FEATURE_COUNTS_SCHEMA = "feature bigint, is_word boolean, toxic bigint, clean bigint"


class _TokenizedTexts:
    """A batch of texts as dictionary-encoded words, lowercased and stripped of surrounding punctuation."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.fill_null(""))
        )
        raw_words = word_lists.flatten().dictionary_encode()
        normalized = pc.utf8_lower(
            pc.ascii_trim(raw_words.dictionary, string.punctuation)
        ).dictionary_encode()
        self.counts = word_lists.value_lengths().to_numpy()
        self.spellings = normalized.dictionary
        self.numbers = normalized.indices.take(raw_words.indices).to_numpy()

    def features(self) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield ``(is_word, word_ids, hashes)`` for whole words, then for each character n-gram length."""
        data, offsets = arrays.get_bytes_and_offsets(self.spellings)
        yield True, np.arange(len(self.spellings)), arrays.span_hashes(
            data, offsets[:-1], np.diff(offsets)
        )

        # Pad each word with a space on both sides so that n-grams distinguish prefixes and suffixes.
        padded = np.insert(data, np.repeat(offsets, 2)[1:-1], 0x20).tobytes().decode()
        code_points = arrays.code_points(padded).astype(np.uint64)
        sizes = pc.utf8_length(self.spellings).to_numpy() + 2
        hashes = code_points
        for length in range(2, LONGEST_STEM + 1):
            hashes = hashes[:-1] * arrays.GOLDEN_RATIO_64 + code_points[length - 1 :]
            if length >= GRAM_LENGTHS.start:
                counts = np.clip(
                    sizes - length + 1, 0, None if length in GRAM_LENGTHS else 1
                )
                yield False, arrays.parent_indices(counts), hashes[
                    arrays.ranges(arrays.counts_to_offsets(sizes)[:-1], counts)
                ]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded word ids of each window, and the number of windows per text (at least one)."""
        n_windows = 1 + -(-np.maximum(self.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE)
        text_idx = arrays.parent_indices(n_windows)
        offsets = arrays.counts_to_offsets(self.counts)
        positions = (offsets[text_idx] + arrays.ranges(0, n_windows) * WINDOW_STRIDE)[
            :, None
        ] + np.arange(WINDOW_WORDS)
        in_bounds = positions < offsets[text_idx + 1, None]
        return (
            np.where(
                in_bounds,
                self.numbers.take(positions, mode="clip"),
                len(self.spellings),
            ),
            n_windows,
        )


class _EncodedTexts:
    """Model inputs for a batch of texts: the embedding of each distinct word, and the windows of word ids."""

    def __init__(self, model: "ToxicityModel", texts: pa.Array):
        words = _TokenizedTexts(texts)
        vocabulary = pa.array(model.features)
        segment_ids = []
        rows = []
        for is_word, word_ids, hashes in words.features():
            feature_idx = pc.index_in(pa.array(hashes.view(np.int64)), vocabulary)
            segment_ids.append(
                2 * word_ids[feature_idx.is_valid().to_numpy(zero_copy_only=False)]
                + is_word
            )
            rows.append(feature_idx.drop_null().to_numpy())
        self._model = model
        self._halves = np.concatenate(segment_ids)
        self._rows = np.concatenate(rows)
        n_segments = 2 * (len(words.spellings) + 1)
        sums = [
            np.bincount(self._halves, column[self._rows], n_segments)
            for column in model.vectors.T
        ]
        self._inputs = np.stack(sums, axis=1, dtype=np.float32).reshape(
            -1, 2 * VECTOR_SIZE
        )
        self.windows, self.windows_per_text = words.windows()

    def forward(self, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(self._model.weights, self._inputs.take(windows.T, axis=0).mT)

    def logits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled logit of each text, and the softmax weight of each window within its text."""
        batches = np.split(
            self.windows,
            range(_WINDOW_BATCH_SIZE, len(self.windows), _WINDOW_BATCH_SIZE),
        )
        scaled_logits = (
            np.concatenate(
                [self.forward(batch).logits for batch in batches], dtype=float
            )
            / POOLING_TEMPERATURE
        )
        text_idx = arrays.parent_indices(self.windows_per_text)
        starts = arrays.counts_to_offsets(self.windows_per_text)[:-1]
        log_sum_exp = np.logaddexp.reduceat(scaled_logits, starts)
        log_mean_exp = POOLING_TEMPERATURE * (
            log_sum_exp - np.log(self.windows_per_text)
        )
        lower_bound = (
            POOLING_TEMPERATURE * np.maximum.reduceat(scaled_logits, starts)
            - MAX_DILUTION
        )
        return np.maximum(log_mean_exp, lower_bound), np.exp(
            scaled_logits - log_sum_exp[text_idx]
        )

    def vector_gradients(self, windows: np.ndarray, d_inputs: np.ndarray) -> np.ndarray:
        d_words = np.zeros_like(self._inputs)
        d_embeddings = np.zeros_like(self._model.vectors)
        np.add.at(d_words, windows.T, d_inputs.mT)
        np.add.at(
            d_embeddings, self._rows, d_words.reshape(-1, VECTOR_SIZE)[self._halves]
        )
        return d_embeddings


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed word and n-gram vocabulary, its embeddings and the network weights. Under 1 MB in total."""

    features: np.ndarray
    vectors: np.ndarray
    weights: Weights

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_EncodedTexts(self, texts).logits()[0]))

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic. Null and empty texts score as one blank window."""
        return arrays.map_texts(text, lambda: self._probabilities, "double")

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` and a ``predicted`` label, which is 1 if the score is at least 0.5 and otherwise 0.

        The score depends only on ``text``. Existing columns with these two names are replaced.
        """
        scored_df = ensure_parallelism(documents).withColumn(
            "score", self.probability("text")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, with their columns unchanged."""
        return documents.filter(self.probability("text") < threshold)


def _get_valid_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one binary ``toxic`` label per labelled document, resolving conflicts to 1."""
    valid_df = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    return valid_df.join(documents.select("doc_id"), "doc_id", "semi")


def _sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample distinct, untruncated texts with their ``toxic`` label, up to the per-class row and character limits."""
    shuffled_df = labels.withColumn("draw", xxhash64("doc_id", lit(seed))).orderBy(
        "draw"
    )
    sampled_df = (
        shuffled_df.filter("toxic = 0")
        .limit(max_rows)
        .union(shuffled_df.filter("toxic = 1").limit(max_rows))
    )
    texts_df = (
        documents.select("doc_id", nvl("text", lit("")).alias("text"))
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
    )
    # Sort very long texts last so that they do not use up the character budget ahead of shorter ones.
    window = Window.partitionBy("toxic").orderBy(
        F.length("text") > max_chars // 100, "draw", "text"
    )
    running_chars = F.sum(F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = texts_df.select(
        "text",
        "toxic",
        row_number().over(window).alias("turn"),
        running_chars.alias("so_far"),
    )
    return ranked_df.filter(f"turn <= {max_rows} AND so_far <= {max_chars}").drop(
        "so_far"
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words containing each feature in toxic and in clean texts. A word counts once per text."""
    for batch in arrays.split_batches(batches):
        words = _TokenizedTexts(batch["text"])
        is_toxic = batch["toxic"].to_numpy()
        word_text_pairs = pc.unique(
            words.numbers.astype(np.int64) * len(batch)
            + arrays.parent_indices(words.counts)
        ).to_numpy()
        class_counts = np.bincount(
            2 * (word_text_pairs // len(batch))
            + is_toxic[word_text_pairs % len(batch)],
            None,
            2 * len(words.spellings),
        )
        for is_word, word_ids, hashes in words.features():
            features = pa.array(hashes.view(np.int64)).dictionary_encode()
            clean, toxic = (
                np.bincount(features.indices, class_counts[2 * word_ids + label])
                for label in (0, 1)
            )
            key_columns = {
                "feature": features.dictionary,
                "is_word": np.full(len(features.dictionary), is_word),
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "toxic": toxic.astype(np.int64),
                    "clean": clean.astype(np.int64),
                }
            )


def _select_features(sample_df: DataFrame) -> pa.Table:
    """Select the features to embed, each with a toxicity ``evidence`` score from 0 to 1."""
    partial_df = ensure_parallelism(sample_df).mapInArrow(
        _count_features, _FEATURE_COUNTS_SCHEMA
    )
    counts_df = partial_df.groupBy("feature", "is_word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    counts_df = materialize(counts_df.filter(toxic + clean > 1), "features")
    toxic_prior = (
        counts_df.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0] or 0.5
    )

    def g_test_term(observed: Column, prior: float) -> Column:
        return 2 * observed * ln(greatest(observed, lit(1)) / ((toxic + clean) * prior))

    g_statistic = g_test_term(toxic, toxic_prior) + g_test_term(clean, 1 - toxic_prior)
    log_odds = ln((toxic / toxic_prior + 1) / (clean / (1 - toxic_prior) + 1))
    significance = g_statistic / MIN_SIGNIFICANCE - 1
    effect = (log_odds - 1) / 3
    evidence = when(
        (significance > 0) & (effect > 0),
        least(significance, lit(1)) * least(effect, lit(1)),
    ).otherwise(0)
    scored_df = counts_df.withColumn("evidence", evidence)
    discriminative_df = (
        scored_df.filter("evidence > 0")
        .orderBy(desc("evidence"), "feature")
        .limit(NUM_DISCRIMINATIVE_FEATURES)
    )
    common_df = (
        scored_df.filter("is_word")
        .orderBy((toxic + clean).desc(), "feature")
        .limit(NUM_COMMON_WORDS)
    )
    return (
        discriminative_df.union(common_df)
        .select("feature", "evidence")
        .distinct()
        .toArrow()
        .sort_by("feature")
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, features: pa.Table, steps: int, seed: int
) -> ToxicityModel:
    """Train on class-balanced mini-batches, sampling each text's windows by their pooling weight."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(features), VECTOR_SIZE)).astype(np.float32)
    embeddings[:, 0] = features["evidence"].to_numpy()
    weights = initialize_weights(rng, 2 * VECTOR_SIZE, HIDDEN_SIZE, ATTENTION_SIZE)
    model = ToxicityModel(features["feature"].to_numpy(), embeddings, weights)
    optimizer = Adam(weights)
    class_indices = [np.flatnonzero(is_toxic == label) for label in (0, 1)]
    for step in range(steps):
        batch_idx = np.concatenate(
            [rng.choice(indices, BATCH_SIZE_PER_CLASS) for indices in class_indices]
        )
        encoded = _EncodedTexts(model, texts.take(batch_idx))
        logits, window_weights = encoded.logits()
        # Systematic sampling: each text's weights sum to one, so every text contributes the same number of windows.
        points = (
            np.arange(len(batch_idx) * WINDOWS_PER_TEXT) + rng.uniform(0.01, 0.99)
        ) / WINDOWS_PER_TEXT
        windows = encoded.windows[np.searchsorted(np.cumsum(window_weights), points)]
        errors = np.repeat(
            sigmoid(logits) - is_toxic[batch_idx], WINDOWS_PER_TEXT
        ).astype(np.float32)
        gradients, d_inputs = encoded.forward(windows).gradients(errors / len(errors))
        decay = 1 - step / steps
        optimizer.step(gradients, NETWORK_LEARNING_RATE * decay)
        embeddings -= (
            EMBEDDING_LEARNING_RATE
            * decay
            * encoded.vector_gradients(windows, d_inputs)
        )
    return model


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 2_000,
    max_chars_per_class: int = 10_000_000,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    The network is fitted on the driver, using a random sample of whole texts within the per-class limits.
    Invalid and null labels are ignored, texts are deduplicated, and conflicting labels resolve to 1.
    If either class has no examples, every text is scored with the smoothed fraction of toxic labels,
    which is below 0.5 if there are no labels at all.
    """
    with intermediate_tables(documents.sparkSession):
        labels = materialize(_get_valid_labels(documents, labels), "labels")
        n_clean, n_toxic = labels.selectExpr(
            "count_if(toxic = 0)", "count_if(toxic = 1)"
        ).first()
        sample_df = materialize(
            _sample(documents, labels, max_rows_per_class, max_chars_per_class, seed),
            "examples",
        )
        examples = sample_df.toArrow().sort_by(
            [("toxic", "ascending"), ("turn", "ascending")]
        )
        texts = examples["text"].combine_chunks()
        is_toxic = examples["toxic"].to_numpy()
        if 0 < is_toxic.sum() < len(is_toxic):
            model = _fit(texts, is_toxic, _select_features(sample_df), steps, seed)
        else:
            empty_features = pa.table(
                {"feature": np.zeros(0, np.int64), "evidence": np.zeros(0)}
            )
            model = _fit(texts, is_toxic, empty_features, 0, seed)
    # Training batches were class-balanced, so shift the bias to restore the class prior of the full label set.
    model.weights["output_bias"] += log((n_toxic + 0.5) / (n_clean + 1))
    return model
