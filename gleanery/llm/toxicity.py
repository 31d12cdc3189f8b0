"""Toxicity scoring with a recurrent network applied to overlapping sliding windows of each text.

A text's score is the maximum over its windows, so a few toxic words count as much at the end of a book as in a short
post. Labels are per document and do not locate the toxic passage, so training alternates between mining each
document's highest-scoring windows and fitting the network on them (multiple-instance learning).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm import recurrent
from gleanery.llm.frames import bounded_sample, iter_slices, with_kernel_columns
from gleanery.llm.recurrent import NGRAM_BUCKETS, WordFeatures, Weights
from gleanery.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    mixed,
    dictionary_encode_lists,
    split_words,
    hash_strings,
)
from gleanery.sources.scratch import materialize_with_metrics

WINDOW, STRIDE = 32, 24
NGRAM_LENGTHS = (3, 6)

_WINDOW_BATCH_SIZE = 1024
_SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The training sample holds at most ``sample_size`` documents and ``sample_chars`` code points per label. Training
    runs ``sweeps`` rounds of hard example mining, each followed by ``steps`` updates on ``batch`` windows.
    """

    sample_size: int = 3000
    sample_chars: int = 10_000_000
    sweeps: int = 4
    steps: int = 100
    batch: int = 96
    rate: float = 0.01
    embedding_rate: float = 3.0
    seed: int = 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train the network on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels and texts without words are ignored. If a document has conflicting labels, 1 takes precedence. If
    either class is missing, the network classifies no text as toxic. Warns if most of the sampled documents are
    dropped because they exceed the ``sample_chars`` budget.
    """
    sampled_docs, num_sampled, num_retained = materialize_with_metrics(
        _sample_training_docs(docs, labels, training), F.count("*"), F.count("text")
    )
    if 2 * num_retained < num_sampled:
        warnings.warn(
            f"the texts are so long that only {num_retained} of {num_sampled} drawn train the network",
            stacklevel=2,
        )
    sample = (
        sampled_docs.filter("text is not null")
        .toArrow()
        .sort_by([("draw", "ascending"), ("text", "ascending")])
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, training
    )


def fit_network(
    texts: pa.Array, is_toxic: np.ndarray, training: TrainingConfig
) -> Weights:
    """Fit the network on texts that each have at least one word. Examples are mined per slice to bound memory use."""
    rng = np.random.default_rng(training.seed)
    tokenized_slices = [
        split_words(text_slice) for text_slice in iter_slices(texts, _SLICE_SIZE)
    ]
    lexicon = _build_lexicon(tokenized_slices)
    weights = recurrent.init_weights(rng, len(lexicon)) | {"lexicon": lexicon}
    if is_toxic.all() or not is_toxic.any():
        return weights | {
            "heads": 0 * weights["heads"],
            "offset": weights["offset"] - 5,
        }

    label_slices = np.split(
        is_toxic, np.cumsum([len(words.counts) for words in tokenized_slices])
    )
    slices = [
        _TrainingSlice(words, featurise_words(words.vocabulary, lexicon), labels)
        for words, labels in zip(tokenized_slices, label_slices)
    ]
    priors = _compute_count_priors(slices, len(lexicon))
    for table, column in priors.items():
        weights[table][:, :1] = column

    optimiser = _Optimiser(weights, priors, training, rng)
    max_random_negatives = training.steps * training.batch // 3 // len(slices) + 1
    for sweep in range(training.sweeps):
        examples = (
            _mine_hard_examples(
                training_slice,
                weights if sweep else None,
                priors,
                max_random_negatives,
                rng,
            )
            for training_slice in slices
        )
        optimiser.study(*map(pa.concat_arrays, zip(*examples)))
    return weights


def with_toxicity_scores(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``worst_window``, the word offset of the highest-scoring window.

    Reads only ``text``, without truncation or a shuffle. Null or blank text gets a score of 0 and a null window. Ties
    go to the earliest window, existing columns with the same names are replaced, and empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    schema = "score double, worst_window bigint"
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: score_texts(texts, broadcast_weights.value),
        schema,
        _SLICE_SIZE,
    )


def score_texts(texts: pa.Array, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's score and the word offset of its highest-scoring window."""
    words = split_words(texts)
    scores = np.zeros(len(texts))
    offsets = np.ma.masked_all(len(texts), np.int64)
    if len(words.codes):
        starts, text_indices = window_starts(words)
        logits = _compute_logits(
            weights,
            words,
            featurise_words(words.vocabulary, weights["lexicon"]),
            starts,
            text_indices,
        )
        non_empty = np.flatnonzero(words.counts)
        top_windows = _argmax_window_per_text(logits, text_indices)
        scores[non_empty] = recurrent.sigmoid(logits[top_windows].astype(float))
        offsets[non_empty] = starts[top_windows] - words.bounds[non_empty]
    return scores, offsets


def window_starts(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window. A text's last window ends at its last word."""
    last_starts = np.maximum(words.counts - WINDOW, 0)
    window_counts = np.where(words.counts > 0, -(-last_starts // STRIDE) + 1, 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_indices = (
        np.arange(len(text_indices)) - lengths_to_offsets(window_counts)[text_indices]
    )
    return (
        words.bounds[text_indices]
        + np.minimum(window_indices * STRIDE, last_starts[text_indices]),
        text_indices,
    )


def featurise_words(vocabulary: pa.Array, lexicon: np.ndarray) -> WordFeatures:
    """Encode each word as its ``lexicon`` index (0 if out of vocabulary) and its hashed character n-grams.

    Each n-gram consists of a character and the ones preceding it, truncated at the start of the word.
    """
    normalised = _normalise_words(vocabulary)
    code_points = np.frombuffer(
        " ".join(["", *np.asarray(normalised)]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    in_word = code_points != ord(" ")
    ngram_hashes = [code_points]
    while len(ngram_hashes) < max(NGRAM_LENGTHS):
        ngram_hashes.append(mixed(np.roll(ngram_hashes[-1], 1) * in_word, code_points))
    ngrams = (
        np.stack(
            [ngram_hashes[length - 1][in_word] for length in NGRAM_LENGTHS], axis=1
        ).ravel()
        % NGRAM_BUCKETS
    )
    offsets = lengths_to_offsets(pc.utf8_length(normalised).to_numpy()) * len(
        NGRAM_LENGTHS
    )
    hashes = hash_strings(normalised)
    rows = np.searchsorted(lexicon, hashes)
    return WordFeatures(
        rows * (lexicon.take(rows, mode="clip") == hashes),
        ngrams.astype(np.int32),
        offsets,
    )


def _normalise_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase the words and strip surrounding punctuation, unless a word is all punctuation."""
    lowered = pc.utf8_lower(vocabulary)
    trimmed = pc.utf8_trim(lowered, punctuation)
    return pc.if_else(pc.equal(trimmed, ""), lowered, trimmed)


def _build_lexicon(tokenized_slices: list[TokenizedTexts]) -> np.ndarray:
    """Return 0 followed by the sorted hashes of all words that occur more than once.

    Words that occur only once map to row 0 and train the out-of-vocabulary embedding.
    """
    oov_hash = np.zeros(1, np.uint64)
    all_hashes = np.concatenate(
        [
            oov_hash,
            *(
                hash_strings(_normalise_words(words.vocabulary))[words.codes]
                for words in tokenized_slices
            ),
        ]
    )
    hashes, counts = np.unique(all_hashes, return_counts=True)
    return np.union1d(oov_hash, hashes[counts > 1])


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample documents per label, setting texts that exceed the label's ``sample_chars`` budget to null.

    IDs are sampled first. They are few enough to broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.withColumn("draw", F.xxhash64("doc_id"))
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    clean_ids, toxic_ids = (
        bounded_sample(
            valid_labels.filter(F.col("toxic") == label),
            F.col("draw"),
            training.sample_size,
            label_counts.get(label, 0),
        )
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean_ids.union(toxic_ids)), "doc_id")
        .filter(r"text rlike '\\S'")
    )
    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for char_count in (
        F.length("text"),
        F.sum(F.length("text")).over(cumulative_window),
    ):
        texts = texts.withColumn(
            "text", F.when(char_count <= training.sample_chars, F.col("text"))
        )
    return texts


def _windows(
    words: TokenizedTexts, starts: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < words.bounds[text_indices + 1],
        words.codes.take(positions, mode="clip"),
        -1,
    )


def _argmax_window_per_text(scores: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring window of each text that has at least one window."""
    return np.lexsort((-scores, text_indices))[
        np.flatnonzero(np.diff(text_indices, prepend=-1))
    ]


def _compute_logits(
    weights: Weights,
    words: TokenizedTexts,
    features: WordFeatures,
    starts: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    gates = recurrent.project_inputs(weights, recurrent.embed_words(weights, features))
    batches = (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, len(starts), _WINDOW_BATCH_SIZE)
    )
    return np.concatenate(
        [
            recurrent.window_logits(
                weights, gates, _windows(words, starts[batch], text_indices[batch])
            )
            for batch in batches
        ]
    )


class _TrainingSlice(NamedTuple):
    """A slice of the training sample."""

    words: TokenizedTexts
    spellings: WordFeatures
    toxic: np.ndarray


def _compute_count_priors(slices: list[_TrainingSlice], lexicon_size: int) -> Weights:
    """Return one-dimensional embeddings of how strongly each word and n-gram is associated with toxic documents.

    These priors initialise the network. Without them, the first round of hard example mining would have no signal.
    """
    doc_freqs = {
        "words": np.zeros((2, lexicon_size)),
        "grams": np.zeros((2, NGRAM_BUCKETS)),
    }
    for words, features, is_toxic in slices:
        doc_word_keys = np.unique(words.owners << 32 | words.codes)
        for label in (0, 1):
            doc_counts = np.bincount(
                doc_word_keys[is_toxic[doc_word_keys >> 32] == label] & 0xFFFFFFFF,
                minlength=len(words.vocabulary),
            )
            doc_freqs["words"][label] += np.bincount(
                features.words, doc_counts, lexicon_size
            )
            ngram_doc_counts = np.repeat(doc_counts, np.diff(features.bounds))
            doc_freqs["grams"][label] += np.bincount(
                features.grams, ngram_doc_counts, NGRAM_BUCKETS
            )

    def log_count_ratio(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        toxic_lower_bound = toxic - 2 * np.sqrt(toxic)
        clean_upper_bound = clean + np.sqrt(clean) + 1
        return np.log(
            np.maximum(
                toxic_lower_bound / clean_upper_bound * clean.sum() / toxic.sum(), 1
            )
        ).astype(np.float32)

    return {
        table: log_count_ratio(*counts)[:, None] for table, counts in doc_freqs.items()
    }


def _word_prior_scores(priors: Weights, features: WordFeatures) -> np.ndarray:
    """Return each word's prior score, followed by ``-inf`` for the padding index (-1)."""
    return np.append(recurrent.embed_words(priors, features).sum(axis=1), -np.inf)


def _mine_hard_examples(
    training_slice: _TrainingSlice,
    weights: Weights | None,
    priors: Weights,
    max_random_negatives: int,
    rng: np.random.Generator,
) -> list[pa.ListArray]:
    """Return each toxic text's top-scoring window, the hard negatives, and up to ``max_random_negatives`` others."""
    words, features, is_toxic = training_slice
    starts, text_indices = window_starts(words)
    if weights:
        scores = _compute_logits(weights, words, features, starts, text_indices)
    else:
        scores = _word_prior_scores(priors, features)[
            _windows(words, starts, text_indices)
        ].max(axis=0)

    def to_word_lists(indices: np.ndarray) -> pa.ListArray:
        codes = _windows(words, starts[indices], text_indices[indices]).T
        return pa.ListArray.from_arrays(
            lengths_to_offsets((codes >= 0).sum(axis=1)),
            words.vocabulary.take(codes[codes >= 0]),
        )

    negatives = rng.permutation(np.flatnonzero(~is_toxic[text_indices]))
    hard_negatives = negatives[
        np.argsort(-scores[negatives])[: len(negatives) // 50 + 1]
    ]
    return [
        to_word_lists(indices)
        for indices in (
            _argmax_window_per_text(scores, text_indices)[is_toxic],
            hard_negatives,
            negatives[:max_random_negatives],
        )
    ]


class _Optimiser:
    """Applies Adam to the network weights and plain SGD to the embeddings, which keeps updates to rare words small."""

    def __init__(
        self,
        weights: Weights,
        priors: Weights,
        training: TrainingConfig,
        rng: np.random.Generator,
    ):
        self._weights = weights
        self._hints = priors
        self._training = training
        self._random = rng
        self._moments: dict[str, tuple] = {}
        self._updates = 0

    def study(self, *pools: pa.ListArray) -> None:
        """Train on batches sampled equally from each pool of windows. The first pool holds the toxic examples.

        Except for the words with a window's highest prior score, each word has a 50% chance of being replaced with one
        from a clean window. This augmentation avoids overfitting to words that merely co-occur with toxic ones.
        """
        words = dictionary_encode_lists(pa.concat_arrays(pools))
        pool_offsets = lengths_to_offsets([len(pool) for pool in pools])
        features = featurise_words(words.vocabulary, self._weights["lexicon"])
        prior_scores = _word_prior_scores(self._hints, features)
        clean_codes = words.codes[words.bounds[pool_offsets[1]] :]
        samples_per_pool = self._training.batch // len(pools)
        for _ in range(self._training.steps):
            indices = self._random.integers(
                pool_offsets[:-1].repeat(samples_per_pool),
                pool_offsets[1:].repeat(samples_per_pool),
            )
            windows = _windows(words, words.bounds[indices], indices)
            is_replaceable = (windows >= 0) & (
                prior_scores[windows] < prior_scores[windows].max(axis=0)
            )
            replace_mask = is_replaceable & (self._random.random(windows.shape) < 0.5)
            windows[replace_mask] = self._random.choice(clean_codes, replace_mask.sum())
            self._update(
                features, windows, (indices < pool_offsets[1]).astype(np.float32)
            )

    def _update(
        self, features: WordFeatures, windows: np.ndarray, labels: np.ndarray
    ) -> None:
        batch_codes = np.unique(windows[windows >= 0])
        starts = features.bounds[batch_codes]
        sizes = features.bounds[batch_codes + 1] - starts
        offsets = lengths_to_offsets(sizes)
        ngrams = features.grams[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        batch_features = WordFeatures(features.words[batch_codes], ngrams, offsets)

        reindexed_windows = np.where(
            windows < 0, -1, np.searchsorted(batch_codes, windows)
        )
        grads = recurrent.compute_gradients(
            self._weights,
            recurrent.embed_words(self._weights, batch_features),
            reindexed_windows,
            labels,
        )
        lr_decay = min(
            2 - 2 * self._updates / (self._training.sweeps * self._training.steps), 1
        )
        word_updates, ngram_updates = np.hsplit(
            grads.pop("inputs") * self._training.embedding_rate * lr_decay, 2
        )
        np.subtract.at(self._weights["words"], batch_features.words, word_updates)
        np.subtract.at(
            self._weights["grams"],
            ngrams,
            np.repeat(ngram_updates / sizes[:, None].astype(np.float32), sizes, 0),
        )

        self._updates += 1
        step_size = (
            self._training.rate
            * lr_decay
            * (1 - 0.99**self._updates) ** 0.5
            / (1 - 0.9**self._updates)
        )
        for name, grad in grads.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            self._moments[name] = exp_avg, exp_avg_sq = (
                0.9 * exp_avg + 0.1 * grad,
                0.99 * exp_avg_sq + 0.01 * grad**2,
            )
            self._weights[name] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
