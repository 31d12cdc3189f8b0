"""Slow, unoptimized reference implementations of the learned models, processing one document and value at a time."""

from collections import Counter
from itertools import pairwise
from math import asin, exp, log, prod, sqrt
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

from gleanery.llm.robust import _consistency_factor, chi_square_quantile
from tests.brute_force import group_rows
from tests.llm.brute_force import WORD_PATTERN


def chained(numbers, start=0):
    """Hash a sequence of 64-bit integers the same way as the library."""
    for number in numbers:
        start = (start * 0x9E3779B97F4A7C15 + number) * 0x9E3779B97F4A7C15 % 2**64
        start ^= start >> 32
    return start


def robust_estimate(points, noise, prior, center_weight, shape_weight):
    """Estimate one stratum's robust center and covariance. Distances in the same log2 bin of width 1/8 are tied."""

    def fit(weights, support_fraction, prior_weight=0):
        count = weights.sum()
        mean = np.average(points, axis=0, weights=weights)
        scatter = (
            np.cov(points.T, aweights=weights, bias=True) if len(points) > 1 else 0
        )
        covariance = (
            count * scatter * _consistency_factor(support_fraction, len(mean))
            + shape_weight * prior[1]
        )
        covariance /= count + shape_weight
        np.fill_diagonal(
            covariance,
            np.maximum(
                covariance.diagonal(), np.average(noise, axis=0, weights=weights)
            ),
        )
        return (count * mean + prior_weight * prior[0]) / (
            count + prior_weight
        ), covariance

    estimate = (
        np.quantile(points, 0.5, axis=0, method="inverted_cdf"),
        np.diag(noise.mean(axis=0)),
    )
    log_det = np.inf
    while True:
        bins = np.floor(8 * np.log2(squared_distances(points, *estimate) + 0.01))
        n_closer = (bins < bins[:, None]).sum(axis=1)
        n_tied = (bins == bins[:, None]).sum(axis=1)
        candidate = fit(
            np.clip((np.ceil(0.6 * len(points)) - n_closer) / n_tied, 0, 1), 0.6
        )
        if log_det - np.linalg.slogdet(candidate[1]).logabsdet < 0.05:
            break
        estimate = candidate
        log_det = np.linalg.slogdet(candidate[1]).logabsdet
    is_inlier = squared_distances(points, *estimate) <= chi_square_quantile(
        0.975, points.shape[1]
    )
    return fit(1.0 * (is_inlier == is_inlier.any()), 0.975, center_weight)


def squared_distances(points, center, covariance):
    return ((points - center) * np.linalg.solve(covariance, (points - center).T).T).sum(
        axis=1
    )


def robust_distances(rows):
    """Return robust Mahalanobis distances by ``doc_id``. Rows must have text statistics and pass the base rules."""

    def featurize(row):
        totals = [row["word_chars"]] * 3 + [row["n_words"]] * 3 + [row["n_lines"]]
        metrics = (
            "symbols marks capitals odd_words echo_words repeat_words dup_lines".split()
        )
        point = [
            asin(sqrt(row[f"n_{metric}"] / total))
            for metric, total in zip(metrics, totals)
        ]
        noise = [
            (4 if metric == "repeat_words" else 0.25) / total
            for metric, total in zip(metrics, totals)
        ]
        return [*point, log(row["word_chars"] / row["n_words"])], [
            *noise,
            1 / row["word_chars"],
        ]

    def medians(points):
        return np.quantile(points, 0.5, axis=0, method="inverted_cdf")

    strata = group_rows(rows, "lang", "source").values()
    points, noise = zip(
        *(
            np.array([featurize(row) for row in group]).swapaxes(0, 1)
            for group in strata
        )
    )
    prior = medians(np.vstack(points)), np.diag(np.vstack(noise).mean(axis=0))
    _, pooled = robust_estimate(
        np.vstack([group - medians(group) for group in points]),
        np.vstack(noise),
        prior,
        0,
        1,
    )
    distance_by_id = {}
    for group, *stratum in zip(strata, points, noise):
        distances = squared_distances(
            stratum[0], *robust_estimate(*stratum, (prior[0], pooled), 1, 100)
        )
        distance_by_id |= {
            row["doc_id"]: sqrt(distance) for row, distance in zip(group, distances)
        }
    return distance_by_id


def toxicity(text, weights):
    """Return the maximum score over 32-word windows with a stride of 24, using the standard GRU equations."""
    row_by_hash = {
        int(word_hash): row for row, word_hash in enumerate(weights["lexicon"])
    }

    def embed(word):
        word = word.lower().strip(punctuation) or word.lower()
        codes = [ord(char) for char in f" {word}"]
        ngrams = [
            hash_ngram(codes[: end + 1], length)
            for end in range(1, len(codes))
            for length in (3, 6)
        ]
        word_vector = weights["words"][
            row_by_hash.get(xxh3_64_intdigest(word.encode()), 0)
        ]
        return np.concatenate(
            [word_vector, weights["grams"][ngrams].mean(axis=0)]
        ).astype(float)

    def hash_ngram(codes, length):
        first, rest = (
            (codes[-length], codes[1 - length :])
            if len(codes) >= length
            else (0, codes)
        )
        return chained(rest, first) % len(weights["grams"])

    def run_gru(inputs, direction):
        w_in, w_rec, bias = (
            weights[name][direction] for name in ("input", "recurrent", "bias")
        )
        state = np.zeros(len(w_rec[0]))
        for x in inputs:
            reset, update = (
                1 / (1 + np.exp(-(x @ w_in[n] + state @ w_rec[n] + bias[n, 0])))
                for n in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                x @ w_in[2] + bias[2, 0] + reset * (state @ w_rec[2])
            )
            yield state

    def score(inputs):
        hidden_states = np.hstack(
            [list(run_gru(inputs, 0)), list(run_gru(inputs[::-1], 1))[::-1]]
        )
        attention, output = np.vstack(weights["heads"]).T
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ attention)
        )
        return 1 / (1 + exp(-pooled @ output - weights["offset"][0]))

    inputs = [embed(word) for word in WORD_PATTERN.findall(text or "")]
    last_start = max(len(inputs) - 32, 0)
    return (
        max(
            score(inputs[start : start + 32])
            for start in [*range(0, last_start, 24), last_start]
        )
        if inputs
        else 0.0
    )


def posterior_labels(votes):
    """Estimate the probability that each document is good by expectation-maximization, one row of votes each."""
    votes = np.array(votes)
    p_good = 0.5 ** (votes < 0).sum(axis=1)
    while True:
        prior = (p_good.sum() + 1) / (len(p_good) + 2)
        ratios = []
        for column in votes.T:
            sensitivity = (p_good[column > 0].sum() + 8) / (
                p_good[column != 0].sum() + 10
            )
            specificity = ((1 - p_good)[column < 0].sum() + 6) / (
                (1 - p_good)[column != 0].sum() + 10
            )
            pos_ratio = max(sensitivity / (1 - specificity), 1)
            neg_ratio = min((1 - sensitivity) / specificity, 1)
            ratios.append(
                np.select([column > 0, column < 0], [pos_ratio, neg_ratio], 1)
            )
        odds = prior / (1 - prior) * prod(ratios)
        previous, p_good = p_good, odds / (1 + odds)
        if np.abs(previous - p_good).max() < 1e-9:
            return p_good


def hashed_features(text):
    """Hash a text's words, word shapes and shape bigrams; return the square root of each bucket's frequency share."""
    words = WORD_PATTERN.findall(text)

    def hash_shape(word):
        for pattern, symbol in (
            (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
            (r"\p{Lu}+", "A"),
            (r"\p{N}+", "9"),
        ):
            word = regex.sub(pattern, symbol, word)
        return ~xxh3_64_intdigest(word.encode()) % 2**64

    shapes = [
        hash_shape(word) + (word == previous)
        for previous, word in pairwise([None, *words])
    ]
    hashes = [
        *(xxh3_64_intdigest(word.encode()) for word in words),
        *shapes,
        0,
        *map(chained, pairwise(shapes)),
    ]
    return {
        bucket: sqrt(count / len(hashes))
        for bucket, count in Counter(h % 2**18 for h in hashes).items()
    }


def quality_scores(texts, votes, steps=120):
    """Score texts with a logistic regression trained on their posterior labels. Every text must contain words."""
    labels = posterior_labels(votes)
    features = map(hashed_features, texts)
    rows = [
        (np.array(list(vector)), np.array(list(vector.values()))) for vector in features
    ]
    bias = log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))

    def predict(weights):
        return [
            1 / (1 + exp(-weights[buckets] @ values - bias)) for buckets, values in rows
        ]

    weights = lookahead = np.zeros(2**18)
    for step in range(steps):
        gradient = 1e-5 * lookahead
        for (buckets, values), score, label in zip(rows, predict(lookahead), labels):
            gradient[buckets] += (score - label) * values / len(rows)
        previous, weights = weights, lookahead - 8 * gradient
        lookahead = weights + step / (step + 3) * (weights - previous)
    return predict(weights)


def markov_evidence(samples):
    """Train two Markov chains on (token, is_random) and return a function giving a token's log-likelihood ratio."""
    classes = (ascii_lowercase, ascii_uppercase, digits, "+/", "_-")
    class_of = {char: members for members in classes for char in members}
    counts = Counter()
    for token, label in samples:
        for first, second in pairwise(token):
            counts.update(
                [(label, first), (label, first, second), (label, class_of[first])]
            )
            counts[label, class_of[first], class_of[second]] += 1

    def transition_prob(label, first, second):
        source, target = class_of[first], class_of[second]
        class_prob = (
            (counts[label, source, target] + 1)
            / (counts[label, source] + len(classes))
            / len(target)
        )
        return 0.3 * class_prob + 0.7 * (counts[label, first, second] + class_prob) / (
            counts[label, first] + 1
        )

    return lambda token: sum(
        log(transition_prob(True, *pair) / transition_prob(False, *pair))
        for pair in pairwise(token)
    )
