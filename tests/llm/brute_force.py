"""Brute-force reference implementations of the corpus operators."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def duplicate_classes(rows, width, threshold_pct):
    """Cluster (doc_id, text) rows by Jaccard similarity, comparing all pairs that share a shingle.

    Return (doc_id, n_shingles, component_id, n_links) for each row.
    """
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set if rows[index][0] is not None else ():
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )

    degrees = Counter()
    components = [{index} for index in range(len(rows))]
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            min(rows[member][0] for member in components[index]),
            degrees[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def find_known_secrets(text):
    """Return (kind, start, end) for each match of a known secret pattern, ordered by start, then pattern priority."""
    patterns = (
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def find_pii_numbers(text):
    """Return the phone numbers, IP addresses and Luhn-valid card numbers found by a naive regex scan."""
    matches = re.findall(r"\+\d[\d ()-]{8,}\d", text)
    matches += [
        ip
        for ip in re.findall(r"\d+\.\d+\.\d+\.\d+", text)
        if max(map(int, ip.split("."))) < 256
    ]
    for card in re.findall(r"\b[2-6]\d{3}(?:[ -]?\d{4}){3}\b", text):
        digits = [int(char) for char in card if char.isdigit()]
        matches += [card] * (
            (
                sum(digits[1::2])
                + sum(2 * digit - 9 * (digit > 4) for digit in digits[::2])
            )
            % 10
            == 0
        )
    return matches


def vector_classes(vectors, min_cosine=0.9, storage_dtype=np.float32):
    """Cluster the rows of a matrix by all-pairs cosine similarity.

    Return (vec_id, n_links, component_id, kept) for each row, where vec_id is the zero-based row index.
    """
    vectors = np.asarray(vectors, storage_dtype).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    labels = np.arange(len(vectors))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, int(label), bool(vec_id == label))
        for vec_id, label in enumerate(labels)
    ]


def phrase_counts(rows, max_words=3):
    """Count each (language, n-gram) in rows of (lang, text). The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + length])
                    for start in range(len(words) - length + 1)
                )
    return counts


def collocations(rows, limit=2000, min_count=10, max_words=3):
    """Return each language's top collocations as (lang, rank, phrase, a, l, r, n, score), given rows of (lang, text)."""
    counts = phrase_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= 50 * counts[lang, words[start:end]]
    }
    scored = defaultdict(list)
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [
            10**6 * count * count // (left * right) for left, right in split_counts
        ]
        scored[lang].append(
            (
                " ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
        )
    return [
        (lang, rank, *row)
        for lang in sorted(scored)
        for rank, row in enumerate(
            sorted(scored[lang], key=lambda r: (-r[-1], -r[1], r[0].encode()))[:limit],
            start=1,
        )
    ]


def aligned_groups(text, tokenizer, sp_processor):
    """Encode the full text with both tokenizers and return pairs of token ID lists, split at shared byte boundaries."""
    printable_bytes = [
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), 256),
    ]
    remapped_bytes = sorted(set(range(256)) - set(printable_bytes))

    def token_to_bytes(token_id):
        return bytes(
            code if code < 256 else remapped_bytes[code - 256]
            for code in map(ord, tokenizer.id_to_token(token_id))
        )

    def piece_to_bytes(piece_id):
        piece = sp_processor.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_processor.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    if not text:
        return []
    encodings = tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_processor.encode(text)
    decoded = [
        list(map(decode, ids))
        for decode, ids in zip((token_to_bytes, piece_to_bytes), encodings)
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in decoded):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in decoded]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        for token_id, end in zip(encodings[side], end_offsets[side]):
            groups[bisect_left(shared_boundaries, end)][side].append(token_id)
    return groups


def alignments(texts, tokenizer_path, model_path):
    """Return (n_a, n_b, n_groups, n_links, n_best, count_sum, serialized groups) for each text."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sp_processor = SentencePieceProcessor(model_file=model_path)
    tokenizer.encode_special_tokens = True
    groups_per_doc = [aligned_groups(text, tokenizer, sp_processor) for text in texts]
    links_per_doc = [Counter() for _ in texts]
    for links, groups in zip(links_per_doc, groups_per_doc):
        for ids_a, ids_b in groups:
            for id_a, id_b in product(set(ids_a), set(ids_b)):
                links[id_a, id_b] += ids_a.count(id_a) * ids_b.count(id_b)
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freqs = Counter()
    for (id_a, _), doc_freq in doc_freqs.items():
        max_doc_freqs[id_a] = max(max_doc_freqs[id_a], doc_freq)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(count * doc_freqs[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]
