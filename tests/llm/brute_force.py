"""Pure Python reference implementations of the corpus operators, for small (id, text) lists."""

import itertools
import math
import re
from collections import Counter


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def utf8(text):
    return (text or "").encode()


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def shingles(text, width):
    words = utf8(text).lower().split()
    return set(windows(words, min(width, len(words)))) if words else set()


def near_duplicates(docs, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    min_ids = [
        min((docs[row][0] for row in component), key=rank) for component in components
    ]
    return [
        (id_, len(shingle_set), min_id, id_ == min_id)
        for (id_, _), shingle_set, min_id in zip(docs, shingle_sets, min_ids)
    ]


def contamination(docs, items, width):
    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())

    results = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_text in items:
            if size := min(width, len(tokenize(item_text))):
                item_ngrams = set(windows(tokenize(item_text), size))
                starts = [
                    start
                    for start, ngram in enumerate(windows(words, size))
                    if ngram in item_ngrams
                ]
                hit_positions |= covered_positions(starts, size)
                matched_ids |= (
                    {str(item_id)} if starts and item_id is not None else set()
                )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return results


def repeated_bytes(docs, width):
    first_seen = {}
    for doc_id, text in docs:
        for start, window in enumerate(windows(utf8(text), width)):
            first_seen[window] = min(
                first_seen.get(window, (math.inf, math.inf)), (rank(doc_id), start)
            )
    results = []
    for doc_id, text in docs:
        data = utf8(text)
        doc_windows = enumerate(windows(data, width))
        removed = covered_positions(
            [
                start
                for start, window in doc_windows
                if first_seen[window] < (rank(doc_id), start)
            ],
            width,
        )
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                kept_bytes,
            )
        )
    return results


def repeated_passages(docs, width):
    first_seen = {}
    for doc_id, text in docs:
        for window in windows(utf8(text).split(), width):
            first_seen[window] = min(first_seen.get(window, math.inf), rank(doc_id))
    results = []
    for doc_id, text in docs:
        words = utf8(text).split()
        doc_windows = enumerate(windows(words, width))
        removed = covered_positions(
            [
                start
                for start, window in doc_windows
                if first_seen[window] < rank(doc_id)
            ],
            width,
        )
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((doc_id, len(words), len(removed), kept_words))
    return results


def measurements(text):
    words = [word.decode() for word in utf8(text).split()]
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    counts = Counter(windows(words, 5))
    repeat_starts = [
        start for start, ngram in enumerate(windows(words, 5)) if counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered_positions(repeat_starts, 5)),
    )
