"""Brute-force reference implementations of the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match[0])) <= 19
        and is_luhn_valid(extract_digits(match[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def find_validated_spans(text, patterns):
    """Return `kind:start:end` for each valid match, sorted by start offset and then pattern order."""
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [span for *_, span in sorted(matches)]


def build_span_report(text, patterns):
    spans = find_validated_spans(text, patterns)
    counts = Counter(span.split(":")[0] for span in spans)
    return (
        *(counts[kind] for kind in patterns),
        hashlib.sha256(",".join(spans).encode()).hexdigest(),
    )


def build_license_report(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    starts = range(len(words))
    matches = [
        (i, label)
        for label, phrase in phrases.items()
        for i in starts
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between `phrase` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, phrase_char in enumerate(phrase, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != phrase_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def build_quality_report(text):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_word_count = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def compute_repeated_byte_masks(texts, window_size):
    """Return two byte masks per text: all occurrences of repeated substrings, and all but the first occurrence."""
    encoded_texts = [(text or "").encode() for text in texts]
    substring_index = defaultdict(list)
    for doc_id, data in enumerate(encoded_texts):
        for offset in range(len(data) - window_size + 1):
            substring_index[data[offset : offset + window_size]].append(
                (doc_id, offset)
            )
    masks = [(bytearray(len(data)), bytearray(len(data))) for data in encoded_texts]
    for occurrences in (
        occurrences for occurrences in substring_index.values() if len(occurrences) > 1
    ):
        for rank, (doc_id, offset) in enumerate(occurrences):
            for mask in masks[doc_id][: 1 + (rank > 0)]:
                mask[offset : offset + window_size] = b"\1" * window_size
    return masks


def mask_to_spans(mask):
    runs = [
        list(positions)
        for is_set, positions in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(positions[0], positions[-1] + 1) for positions in runs]


def find_near_duplicates(texts, threshold=0.8, ngram=5):
    """Return each text's ID (its index), cluster ID and number of near-duplicate neighbors."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + ngram])
            for i in range(max(len(words) - ngram + 1, 1))
            if words
        }
        for words in tokenized
    ]
    clusters, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if (
            not shingles[a].isdisjoint(shingles[b])
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((clusters[a], clusters[b]))
            clusters = (
                [low if cluster == high else cluster for cluster in clusters]
                if low != high
                else clusters
            )
    return list(zip(range(len(texts)), clusters, degrees))


def kneser_ney_bits_per_char(training_texts, text, order, discount=0.75):
    """Return the bits per character of `text` under an interpolated Kneser-Ney model of the training texts."""

    def extract_ngrams(text):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram):
        if not ngram:
            return 2.0**-17
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return sum(-math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def max_window_similarities(texts, items, ngram):
    """Return the maximum weighted Jaccard similarity over sliding windows, keyed by (text index, item index)."""

    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i : i + ngram]) for i in range(len(words) - ngram + 1)]

    bags = {
        item_id: bag
        for item_id, item in enumerate(items)
        if (bag := Counter(extract_shingles(item)))
    }
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def total_weight(bag):
        idf = {
            shingle: 1 - math.log(doc_freq.get(shingle, 1)) / math.log(len(bags) + 1)
            for shingle in bag
        }
        return sum(
            count * math.ceil(15 * idf[shingle]) for shingle, count in bag.items()
        )

    similarities = {}
    for doc_id, shingles in enumerate(map(extract_shingles, texts)):
        for item_id, bag in (
            (item_id, bag)
            for item_id, bag in bags.items()
            if not bag.keys().isdisjoint(shingles)
        ):
            windows = (
                Counter(shingles[i : i + bag.total()])
                for i in range(max(len(shingles) - bag.total() + 1, 1))
            )
            similarities[doc_id, item_id] = max(
                total_weight(window & bag) / total_weight(window | bag)
                for window in windows
            )
    return similarities
