"""Plain Python reference implementations of the text operators."""

import hashlib
import re
from collections import Counter

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def remove_duplicate_ngrams(rows, ngram_size):
    """For each (id, text), return the words not covered by an n-gram shared with a lower id."""
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_words(text), ngram_size):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words, duplicate_indices = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                duplicate_indices.update(range(start, start + ngram_size))
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in duplicate_indices]
        )
    return deduplicated


def fingerprint(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = word_ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(bit << (63 - index) for index, bit in enumerate(bits))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_groups(fingerprints, max_distance):
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a in distinct
        for b in distinct
        if (a ^ b).bit_count() <= max_distance
    )
    return find_connected_components(distinct, edges)


def best_substring_match(pattern, text):
    """Return the pattern's minimum edit distance to any substring, and the earliest end offset."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, start=1):
        previous_column, column = column, [0]
        for index, pattern_symbol in enumerate(pattern):
            substitution_cost = previous_column[index] + (pattern_symbol != symbol)
            column.append(
                min(
                    substitution_cost, previous_column[index + 1] + 1, column[index] + 1
                )
            )
        best = min(best, (column[-1], end))
    return best


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    duplicate_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(5)}),
    )


def _digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_valid_card_number(match):
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_pattern_spans(text, patterns):
    """Return valid matches as (kind, start, end), sorted by start offset, then pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
