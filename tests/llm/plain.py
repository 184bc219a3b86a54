"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict
from hashlib import sha256

from xxhash import xxh64_intdigest


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def digest(text):
    return sha256(text.encode()).hexdigest()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def word_counts(documents):
    return [
        (document.doc_id, len(spaced_words(document.text))) for document in documents
    ]


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def duplicate_groups(documents):
    ids_by_text = defaultdict(list)
    for document in documents:
        ids_by_text[ascii_lower(document.text)].append(document.doc_id)
    for group in ids_by_text.values():
        keep_id = max((doc_id for doc_id in group if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id in group
        )


def contamination(documents, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        item_key = "" if item_id is None else str(item_id)
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index[tuple(words[start : start + window])].add(item_key)
    ngram_sizes = set(map(len, ngram_index))
    for document in documents:
        words = alphanumeric_words(document.text)
        hit_positions = set()
        matched_items = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_keys := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_items |= item_keys
        yield document.doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_items)
        )


def fingerprint(text, shingle_size=4):
    words = spaced_words(text)
    starts = range(max(len(words) - shingle_size, 0) + bool(words))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def hamming_components(values, max_distance):
    """Map each value to the minimum of its connected component under the Hamming threshold."""
    unvisited, roots = set(values), {}
    while unvisited:
        frontier = [root := min(unvisited)]
        unvisited.remove(root)
        for value in frontier:
            roots[value] = root
            neighbors = {
                v
                for v in unvisited
                if ((v ^ value) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            frontier += neighbors
    return roots


def simhash_components(documents):
    fingerprints = [fingerprint(document.text) for document in documents]
    roots = hamming_components(fingerprints, 4)
    ids_by_root = defaultdict(set)
    for document, simhash in zip(documents, fingerprints):
        ids_by_root[roots[simhash]].add(document.doc_id)
    for document, simhash in zip(documents, fingerprints):
        yield document.doc_id, f"{simhash:016x}", min(
            ids_by_root[roots[simhash]] - {None}, default=None
        )


def base_spans(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_card(candidate):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(candidate)[::-1])
        )
        return 13 <= len(extract_digits(candidate)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_ip(candidate):
        return all(float(octet) <= 255 for octet in candidate.split("."))

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
