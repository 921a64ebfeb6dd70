"""Brute-force reference implementations of the corpus queries, over (id, text) rows."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import xxhash

Rows = list[tuple[int | None, str | None]]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def sliding_windows(sequence: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def find_repeated_passages(rows: Rows, window_size: int = 13) -> list[tuple]:
    min_id_by_window = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for window in (
            sliding_windows(split_words(text), window_size)
            if doc_id is not None
            else []
        ):
            min_id_by_window[window] = min(min_id_by_window[window], doc_id)
    result = []
    for doc_id, text in rows:
        words, sort_key = split_words(text), math.inf if doc_id is None else doc_id
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, window_size))
            if min_id_by_window[window] < sort_key
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        result.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                sha256_hex(deduplicated_text),
            )
        )
    return result


def simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, column in enumerate(zip(*hash_bits))
        if 2 * column.count("1") > len(hash_bits)
    )


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    groups, unvisited = set(), set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.add(frozenset(group))
    return groups


def near_duplicates(rows: Rows) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    result = []
    for group in group_by_hamming_distance({value for _, value in fingerprints}, 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(doc_id, f"{value:016x}", canonical_id) for doc_id, value in members]
    return result


def compute_unigram_scores(rows: Rows) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(lowercase_ascii(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not in_fold(doc_id, 2, 7)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            in_fold(doc_id, 2, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def is_pii(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_pii(rows: Rows) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        text = text if re.search("[0-9@]", text or "") else ""
        spans = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_pii(pii_type, match[0])
            ]
            for pii_type, pattern in PII_PATTERNS.items()
        ]
        result.append((doc_id, *map(len, spans), sha256_hex(",".join(sum(spans, [])))))
    return result


def find_benchmark_overlap(rows: Rows, benchmark_items: Rows) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for window in sliding_windows(words, min(13, len(words))) if words else []:
            item_ids_by_window[window].add(str(item_id))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for window_size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(words, window_size)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids |= item_ids_by_window[window]
        contaminated = len(matched_positions) > 0 and 20 * len(
            matched_positions
        ) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                sha256_hex(",".join(sorted(matched_item_ids))),
                contaminated,
            )
        )
    return result
