"""Brute-force reference implementations of the corpus queries, over lists of (id, text)."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import tiktoken
import xxhash
from tokenizers import Tokenizer

from meterlink.llm.byte_bpe import read_ranks
from meterlink.llm.inputs import BYTE_RANKS, WORD_TOKENIZER, tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sliding_windows(tokens, size):
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def text_statistics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := sliding_windows(words, 3))
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def rule_verdicts(docs):
    rows = [(doc_id, *text_statistics(text)) for doc_id, text in docs]
    return [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in rows]


def stored_tokens(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    offset = 0

    def sort_key(doc):
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((doc[1] or "").encode(), 42), signed=True
        )
        return doc[0] is not None, doc[0] or 0, text_hash

    for doc_id, text in sorted(docs, key=sort_key):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), zlib.crc32(packed(token_ids))
        offset += len(token_ids)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_fingerprint_components(fingerprints, max_distance):
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (other ^ node).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.append(frozenset(component))
    return components


def simhash_groups(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    for component in find_fingerprint_components(
        [value for _, value in fingerprints], 4
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


def find_duplicate_positions(docs, size):
    """Yield each document's ID, tokens and positions covered by n-grams from a lower-ID document."""
    first_doc_ids = {}
    for doc_id, tokens in sorted(doc for doc in docs if doc[0] is not None):
        for ngram in sliding_windows(tokens, size):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, tokens in docs:
        duplicate_positions = set()
        for start, ngram in enumerate(
            sliding_windows(tokens, size) if doc_id is not None else []
        ):
            if first_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(start, start + size))
        yield doc_id, tokens, duplicate_positions


def repeated_bytes(docs, size=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, data, duplicate_positions in find_duplicate_positions(encoded, size):
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in duplicate_positions
        )
        n_spans = sum(i - 1 not in duplicate_positions for i in duplicate_positions)
        yield doc_id, len(data), len(duplicate_positions), n_spans, sha256(deduplicated)


def repeated_words(docs, size=13):
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    for doc_id, words, duplicate_positions in find_duplicate_positions(tokenized, size):
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        yield doc_id, len(words), len(duplicate_positions), sha256(deduplicated)


def find_base_pii_spans(text):
    for pii_type, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            if (
                pii_type == "email"
                or (
                    pii_type == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (
                    pii_type == "card"
                    and 13 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                yield pii_type, *match.span()


def personal_data(docs):
    for doc_id, text in docs:
        spans = list(find_base_pii_spans(text))
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        yield doc_id, *counts, sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )


def build_byte_encoding():
    ranks = read_ranks(tokenizer_path(BYTE_RANKS))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_round_trip(docs):
    encoding = build_byte_encoding()
    for doc_id, text in docs:
        token_ids = encoding.encode_ordinary(text or "")
        yield doc_id, len(token_ids), sha256(packed(token_ids)), sha256(text or "")


def benchmark_hits(docs, benchmark, size=10):
    """Yield each document's ID, word count, matched positions and matched benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(size, len(words))):
                ngram_index[ngram].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids)


def benchmark_overlap(docs, benchmark):
    for doc_id, n_words, hit_positions, item_ids in benchmark_hits(docs, benchmark):
        digest = sha256(",".join(sorted(map(str, item_ids))))
        yield doc_id, n_words, len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        )
