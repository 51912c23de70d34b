"""Brute-force Python reference implementations of the corpus operators, on lists of (doc_id, text)."""

import base64
import hashlib
import re
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from linepulse.llm.pieces import SPLIT_PATTERN
from tests.llm.corpora import tokenizer_file


def sort_by_id(rows):
    return sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is None, row[0] or 0),
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def copies(rows):
    """Find exact duplicates after collapsing whitespace. Count (doc_id, keep_id, group_size, kept, digest) rows."""
    rows = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text))
        for doc_id, text in sort_by_id(rows)
    ]
    group_sizes = Counter(text for _, text in rows)
    keep_ids = {}
    results = Counter()
    for doc_id, text in rows:
        is_first = text not in keep_ids
        results[
            doc_id,
            keep_ids.setdefault(text, doc_id),
            group_sizes[text],
            is_first,
            sha256(text),
        ] += 1
    return results


def remove_repeated_spans(rows, ngram_size=20):
    """Remove previously seen word n-grams. Count (doc_id, n_words, n_removed, digest of the remaining words) rows."""
    seen, results = set(), Counter()
    for doc_id, text in sort_by_id(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[doc_id, len(words), len(removed), sha256(deduplicated_text)] += 1
    return results


def compute_contamination(rows, benchmark_items):
    """Measure benchmark n-gram overlap. Count (doc_id, n_words, n_hit, n_items, item id digest, contaminated) rows."""
    tokenize = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    ngram_index = {}
    results = Counter()
    for item_id, text in benchmark_items:
        if words := tokenize(lower(text)):
            for start in range(max(len(words) - 12, 1)):
                ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(
                    item_id
                )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(lower(text))
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        results[
            doc_id,
            len(words),
            len(hits),
            len(matched_ids),
            sha256(",".join(sorted(matched_ids))),
            contaminated,
        ] += 1
    return results


def simhash(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(hashes, max_distance=3):
    hashes = set(hashes)
    return groups(
        hashes,
        (
            (src, dst)
            for src in hashes
            for dst in hashes
            if (src ^ dst).bit_count() <= max_distance
        ),
    )


def find_near_duplicates(rows):
    """Find near-duplicates by SimHash. Count (doc_id, hex fingerprint, component_id, kept) rows."""
    rows = [(doc_id, simhash(text)) for doc_id, text in sort_by_id(rows)]
    components = group_near_duplicates(fingerprint for _, fingerprint in rows)
    keep_ids = {}
    results = Counter()
    for doc_id, fingerprint in rows:
        is_first = components[fingerprint] not in keep_ids
        results[
            doc_id,
            f"{fingerprint:016x}",
            keep_ids.setdefault(components[fingerprint], doc_id),
            is_first,
        ] += 1
    return results


@cache
def ranks(name="byte_bpe_50k.tiktoken"):
    lines = Path(tokenizer_file(name)).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@cache
def rank_encoder(name="byte_bpe_50k.tiktoken"):
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def json_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
