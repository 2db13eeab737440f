"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import xxhash
from tokenizers import Tokenizer


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text)


@cache
def tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))


def encode_text(text: str, file_name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(file_name).encode(text, add_special_tokens=False).ids


def find_base_pii_spans(text: str) -> list[str]:
    """Find the four base PII types with unoptimized regexes and return the spans as kind:start:end."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(detectors.items())
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return [span for *_, span in sorted(spans)]


def compute_quality_signals(text: str) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(tokens) < 50 or 2 * len(
        repeated
    ) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def fingerprint(text: str) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(values: set[int], max_distance: int) -> dict[int, int]:
    """Map each value to its connected component's minimum, linking values within Hamming distance `max_distance`."""
    roots = {}
    for root in sorted(values):
        stack = [root]
        while stack:
            if (value := stack.pop()) not in roots:
                roots[value] = root
                stack += [
                    other
                    for other in values
                    if (other ^ value).bit_count() <= max_distance
                ]
    return roots


def context_tree_counts(texts: list[str], depth: int) -> Counter:
    """Count (context, next byte) pairs. Texts must already be normalized to space-separated tokens."""
    padded = [b"E" * depth + text.encode() for text in texts]
    return Counter(
        (data[i - depth : i], data[i])
        for data in padded
        for i in range(depth, len(data))
    )


def context_tree_log_probability(counts: Counter, depth: int) -> float:
    """Compute the log10 probability of the counted bytes using the context tree weighting (CTW) recursion."""

    def weighted_log_prob(
        events: list[tuple[bytes, str, int]], node_depth: int
    ) -> float:
        zeros, ones = (sum(n for _, bit, n in events if bit == value) for value in "01")
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if node_depth == depth:
            return kt_log_prob
        children = {}
        for event in events:
            children.setdefault(event[0][-1 - node_depth], []).append(event)
        return np.logaddexp(
            kt_log_prob,
            sum(
                weighted_log_prob(child, node_depth + 1) for child in children.values()
            ),
        ) - math.log(2)

    trees = {}
    for (context, byte), n in counts.items():
        for i, bit in enumerate(f"{byte:08b}"):
            trees.setdefault(f"{byte:08b}"[:i], []).append((context, bit, n))
    return sum(weighted_log_prob(events, 0) for events in trees.values()) / math.log(10)
