"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter
from math import log10

from tests.llm.corpora import split_words


def remove_duplicate_spans(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"\x01" * window_size
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\x01+", mask)],
            deduplicated,
        )
    return [results[row[:2]] for row in rows]


def reference_spans(text):
    def digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(numbers):
        return (
            sum(
                sum(divmod(number * (1 + i % 2), 10))
                for i, number in enumerate(reversed(numbers))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def tokenize(text):
    return [word.encode().lower() for word in split_words(text)] + ["end"]


def reference_scores(train_rows, rows):
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            log10((count + 0.1) / smoothed_total) for count in freqs
        )
