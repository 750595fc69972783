"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id version row key size value score kept bucket node offset origin fingerprint toxic _route".split()

_SYLLABLES = "ba ko mi ru te sa lo ne vi dé ßu ch an or".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def count_shingles(text, width=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web"),
    (1, generate_text(1, 60), "web"),
    (2, generate_text(2, 50), "web"),
    (2, generate_text(3, 70), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\r\n\x0b\x0c", "books"),
    (None, generate_text(4, 40), None),
    (None, None, None),
    (-6, generate_text(5, 40_000), "Web"),
    (2**62, f"{generate_text(1, 60)}\x00 箱 🧿 é ▁ A\x1cB", "ω"),
    (7, "one", "web"),
]


def documents(spark, rows):
    """Materialize (doc_id, text[, source]) rows as a multi-file table, adding columns with conflicting names."""
    df = create_small_df(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)
    return materialize(
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES}).coalesce(
            3
        )
    )


def to_document_rows(rows):
    """Expand ``rows`` to match the schema produced by :func:`documents`."""
    return [(*(*row, "web")[:3], *CONFLICTING_COLUMN_NAMES) for row in rows]
