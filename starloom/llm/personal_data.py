"""Personal data (PII) detection using weak supervision and built-in Spark functions.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Each labeler's
reliability is estimated from the votes across the corpus by expectation-maximisation. The resulting soft labels train
a classifier, which also uses the matching pattern and the span's format as features and classifies every span that
received a vote. Well-formed email addresses, IP addresses, card numbers and international phone numbers are base spans,
which are kept regardless of the classifier's prediction.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    exp,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from starloom.llm.corpus import doc_id, text_or_empty
from starloom.llm.label_model import estimate_reliabilities, fit_classifier, soft_labels
from starloom.llm.labelers import CANDIDATE_PATTERNS, apply_pattern_rule, labeler_votes
from starloom.sources.scratch import materialize

THRESHOLD = 0.6

_CHARS_BEFORE, _CHARS_AFTER = 48, 2


class PersonalDataDetector:
    """A PII detector fitted on and applied to ``docs``. ``reliabilities`` holds each labeler's estimated accuracy.

    Texts are searched in full, and null text is treated as empty. Every row is a separate document, including
    duplicates and null IDs. Other columns are ignored. Empty input gives an empty result and the prior reliabilities.
    """

    def __init__(self, docs: DataFrame):
        self._rows = materialize(_with_candidate_spans(docs))
        labelers = list(labeler_votes())
        has_votes = exists(
            F.slice("features", 1, len(labelers)), lambda vote: vote != 0
        )
        self._candidates = materialize(_candidates(self._rows)).filter(
            col("is_base") | has_votes
        )

        feature_counts = (
            self._candidates.groupBy("features").count().orderBy("features").collect()
        )
        features = np.array([row.features for row in feature_counts], float).reshape(
            -1, len(_features())
        )
        counts = np.array([row["count"] for row in feature_counts], float)
        votes = features[:, : len(labelers)]
        reliabilities = estimate_reliabilities(votes, counts)
        initial_weights = np.pad(
            np.log(reliabilities / (1 - reliabilities)),
            (0, features.shape[1] - len(labelers)),
        )
        self.reliabilities = dict(zip(labelers, reliabilities.tolist(), strict=True))
        self._weights = fit_classifier(
            features, soft_labels(votes, reliabilities), counts, initial_weights
        ).tolist()

    def spans(self, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id`` and detected ``spans``, sorted by position.

        A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``value``, ``is_base`` and the classifier's
        ``probability``. Base spans of different kinds may overlap. Any other span must score at least ``threshold``,
        and is dropped if it overlaps a base span, or an accepted span that starts earlier or, on a tie, is longer.
        """
        log_odds = sum(
            col("features")[i] * weight for i, weight in enumerate(self._weights)
        )
        scored = self._candidates.withColumn("probability", 1 / (1 + exp(-log_odds)))
        accepted = scored.filter(col("is_base") | (col("probability") >= threshold))

        forward_window = Window.partitionBy("row").orderBy(
            "start", desc("end"), "proposer"
        )
        reverse_window = Window.partitionBy("row").orderBy(
            desc("start"), "end", desc("proposer")
        )
        max_prev_end = F.max("end").over(
            forward_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        base_start = when(col("is_base"), col("start"))
        next_base_start = F.min(base_start).over(
            reverse_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        overlaps = coalesce(
            (max_prev_end > col("start")) | (next_base_start < col("end")), lit(False)
        )
        resolved = accepted.withColumn("stays", col("is_base") | ~overlaps).filter(
            "stays"
        )

        span = struct("start", "end", "kind", "value", "is_base", "probability")
        spans_by_row = resolved.groupBy("row").agg(
            sort_array(collect_list(span)).alias("spans")
        )
        all_docs = self._rows.select("row", "doc_id").join(spans_by_row, "row", "left")
        return all_docs.select("doc_id", coalesce("spans", array()).alias("spans"))


def _with_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract each pattern's matches per document, in order, with the length, prefix and suffix of the preceding gap.

    A trailing entry with a null value describes the gap after the last match.
    """
    text = col("text")
    hint_cols = {
        hint: f"hint{i}"
        for i, hint in enumerate(
            dict.fromkeys(spec.hint for spec in CANDIDATE_PATTERNS)
        )
    }
    with_hints = docs.select(doc_id(), text_or_empty()).withColumns(
        {name: text.rlike(hint) for hint, name in hint_cols.items()}
    )
    with_matches = with_hints.withColumns(
        {
            f"matches{i}": when(
                col(hint_cols[spec.hint]),
                regexp_extract_all(text, lit(spec.pattern), 0),
            )
            for i, spec in enumerate(CANDIDATE_PATTERNS)
        }
    )

    def build_entry(value: Column, gap: Column) -> Column:
        return struct(
            value.alias("value"),
            length(gap).alias("gap"),
            left(gap, lit(_CHARS_AFTER)).alias("opening"),
            right(gap, lit(_CHARS_BEFORE)).alias("before"),
        )

    def build_candidates(i: int) -> Column:
        matches = col(f"matches{i}")
        return when(
            size(matches) > 0,
            zip_with(matches, split(text, CANDIDATE_PATTERNS[i].pattern), build_entry),
        )

    candidates = with_matches.select(
        "doc_id",
        array(*map(build_candidates, range(len(CANDIDATE_PATTERNS)))).alias(
            "proposals"
        ),
    )
    return candidates.withColumn("row", monotonically_increasing_id())


def _candidates(df: DataFrame) -> DataFrame:
    """Explode to one row per candidate span. Each window partition is limited to a single document."""
    by_pattern = df.select("row", posexplode("proposals").alias("proposer", "entries"))
    entries = by_pattern.select("row", "proposer", posexplode("entries")).select(
        "row", "proposer", "pos", "col.*"
    )
    window = Window.partitionBy("row", "proposer").orderBy("pos")
    end = F.sum(col("gap") + length("value")).over(window)
    with_offsets = entries.withColumns(
        {"end": end, "after": lead("opening").over(window)}
    ).dropna(subset="value")
    is_certain = apply_pattern_rule(
        lambda spec: spec.is_certain and spec.is_certain(col("value"))
    )
    return with_offsets.select(
        "row",
        "proposer",
        (col("end") - length("value")).alias("start"),
        "end",
        apply_pattern_rule(lambda spec: lit(spec.kind)).alias("kind"),
        "value",
        coalesce(is_certain, lit(False)).alias("is_base"),
        array(*_features()).alias("features"),
    )


def _features() -> list[Column]:
    """Build the features: labeler votes, one-hot pattern, and format flags (short, has separators, follows : or =)."""
    pattern_flags = [col("proposer") == i for i in range(len(CANDIDATE_PATTERNS))]
    format_flags = [
        length("value") < 7,
        col("value").rlike("[ -]"),
        col("before").rlike(r"""[:=] ?["']?\z"""),
    ]
    return [
        *labeler_votes().values(),
        *[feature.cast("int") for feature in pattern_flags + format_flags],
    ]
