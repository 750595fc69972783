"""Toxicity scoring that is robust to obfuscated spelling.

Insults are obfuscated to evade filters: "1d10t", "i d i o t", "idiooot". A character n-gram model trained on the whole
corpus first deobfuscates each text, then a classifier trained on deobfuscated, labelled texts scores it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when, xxhash64

from starloom.functions.aggregates import total
from starloom.llm.batches import Kernel, block_udf, split_batches
from starloom.llm.corpus import doc_id, freeing_shuffles, to_valid_utf8, text_or_empty
from starloom.llm.kernels.lattice import (
    N_SYMBOLS,
    ORDER,
    Deobfuscator,
    character_costs,
    count_character_ngrams,
)
from starloom.llm.kernels.term_weights import TermCounts, TermWeights, extract_terms
from starloom.operators.skew import semi_join_ids
from starloom.sources.scratch import StagedTable, stage

MAX_LABELLED = 50_000
MAX_TERMS = 5_000
THRESHOLD = 0.5

# Feature selection thresholds: a term must exceed this toxicity odds ratio, and this log-likelihood ratio (in nats)
# of its documents' labels under the term's own toxicity rate versus the base rate.
_LEAST_ODDS_RATIO, _LEAST_EVIDENCE = 3.0, 5.0

_COUNT_BLOCK_BYTES = 2**22


class ToxicityModel:
    """A character model trained on all ``docs``, and a classifier trained on those in ``labels`` (``toxic`` 0 or 1).

    The classifier uses at most ``max_labelled`` documents, sampled by id hash, and at most ``max_terms`` words and
    stems as features; these limits bound the training data collected to the driver. Scores depend only on the text.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. If several texts share an id,
    the label applies to the first in code-point order. With no labels or no documents, nothing is scored as toxic.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED,
        max_terms: int = MAX_TERMS,
    ):
        with freeing_shuffles(docs.sparkSession):
            self._costs = docs.sparkSession.sparkContext.broadcast(
                character_costs(_character_counts(docs))
            )
            deobfuscated = _sample_labelled_docs(docs, labels, max_labelled).withColumn(
                "text", self.restore("text")
            )
            examples = stage(deobfuscated, n_toxic=total("toxic"))
            self.classifier = _fit_term_weights(
                examples, _select_predictive_terms(examples, max_terms)
            )
            examples.discard()

    def restore(self, text: Column | str) -> Column:
        """Lowercase and deobfuscate the full text. Null text is treated as empty."""
        costs = self._costs
        return block_udf(lambda: Deobfuscator(costs.value), "string")(
            to_valid_utf8(text)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores like text without insults."""
        costs, classifier = self._costs, self.classifier

        def make_scorer() -> Kernel:
            deobfuscate = Deobfuscator(costs.value)
            return lambda texts: pa.array(classifier.score(deobfuscate(texts)))

        return block_udf(make_scorer, "double")(to_valid_utf8(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows scoring below ``threshold``, with all columns. Duplicate rows are all kept or all dropped."""
        return docs.filter(self.score("text") < threshold)


def _character_counts(docs: DataFrame) -> np.ndarray:
    """Count character n-grams across the corpus. The result size is fixed by the alphabet and the n-gram order."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for block in split_batches(batches):
            counts += count_character_ngrams(block["text"])
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(to_valid_utf8("text").alias("text")).mapInArrow(
        count_partition_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), N_SYMBOLS**ORDER
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), col("toxic").cast("boolean").cast("int").alias("toxic")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stage(
        deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = semi_join_ids(
        docs.select(doc_id(), text_or_empty()),
        sample.df.select("doc_id"),
        sample.n_rows,
    )
    return (
        texts.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .join(sample.df, "doc_id")
    )


def _select_predictive_terms(examples: StagedTable, max_terms: int) -> np.ndarray:
    """Select up to ``max_terms`` terms whose documents are toxic significantly more often than the base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _COUNT_BLOCK_BYTES):
            hashes, rows = extract_terms(block["text"])
            terms = pa.array(hashes).dictionary_encode()
            rows, term_indices, _ = TermCounts.tally(rows, terms.indices.to_numpy())
            n_toxic = np.bincount(term_indices, block["toxic"].to_numpy()[rows]).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "n_texts": np.bincount(term_indices),
                    "n_toxic": n_toxic,
                }
            )

    by_term = examples.df.mapInArrow(
        count_terms, "term bigint, n_texts bigint, n_toxic bigint"
    ).groupBy("term")
    n_texts = F.sum("n_texts")
    n_toxic = F.sum("n_toxic")
    base_rate = (examples.figures["n_toxic"] + 0.5) / (examples.n_rows + 1)
    rate = (n_toxic + base_rate) / (n_texts + 1)
    llr = n_toxic * log(rate / base_rate) + (n_texts - n_toxic) * log(
        (1 - rate) / (1 - base_rate)
    )
    exceeds_odds_ratio = rate / (1 - rate) > _LEAST_ODDS_RATIO * base_rate / (
        1 - base_rate
    )
    candidates = by_term.agg(when(exceeds_odds_ratio, llr).alias("evidence")).filter(
        col("evidence") > _LEAST_EVIDENCE
    )
    return (
        candidates.orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _fit_term_weights(examples: StagedTable, vocabulary: np.ndarray) -> TermWeights:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows, term_indices, counts = TermCounts.of(texts, vocabulary)
        entries = pa.StructArray.from_arrays([term_indices, counts], ["place", "count"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), entries
        )

    terms = block_udf(lambda: vectorize, "array<struct<place:bigint,count:bigint>>")(
        "text"
    ).alias("terms")
    table = examples.df.select("doc_id", "toxic", terms).toArrow().sort_by("doc_id")
    vectors = table["terms"].combine_chunks()
    term_counts = TermCounts(
        *[
            values.to_numpy()
            for values in (
                pc.list_parent_indices(vectors),
                *vectors.flatten().flatten(),
            )
        ]
    )
    return TermWeights.fit(vocabulary, term_counts, table["toxic"].to_numpy())
