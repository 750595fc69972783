"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's cumulative
word count up to and including that document, divided by the source's target. Sorting all queues together by finish time
interleaves the sources so that every prefix of the mix has the target proportions. The mix is cut off once the total
budget is reached.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.defaults import SEED
from starloom.functions.aggregates import total
from starloom.llm.batches import block_udf
from starloom.llm.corpus import (
    KEY,
    doc_id,
    key_columns,
    select_rows_by_key,
    text_or_empty,
    with_source_row,
)
from starloom.llm.kernels.hashing import word_counts
from starloom.llm.running import with_running_total, with_running_total_per_group
from starloom.operators.ranking import add_position
from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize, stage

Weights = Mapping[str | None, float] | Sequence[float]


class WeightedMix:
    """A sample of whole documents from ``docs``, weighted by ``source`` and ``budget`` times the size of the corpus.

    ``weights`` is either a mapping from source to weight (omitted sources get zero) or a list that is cycled over the
    sources in code-point order. A source's target is its share of the budget, capped at ``epochs`` times its size; any
    shortfall is redistributed to the other sources by weight. Sizes are word counts, split on ASCII whitespace.

    A null source is a separate source and sorts last. Null and empty texts have no words and are never sampled. Every
    row is a document, including duplicates and rows with a null ID. Ties in finish time go to the earlier source.
    Texts are never truncated, so a source can miss its target by one document. Empty input gives an empty mix, and
    other columns are ignored. The mix is deterministic for a given ``seed``, regardless of input partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        epochs: int = 1,
        seed: int = SEED,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or budget < 0 or epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )
        self._docs = docs
        size = block_udf(lambda: word_counts, "bigint")(text_or_empty())
        sizes = docs.select(
            *key_columns(_source_key()),
            doc_id(),
            _source_key().alias("origin"),
            size.alias("size")
        )
        staged = stage(
            sizes.withColumn("row", monotonically_increasing_id()),
            n_words=total("size"),
        )
        self.budget_words = budget * staged.figures["n_words"]
        self._rows = lookup(
            staged.df,
            _compute_source_targets(staged.df, weights, self.budget_words, epochs),
            "origin",
        )
        self._schedule = materialize(
            _sample_to_budget(self._rows, self.budget_words, epochs, seed)
        )

    def schedule(self) -> DataFrame:
        """Return each sample's ``doc_id``, ``epoch``, ``finish`` time and running ``words_served`` (the sort key)."""
        return self._schedule.select("doc_id", "epoch", "finish", "words_served")

    def allotments(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, with its source's size and ``target``."""
        sampled_words = self._schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        allocations = self._rows.join(sampled_words, "row", "left").fillna(0, ["taken"])
        return allocations.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, once per time sampled, in no particular order."""
        return select_rows_by_key(self._docs, self._schedule, [_source_key()])

    def shards(self, n_shards: int) -> DataFrame:
        """Return :meth:`documents` in schedule order, in ``n_shards`` partitions of roughly equal word count.

        Once written, the files can be read sequentially during training, and each has the target proportions.
        """
        if n_shards < 1:
            raise ValueError("a mix needs at least one shard")
        n_words = self._schedule.agg(F.max("words_served")).first()[0] or 1
        sampled = with_source_row(
            self._docs, self._schedule.select(*KEY, "words_served"), [_source_key()]
        )
        shard = ((col("words_served") - 1) / n_words * n_shards).cast("int")
        return (
            sampled.repartitionById(n_shards, shard)
            .sortWithinPartitions("words_served")
            .select("row.*")
        )


def _source_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts nulls last."""
    return struct(col("source").isNull().alias("is_unknown"), "source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, epochs: int
) -> DataFrame:
    """Return the ``queue`` number, ``source_size`` and ``target`` word count for each ``origin``."""
    sources = add_position(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), ["origin"]
    )
    weight = _source_weight(weights)
    cap = col("source_size") * epochs

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap < weight * words_per_weight
        stats = sources.agg(
            count_if(is_capped),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if stats[0] == n_capped or not stats[2]:
            break
        n_capped, capped_words, uncapped_weight = stats
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
    target = least(cap, weight * words_per_weight).alias("target")
    return sources.select(
        "origin", col("position").alias("queue"), "source_size", target
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = col("origin.source")
        return coalesce(
            *[when(source.eqNullSafe(name), value) for name, value in weights.items()],
            lit(0.0)
        )
    return lit([float(value) for value in weights])[
        (col("position") % len(weights)).cast("int")
    ]


def _sample_to_budget(
    df: DataFrame, budget: float, epochs: int, seed: int
) -> DataFrame:
    eligible = df.filter((col("size") > 0) & (col("target") > 0)).drop(
        "origin", "source_size"
    )
    candidates = eligible.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    shuffled = candidates.withColumn("lot", xxhash64(lit(seed), "epoch", *KEY))
    queued = with_running_total_per_group(
        shuffled, "queue", ["epoch", "lot", *KEY, "row"], "size", "words_sent"
    )
    with_finish_time = queued.withColumn(
        "finish", col("words_sent") / col("target")
    ).drop("lot", "target")
    scheduled = with_running_total(
        with_finish_time, ["finish", "queue", "words_sent"], "size", "words_served"
    )
    return scheduled.filter(col("words_served") <= budget)
