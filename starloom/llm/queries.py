"""Text operator reports over a directory containing the ``documents``, ``labels`` and ``conversations`` tables.

Each query takes a SparkSession and the data directory. Large outputs are hashed so that results from different runs or
tools can be compared row by row. Queries expressible in SQL have the equivalent DuckDB SQL in an adjacent constant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.llm.batches import limit_arrow_batch_size
from starloom.llm.corpus import doc_id, is_held_out
from starloom.llm.exact_dedup import TextIndex
from starloom.llm.labelers import CANDIDATE_PATTERNS
from starloom.llm.language_model import LanguageModel
from starloom.llm.mixing import WeightedMix
from starloom.llm.near_dedup import find_near_duplicate_clusters
from starloom.llm.personal_data import PersonalDataDetector
from starloom.llm.perspectives import render_perspectives
from starloom.llm.repeats import remove_repeats
from starloom.llm.tokenizer import PieceTokenizer
from starloom.llm.toxicity import THRESHOLD, ToxicityModel

# One in every N documents is held out of training for evaluation.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``. Also limits the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_default_mix(docs: DataFrame) -> WeightedMix:
    """Build a mix with source weights cycling through 5, 2, 1, a budget of 1.5x the corpus and at most two epochs."""
    return WeightedMix(docs, weights=(5, 2, 1), budget=1.5, epochs=2)


def train_default_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode each document.

    Returns ``doc_id``, ``n_tokens``, hashes of the token ids and the decoded text, ``ids`` and ``offsets``.
    """
    return docs.select(
        doc_id(), PieceTokenizer(docs.sparkSession).round_trip("text").alias("pieces")
    ).select(
        "doc_id",
        size("pieces.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("pieces.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("pieces.decoded", 256).alias("decoded_sha256"),
        "pieces.ids",
        "pieces.offsets",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier passages of 100+ bytes, with a hash of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a hash of those spans, and all spans as ``kind:start:end``."""
    kinds = list(dict.fromkeys(pattern.kind for pattern in CANDIDATE_PATTERNS))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "written"
            )
            return struct(
                array_position(lit(kinds), span["kind"]), span["start"], formatted
            )

        return array_join(
            sort_array(transform(spans, to_sortable_struct))["written"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = PersonalDataDetector(read_corpus_table(spark, data_dir)).spans()
    return detections.select(
        "doc_id",
        *[
            count_base_spans(pattern.kind)
            for pattern in CANDIDATE_PATTERNS
            if pattern.is_certain
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per participant, with the spans to train on."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest id with the same text."""
    return TextIndex.build(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).members()


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`build_default_mix` takes from each document, with its source's size and target."""
    return build_default_mix(read_corpus_table(spark, data_dir)).allotments()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with hashes of the token ids, decoded text and byte offsets."""
    encoded = round_trip(read_corpus_table(spark, data_dir))
    return encoded.withColumn("offsets_hash", xxhash64("offsets")).drop(
        "ids", "offsets"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of documents and its unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel(docs.filter(~held_out))
    train_tokens = lit(model.unigrams.n_tokens).cast("bigint").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 20% of documents from training."""
    docs = read_corpus_table(spark, data_dir)
    score = train_default_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        doc_id(), is_held_out(TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
