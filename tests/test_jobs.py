"""Tests for batch job outputs, reporting and failure recovery."""

from datetime import date, datetime

import pytest

from starloom import schema
from starloom.operators.factorization import Hyperparameters
from starloom.operators.quality import ValidationError
from starloom.operators.splits import part, portable_split
from starloom.operators.training import TrainingSet
from starloom.plans import end_to_end
from starloom.plans.comparisons import TrainingOptions, compare_options
from starloom.plans.daily_loads import load_daily_partitions
from starloom.plans.export import export_recommendations
from starloom.plans.ingest import ingest_reviews
from starloom.plans.prepare import DISTRIBUTION_REPORT, prepare_ratings
from starloom.sources.outputs import create_small_df
from tests.shops import dense_pairs, low_rank_ratings, review_line
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_ratings_df,
    stop,
    write_gzip,
)

POOR = Hyperparameters(2, 5.0, iterations=2)
GOOD = Hyperparameters(2, 0.05, iterations=5)


def test_prepare_reports_metrics_and_preserves_existing_table_on_failure(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "starloom")
    result = prepare_ratings(
        create_ratings_df(
            spark, [*dense_pairs("b"), *dense_pairs("b"), ("thin", "b-item0", 9.0)]
        ),
        str(tmp_path),
    )
    assert result.raw_profile[:3] == (51, 6, 5)
    assert_rows_equal(result.raw_distribution.drop("share"), [(4.0, 50), (9.0, 1)])
    assert "4 stars: 50 reviews (98.0%)" in caplog.text
    assert "kept 25 ratings, 49.0% of raw" in caplog.text
    assert caplog.text.count(" pass ") == 4

    with pytest.raises(ValidationError, match="rating_range"):
        prepare_ratings(
            create_ratings_df(spark, [(*pair, 6.0) for pair in dense_pairs("c")]),
            str(tmp_path),
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [(*pair, 4.0, 1) for pair in dense_pairs("b")],
    )


def test_distribution_report_includes_all_distinct_ratings(spark, tmp_path):
    rows = [
        (*pair, 1 + index / 128) for index, pair in enumerate(dense_pairs("b", 20, 20))
    ]
    assert (
        prepare_ratings(create_ratings_df(spark, rows), str(tmp_path)).ratings.count()
        == 400
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / DISTRIBUTION_REPORT)),
        [(row[2], 1, 1 / 400) for row in rows],
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The truncated line is synthetic test data.
    source = write_gzip(
        tmp_path / "in.gz", [review_line("u", "i", text="fine"), '{"rating": 5', "{}"]
    )
    reviews_df, quarantine_df = ingest_reviews(
        spark, source, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    assert_rows_equal(
        reviews_df,
        [
            ("in.gz", "ok", "u", "i", 4.0, 1, "fine"),
            ("in.gz", "incomplete", *[None] * 5),
        ],
    )
    assert_rows_equal(quarantine_df, [("in.gz", '{"rating": 5')])


def test_interrupted_run_resumes_only_from_complete_ratings_table(
    spark, tmp_path, monkeypatch
):
    reviews = write_gzip(
        tmp_path / "reviews.gz", [review_line(*rating) for rating in low_rank_ratings()]
    )
    products = write_gzip(
        tmp_path / "products.gz", ['{"parent_asin": "i1", "title": "One"}']
    )

    def run(stopping_at):
        with monkeypatch.context() as patch:
            patch.setattr(end_to_end, stopping_at, stop)
            return end_to_end.run_pipeline(
                spark, reviews, products, str(tmp_path), grid=[POOR]
            )

    def assert_crashes_at(step):
        with pytest.raises(SimulatedCrash):
            run(step)

    assert_crashes_at("train_and_recommend")
    success_marker = tmp_path / "ratings" / "_SUCCESS"
    success_marker.unlink()
    assert_crashes_at("read_reviews")
    success_marker.touch()
    assert run(stopping_at="read_reviews").recommendations.count() == 100
    assert_crashes_at("read_reviews")


def test_options_with_same_split_reuse_training_set(spark, monkeypatch):
    ratings = create_ratings_df(spark, low_rank_ratings())
    training_set_calls = []
    variants = [
        TrainingOptions(iterations=1),
        TrainingOptions(iterations=1, seed=7),
        TrainingOptions(iterations=2),
    ]
    single_variant_results = compare_options(ratings, variants[-1:], GOOD).collect()

    def training_set_spy(training):
        training_set_calls.append(training)
        return TrainingSet(training)

    monkeypatch.setattr("starloom.plans.comparisons.TrainingSet", training_set_spy)
    all_variant_results = compare_options(ratings, variants, GOOD).collect()
    assert len(training_set_calls) == 2
    assert len({row.rmse for row in all_variant_results}) == 3
    assert_rows_equal(all_variant_results[-1:], single_variant_results, tolerance=1e-5)


def test_export_computes_recommendations_once(spark, tmp_path):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    recommendations = spark.range(40).selectExpr(
        "string(id) AS user_id", "1 AS rank", "'i' AS parent_asin", "4D AS score"
    )
    products = create_small_df(spark, [("i", "One")], schema.PRODUCTS_SCHEMA)
    assert (
        export_recommendations(
            recommendations.mapInArrow(count_rows, recommendations.schema),
            products,
            str(tmp_path),
        ).count()
        == n_computed.value
    )


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path, caplog):
    def load(*rows):
        feed = [
            (datetime(2023, 9, day, 23, 59), user, "i", rating, 1)
            for day, user, rating in rows
        ]
        return load_daily_partitions(
            create_small_df(spark, feed, schema.FEED_SCHEMA), str(tmp_path / "table")
        ).collect()

    assert_rows_equal(
        load((3, None, 4.0)), [(date(2023, 9, 3), 1, 0, 0, False, ["non_empty"], 0)]
    )
    load(
        (1, "kept", 4.0),
        (2, "replaced", 4.0),
        (3, "held back", 4.0),
        (3, "out of ten", 8.0),
    )
    expected_reload_report = [
        (date(2023, 9, 1), 1, 1, 1, False, ["rating_range"], 0),
        (date(2023, 9, 2), 1, 1, 0, True, [], 1),
    ]
    assert_rows_equal(
        load((1, "out of ten", 8.0), (2, "new", 5.0)), expected_reload_report
    )
    stored_df = spark.read.parquet(str(tmp_path / "table")).select(
        "load_day", "user_id"
    )
    assert_rows_equal(
        stored_df, [(date(2023, 9, 1), "kept"), (date(2023, 9, 2), "new")]
    )
    assert "holding back 2023-09-03, which breaks: rating_range" in caplog.text
