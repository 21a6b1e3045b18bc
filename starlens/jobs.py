"""Ready-to-run jobs over a folder of review tables.

Each job takes a session and the folder holding ``reviews.parquet``,
``review_lines.parquet`` and ``review_events.parquet`` and returns the job's
result DataFrame.  Jobs that write tables put them in a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators import (
    approx,
    biases,
    bursts,
    core,
    history,
    model,
    month_sketches,
    partitioning,
    quality,
    ranking,
    segments,
    similar,
    taste,
    users,
)
from starlens.operators.normalize import join_user_means, normalized_ratings
from starlens.plans import figures, ingest, maintenance, reports
from starlens.session import new_run_dir
from starlens.sources.tables import read_reviews, read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines").select("value")


def top_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 products whose best review stands highest above its author's mean rating."""
    return ranking.top_rated_products(_reviews(spark, tables_dir), 10)


def top_rated_products_f32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship top 10 computed in 32-bit floating point."""
    return ranking.top_rated_products_f32(_reviews(spark, tables_dir), 10)


def max_normalized_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with its largest author-normalized rating."""
    return ranking.max_normalized_ratings(_reviews(spark, tables_dir))


def rank_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with its score and its 1-based position in ranking order."""
    return ranking.rank_products(ranking.max_normalized_ratings(_reviews(spark, tables_dir)))


def bottom_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 products whose worst review falls furthest below its author's mean."""
    return ranking.bottom_rated_products(_reviews(spark, tables_dir), 10)


def top_rated_products_min_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship top 10 among products with at least five reviews."""
    return ranking.top_rated_products_min_reviews(_reviews(spark, tables_dir), 10, 5)


def top_rated_products_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 10 products of each UTC calendar year."""
    return ranking.top_rated_products_by_year(_reviews(spark, tables_dir), 10)


def best_review_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the review reaching its maximum normalized rating."""
    return ranking.best_review_per_product(_reviews(spark, tables_dir))


def normalized_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its rating centered on its author's mean."""
    return normalized_ratings(_reviews(spark, tables_dir))


def join_user_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews joined to the per-review user profiles on (user, product), m x m per pair."""
    return join_user_means(_reviews(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user review count, rating sum and mean."""
    return users.user_rating_stats(_reviews(spark, tables_dir))


def user_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sorted list of reviewed products next to the user's mean."""
    return users.user_products(_reviews(spark, tables_dir))


def expand_user_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review with its author's mean rating."""
    return users.expand_user_products(_reviews(spark, tables_dir))


def count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of distinct reviewers."""
    return users.count_users(_reviews(spark, tables_dir))


def heavy_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the most reviews and their share of all reviews."""
    return users.heavy_reviewers(_reviews(spark, tables_dir), 20)


def review_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six data-quality counts over the review table."""
    return quality.review_quality_summary(_reviews(spark, tables_dir))


def repeat_review_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, product) pairs reviewed more than once and how their reviews differ."""
    return quality.repeat_review_pairs(_reviews(spark, tables_dir))


def product_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product summary of raw and normalized ratings."""
    return quality.product_rating_profile(_reviews(spark, tables_dir))


def approx_count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A HyperLogLog++ estimate of the number of distinct reviewers."""
    return approx.approx_count_users(_reviews(spark, tables_dir))


def approx_user_review_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of reviews per user."""
    return approx.approx_user_review_count_quantiles(_reviews(spark, tables_dir))


def approx_normalized_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of normalized ratings."""
    return approx.approx_normalized_rating_quantiles(_reviews(spark, tables_dir))


def approx_hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products drawing at least 1% of all reviews, in one pass."""
    return approx.approx_hot_products(_reviews(spark, tables_dir))


def rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed export line with the first reason that applies."""
    return ingest.rejected_reviews(_lines(spark, tables_dir))


def review_line_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected-per-reason line counts of the export."""
    return ingest.review_line_reason_counts(_lines(spark, tables_dir))


def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and quarantine; return the typed table."""
    out = new_run_dir(spark, "ingest")
    return ingest.ingest_review_lines(_lines(spark, tables_dir), out).accepted


def top_rated_products_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship top 10 fed from the raw export, malformed lines set aside."""
    landing = f"{new_run_dir(spark, 'from-lines')}/landing"
    return reports.top_rated_products_from_lines(_lines(spark, tables_dir), 10, landing)


def strict_review_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship top 10 of the raw export, failing on any malformed line."""
    return reports.strict_review_ranking(_lines(spark, tables_dir), 10)


def merge_events_into_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reviews as a snapshot table, then upsert the review messages."""
    root = f"{new_run_dir(spark, 'merge')}/reviews"
    maintenance.create_review_table(_reviews(spark, tables_dir), root)
    events = read_table(spark, tables_dir, "review_events")
    return maintenance.merge_events_into_table(spark, root, events)


def incremental_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store base statistics from the reviews, then fold in the review messages."""
    store = maintenance.UserStatsStore(spark, new_run_dir(spark, "user-stats"))
    store.initialize(_reviews(spark, tables_dir))
    store.apply(read_table(spark, tables_dir, "review_events"))
    return store.read()


def user_product_biases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularized user and product rating biases around the global mean."""
    return biases.user_product_biases(_reviews(spark, tables_dir))


def rating_factor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on pre-2018 reviews, save the model, return the 2018 predictions."""
    path = f"{new_run_dir(spark, 'rating-model')}/model"
    run = model.rating_factor_model(_reviews(spark, tables_dir), path)
    errors = {"test_rmse": run.rmse, "baseline_rmse": run.baseline_rmse}
    figures.add_run_figures(spark, figures.figures_table(spark), "rating_factor_model", n_test=run.n_test, **errors)
    return run.predictions


def recommend_products_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10 best-scored unreviewed products under the bias model."""
    return model.recommend_products_for_users(_reviews(spark, tables_dir), 10)


def recommend_products_for_users_personalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's 10 best products under a latent-factor model of tastes."""
    run = taste.recommend_by_taste(read_table(spark, tables_dir, "member_reviews"), 10)
    shares = {"hit_share": run.hit_share, "popular_hit_share": run.popular_hit_share}
    figures.add_run_figures(spark, figures.figures_table(spark), "recommend_products_for_users_personalized", **shares)
    return run.products


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the 10 products that the same reviewers rate most alike."""
    return similar.similar_products(_reviews(spark, tables_dir), 10)


def review_features_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with what was known about its author and product before it."""
    return history.review_features_as_of(_reviews(spark, tables_dir))


def product_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least 5 reviews of a product with at most a day between neighbours."""
    return bursts.product_review_bursts(_reviews(spark, tables_dir))


def reviewers_by_month_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a reviewer sketch per month; estimate the reviewers of every span of months from them."""
    path = f"{new_run_dir(spark, 'reviewer-sketches')}/months"
    month_sketches.reviewer_sketches(_reviews(spark, tables_dir)).write.parquet(path)
    return month_sketches.reviewers_by_month_span(spark.read.parquet(path))


def user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table projected to user_id, rating, product_id."""
    return users.user_ratings(_reviews(spark, tables_dir))


def partition_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews spread round-robin over 8 partitions (rows unchanged)."""
    return partitioning.partition_reviews(_reviews(spark, tables_dir), 8)


def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows of the well-formed export lines."""
    return ingest.parse_reviews(_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 product scores in ranking order."""
    return ranking.top_products(ranking.max_normalized_ratings(_reviews(spark, tables_dir)), 10)


def format_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, line: the 32-bit top 10 as ``(product,score)`` lines."""
    return reports.ranked_lines(ranking.top_rated_products_f32(_reviews(spark, tables_dir), 10))


def top_rated_products_by_user_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship top 10 within each reviewer activity band."""
    return segments.top_rated_products_by_user_segment(_reviews(spark, tables_dir), 10)


def product_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review count and mean normalized rating per product."""
    return segments.product_rating_trend(_reviews(spark, tables_dir))


def id_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and product IDs that differ only in case or outer white space."""
    return quality.id_spelling_variants(_reviews(spark, tables_dir))


def core_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews among users and products that have at least five there."""
    return core.core_reviews(_reviews(spark, tables_dir), 5)
