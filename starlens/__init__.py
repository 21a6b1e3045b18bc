"""starlens: review-rating analytics on Spark DataFrames.

The library answers one central question about product reviews -- which
products received the review that stands highest above its author's own
average rating -- and the ingestion, validation, profiling, streaming and
modelling jobs around it.  Every operator takes and returns DataFrames and
is built from Spark's own expressions, so Catalyst plans the work and it
runs unchanged from a laptop to a large cluster.
"""

from starlens.operators.normalize import join_user_means, normalized_ratings, with_user_totals
from starlens.operators.ranking import (
    best_review_per_product,
    bottom_rated_products,
    max_normalized_ratings,
    rank_products,
    top_products,
    top_rated_products,
    top_rated_products_by_year,
    top_rated_products_f32,
    top_rated_products_min_reviews,
)

__all__ = [
    "best_review_per_product",
    "bottom_rated_products",
    "join_user_means",
    "max_normalized_ratings",
    "normalized_ratings",
    "rank_products",
    "top_products",
    "top_rated_products",
    "top_rated_products_by_year",
    "top_rated_products_f32",
    "top_rated_products_min_reviews",
    "with_user_totals",
]
