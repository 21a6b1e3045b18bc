"""The dense core of a review table."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import shared_dir

PAIR = ["user_id", "product_id"]
# Up to so many keys, a few megabytes, are broadcast, and their pairs left out without a shuffle.
SHORT_LIST = 100_000
# So many broadcast lists are applied at every reading before the remaining pairs are stored anew.
MOST_LISTS = 10


def core_reviews(reviews: DataFrame, least: int = 5) -> DataFrame:
    """The largest set of rows in which every user and every product has ``least`` rows or more.

    Leaving out a user can bring products below the limit, and the other way
    round, so users and products are counted in turn until nothing changes.  The rounds
    run on one counted row per (user, product) pair.  The first ones leave out many keys,
    and the pairs that remain are checkpointed; later ones only add a short list of keys
    to leave out.  Copies count and are kept.  Rows without a user or product are left out.

    Columns: product_id, user_id, rating, ts.
    """
    shared_dir(reviews.sparkSession)  # names the checkpoint folder, or fails
    pairs = reviews.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n")).dropna().checkpoint()
    lists, settled = 0, 0
    for key in cycle(PAIR):
        few = pairs.groupBy(key).agg(F.sum("n").alias("n")).where(F.col("n") < least).select(key).checkpoint()
        n_few = few.count()
        # Leaving out keys of one kind changes no count of the others of that kind.
        settled = 1 if n_few else settled + 1
        if settled == 2:
            break
        if n_few:
            short = n_few <= SHORT_LIST
            pairs = pairs.join(F.broadcast(few) if short else few, key, "left_anti")
            lists += 1
            if not short or lists == MOST_LISTS:
                pairs, lists = pairs.checkpoint(), 0
    return reviews.join(pairs.select(*PAIR), PAIR, "left_semi").select("product_id", "user_id", "rating", "ts")
