"""Reports on posts and users from the content APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit, min_by

from martloom.functions.numbers import total
from martloom.operators.nested import union_all


def posts_per_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return post count and total body length per source and author, including users with no posts
    and authors missing from ``users``. Duplicate user ids take the first username by position.
    """
    author_key = ["source", "user_id"]
    post_metrics = posts.select(
        *author_key, lit(1).alias("posts"), length("body").alias("body_chars")
    )
    return (
        union_all([users.select(*author_key, "position", "username"), post_metrics])
        .filter(col("user_id").isNotNull())
        .groupBy(*author_key)
        .agg(
            (count("position") > 0).alias("known_user"),
            min_by("username", "position").alias("username"),
            total("posts").alias("posts"),
            total("body_chars").alias("body_chars"),
        )
    )
