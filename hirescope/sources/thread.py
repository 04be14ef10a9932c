"""The monthly hiring thread: its direct child comments, live ones only.

The thread of a search is the story of its rank-0 hit. Its children are the
ids in the story's ``kids`` list, exploded with their list position and
joined to the items table by id; replies to comments are never read, so no
graph traversal is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import text


def thread_of_search(hits: DataFrame) -> DataFrame:
    """``(search_id, story_id, fetched_at)`` of each search's rank-0 hit."""
    return (hits.where(F.col("rank") == 0)
            .dropDuplicates(["search_id"])
            .select("search_id", "story_id", F.col("fetched_at").alias("search_fetched_at")))


def thread_comments(hits: DataFrame, items: DataFrame) -> DataFrame:
    """Direct children of each search's thread, in ``kids`` order:
    ``search_id, kid_pos, item_id, text, deleted, dead`` (plus the search's
    fetch time). Ids without an item are skipped."""
    threads = thread_of_search(hits)
    stories = items.select(F.col("id").alias("story_id"), "kids")
    kids = (threads.join(stories, "story_id")
            .select("search_id", "search_fetched_at", F.posexplode("kids").alias("kid_pos", "item_id")))
    children = items.select(F.col("id").alias("item_id"), "text", "deleted", "dead")
    return kids.join(children, "item_id").select(
        "search_id", "kid_pos", "item_id", "text", "deleted", "dead", "search_fetched_at")


def filter_live_comments(comments: DataFrame) -> DataFrame:
    """Drop deleted, dead (a null flag is false) and text-less comments."""
    return comments.where(~F.coalesce(F.col("deleted"), F.lit(False))
                          & ~F.coalesce(F.col("dead"), F.lit(False))
                          & F.col("text").isNotNull())


def comments_to_text(items: DataFrame) -> DataFrame:
    """``(id, plain)`` for every comment with text."""
    return (items.where((F.col("type") == "comment") & F.col("text").isNotNull())
            .select("id", text.comments_to_text(F.col("text")).alias("plain")))
