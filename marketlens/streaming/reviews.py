"""Streaming ingestion of customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.keys import first_per_key
from marketlens.schema import REVIEWS
from marketlens.sources.scratch import materialize
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.batches import start

# Sort order that determines which duplicate review is treated as first within a batch.
ARRIVAL_ORDER = ("review_answer_timestamp NULLS LAST", "order_id", "review_score")


def store_first_reviews(
    reviews: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first row for each review ID in a stream, dropping duplicates no matter how late they arrive."""

    def append_new_reviews(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(
            first_per_key(batch_df, REVIEWS.key, ARRIVAL_ORDER)
        )
        warehouse.append(REVIEWS, warehouse.absent(REVIEWS, deduplicated_df))

    return start(reviews, append_new_reviews, checkpoint_dir, interval)
