"""Queries that decode replies and workbooks from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators.joins import spread
from gridspark.plans.market import Market
from gridspark.problems import report_problems
from gridspark.sources import replies, workbooks
from gridspark.storage.scratch import materialize


def feed_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's outcome and selected reply. Invalid replies are reported with their failure reason."""
    validated = materialize(
        replies.validate_replies(Market(spark, folder).raw("feed_replies"))
    )
    report_problems("unusable reply", replies.unusable_replies(validated))
    return replies.request_outcomes(replies.settle_requests(validated))


def feed_reply_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed records of each selected spot, offer and generation reply, with their position in the reply."""
    raw_replies = spread(Market(spark, folder).raw("feed_replies"), "reply_id")
    return replies.extract_typed_records(
        replies.resolve_replies(raw_replies, replies.TIME_SERIES_DATASETS)
    )
