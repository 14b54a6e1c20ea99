"""Streaming ingestion of JSON replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridspark.operators.joins import join_lookup
from gridspark.schemas import DATE, INT, LONG, TEXT, struct
from gridspark.sources.replies import (
    DATASETS,
    validate_replies,
    get_field_mapping,
    extract_raw_records,
    settle_requests,
    unusable_replies,
)
from gridspark.storage.scratch import cached
from gridspark.storage.tables import Layout, SourceOffset
from gridspark.storage.warehouse import Warehouse
from gridspark.streaming.jobs import StreamJob

_RAW_COLUMNS = dict.fromkeys(get_field_mapping(DATASETS).values(), TEXT)

# Partition by requested year, so years with no new requests are never rewritten.
_YEAR_EXPR = "coalesce(year(start_date), 0)"

# Replies to one request may have different years, so readers must also resolve requests across partitions.
REQUESTS_LAYOUT = Layout(
    struct(
        request_id=LONG,
        dataset=TEXT,
        start_date=DATE,
        reply_id=LONG,
        problem=TEXT,
        records=LONG,
        attempts=LONG,
    ),
    _YEAR_EXPR,
    fold=settle_requests,
    view=settle_requests,
)
RECORDS_LAYOUT = Layout(
    struct(
        dataset=TEXT,
        start_date=DATE,
        request_id=LONG,
        reply_id=LONG,
        record_no=INT,
        **_RAW_COLUMNS,
    ),
    f"dataset || '-' || {_YEAR_EXPR}",
)
DEAD_LETTER_LAYOUT = Layout(
    struct(
        reply_id=LONG,
        request_id=LONG,
        dataset=TEXT,
        start_date=DATE,
        attempt=INT,
        problem=TEXT,
    )
)


def ingest_replies(replies: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Write request outcomes to ``requests``, records to ``reply_records``, and failures to ``unusable_replies``.

    Each micro-batch appends its own results without reading stored data. A request's earliest valid reply is accepted,
    even if it arrives out of order: ``requests`` is merged on read, and ``read_accepted_records`` returns only the
    records of accepted replies.
    """
    requests_table = warehouse.table("requests", REQUESTS_LAYOUT)
    records_table = warehouse.table("reply_records", RECORDS_LAYOUT)
    dead_letter_table = warehouse.table("unusable_replies", DEAD_LETTER_LAYOUT)

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        with cached(validate_replies(batch_df, DATASETS)) as validated_df:
            dead_letter_table.append(unusable_replies(validated_df), offset)
            outcomes_df = settle_requests(
                validated_df.withColumn("records", expr("bigint(array_size(records))"))
            )
            accepted_df = join_lookup(
                validated_df, outcomes_df.select("reply_id"), ["reply_id"]
            )
            records_table.append(
                extract_raw_records(accepted_df, DATASETS, "start_date"), offset
            )
            requests_table.append(outcomes_df, offset)

    return StreamJob(replies, apply_batch, requests_table)


def read_accepted_records(
    warehouse: Warehouse, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Read the ingested records of accepted replies, returning each record once."""
    accepted_ids = (
        warehouse.table("requests", REQUESTS_LAYOUT)
        .read()
        .filter("problem IS NULL")
        .select("reply_id")
    )
    records_table = warehouse.table("reply_records", RECORDS_LAYOUT)
    partitions = [
        name for name in records_table.folders() if name.partition("-")[0] in datasets
    ]
    return join_lookup(records_table.read(partitions), accepted_ids, ["reply_id"])


def ingest_summary(requests: DataFrame) -> DataFrame:
    """Count requests, replies, still-failing requests and stored records per dataset and start date."""
    agg_exprs = (
        "count(*) AS requests",
        "sum(attempts) AS replies",
        "count(problem) AS failed",
        "sum(if(problem IS NULL, records, 0)) AS records",
    )
    return requests.groupBy("dataset", "start_date").agg(*map(expr, agg_exprs))
