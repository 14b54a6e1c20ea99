"""Incremental updates to the clean tables, either from newly landed rows or by refetching a date range.

Each table is updated in a single commit. To recover from an interruption, rerun the same call: completed work is
skipped or safely repeated.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridspark.errors import EmptyInput, FetchFailed
from gridspark.jobs import fetches, merges
from gridspark.jobs.checks import FEED_TIME_COLUMNS, validate_timestamps
from gridspark.operators.reshape import union_all
from gridspark.plans.plants import Directory
from gridspark.problems import report_problems
from gridspark.schemas import RAW, check_schema
from gridspark.sources.remote import check_error_policy, plan_requests, unanswered
from gridspark.storage.warehouse import Warehouse

# Clean table name for each time series and report page.
FACT_TABLES = {"spot": "spot_price", "offer": "offer_price", "generation": "generation"}


def update_market(
    feeds: Mapping[str, DataFrame],
    run_id: int,
    directory: Directory | None,
    warehouse: Warehouse,
    strict: bool = False,
) -> None:
    """Merge new rows from any of the feeds in ``FEED_TIME_COLUMNS`` into the clean tables.

    The result matches a full load of all rows received so far, but only the affected partitions are read and
    rewritten. Each ``run_id`` is applied once, so replays are idempotent. Malformed timestamps are reported; in
    ``strict`` mode they abort the run before any table is modified.
    """
    for name, feed_df in feeds.items():
        check_schema(feed_df, RAW[name], name)
        with suppress(EmptyInput):
            validate_timestamps(
                feed_df, FEED_TIME_COLUMNS[name], name, strict, warehouse.folder
            )
    if "spot_feed" in feeds:
        merges.upsert_spot(
            feeds["spot_feed"], run_id, warehouse, merges.increment_mark(run_id)
        )
    if "offer_feed" in feeds:
        merges.merge_offer_increment(feeds["offer_feed"], run_id, directory, warehouse)
    if "generation_feed" in feeds:
        merges.add_generation(feeds["generation_feed"], run_id, directory, warehouse)


def refetch_range(
    service: Callable[[DataFrame], DataFrame],
    datasets: Sequence[str],
    start: date,
    end: date,
    directory: Directory | None,
    warehouse: Warehouse,
    on_error: str = "fail",
    strict: bool = False,
) -> None:
    """Refetch data from the first day of ``start``'s month through ``end`` and upsert it into the clean tables.

    ``service`` maps planned requests to responses; see ``sources.remote``. Existing rows with no fetched match are
    kept. Failed requests, malformed responses and months with no response are reported, and raise ``FetchFailed``
    unless ``on_error`` is ``skip``. In ``strict`` mode a malformed spot timestamp also aborts the run. Both errors
    are raised before any table is modified.
    """
    check_error_policy(on_error)
    if start > end:
        raise ValueError(f"the range starts on {start}, after it ends on {end}")
    start = start.replace(day=1)
    requests_df = union_all(
        plan_requests(warehouse.spark, dataset, start, end) for dataset in datasets
    )
    responses_df = service(requests_df)
    failure_count = report_problems(
        "unanswered month", unanswered(requests_df, responses_df), warehouse.folder
    ).count

    responses = fetches.FeedResponses(
        responses_df, warehouse.folder, allow_empty=True, asked_from=(start, end)
    )
    fetched = {}
    for dataset in datasets:
        if dataset == "spot":
            result = responses.spot(strict)
        else:
            result = (
                responses.offer_price(directory)
                if dataset == "offer"
                else responses.generation(directory)
            )
        fetched[dataset] = result.rows.filter(col("date").between(start, end))
        failure_count += result.skipped.count
    if failure_count and on_error == "fail":
        raise FetchFailed(
            f"{failure_count} requests gave nothing usable; they are listed in {warehouse.path('problems')}"
        )

    for dataset, updates_df in fetched.items():
        if dataset == "spot":
            merges.restate_spot(updates_df, warehouse)
        else:
            merges.upsert_plant_days(updates_df, warehouse.table(FACT_TABLES[dataset]))
