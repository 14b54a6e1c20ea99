"""Full loads of the clean tables from JSON API responses.

Failed requests are reported and skipped; they abort the load only if no data was received.
"""

from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    expr,
    isnull,
    lit,
    when,
)

from gridspark.audits.matching import unmatched_plants
from gridspark.conventions import PLANT_DAY
from gridspark.errors import EmptyInput
from gridspark.functions.numbers import clamped_mean
from gridspark.functions.parsing import is_malformed_time
from gridspark.jobs.checks import LoadReport, validate_timestamps, publish
from gridspark.jobs.merges import FETCHED
from gridspark.operators.joins import prepare_lookup, spread
from gridspark.plans import offers
from gridspark.plans.generation import build_generation
from gridspark.plans.plants import Directory, build_plants
from gridspark.plans.spot import latest_national
from gridspark.problems import ProblemReport, report_problems
from gridspark.schemas import RAW, check_schema
from gridspark.sources.replies import (
    ARRIVAL_ORDER,
    SNAPSHOT_DATASET,
    validate_replies,
    extract_raw_records,
    resolve_replies,
    settle_requests,
    unusable_replies,
)
from gridspark.storage.scratch import cached, materialize
from gridspark.storage.warehouse import Warehouse

# Fetched records have no position in the feed's arrival order, so they get the lowest sequence number.
_FETCH_SEQ_OFFSET = -(1 << 62)


class FetchResult(NamedTuple):
    """Rows extracted from responses, a report of skipped requests, and optional ``validate_timestamps`` counts."""

    rows: DataFrame
    skipped: ProblemReport
    source: Row | None = None


@dataclass(frozen=True)
class FeedResponses:
    """Builds clean rows from landed responses with the ``feed_replies`` schema.

    Problems are saved under ``output``. If ``asked_from`` is set, only requests starting in that date range are used.
    """

    landed: DataFrame
    output: str | None = None
    allow_empty: bool = False
    asked_from: tuple[date, date] | None = None

    def spot(self, strict: bool = False) -> FetchResult:
        """Return the latest national spot record for each hour, including records with a null price."""
        records_df, skipped, source_counts = self._records("spot")
        with suppress(EmptyInput):
            source_counts = validate_timestamps(
                records_df, "fecha_hora", "spot replies", strict, self.output
            )
        hourly_df = latest_national(records_df, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
        return FetchResult(
            hourly_df.withColumn("seq", lit(_FETCH_SEQ_OFFSET)), skipped, source_counts
        )

    def offer_price(self, directory: Directory) -> FetchResult:
        """Build the offer table. Responses that cover the same plant-day are weighted equally."""
        records_df, skipped, _ = self._records("offer", all_or_nothing="FechaHora")
        per_response_df = (
            offers.parse_offers(records_df)
            .groupBy("reply_id", *PLANT_DAY)
            .agg(*offers.incremental_aggregates())
        )
        mean_price = clamped_mean("offer_price")
        daily_df = per_response_df.groupBy(*PLANT_DAY).agg(
            mean_price.alias("offer_price"), F.sum("readings").alias("readings")
        )
        return FetchResult(
            directory.enrich(
                daily_df.withColumn("price_sum", expr("offer_price * readings"))
            ),
            skipped,
        )

    def generation(self, directory: Directory) -> FetchResult:
        records_df, skipped, _ = self._records("generation", all_or_nothing="Fecha")
        return FetchResult(build_generation(records_df, directory), skipped)

    def plants(self) -> FetchResult:
        """Build the plant table from the snapshot. Every failed attempt is reported, even if a retry succeeded."""
        with cached(
            validate_replies(self._about(SNAPSHOT_DATASET), [SNAPSHOT_DATASET])
        ) as validated_df:
            failed = report_problems(
                "failed attempt", unusable_replies(validated_df), self.output
            )
            resolved_df = materialize(settle_requests(validated_df))
        if (
            not self.allow_empty
            and resolved_df.filter(
                isnull("problem") & (col("dataset") == SNAPSHOT_DATASET)
            ).isEmpty()
        ):
            raise EmptyInput("no request for the plant snapshot succeeded")
        return FetchResult(
            build_plants(
                extract_raw_records(resolved_df, [SNAPSHOT_DATASET]), ARRIVAL_ORDER
            ),
            failed,
        )

    def _about(self, dataset: str) -> DataFrame:
        """Return all responses to requests for ``dataset``, so that unrelated response bodies are not decoded."""
        check_schema(self.landed, RAW["feed_replies"], "feed_replies")
        request_ids_df = (
            self.landed.filter(col("dataset") == dataset)
            .select("request_id")
            .distinct()
        )
        return spread(self.landed, "reply_id").join(
            prepare_lookup(request_ids_df), "request_id", "left_semi"
        )

    def _records(self, dataset: str, all_or_nothing: str | None = None) -> FetchResult:
        """Extract the records of a time series dataset.

        Dropping individual records would silently corrupt daily means and sums. If ``all_or_nothing``
        names a timestamp field, a response with any malformed value in that field is skipped entirely.
        """
        resolved_df = resolve_replies(self._about(dataset), [dataset]).filter(
            col("dataset") == dataset
        )
        if self.asked_from:
            resolved_df = resolved_df.filter(
                col("start_date").between(*self.asked_from)
            )
        if all_or_nothing:
            has_malformed_time = exists(
                array_distinct(f"records.{all_or_nothing}"),
                lambda ts: is_malformed_time(ts),
            )
            problem = coalesce(
                "problem", when(has_malformed_time, f"malformed {all_or_nothing}")
            )
            resolved_df = resolved_df.withColumn("problem", problem)
        resolved_df = materialize(resolved_df)
        skipped = report_problems(
            "skipped request", unusable_replies(resolved_df), self.output
        )
        if (
            not self.allow_empty
            and resolved_df.filter(
                "problem IS NULL AND array_size(records) > 0"
            ).isEmpty()
        ):
            raise EmptyInput(f"no {dataset} records arrived")
        return FetchResult(extract_raw_records(resolved_df, [dataset]), skipped)


def load_spot_price(
    replies: DataFrame, warehouse: Warehouse, strict: bool = False
) -> LoadReport:
    spot_df, skipped, source_counts = FeedResponses(replies, warehouse.folder).spot(
        strict
    )
    return publish(
        spot_df.withColumn("source", lit(FETCHED)),
        warehouse.table("spot_price"),
        source_counts,
        requests=skipped,
    )


def load_offer_price(
    replies: DataFrame, directory: Directory, warehouse: Warehouse
) -> LoadReport:
    offers_df, skipped, _ = FeedResponses(replies, warehouse.folder).offer_price(
        directory
    )
    report = publish(
        offers_df.withColumn("source", lit(FETCHED)),
        warehouse.table("offer_price"),
        requests=skipped,
    )
    report_problems(
        "plant without operator",
        unmatched_plants(report.table.read()),
        warehouse.folder,
    )
    return report


def load_generation(
    replies: DataFrame, directory: Directory, warehouse: Warehouse
) -> LoadReport:
    generation_df, skipped, _ = FeedResponses(replies, warehouse.folder).generation(
        directory
    )
    return publish(
        generation_df.withColumn("source", lit(FETCHED)),
        warehouse.table("generation"),
        requests=skipped,
    )


def load_plants(replies: DataFrame, warehouse: Warehouse) -> LoadReport:
    plants_df, failed, _ = FeedResponses(replies, warehouse.folder).plants()
    return publish(plants_df, warehouse.table("plants"), attempts=failed)
