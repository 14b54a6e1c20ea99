"""Save and log rejected input records."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from gridspark.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

MAX_LOGGED_PROBLEMS = 20


@dataclass(frozen=True)
class ProblemReport:
    """The problem count, the Parquet path of the full list, and the logged sample."""

    count: int = 0
    full_list: str | None = None
    logged: tuple[Row, ...] = ()


def save_problems(
    label: str, problems: DataFrame, output_dir: str | None = None
) -> str:
    """Write problems as Parquet under ``<output_dir>/problems``, or to scratch by default, and return the path."""
    slug = label.replace(" ", "-")
    path = (
        f"{output_dir}/problems/{slug}-{uuid.uuid4().hex}"
        if output_dir
        else scratch_folder(problems.sparkSession, slug)
    )
    problems.write.parquet(path)
    return path


def report_problems(
    label: str, problems: DataFrame, output_dir: str | None = None
) -> ProblemReport:
    """Save ``problems`` if non-empty, and log the count, the output path and the first few rows."""
    sample_rows = tuple(problems.take(MAX_LOGGED_PROBLEMS))
    if not sample_rows:
        return ProblemReport()
    path = save_problems(label, problems, output_dir)
    count = (
        len(sample_rows)
        if len(sample_rows) < MAX_LOGGED_PROBLEMS
        else problems.sparkSession.read.parquet(path).count()
    )
    log.warning("%s: %d in all, listed in %s", label, count, path)
    for row in sample_rows:
        log.warning(
            "%s: %s",
            label,
            ", ".join(f"{column}={value}" for column, value in row.asDict().items()),
        )
    return ProblemReport(count, path, sample_rows)
