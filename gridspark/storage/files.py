"""I/O for small metadata files. Uses the Hadoop FileSystem API to support any path Spark can write to."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return a folder's sorted entry names, or ``[]`` if it does not exist. Set ``hidden`` to include hidden ones."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def rename_parts_in_order(
    spark: SparkSession, folder: str, places: Mapping[int, int]
) -> None:
    """Rename newly written part files so they sort by ``places``, a mapping of partition ID to sort position."""
    for name in list_names(spark, folder):
        _, partition_id, suffix = name.split("-", 2)
        fs, source_path = _resolve_path(spark, f"{folder}/{name}")
        _, target_path = _resolve_path(
            spark,
            f"{folder}/part-{places.get(int(partition_id), 0):08d}-{partition_id}-{suffix}",
        )
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {folder}/{name}")


def numbered_path(folder: str, number: int) -> str:
    """Return the path of a file in a sequence numbered consecutively from 1."""
    return f"{folder}/{number:010d}.json"


def last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest number in a ``numbered_path`` sequence, or 0 if there are no files.

    Uses exponential search because a streaming job creates too many files to list.
    """

    def is_missing(number: int) -> bool:
        fs, hadoop_path = _resolve_path(spark, numbered_path(folder, number))
        return not fs.exists(hadoop_path)

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value, indent=1, sort_keys=True).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
