"""Check each query that has reference SQL against its DuckDB result, on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from itertools import product

import pyarrow as pa
import pytest

from gridspark import catalog
from tests.support import assert_same_rows, connect_duckdb

QUERIES = catalog.queries()


def statement_of(name: str) -> str | None:
    sql_module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


def kind_of(column: pa.DataType) -> str:
    """Return a type name that ignores integer width, since DuckDB uses wider types than Spark for counts and sums."""
    return (
        "integer"
        if pa.types.is_integer(column)
        or pa.types.is_decimal(column)
        and not column.scale
        else str(column)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, odd):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_case(name: str, tables: str):
        data_dir = (sample if tables == "sample" else odd).folder
        result_df = QUERIES[name](
            no_broadcast_session if tables == "odd without broadcasts" else spark,
            data_dir,
        )
        with connect_duckdb(data_dir) as connection:
            expected = connection.sql(statement_of(name))
            return (
                result_df.toArrow(),
                expected.limit(0).to_arrow_table().schema,
                expected.fetchall(),
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(filter(statement_of, QUERIES), ["sample", "odd"]),
        *(
            (name, "odd without broadcasts")
            for name, query in QUERIES.items()
            if ".reports." in query.__module__
        ),
    ],
)
def test_query_matches_reference_sql(outcomes, name, tables):
    actual, expected_schema, expected_rows = outcomes.pop((name, tables)).result()
    assert actual.column_names == expected_schema.names
    assert list(map(kind_of, actual.schema.types)) == list(
        map(kind_of, expected_schema.types)
    )
    assert expected_rows, "these tables do not exercise the query"
    assert_same_rows(zip(*actual.to_pydict().values()), expected_rows)
