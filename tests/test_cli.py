import json
from pathlib import Path

import pytest

from gridspark import catalog, cli
from gridspark.storage.warehouse import Warehouse
from tests.support import assert_same_rows, day, workbook


@pytest.fixture(scope="module")
def loaded(spark, odd, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    assert cli.main(["refresh", odd.folder, warehouse.folder]) == 0
    return warehouse


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(catalog.queries())
        and "None" not in descriptions.values()
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.queries() if f"`{name}`" not in readme] == []


def test_report_applies_filters(loaded, capsys):
    assert (
        cli.main(
            [
                "report",
                "generation",
                loaded.folder,
                "--start",
                "2024-09-01",
                "--operator",
                "Zeta",
            ]
        )
        == 0
    )
    ranking = capsys.readouterr().out.partition("top_deviating_operators")[2]
    assert "Zeta" in ranking and "ANONIMA" not in ranking


def test_export_prints_output_directory(loaded, capsys):
    assert cli.main(["export", "spot_price", loaded.folder]) == 0
    first_file = min(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    assert first_file.read_text().startswith("date,hour,price\n2023-12-30,")


@pytest.mark.parametrize(
    "command, subfolder",
    [("export", "generation"), ("unmatched", "unmatched_generation")],
)
def test_csv_export_requires_new_output_directory(
    loaded, tmp_path, caplog, command, subfolder
):
    (tmp_path / "monday" / subfolder).mkdir(parents=True)
    assert (
        cli.main(
            [command, "generation", loaded.folder, "--csv", str(tmp_path / "monday")]
        )
        == 1
    )
    assert "export to another folder" in caplog.text
    assert (
        cli.main(
            [command, "generation", loaded.folder, "--csv", str(tmp_path / "tuesday")]
        )
        == 0
    )
    assert list((tmp_path / "tuesday" / subfolder).glob("*.csv"))


def test_stream_processes_all_files_in_landing_directory(odd, warehouse, tmp_path):
    odd.raw("spot_feed").repartition(2).write.parquet(
        str(tmp_path / "spot_feed.parquet")
    )
    assert (
        cli.main(
            ["stream", "spot_price", str(tmp_path), warehouse.folder, "--files", "1"]
        )
        == 0
    )
    assert_same_rows(warehouse.table("spot_price").read(), odd.spot_price)


def test_user_errors_log_message_and_exit_nonzero(loaded, warehouse, caplog):
    assert (
        cli.main(
            [
                "report",
                "spot",
                loaded.folder,
                "--start",
                "2024-09-02",
                "--end",
                "2024-09-01",
            ]
        )
        == 1
    )
    assert cli.main(["unmatched", "generation", warehouse.folder]) == 1
    assert (
        cli.main(["fetch", "offer", "https://service.invalid", warehouse.folder]) == 1
    )
    assert all(
        message in caplog.text
        for message in (
            "after it ends",
            "generation has not been",
            "plants has not been",
        )
    )


def test_builds_offer_table_from_workbooks_and_api(
    spark, market_of, warehouse, tmp_path, monkeypatch
):
    # Stub the API with a synthetic record that serves as both a plant and an offer.
    record = {
        "CodigoPlanta": "A",
        "NombreUnidad": "Uno 1",
        "FechaHora": "2024-01-01",
        "Valor": 5,
    }
    monkeypatch.setattr(
        cli,
        "_transport",
        lambda _: lambda request, attempt: (200, json.dumps([record])),
    )
    registry = {
        1: ["Nombre", "Operador", "Estado", "Departamento", "Municipio"],
        2: ["UNO", "One"],
    }
    (tmp_path / "companies.xlsx").write_bytes(workbook(registry))

    fetch_args = ["https://service.invalid", warehouse.folder]
    assert (
        cli.main(
            [
                "workbooks",
                "registry",
                str(tmp_path),
                warehouse.folder,
                "--glob",
                "companies.xlsx",
            ]
        )
        == 0
    )
    assert cli.main(["fetch", "plants", *fetch_args]) == 0
    rules_dir = market_of(operator_overrides=[("A", "Forced")]).folder
    for options, operator in (([], "One"), (["--rules", rules_dir], "Forced")):
        assert (
            cli.main(["fetch", "offer", *fetch_args, "--end", "2024-01-31", *options])
            == 0
        )
        assert_same_rows(
            warehouse.table("offer_price").read(),
            [(day(1), operator, "A", "Uno 1", None, None, 5)],
        )
