"""Test the CLI end to end, from generating an export to displaying the dashboard."""

import re

from starmart.cli import parse_filter_value, main
from tests.sample_export import FILES, write_sample_export


def test_generate_load_merge_and_report(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(["generate", export_dir, "--requests", "40", "--end", "2026-01-31"]) == 0
    )
    assert (
        main(["load", write_sample_export(tmp_path / "old"), warehouse_dir, "--strict"])
        == 0
    )

    def get_dashboard_request_count() -> str:
        assert (
            main(["dashboard", warehouse_dir, "--month", "2026-01", "--zone", "Tutte"])
            == 0
        )
        return re.search(r"\|kpi +\|requests +\|(\d+)", capsys.readouterr().out)[1]

    assert main(["precompute", warehouse_dir]) == 0
    assert get_dashboard_request_count() == "3"
    assert main(["merge", export_dir, warehouse_dir]) == 0
    assert get_dashboard_request_count() == "40"
    assert main(["sql", warehouse_dir, "SELECT count(*) AS n FROM suppliers"]) == 0
    assert "|350|" in capsys.readouterr().out


def test_strict_load_exits_with_error_on_invalid_rows(spark, tmp_path, caplog):
    export_dir = write_sample_export(
        tmp_path / "export", operators=FILES["operators"] + "OP9,,\n"
    )
    assert main(["load", export_dir, str(tmp_path / "warehouse"), "--strict"]) == 1
    assert "'operators': 1" in caplog.text


def test_all_label_disables_filter_unless_escaped():
    choices = ("Tutte", "=Tutte", "Tutti", "==")
    assert [parse_filter_value("zone", choice) for choice in choices] == [
        None,
        "Tutte",
        "Tutti",
        "=",
    ]


def test_query_command_writes_parquet_output(spark, folders, tmp_path):
    output_dir = str(tmp_path / "top")
    assert (
        main(["query", "top_suppliers", folders["small"], "--output", output_dir]) == 0
    )
    assert spark.read.parquet(output_dir).count() == 5
