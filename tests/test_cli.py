"""End-to-end CLI tests, from a small synthetic CSV export to the expected metrics."""

import csv
import json

import pytest

from tallyhouse.cli import main
from tests.support import collect_sorted

EXPORT_CSV = """\
invoice_id,issue_date,customer_name,item_description,qty,unit_price,total,status,till
T-1,2025/03/04,Ferro Sur,Rope,4,$2.50,,Pagado,1
T-2,2025-03-20,Luma,"Nail, steel",3,USD 7,,?,1
T-3,02/04/2025,,Rope,1,2.5,"$1,000.00",refunded,2
T-2,2025-03-20, LUMA ,"Nail, steel",5,USD 7,,pending,2
T-4,too,many,fields,in,this,one,record,by,far
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    (folder / "march.csv").write_text(EXPORT_CSV)
    path_args = ["--input", f"{folder}/march.csv", "--output", f"{folder}/clean"]
    assert (
        main(
            ["etl", *path_args, "--warehouse", f"{folder}/star", "--keep-extra-columns"]
        )
        == 0
    )
    return folder


@pytest.fixture
def ask(folder, capsys):
    def run_cli(*args):
        assert main([*args, "--warehouse", f"{folder}/star"]) == 0
        return capsys.readouterr().out

    return run_cli


def test_cleaned_csv_has_one_record_per_sale(folder):
    (part_file,) = folder.glob("clean/part-*")
    records = csv.DictReader(part_file.read_text().splitlines())
    assert [
        (r["invoice_id"], r["issue_date"], r["total"], r["till"]) for r in records
    ] == [
        ("T-1", "2025-03-04", "10.00", "1"),
        ("T-2", "2025-03-20", "35.00", "2"),
        ("T-3", "2025-04-02", "1000.00", "2"),
    ]


def test_metrics_are_printed_as_json(ask):
    def query_metric(*args):
        return [json.loads(line) for line in ask("metric", *args).splitlines()]

    assert query_metric("sales_by_month") == [
        {"year": 2025, "month": 3, "total": 45},
        {"year": 2025, "month": 4, "total": 1000},
    ]
    assert query_metric("top_customers", "--limit", "2") == [
        {"position": 1, "customer_name": "unknown", "total": 1000},
        {"position": 2, "customer_name": "luma", "total": 35},
    ]
    assert query_metric("pending") == [{"pending_total": 1035, "debtors": 2}]


def test_views_can_be_queried_and_saved(spark, ask, tmp_path):
    ask("sql", "SELECT * FROM vw_top_products", "--save", str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted(saved_df) == [
        (1, "Rope", 2, 5, 1010),
        (2, "Nail, steel", 1, 5, 35),
    ]


def test_maintenance_commands(ask):
    assert "Added 29 days" in ask(
        "calendar", "--start", "2025-03-01", "--end", "2025-03-31"
    )
    assert "in 1 files" in ask("compact")
    assert "0 keys have no dimension row" in ask("check")


def test_runs_builtin_job_by_name(spark, small_dir, capsys):
    assert main(["run", "table_row_counts", "--data", small_dir]) == 0
    assert "fact_sales" in capsys.readouterr().out


def test_missing_input_fails_without_writing_output(spark, tmp_path, capsys):
    path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert main(["etl", *path_args, "--warehouse", f"{tmp_path}/star"]) == 1
    assert "no input" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_appends_export_to_new_database(folder, tmp_path, capsys):
    db_args = ["--db", "jdbc:derby:memory:appended;create=true"]
    path_args = ["--output", f"{tmp_path}/clean", "--rejected", f"{tmp_path}/rejected"]
    assert main(["append", "--input", f"{folder}/march.csv", *path_args, *db_args]) == 0
    assert "Loaded 3 sales; rejected 1 records." in capsys.readouterr().out
    assert main(["metric", "pending", *db_args]) == 0
    assert json.loads(capsys.readouterr().out) == {"pending_total": 1035, "debtors": 2}
