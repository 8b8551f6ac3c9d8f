import pytest

from tests.support.commands import run_cli
from tests.support.compare import rows_of
from tests.support.tables import document, write_parquet
from tests.support.warehouses import assert_equals_first_load
from tillstar import schemas
from tillstar.jobs.catalog import JOBS
from tillstar.jobs.profiling import warehouse_table_status
from tillstar.sources.database import Database

DOCUMENTS = [
    document(1),
    document(2, order_id=2),
    document(3, price="on request"),
    document(4, order_id=2, user_id=3),
]


def test_lists_all_jobs_with_descriptions(capsys):
    assert run_cli("jobs") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])


def test_load_query_and_publish(spark, tmp_path, capsys):
    source = tmp_path / "sales.jsonl"
    warehouse = tmp_path / "warehouse"
    for count in (1, 4):
        source.write_text("\n".join(row["body"] for row in DOCUMENTS[:count]))
        assert (
            run_cli(
                "load",
                "--source",
                source,
                "--format",
                "json-lines",
                "--warehouse",
                warehouse,
            )
            == 0
        )
    assert run_cli("unused", "--warehouse", warehouse) == 0
    output = capsys.readouterr().out
    assert (output.count("/fact_sales/"), output.count("/raw_sales/")) == (1, 0)
    assert_equals_first_load(spark, warehouse, DOCUMENTS)

    assert (
        run_cli(
            "run",
            "order_lookup",
            "--data",
            warehouse,
            "--set",
            "order_id=2",
            "--output",
            tmp_path / "order",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "order")).count() == 2

    query = "SELECT product_hash, date_key, count(1) FROM non_duplicate_sales GROUP BY 1, 2 ORDER BY 1"
    assert run_cli("sql", "--data", warehouse, query) == 0
    assert "BX|2021050314|3" in capsys.readouterr().out.replace(" ", "")

    database = Database.in_process(spark)
    assert run_cli("publish", "--data", warehouse, "--url", database.url) == 0
    assert rows_of(
        database.query(spark, 'SELECT "sales_count", "price" FROM fact_sales')
    ) == {(3, 30): 1}


def test_rewinding_watermark_backfills_missed_documents_without_duplicates(
    spark, tmp_path, capsys
):
    source = tmp_path / "source.parquet"
    warehouse = tmp_path / "warehouse"
    write_parquet(source, DOCUMENTS[1:], schemas.SALE_DOCUMENTS)
    assert run_cli("load", "--source", source, "--warehouse", warehouse) == 0

    write_parquet(source, DOCUMENTS, schemas.SALE_DOCUMENTS)
    assert (
        run_cli(
            "run",
            "reconcile_source_with_landing",
            "--data",
            warehouse,
            "--set",
            f"source={source}",
        )
        == 0
    )
    assert f"{DOCUMENTS[0]['mongo_id']}|not_landed" in capsys.readouterr().out
    assert run_cli("set-mark", "--warehouse", warehouse, "0") == 0
    assert run_cli("load", "--source", source, "--warehouse", warehouse) == 0
    assert_equals_first_load(spark, warehouse, DOCUMENTS)

    assert (
        run_cli("sql", "--data", warehouse, "SELECT reason, field FROM quarantine") == 0
    )
    assert "bad_value|price" in capsys.readouterr().out


def test_stream(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "first.parquet", DOCUMENTS, schemas.SALE_DOCUMENTS
    )
    assert (
        run_cli(
            "stream",
            "--inbox",
            tmp_path / "inbox",
            "--warehouse",
            tmp_path / "warehouse",
        )
        == 0
    )
    assert_equals_first_load(spark, tmp_path / "warehouse", DOCUMENTS)


def test_json_lines_stream_reads_only_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    inbox.mkdir()
    for name, documents in {
        "newer": DOCUMENTS[:2],
        "older": [document(0, brand="older")],
    }.items():
        (inbox / f"{name}.jsonl").write_text(
            "\n".join(row["body"] for row in documents)
        )
        assert (
            run_cli(
                "stream",
                "--inbox",
                inbox,
                "--format",
                "json-lines",
                "--warehouse",
                warehouse,
            )
            == 0
        )
        # Overwrite the file with a synthetic malformed line, which would be quarantined if reprocessed.
        (inbox / f"{name}.jsonl").write_text("spoiled")
    assert_equals_first_load(
        spark, warehouse, [document(0, brand="older"), *DOCUMENTS[:2]]
    )


def test_rejects_invalid_source_before_writing(spark, awkward_dir, tmp_path, capsys):
    for source, expected_error in {
        f"{awkward_dir}/raw_sales.parquet": "`body`",
        tmp_path / "nowhere": "not exist",
    }.items():
        assert (
            run_cli(
                "load",
                "--source",
                source,
                "--warehouse",
                tmp_path / "warehouse",
                "--from-scratch",
            )
            == 1
        )
        assert expected_error in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_adopt_does_not_overwrite_existing_warehouse(
    spark, awkward_dir, tmp_path, capsys
):
    assert run_cli("adopt", "--data", awkward_dir, "--warehouse", tmp_path) == 0
    assert rows_of(warehouse_table_status(spark, str(tmp_path))) == rows_of(
        warehouse_table_status(spark, awkward_dir)
    )
    assert run_cli("adopt", "--data", awkward_dir, "--warehouse", tmp_path) == 1
    assert "already holds a warehouse" in capsys.readouterr().err


def test_strict_load_exits_nonzero_on_invalid_document(spark, tmp_path, capsys):
    source = tmp_path / "source.parquet"
    write_parquet(source, DOCUMENTS, schemas.SALE_DOCUMENTS)
    assert (
        run_cli(
            "load",
            "--source",
            source,
            "--warehouse",
            tmp_path / "warehouse",
            "--strict-documents",
        )
        == 1
    )
    assert "bad value for price" in capsys.readouterr().err


@pytest.mark.parametrize("setting", ["colour=red", "strict=perhaps"])
def test_rejects_invalid_setting(setting):
    with pytest.raises(SystemExit):
        run_cli(
            "run", "quarantine_bad_documents", "--data", "anywhere", "--set", setting
        )
