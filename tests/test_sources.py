"""Tests for loading from MongoDB, flat files and a relational database. All connection addresses are fake."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.datasource import DataSource, DataSourceReader

from tests.support.commands import run_cli
from tests.support.compare import to_multiset, rows_of
from tests.support.tables import (
    DST_GAP_TIME,
    document,
    document_id,
    create_documents_df,
)
from tests.support.warehouses import assert_equals_first_load
from tillstar.functions.product_key import product_key
from tillstar.plans.load import run_load
from tillstar.plans.star import needs_refresh
from tillstar.sources.database import Database
from tillstar.sources.extracts import read_csv_extract
from tillstar.sources.stored import read_table
from tillstar.sources.warehouse import STORED_TABLES, Warehouse

CSV_HEADER = (
    "event_time,order_id,product_id,category_id,category_code,brand,price,user_id\n"
)


def make_fake_connector(documents, requests_file):
    """Build a fake MongoDB data source that applies the ``_id`` lower bound and records the options it receives."""

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            requests_file.write_text(json.dumps(self.options))
            first_stage = json.loads(self.options["aggregation.pipeline"])[0]
            lower_bound = (
                first_stage["$match"]["_id"]["$gt"]["$oid"]
                if "$match" in first_stage
                else ""
            )
            yield from (
                (row["mongo_id"], row["body"])
                for row in documents
                if row["mongo_id"] > lower_bound
            )

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return Reader(self.options)

    return Connector


def test_mongodb_load_requests_only_documents_above_watermark(spark, tmp_path):
    documents = [
        document(1),
        document(2, order_id=2),
        document(3, without=["brand"]),
        document(4, order_id=4),
    ]
    options_file = tmp_path / "store.json"
    requests_file = tmp_path / "requests.json"
    warehouse = tmp_path / "warehouse"
    options_file.write_text(json.dumps({"connection.uri": "mongodb://store.invalid"}))

    def load(source_documents, *flags):
        spark.dataSource.register(make_fake_connector(source_documents, requests_file))
        source_args = (
            "--format",
            "mongodb",
            "--source",
            "shop.order.lines",
            "--options-file",
            options_file,
        )
        assert run_cli("load", *source_args, "--warehouse", warehouse, *flags) == 0
        return json.loads(requests_file.read_text())

    request = load(documents[:3])
    assert (request["database"], request["collection"]) == ("shop", "order.lines")
    assert (
        request["connection.uri"] == "mongodb://store.invalid"
        and "$match" not in request["aggregation.pipeline"]
    )
    assert document_id(2) in load(documents)["aggregation.pipeline"]
    assert_equals_first_load(spark, warehouse, documents)
    assert "$match" not in load(documents, "--from-scratch")["aggregation.pipeline"]


def test_csv_extract_maps_columns_by_header_and_preserves_precision(spark, tmp_path):
    lines = '2020-03-08 02:30:00 UTC,1,3106517793054471929,,a.b,"say ""hi"", twice",19.095,\n2020-01-02,2,5,7,,x,NaN,9'
    (tmp_path / "lines.csv").write_text(CSV_HEADER + lines)
    assert rows_of(read_csv_extract(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                3106517793054471929,
                None,
                "a.b",
                'say "hi", twice',
                None,
                19.095,
                DST_GAP_TIME,
            ),
            (2, 5, 7, None, "x", 9, float("nan"), datetime(2020, 1, 2)),
        ]
    )


def test_csv_extract_raises_on_malformed_value(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(CSV_HEADER + "2020-01-02,pending,5,7,a,x,1,9")
    with pytest.raises(NumberFormatException):
        read_csv_extract(spark, str(tmp_path)).collect()


def test_next_load_propagates_appended_extract_to_facts(spark, tmp_path):
    documents_df = create_documents_df(spark, [document(1)])
    warehouse = str(tmp_path / "warehouse")
    (tmp_path / "lines.csv").write_text(
        CSV_HEADER + "2021-05-03 14:30:00 UTC,2,123,7,a.b,acme,0.505,9"
    )
    append_args = (
        "append",
        "--source",
        tmp_path / "lines.csv",
        "--format",
        "csv",
        "--warehouse",
        warehouse,
    )
    assert run_cli(*append_args) == 1

    run_load(documents_df, warehouse)
    assert run_cli(*append_args) == 0
    facts_df = run_load(documents_df, warehouse).warehouse.facts.read()
    assert rows_of(facts_df.drop("id")) == {(2021050314, "BX", 2, Decimal("10.51")): 1}


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_adopt_imports_database_tables_unchanged(spark, data_dir, tmp_path):
    database = Database.in_process(spark)
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    for name, df in tables.items():
        database.replace(
            name,
            df.withColumn("product_hash", product_key()) if name == "raw_sales" else df,
        )

    assert (
        run_cli(
            "adopt", "--url", database.url, "--connections", 3, "--warehouse", tmp_path
        )
        == 0
    )
    for name, df in tables.items():
        assert rows_of(read_table(spark, str(tmp_path), name)) == rows_of(df), name
    assert not needs_refresh(Warehouse(spark, str(tmp_path)))
