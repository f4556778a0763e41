"""JDBC scans and writes against an in-process Derby database (no server)."""

from __future__ import annotations

import uuid

import pytest

from binwise import jobs
from binwise.sources.jdbc import jdbc_bounds, jdbc_query_scan, jdbc_table_scan, jdbc_write, read_erp_tables

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_round_trip_and_partitioned_scan(spark, sf001, url):
    props = {"driver": DRIVER}
    # Upper-case names, so the database's unquoted identifiers match them.
    sugg = jobs._t(spark, sf001, "erp_suggestions").select("order_id", "company", "status", "amount") \
        .toDF("ORDER_ID", "COMPANY", "STATUS", "AMOUNT")
    jdbc_write(sugg, url, "SUGG", properties=props)
    jdbc_write(sugg.limit(5), url, "SUGG", properties=props)
    total = sugg.count() + 5
    assert jdbc_query_scan(spark, url, "SELECT COUNT(*) AS N FROM SUGG", props).first()[0] == total
    lo, hi = jdbc_bounds(spark, url, "SUGG", "STATUS", props)
    part = jdbc_table_scan(spark, url, "SUGG", columns=["ORDER_ID", "STATUS"], where="COMPANY = 1",
                           partition_column="STATUS", lower_bound=lo, upper_bound=hi, num_partitions=3,
                           properties=props)
    assert part.rdd.getNumPartitions() == 3
    want = sugg.where("COMPANY = 1").count() + sugg.limit(5).where("COMPANY = 1").count()
    assert part.count() == want
    assert part.where("ORDER_ID = '%s'" % sugg.first()["ORDER_ID"]).count() >= 1


def test_refresh_cycle_from_jdbc_equals_parquet(spark, sf0001, url, tmp_path):
    import datetime as dt

    from binwise.plans.cycle import ERP_TABLES, refresh_cycle

    props = {"driver": DRIVER}
    # Derby takes NULL strings only into its default (CLOB) string columns, and
    # cannot compare CLOBs, so filters stay in Spark for this read.
    for name in ERP_TABLES:
        jdbc_write(jobs._t(spark, sf0001, name), url, name.upper(), properties=props, string_length=None)
    erp = read_erp_tables(spark, url, {n: n.upper() for n in ERP_TABLES},
                          dict(props, pushDownPredicate="false"))
    run = dt.datetime(2027, 1, 4, 18, 0)
    from_db = refresh_cycle(jobs.open_store(spark, sf0001, str(tmp_path / "a")), erp, run)
    from_files = refresh_cycle(jobs.open_store(spark, sf0001, str(tmp_path / "b")),
                               jobs.erp_tables(spark, sf0001), run)
    assert sorted(map(tuple, from_db.collect())) == sorted(map(tuple, from_files.collect()))


def test_a_table_is_read_over_several_connections(spark, url):
    props = {"driver": DRIVER}
    codes = [f"{i:05d}" for i in range(400)] + ["", " ", "7 ", "12a", "12A", "é", None, None]
    rows = spark.createDataFrame([(code, i % 3, f"OP{i}") for i, code in enumerate(codes)], "EPC_ID string, N int, BARCODE string")
    jdbc_write(rows, url, "CODES", properties=props, string_length=None)
    for source in ("CODES", "SELECT EPC_ID, BARCODE FROM CODES"):
        for connections, tasks in ((1, 1), (4, 4), (99, 17)):
            df = read_erp_tables(spark, url, {"erp_epc": source}, props, connections)["erp_epc"]
            assert df.rdd.getNumPartitions() == tasks
            assert sorted((r["epc_id"] or "none", r["barcode"]) for r in df.collect()) == sorted(
                (code or "none", f"OP{i}") for i, code in enumerate(codes))
    sizes = read_erp_tables(spark, url, {"erp_epc": "CODES"}, props, 6)["erp_epc"].rdd.glom().map(len).collect()
    assert max(sizes) <= 0.4 * len(codes)
