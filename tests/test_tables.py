"""Table reading and writing: Parquet folders and a relational store."""

from __future__ import annotations

import datetime as dt

from jobwatch.sources.tables import TableStore, read_jdbc_table, write_jdbc_table


def test_table_store_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a", "202612"), (2, None, "202611")], "id long, v string, period string")
    back = TableStore(spark, scratch).write(df, "t", partition_by=["period"])
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_jdbc_round_trip_with_embedded_store(spark):
    # An in-memory embedded database: no server, nothing outlives the session.
    url = "jdbc:derby:memory:jobwatch_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, f"JOB{i:03d}", dt.datetime(2027, 1, 1)) for i in range(50)]
    df = spark.createDataFrame(rows, "job_id long, job_name string, create_date timestamp")
    write_jdbc_table(df, url, "JOB_TABLE", props, batch_size=7)
    back = read_jdbc_table(spark, url, "JOB_TABLE", props, "job_id", 0, 50, 4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted((r[0], r[1]) for r in back.collect()) == [(i, f"JOB{i:03d}") for i in range(50)]
