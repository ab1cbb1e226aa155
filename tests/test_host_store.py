"""Lookups by host and day, on packets made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from netscope.plans import stores

DAY = date(2024, 3, 5)


def packet(line_id, source, destination, day=DAY):
    return line_id, "s", day, datetime(2024, 3, 5), source, destination, None, None


def host_and_line(df):
    return sorted((r.host, r.line_id) for r in df.collect())


def test_rows_for_each_host_in_any_order_of_batches(spark, tmp_dir):
    packets = [packet(1, "10.0.0.1.80", "10.0.0.10.443"), packet(2, "10.0.0.1.1", "10.0.0.1.2"), packet(3, "10.0.0.1", None),
               packet(4, "10.0.0", None), packet(5, None, None), packet(6, "10.0.0.1.80", None, date(2024, 3, 6)),
               packet(7, "10.0.0.1.80", None, None)]
    want = [("10.0.0.1", 1), ("10.0.0.1", 2), ("10.0.0.1", 3), ("10.0.0.1", 6), ("10.0.0.1", 7), ("10.0.0.10", 1)]
    batches = [packets[:4], packets[2:] + packets[4:], packets[:2]]
    for i, order in enumerate((batches, batches[::-1])):
        store = stores.host_store(spark, f"{tmp_dir}/{i}")
        assert store.read().count() == 0
        added = [stores.add_host_packets(store, spark.createDataFrame(b, stores.PACKET_STORE_SCHEMA)) for b in order]
        assert sum(added) == len(want) and host_and_line(store.read()) == want
        stores.compact_host_store(store)
        assert host_and_line(store.read()) == want
        assert host_and_line(stores.host_packets(store, "10.0.0.1", "2024-03-05")) == want[:3]
        assert stores.host_packets(store, "10.0.0.1", "2024-03-07").count() == 0


def test_a_lookup_reads_few_files(spark, tmp_dir):
    packets = [packet(i, f"10.0.{i % 50}.1.80", None) for i in range(2000)]
    store = stores.host_store(spark, tmp_dir + "/t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stores.add_host_packets(store, spark.createDataFrame(packets, stores.PACKET_STORE_SCHEMA))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.read().groupBy(F.input_file_name()).agg(F.min("host").alias("lo"), F.max("host").alias("hi")).orderBy("lo").collect()
    assert len(files) == 8 and all(a.hi <= b.lo for a, b in zip(files, files[1:]))
    plan = stores.host_packets(store, "10.0.7.1", "2024-03-05")._jdf.queryExecution().toString()
    assert "EqualTo(host,10.0.7.1)" in plan
