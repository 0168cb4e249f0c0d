from fleetlake.plans.streams import crawl_lake_catalog


def test_crawls_find_tables_columns_and_new_files(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    write = lambda sql, table: spark.sql(sql).write.mode("append").parquet(f"{lake}/data/{table}")
    crawl = lambda: {tuple(r) for r in crawl_lake_catalog(spark, lake, "crawl_test").collect()}
    assert crawl() == set()
    write("SELECT 'a' AS id, 1.5F AS speed", "cars")
    (tmp_path / "lake/data/empty").mkdir()
    first = {("cars", "id", "string", 1), ("cars", "speed", "float", 1)}
    assert crawl() == first == crawl()
    files = {p: p.read_bytes() for p in (tmp_path / "lake").rglob("*.parquet")}
    write("SELECT 'b' AS id, CAST(NULL AS FLOAT) AS speed, 7 AS `wind speed`", "cars")
    write("SELECT TIMESTAMP'2026-03-02 00:00:00' AS at", "stops")
    assert crawl() == {("cars", "id", "string", 2), ("cars", "speed", "float", 1), ("cars", "wind speed", "int", 1),
                       ("stops", "at", "timestamp", 1)}
    assert spark.table("crawl_test.cars").where("`wind speed` IS NULL").count() == 1
    assert all(p.read_bytes() == b for p, b in files.items())
