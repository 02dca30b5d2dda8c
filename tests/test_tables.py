import os
import tempfile

from pagewright.sources.tables import (qualified, read_binary_files, read_catalog_table, read_lines,
                                       save_catalog_table, spread_partitions)


def test_catalog_table_round_trip_allows_new_columns(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    name = "pagewright_test_layers.items"
    try:
        save_catalog_table(df, name)
        save_catalog_table(df.selectExpr("id", "v", "v AS w"), name)
        got = read_catalog_table(spark, name)
        assert got.columns == ["id", "v", "w"] and got.count() == 1
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql("DROP SCHEMA IF EXISTS pagewright_test_layers")


def test_text_and_binary_scans(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(root, "a.txt"), "w") as f:
        f.write("first\n\nthird\n")
    os.makedirs(os.path.join(root, "sub"))
    with open(os.path.join(root, "sub", "b.pdf"), "wb") as f:
        f.write(b"page one\fpage two")
    lines = read_lines(spark, {"k": os.path.join(root, "a.txt")}).collect()
    assert [r.line for r in lines] == ["first", "", "third"]
    files = read_binary_files(spark, root, "*.pdf").collect()
    assert len(files) == 1 and files[0].path.endswith("/sub/b.pdf") and files[0].length == 17
    listing = read_binary_files(spark, root, "*.pdf", with_content=False)
    assert "content" not in listing.columns


def test_lines_are_numbered_across_splits(spark, tmp_path):
    ends = ["\n", "\r\n", "\n\n"]
    text = {name: "".join(f"{name} {k} {'x' * (k % 90)}{ends[k % 3]}" for k in range(n)) for name, n in (("long", 3000), ("short", 2), ("none", 0))}
    for name, own in text.items():
        (tmp_path / f"{name}.txt").write_bytes(own.encode())
    sizes = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        lines = read_lines(spark, {"all": str(tmp_path), "one": str(tmp_path / "long.txt")})
        assert lines.rdd.getNumPartitions() > 40
        got = sorted((r["corpus"], r["file_path"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = lambda corpus, name: [(corpus, f"{name}.txt", k, line) for k, line in enumerate(text[name].splitlines())]
    assert got == want("all", "long") + want("all", "short") + want("one", "long")


def test_shared_folder_names_its_store(spark):
    assert qualified(spark, "/some/folder") == "file:/some/folder"
    assert qualified(spark, "file:///some/folder").startswith("file:/")


def test_spread_keeps_rows(spark):
    df = spark.range(100).coalesce(1)
    spread = spread_partitions(spark, df)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(100))
