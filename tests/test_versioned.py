import shutil
import tempfile

from pagewright.streaming.versioned import append, attach, committed_batches, read_latest, upsert


def _rows(spark, rows):
    return spark.createDataFrame(rows, "doc string, page int, text string")


def test_upserts_tombstones_replays_and_snapshots(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys = ["doc"]
    seed = _rows(spark, [("s", 0, "seeded")])
    batches = [
        [("a", 0, "a0"), ("a", 1, "a1"), ("b", 0, "b0")],
        [("a", 0, "a0 new")],                       # a now has one page
        [],                                          # c replaced by nothing
        [("c", 0, "c0")],
    ]
    replaced = [None, None, ["c"], None]
    for i, rows in enumerate(batches):
        gone = spark.createDataFrame([(k,) for k in replaced[i]], "doc string") if replaced[i] else None
        for _ in range(2):  # a replayed batch leaves the same table
            upsert(spark, _rows(spark, rows), i, root, keys, replaced=gone, seed=seed, compact_every=2)
    got = sorted(tuple(r) for r in read_latest(spark, root, keys).collect())
    assert got == [("a", 0, "a0 new"), ("b", 0, "b0"), ("c", 0, "c0"), ("s", 0, "seeded")]
    before = sorted(tuple(r) for r in read_latest(spark, root, keys, before=2).collect())
    assert before == [("a", 0, "a0 new"), ("b", 0, "b0"), ("s", 0, "seeded")]
    assert committed_batches(spark, root) == [-1, 0, 1, 2, 3]


def test_the_list_of_commits_alone_tells_what_is_complete(spark, tmp_path):
    for i in range(3):
        upsert(spark, _rows(spark, [("a", i, "x")]), i, f"{tmp_path}/table", ["doc"])
    shutil.copytree(tmp_path / "table" / "commits", tmp_path / "other" / "commits")
    assert committed_batches(spark, f"{tmp_path}/other") == [0, 1, 2]
    _rows(spark, [("b", 0, "unfinished")]).write.parquet(f"{tmp_path}/table/batch.3.0")
    assert committed_batches(spark, f"{tmp_path}/table") == [0, 1, 2]


def test_snapshots_hold_no_appended_columns(spark, tmp_path):
    root, store = f"{tmp_path}/table", f"{tmp_path}/store"
    for i in range(5):
        rows = append(spark, _rows(spark, [("a", i, f"long text {i}"), (f"d{i}", 0, "other")]), i, store)
        upsert(spark, rows.drop("text"), i, root, ["doc"], compact_every=2)
    snapshots = list((tmp_path / "table").glob("snapshot.*"))
    assert len(snapshots) == 2
    assert all("text" not in spark.read.parquet(str(s)).columns for s in snapshots)
    got = {r.doc: r.text for r in attach(spark, read_latest(spark, root, ["doc"]), store, "text").collect()}
    assert got == {"a": "long text 4"} | {f"d{i}": "other" for i in range(5)}
    assert sum(spark.read.parquet(str(s)).count() for s in (tmp_path / "store").glob("rows.*")) == 10
