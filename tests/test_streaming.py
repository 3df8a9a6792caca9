"""Streams must end where the batch loads end, whatever the split into micro-batches."""

import pytest
from pyspark.sql import functions as F

from hireflow.operators.unify import DataCheckFailed
from hireflow.plans import activity, ingest
from hireflow.schemas import TABLES
from hireflow.sources import responses as R
from hireflow.streaming import jobs


def _land(spark, tables_dir, folder, groups):
    """Write api_responses into one file per group of run ids, in the given order,
    so each file becomes one micro-batch."""
    resp = spark.read.parquet(f"{tables_dir}/api_responses.parquet")
    for i, runs in enumerate(groups):
        part = resp.where(F.col("run_id").isin(runs))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")


def _groups(spark, tables_dir, n=3, late=True):
    runs = sorted(r.run_id for r in spark.read.parquet(f"{tables_dir}/api_responses.parquet")
                  .select("run_id").distinct().collect())
    groups = [runs[i::n] if late else runs[i * len(runs) // n:(i + 1) * len(runs) // n] for i in range(n)]
    return [g for g in groups if g]


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


CASES = [
    (jobs.stream_search_upsert, ingest.search_upsert, "search_postings"),
    (jobs.stream_feed_new_postings, ingest.feed_new_postings, "feed_postings"),
    (jobs.stream_paged_new_postings, ingest.paged_new_postings, "paged_postings"),
    (jobs.stream_search_strict_append, ingest.search_strict_append, "search_postings"),
]


@pytest.mark.parametrize("late", [False, True])
@pytest.mark.parametrize("stream,load,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, data_root, scratch, stream, load, table, late):
    d = f"{data_root}/sf0.01"
    landing = f"{scratch}/landing"
    _land(spark, d, landing, _groups(spark, d, 3, late))
    got = stream(spark, d, state_dir=f"{scratch}/state", source_path=landing, max_files_per_trigger=1)
    expected = load(spark.read.parquet(f"{d}/api_responses.parquet"), spark.read.parquet(f"{d}/{table}.parquet")).table
    if table == "paged_postings":
        got, expected = got.drop("id"), expected.drop("id")
    assert _bag(got) == _bag(expected)


def test_stream_restarts_without_loading_twice(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    groups = _groups(spark, d, 2, late=False)
    _land(spark, d, landing, groups[:1])
    jobs.stream_feed_new_postings(spark, d, state_dir=state, source_path=landing)
    _land(spark, d, landing, groups)
    got = jobs.stream_feed_new_postings(spark, d, state_dir=state, source_path=landing)
    expected = ingest.feed_new_postings(spark.read.parquet(f"{d}/api_responses.parquet"),
                                        spark.read.parquet(f"{d}/feed_postings.parquet")).table
    assert _bag(got) == _bag(expected)


def test_top_up_stream_adds_smallest_id_per_new_url(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    paged = spark.read.parquet(f"{d}/paged_postings.parquet")
    landing = f"{scratch}/paged"
    ids = sorted(r.id for r in paged.select("id").collect())
    for i, chunk in enumerate([ids[2::3], ids[0::3], ids[1::3]]):
        paged.where(F.col("id").isin(chunk)).coalesce(1).write.parquet(f"{landing}/batch={i}")
    got = jobs.stream_unified_top_up(spark, d, state_dir=f"{scratch}/state", source_path=landing,
                                     max_files_per_trigger=1)
    unified = spark.read.parquet(f"{d}/unified_postings.parquet")
    new = paged.join(unified.select("url").where("url is not null"), "url", "left_anti")
    smallest = new.groupBy("url").agg(F.min("id").alias("id")).join(new, ["url", "id"])
    from hireflow.operators.unify import align_unified, conform_paged
    expected = align_unified(unified).unionByName(conform_paged(smallest))
    assert _bag(got) == _bag(expected)


def test_activity_stream_writes_each_run_once(spark, data_root, scratch):
    d = f"{data_root}/sf0.1"
    landing = f"{scratch}/landing"
    groups = _groups(spark, d, 3, late=True)
    _land(spark, d, landing, groups)
    log_dir = f"{scratch}/log"
    got = jobs.stream_activity_log(spark, d, state_dir=f"{scratch}/state", source_path=landing,
                                   log_dir=log_dir, max_files_per_trigger=1)
    expected = activity.activity_lines(spark.read.parquet(f"{d}/api_responses.parquet"))
    assert _bag(got) == _bag(expected)
    lines = sorted(r.line for r in activity.read_activity_log(spark, log_dir).collect())
    assert lines == sorted(r.line for r in expected.collect())


def test_replayed_micro_batch_changes_nothing(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    resp = spark.read.parquet(f"{d}/api_responses.parquet")
    stored = spark.read.parquet(f"{d}/feed_postings.parquet")
    batches = jobs.Batches(spark, f"{scratch}/state")
    stream = jobs.FeedLoad(batches, stored, R.feed_rows, ingest.insert_feed_rows)
    runs = sorted(r.run_id for r in resp.where("source = 'feed'").select("run_id").distinct().collect())
    first, second = resp.where(F.col("run_id").isin(runs[:1])), resp.where(F.col("run_id").isin(runs[1:]))
    stream.apply(first, 0)
    before = _bag(stream.load().table)
    stream.apply(first, 0)  # replay after the end of the micro-batch
    assert _bag(stream.load().table) == before
    # A micro-batch that failed after it had written some of its rows is redone.
    batches.write(R.feed_rows(second).limit(3), "rows", 1)
    stream.apply(second, 1)
    stream.apply(second, 1)
    expected = ingest.feed_new_postings(resp, stored).table
    assert _bag(stream.load().table) == _bag(expected)
    # Records that can't be inserted any more keep their key and place only.
    rows = spark.read.parquet(f"{scratch}/state/rows").join(stored.select("id"), "id", "left_semi")
    assert rows.count() and rows.where("title IS NOT NULL OR url IS NOT NULL").isEmpty()


def test_top_up_stream_fails_only_on_rows_it_adds(spark, scratch):
    def stream(*rows):
        folder = f"{scratch}/{'-'.join(f'{number}{salary}' for number, salary in rows)}"
        spark.createDataFrame([], TABLES["unified_postings"]).write.parquet(f"{folder}/unified_postings.parquet")
        for i, (number, salary) in enumerate(rows):  # made up for the test
            row = (number, f"s{number}", "c", "t", None, None, None, None, None, None, "same url", None, salary)
            spark.createDataFrame([row], TABLES["paged_postings"]).coalesce(1).write.parquet(f"{folder}/landing/batch={i}")
        return jobs.stream_unified_top_up(spark, folder, f"{folder}/state", f"{folder}/landing", max_files_per_trigger=1)

    assert [r.salary for r in stream((1, "5"), (2, "50k")).collect()] == [r.salary for r in stream((2, "50k"), (1, "5")).collect()] == [5.0]
    with pytest.raises(DataCheckFailed):
        stream((2, "5"), (1, "50k"))
