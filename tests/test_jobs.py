"""End-to-end jobs on small landing trees built by the tests themselves.

All click records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrends.plans import landing
from clicktrends.plans import incremental, jobs
from clicktrends.plans.ingest import MissingFieldError, file_id_counts, ingest_click_logs, load_validated_tree
from clicktrends.plans.report import top_publishers_report
from clicktrends.sources.clean_table import read_clean, write_clean
from clicktrends.sources.records import number_lines, read_lines
from clicktrends.sources.report_csv import read_report_csv, write_report_csv

# A small landing tree: folder/file -> lines (made up for the test).
TREE = {
    "20/10/a-2024-05-20-10-15-42.json": [
        '{"click_id":1,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-101","country":"xx"}}',
        '{"click_id":2,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-101-promo"}}',
        '{"click_id":3,"ip_geo":{"country":"DE"},"query":{"publisher_id":"VA-101"}}',
        '{"click_id":4,"ip_geo":null,"query":{"publisher_id":"partner-9","country":"yy"}}',
        "{broken",
    ],
    "20/23/b-2024-05-20-23-59-59.json": [
        '{"click_id":5,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-101"}}',
        '{"click_id":6,"ip_geo":{"country":"FR"},"query":{}}',
        "   ",
    ],
    "21/00/c-2024-05-21-00-00-05.json": [
        '{"click_id":7,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-1019"}}',
        '{"click_id":8,"ip_geo":{"country":"IN"},"query":{"publisher_id":"abc"}}',
    ],
    "21/00/undated.json": ['{"click_id":9,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-101"}}'],
}

CLEAN = [
    ("", dt.datetime(2024, 5, 20, 10, 15), "a-2024-05-20-10-15-42.json", 1, "20/10", dt.date(2024, 5, 20)),
    ("VA-101", dt.datetime(2024, 5, 20, 10, 15), "a-2024-05-20-10-15-42.json", 1, "20/10", dt.date(2024, 5, 20)),
    ("null", dt.datetime(2024, 5, 20, 10, 15), "a-2024-05-20-10-15-42.json", 1, "20/10", dt.date(2024, 5, 20)),
    ("va-101", dt.datetime(2024, 5, 20, 10, 15), "a-2024-05-20-10-15-42.json", 2, "20/10", dt.date(2024, 5, 20)),
    ("null", dt.datetime(2024, 5, 20, 23, 59), "b-2024-05-20-23-59-59.json", 1, "20/23", dt.date(2024, 5, 20)),
    ("va-101", dt.datetime(2024, 5, 20, 23, 59), "b-2024-05-20-23-59-59.json", 1, "20/23", dt.date(2024, 5, 20)),
    ("abc", dt.datetime(2024, 5, 21, 0, 0), "c-2024-05-21-00-00-05.json", 1, "21/00", dt.date(2024, 5, 21)),
    ("va-101", dt.datetime(2024, 5, 21, 0, 0), "c-2024-05-21-00-00-05.json", 1, "21/00", dt.date(2024, 5, 21)),
    ("va-101", None, "undated.json", 1, "21/00", None),
]

REPORT_K2 = [
    ("null", dt.date(2024, 5, 20), 2),
    ("va-101", None, 1),
    ("va-101", dt.date(2024, 5, 20), 3),
    ("va-101", dt.date(2024, 5, 21), 1),
]


def write_tree(tree: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, lines in tree.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return root


def new_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="out-"), "t")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_and_report_match_worked_example(spark):
    root, out = write_tree(TREE), new_dir()
    ingest_click_logs(spark, root, out)
    assert rows(read_clean(spark, out)) == sorted(CLEAN, key=str)
    report = top_publishers_report(read_clean(spark, out), k=2)
    assert [tuple(r) for r in report.collect()] == REPORT_K2
    assert os.path.isdir(os.path.join(out, "click_date=__HIVE_DEFAULT_PARTITION__"))


def test_total_clicks_equal_non_blank_lines(spark):
    root, out = write_tree(TREE), new_dir()
    ingest_click_logs(spark, root, out)
    expected = sum(1 for lines in TREE.values() for line in lines if line.strip())
    assert read_clean(spark, out).agg(F.sum("total_clicks")).first()[0] == expected


def test_top_level_id_in_one_folder_wins_only_there(spark):
    tree = dict(TREE)
    tree["22/05/d-2024-05-22-05-00-00.json"] = [
        '{"click_id":10,"publisher_id":417,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-999"}}',
        '{"click_id":11,"publisher_id":null,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-998"}}',
    ]
    root, out = write_tree(tree), new_dir()
    ingest_click_logs(spark, root, out)
    got = {(r.source_dir, r.publisher_id): r.total_clicks for r in read_clean(spark, out).collect()}
    assert got[("22/05", "417")] == 1 and got[("22/05", "null")] == 1
    assert got[("20/10", "va-101")] == 2


@pytest.mark.parametrize("line", [
    '{"click_id":1,"query":{"publisher_id":"va-1"}}',
    '{"click_id":1,"ip_geo":{"country":"US"}}',
    '{"click_id":1,"ip_geo":{"country":"US"},"query":{"ad_id":"x"}}',
])
def test_ingest_fails_before_writing(spark, line):
    root, out = write_tree({"01/00/x-2024-05-01-00-00-00.json": [line]}), new_dir()
    with pytest.raises(MissingFieldError):
        ingest_click_logs(spark, root, out)
    assert not os.path.exists(out)


def test_append_doubles_and_rerun_rebuilds(spark):
    root, out = write_tree(TREE), new_dir()
    ingest_click_logs(spark, root, out, mode="append")
    ingest_click_logs(spark, root, out, mode="append")
    assert read_clean(spark, out).agg(F.sum("total_clicks")).first()[0] == 20
    run_dir = new_dir()
    first = rows(jobs.run(spark, root, run_dir, k=2, unit=1))
    second = rows(jobs.run(spark, root, run_dir, k=2, unit=1))
    assert first == second
    assert read_clean(spark, f"{run_dir}/clean").agg(F.sum("total_clicks")).first()[0] == 10
    csv_files = [f for f in os.listdir(f"{run_dir}/report_csv") if f.startswith("part-")]
    assert len(csv_files) == 1


def test_report_csv_round_trip_keeps_odd_ids(spark):
    data = [("", None, 1), ("null", dt.date(2024, 5, 20), 2), ('a,"b" c', dt.date(2024, 5, 21), 3),
            (" va-1 ", dt.date(2024, 5, 21), 4), ("VA-1", dt.date(2024, 5, 22), 5)]
    report = spark.createDataFrame(data, "publisher_id string, click_date date, total_clicks bigint")
    out = new_dir()
    write_report_csv(report, out)
    write_report_csv(report, out)
    back = read_report_csv(spark, out)
    assert [tuple(r) for r in back.collect()] == sorted(data, key=lambda r: (r[0], r[1] or dt.date.min))
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_clean_table_round_trip_keeps_null_day(spark):
    df = spark.createDataFrame(CLEAN, "publisher_id string, file_ts timestamp_ntz, file_name string, "
                                      "total_clicks bigint, source_dir string, click_date date")
    out = new_dir()
    write_clean(df, out, mode="overwrite")
    back = read_clean(spark, out)
    assert back.schema == df.schema
    assert rows(back) == sorted(CLEAN, key=str)


def test_line_numbers_survive_split_files(spark):
    lines = [json.dumps({"click_id": i, "pad": "x" * (i % 50)}) for i in range(4000)]
    root = write_tree({"01/00/big-2024-05-01-00-00-00.json": lines, "01/01/small.json": lines[:3]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = number_lines(read_lines(spark, root))
        got = {(r.file_path, r.line_no): r.line for r in numbered.collect()}
        assert read_lines(spark, root).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 4003
    assert all(got[("01/00/big-2024-05-01-00-00-00.json", i + 1)] == lines[i] for i in range(4000))
    assert got[("01/01/small.json", 3)] == lines[2]


def test_incremental_stop_and_resume_counts_each_object_once(spark):
    root, out = write_tree(TREE), new_dir()
    arrivals = [(p, dt.datetime(2024, 5, 22, i), f"etag{i}", 1) for i, p in enumerate(sorted(TREE))]
    arrivals.append((sorted(TREE)[0], dt.datetime(2024, 5, 23), "etag-again", 1))
    listing = spark.createDataFrame(arrivals, "file_path string, arrived_at timestamp_ntz, etag string, size_bytes bigint")
    assert incremental.ingest_increment(spark, listing, root, out, until=dt.datetime(2024, 5, 22, 1)) == 2
    planned = incremental.plan_increment(spark, listing, out, until=dt.datetime(2024, 5, 22, 2)).collect()
    incremental.write_increment(spark, planned, root, out)  # stopped before the commit
    assert read_clean(spark, out).agg(F.sum("total_clicks")).first()[0] == 7
    assert incremental.ingest_increment(spark, listing, root, out) == 2
    assert incremental.ingest_increment(spark, listing, root, out) == 0
    assert rows(read_clean(spark, out)) == sorted(CLEAN, key=str)
    assert incremental.ingest_increment(spark, listing, root, out, redeliveries="replace") == 1
    assert rows(read_clean(spark, out)) == sorted(CLEAN, key=str)


def _files_of(path: str) -> dict[str, float]:
    out = {}
    for base, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(base, f)
                out[os.path.relpath(full, path)] = os.path.getmtime(full)
    return out


def test_reload_days_replaces_only_reloaded_days(spark):
    root, out = write_tree(TREE), new_dir()
    other = [("va-900", dt.datetime(2024, 4, 2, 3, 4), "old.json", 7, "02/03", dt.date(2024, 4, 2)),
             ("va-901", None, "old-undated.json", 3, "02/03", None)]
    schema = ("publisher_id string, file_ts timestamp_ntz, file_name string, total_clicks bigint, "
              "source_dir string, click_date date")
    write_clean(spark.createDataFrame(other, schema), out, mode="overwrite")
    ingest_click_logs(spark, root, out, mode="append")
    ingest_click_logs(spark, root, out, mode="append")
    april = {k: v for k, v in _files_of(out).items() if k.startswith("click_date=2024-04-02")}
    incremental.reload_days(spark, root, out)
    assert rows(read_clean(spark, out)) == sorted(CLEAN + other, key=str)
    after = _files_of(out)
    assert all(after.get(k) == v for k, v in april.items())


def test_backfill_replaces_only_its_folders(spark):
    root, out = write_tree(TREE), new_dir()
    ingest_click_logs(spark, root, out)
    stale = [("va-777", dt.datetime(2024, 5, 20, 10, 15), "gone.json", 9, "20/10", dt.date(2024, 5, 20), "20/10"),
             ("va-778", dt.datetime(2024, 5, 3, 0, 0), "alone.json", 9, "20/10", dt.date(2024, 5, 3), "20/10")]
    schema = ("publisher_id string, file_ts timestamp_ntz, file_name string, total_clicks bigint, "
              "source_dir string, click_date date, folder_path string")
    write_clean(spark.createDataFrame(stale, schema), out, mode="append")
    incremental.backfill_folders(spark, root, "20", "20", out)
    assert rows(read_clean(spark, out)) == sorted(CLEAN, key=str)


def test_repair_keeps_one_of_equal_rows_and_survives_a_stop(spark):
    root, out = write_tree(TREE), new_dir()
    ingest_click_logs(spark, root, out)
    once = spark.createDataFrame([("va-5", None, "x.json", 1, "01/00", dt.date(2024, 4, 1))], read_clean(spark, out).schema)
    write_clean(once, out)
    april = {k: v for k, v in _files_of(out).items() if k.startswith("click_date=2024-04-01")}
    ingest_click_logs(spark, root, out, mode="append")
    prepared = incremental.prepare_repair(spark, out)
    # Stopped while days were being replaced: one of them is gone, made up for this test.
    incremental.replace_days(read_clean(spark, out).limit(0), out, [dt.date(2024, 5, 20)])
    assert prepared and incremental.repair_doubled_loads(spark, out) == 1
    assert rows(read_clean(spark, out)) == sorted(CLEAN + [tuple(once.first())], key=str)
    assert incremental.repair_doubled_loads(spark, out) == 0
    assert {k: v for k, v in _files_of(out).items() if k.startswith("click_date=2024-04-01")} == april


def test_months_with_equal_day_folders_stay_apart(spark):
    june = '{"publisher_id":"VA-606","ip_geo":null,"query":{}}'
    tree = {f"2024/05/{path}": lines for path, lines in TREE.items()}
    tree["2024/06/20/10/a-2024-05-20-10-15-42.json"] = [june]  # the same file name, day and hour
    root, out, batches = write_tree(tree), new_dir(), new_dir()
    ingest_click_logs(spark, root, out)
    expected = rows(read_clean(spark, out))
    assert expected == sorted(CLEAN + [("VA-606", *CLEAN[0][1:3], 1, *CLEAN[0][4:])], key=str)
    incremental.backfill_folders(spark, root, "20", "21", out, month="2024/06")
    assert rows(read_clean(spark, out)) == expected
    listing = spark.createDataFrame([(p, dt.datetime(2024, 7, i + 1), "e", 1) for i, p in enumerate(sorted(tree))],
                                    "file_path string, arrived_at timestamp_ntz, etag string, size_bytes bigint")
    assert incremental.ingest_increment(spark, listing, root, batches, batch_objects=3) == 5
    assert rows(read_clean(spark, batches)) == expected


def test_a_batch_stopped_before_the_first_commit_is_not_read(spark):
    root, out = write_tree(TREE), new_dir()
    incremental.write_increment(spark, [{"file_path": p, "etag": "e"} for p in TREE], root, out)
    assert read_clean(spark, out).count() == 0


def test_tree_load_refuses_days_without_a_needed_field(spark):
    # Made-up records: June's 20th has one hour without query; null values are enough elsewhere.
    tree = {"2024/05/" + path: lines for path, lines in TREE.items()} | {
        "2024/06/20/10/a.json": ['{"publisher_id":"VA-606","ip_geo":null,"query":null}'],
        "2024/06/20/11/b.json": ['{"publisher_id":"VA-606","ip_geo":{"query":1}}', '{"query":{}} {"query":{}}'],
        "2024/06/21/00/c.json": ['{"publisher_id":null,"ip_geo":null,"query":null}'],
        "2024/06/22/00/d.json": ['{"publisher_id":null,"ip_geo":null,"query":null}'], "2024/06/22/01/blank.json": [" "]}
    out, refused = new_dir(), new_dir()
    load_validated_tree(spark, write_tree(tree), out, refused)
    every = ["ip_geo", "query", "publisher_id"]
    assert rows(spark.read.parquet(refused)) == [("2024/06/20", "2024/06/20/11", ["query"]), ("2024/06/22", "2024/06/22/01", every)]
    got = {(r.folder_path, r.publisher_id): r.total_clicks for r in read_clean(spark, out, with_folder=True).collect()}
    assert got[("2024/06/21/00", "null")] == 1 and got[("2024/05/20/10", "va-101")] == 2
    assert not [key for key in got if key[0].startswith(("2024/06/20", "2024/06/22"))]


def most_tasks(spark, group: str) -> int:
    """The tasks of the largest stage among the jobs of a group."""
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(status.getStageInfo, stages) if info)


def test_long_lists_of_files_are_looked_up_by_few_tasks(spark):
    most = 4 * spark.sparkContext.defaultParallelism
    tree = {f"01/00/{i}.json": ["{}"] for i in range(most + 40)}
    root = write_tree(tree)
    spark.sparkContext.setJobGroup("long-list", "list files")
    try:
        lines = read_lines(spark, [f"{root}/{name}" for name in tree])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert most_tasks(spark, "long-list") <= most
    assert lines.count() == len(tree)


def test_file_counts_are_stored_with_their_lineage(spark):
    counts = file_id_counts(spark, write_tree(TREE))
    assert {"folder", "source_dir", "file_name"} <= set(counts.columns)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "url_decode" not in plan


def test_incremental_equals_full_ingest_when_a_folder_changes_place(spark):
    tree = dict(TREE)
    tree["22/05/e-2024-05-22-05-00-00.json"] = [
        '{"click_id":20,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-555"}}',
        '{"click_id":21,"ip_geo":{"country":"US"},"query":{"publisher_id":"va-555"}}',
    ]
    tree["22/05/f-2024-05-22-05-30-00.json"] = [
        '{"click_id":22,"publisher_id":"VA-777","ip_geo":{"country":"US"},"query":{}}',
    ]
    root, full, inc = write_tree(tree), new_dir(), new_dir()
    ingest_click_logs(spark, root, full)
    order = sorted(p for p in tree if not p.startswith("22/05/f")) + ["22/05/f-2024-05-22-05-30-00.json"]
    arrivals = [(p, dt.datetime(2024, 5, 23, i), f"e{i}", 1) for i, p in enumerate(order)]
    listing = spark.createDataFrame(arrivals, "file_path string, arrived_at timestamp_ntz, etag string, size_bytes bigint")
    assert incremental.ingest_increment(spark, listing, root, inc, until=dt.datetime(2024, 5, 23, 4)) == 5
    before = {(r.file_name, r.publisher_id) for r in read_clean(spark, inc).collect()}
    assert ("e-2024-05-22-05-00-00.json", "va-555") in before
    assert incremental.ingest_increment(spark, listing, root, inc) == 1
    after = rows(read_clean(spark, inc))
    assert after == rows(read_clean(spark, full))
    assert ("e-2024-05-22-05-00-00.json", "null") in {(r[2], r[0]) for r in after}


def test_catalog_upsert_is_idempotent_and_takes_later_deliveries(spark):
    from clicktrends.plans import listing
    schema = "file_path string, arrived_at timestamp_ntz, size_bytes bigint, etag string"
    first = spark.createDataFrame([
        ("click_log/2024/05/20/10/a.json", dt.datetime(2024, 5, 20, 10, 20), 100, "e1"),
        ("click_log/2024/05/20/10/a.json", dt.datetime(2024, 5, 20, 10, 20), 100, "e1"),
        ("click_log/2024/05/21/00/b.json", dt.datetime(2024, 5, 21, 0, 5), 0, "e2"),
    ], schema)
    later = spark.createDataFrame([("click_log/2024/05/20/10/a.json", dt.datetime(2024, 5, 22, 9, 0), 100, "e3")], schema)
    path = new_dir()
    listing.upsert_listing(spark, path, first)
    once = rows(listing.read_catalog(spark, path))
    listing.upsert_listing(spark, path, first)
    assert rows(listing.read_catalog(spark, path)) == once
    day21 = _files_of(path)
    listing.upsert_listing(spark, path, later)
    got = {r.file_path: r for r in listing.read_catalog(spark, path).collect()}
    a = got["click_log/2024/05/20/10/a.json"]
    assert (a.first_arrival, a.last_arrival, a.etag, a.deliveries) == (
        dt.datetime(2024, 5, 20, 10, 20), dt.datetime(2024, 5, 22, 9, 0), "e3", 2)
    assert got["click_log/2024/05/21/00/b.json"].deliveries == 1
    assert {k: v for k, v in _files_of(path).items() if "day_folder=21" in k} == \
        {k: v for k, v in day21.items() if "day_folder=21" in k}
    listing.upsert_listing(spark, path, first)  # an old batch merged again
    assert {r.file_path: r.deliveries for r in listing.read_catalog(spark, path).collect()} == {
        "click_log/2024/05/20/10/a.json": 2, "click_log/2024/05/21/00/b.json": 1}


def one_line(spark, *records):
    return spark.createDataFrame(
        [(f"click_log/{folder}/x-{i}-2024-05-20-10-00-00.json", i, line) for i, (folder, line) in enumerate(records)],
        "file_path string, line_no int, line string")


def test_folders_of_two_months_keep_their_own_id_place(spark):
    lines = one_line(spark, ("2024/05/20/10", '{"publisher_id": "va-111", "ip_geo": null, "query": {"publisher_id": "va-222"}}'),
                     ("2024/06/20/10", '{"ip_geo": null, "query": {"publisher_id": "va-333"}}'))
    assert {r.publisher_id for r in landing.clean_rows_from_lines(lines).collect()} == {"va-111", "va-333"}


def test_only_lines_of_exactly_one_object_are_records(spark):
    # Deliberately corrupted records, made up for this test.
    bad = ['{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": "x\ty"}', '{"a": 1} trailing', "null", "[]", "5", '{"a": 1']
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}} ', '{}', '{"ts": {"odd": 1}}', '{"ts": 5, "ts": 6}']
    lines = one_line(spark, *(("2024/05/01/00", line) for line in bad + good))
    assert {r.line for r in landing.quarantine_lines(lines).collect()} == set(bad)
    assert {r.publisher_id: r.total_clicks for r in landing.clean_rows_from_lines(lines.where("line_no = 0")).collect()} == {"null": 1}


def test_catalog_tells_decimals_without_a_rest_from_integers(spark):
    lines = one_line(spark, ("2024/05/01/00", '{"lat": 52.0, "n": 52, "list": [1.0], "text": "52.0"}'))
    kinds = {r.field_path: r.kind for r in landing.inferred_field_catalog(lines).collect()}
    assert kinds == {"lat": "decimal", "n": "integer", "list": "array", "text": "text"}
