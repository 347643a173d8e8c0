"""Tests that compare each job's output with its reference SQL query."""

from __future__ import annotations

import re
from importlib import resources

import pytest

from tablefeed.__main__ import main
from tablefeed.catalog import PACKAGES, all_jobs
from tablefeed.plans.stages import write_working_table
from tablefeed.statements import load_sql
from tablefeed.tables import load
from tests.odd_tables import EdgeCaseTables
from tests.support import assert_matches, data_dir

JOBS = all_jobs()
JOBS_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for package in PACKAGES
    for path in (resources.files("tablefeed") / package / "sql").iterdir()
)
REQUEST_JOBS = [
    "source_options_check",
    "batch_generate",
    "microbatch_generate",
    "continuous_generate",
]
# The remaining source jobs depend only on the size of the input tables.
DATA_DRIVEN_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if JOBS[name].package != "sources" or name in REQUEST_JOBS
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def check(spark, capsys):
    """Run a job and assert that it matches the reference SQL and plans no Cartesian or nested loop join."""

    def check_job(name, tables_dir):
        job = JOBS[name]
        result_df = job.run(spark, tables_dir)
        assert_matches(result_df, load_sql(job.package, name), tables_dir)
        result_df.explain()
        assert not re.search("CartesianProduct|NestedLoopJoin", capsys.readouterr().out)

    return check_job


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_on_sample_tables(check, name):
    check(name, data_dir("sf0.001"))


@pytest.mark.parametrize("name", DATA_DRIVEN_JOBS)
def test_job_on_edge_case_tables_without_broadcast_joins_in_another_time_zone(
    check, configure, odd_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    check(name, odd_dir)


@pytest.fixture(scope="module")
def many_files_dir(spark, odd_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("many")
    for table_name in ("feeds", "feed_records"):
        write_working_table(
            load(spark, odd_dir, table_name).repartition(7),
            f"{tables_dir}/{table_name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", ["stream_two_sinks", "stream_contiguous_marks"])
def test_streaming_job_on_multi_file_tables(check, many_files_dir, name):
    check(name, many_files_dir)


def test_key_lookup_has_few_false_positive_files(spark):
    lookup_df = JOBS["sink_key_lookup"].run(spark, data_dir("sf0.01"))
    key_stats = (
        lookup_df.select("feed_id", "record_key", "holding_files", "candidate_files")
        .distinct()
        .collect()
    )
    false_positives = [row.candidate_files - row.holding_files for row in key_stats]
    assert (
        len(false_positives) == 20
        and min(false_positives) >= 0
        and sum(false_positives) <= 2
    )


def test_separate_writes_have_distinct_job_ids(spark):
    result_df = JOBS["batch_source_to_sink"].run(spark, data_dir("sf0.001"))
    writes = (
        result_df.select("write_mode", "job_id", "attempt_number").distinct().collect()
    )
    assert len(writes) == len({write.job_id for write in writes} - {None}) == 2
    assert {write.attempt_number for write in writes} == {0}


def test_restarted_stream_keeps_its_query_id(spark):
    result_df = JOBS["stream_table_to_sink"].run(spark, data_dir("sf0.001"))
    epochs = sorted(result_df.select("epoch_id", "job_id").distinct().collect())
    assert (
        epochs == [(epoch_id, epochs[0].job_id) for epoch_id in range(3)]
        and epochs[0].job_id
    )


@pytest.mark.parametrize(
    "name",
    [
        "batch_sink_commit",
        "sink_unreferenced_files",
        "stream_sink_epoch_commit",
        "stream_sink_text_lines",
        "stream_dedup_offsets",
        "continuous_trigger_once",
        "read_since_marks",
        "feed_file_index",
        "feed_stream_by_offset",
        "sink_change_feed",
        "sink_key_lookup",
        "sink_mixed_modes",
        "stream_state_rescale",
        "delivery_repair",
        "target_lineage",
    ],
)
def test_job_on_empty_tables(check, empty_dir, name):
    check(name, empty_dir)


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_writes_job_output(spark, folder):
    main(["run", "partition_high_water", data_dir("sf0.001"), "--output", folder])
    assert_matches(
        spark.read.parquet(folder),
        load_sql("operators", "partition_high_water"),
        data_dir("sf0.001"),
    )
