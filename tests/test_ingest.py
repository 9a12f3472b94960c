"""Tests for the text feed readers and the output of the ingest jobs."""

import gzip
import logging

import pytest

from tests.helpers import assert_same_rows, recorded, write_tables
from wildgrid.plans import ingest, ingest_sql
from wildgrid.sources.feeds import (
    FEED_HEADERS,
    get_feed_glob,
    read_feed,
    materialise_feed,
)
from wildgrid.sources.tables import MissingDataError, read_folder


def write_text_feed(path, rows):
    with gzip.open(path, "wt", encoding="utf-8") as file:
        file.writelines("\t".join(field or "" for field in row) + "\n" for row in rows)


@pytest.fixture(scope="module")
def feeds_dir(duck, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    for feed, headers in FEED_HEADERS.items():
        table = duck.sql(f"SELECT COLUMNS(*)::VARCHAR FROM {feed}").df()
        header = [
            headers.get(name, name.upper().replace("_", " ")) for name in table.columns
        ]
        for state, rows in (
            table.groupby("state_code") if "state_code" in table else [("all", table)]
        ):
            write_text_feed(folder / f"{feed}_{state}.txt.gz", [header, *rows.values])
    return str(folder)


def test_ingest_logs_row_count_and_overwrites_output(
    spark, feeds_dir, duck, tmp_path, caplog
):
    pattern = get_feed_glob(feeds_dir, "occurrence_reports")
    ingest.occurrence_ingest(spark, pattern, str(tmp_path))
    with caplog.at_level(logging.INFO, "wildgrid"):
        valid_df = ingest.occurrence_ingest(spark, pattern, str(tmp_path))
    assert_same_rows(valid_df, duck.sql(ingest_sql.OCCURRENCE_INGEST))
    assert f"Kept {valid_df.count()} " in caplog.text


def test_zero_fill_from_text_files(spark, feeds_dir, duck, tmp_path):
    patterns = get_feed_glob(feeds_dir, "checklists"), get_feed_glob(
        feeds_dir, "sightings"
    )
    with recorded(spark) as event_log:
        zero_filled_df = ingest.checklist_zero_fill(spark, *patterns, str(tmp_path))
    stages = [
        str(event)
        for event in event_log
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    assert sum("Scan csv" in stage for stage in stages) == 2
    assert_same_rows(zero_filled_df, duck.sql(ingest_sql.CHECKLIST_ZERO_FILL))


def test_single_gzip_file_is_cleaned_by_multiple_tasks(spark, feeds_dir, tmp_path):
    pattern = get_feed_glob(feeds_dir, "occurrence_reports")
    with recorded(spark) as event_log:
        valid_df = ingest.occurrence_ingest(spark, pattern, str(tmp_path))
    *_, rows_per_task = filter(
        any, event_log.by_stage("Output Metrics", "Records Written")
    )
    assert sum(rows_per_task) == valid_df.count() > 3 * max(rows_per_task)


def test_gzip_file_is_repartitioned_without_buffering_rows(spark, tmp_path):
    rows = [
        FEED_HEADERS["sightings"].values(),
        *[("S1", "US-AZ", "Calypte anna", "1")] * 4000,
    ]
    write_text_feed(tmp_path / "sightings_AZ.txt.gz", rows)
    with recorded(spark) as event_log:
        feed_df = materialise_feed(
            spark, get_feed_glob(str(tmp_path), "sightings"), "sightings"
        )
    # Round-robin repartitioning would buffer each task's rows, because Spark sorts them first.
    assert "RoundRobinPartitioning" not in event_log.plans()
    max_rows_per_task = max(
        map(max, event_log.by_stage("Output Metrics", "Records Written"))
    )
    assert feed_df.count() == 4000 > 3 * max_rows_per_task


def test_feed_counts(spark, feeds_dir, duck):
    counts_df = ingest.checklist_feed_counts(spark, feeds_dir)
    assert_same_rows(counts_df, duck.sql(ingest_sql.CHECKLIST_FEED_COUNTS))


def get_reader_task_memory(event_log) -> set[int]:
    """Return the distinct peak execution memory values, in bytes, of tasks that scanned a feed."""
    stages = [event["Stage Info"] for event in event_log if "Stage Info" in event]
    scan_ids = {stage["Stage ID"] for stage in stages if "Scan csv" in str(stage)}
    tasks = [event for event in event_log if "Task Metrics" in event]
    return {
        t["Task Metrics"]["Peak Execution Memory"]
        for t in tasks
        if t["Stage ID"] in scan_ids
    }


@pytest.mark.parametrize("partitions", [8, 300])
def test_feed_count_scan_tasks_use_no_execution_memory(
    spark, setting, tmp_path, partitions
):
    setting("spark.sql.shuffle.partitions", partitions)
    # Synthetic test records.
    for feed in ("checklists", "sightings"):
        header = FEED_HEADERS[feed].values()
        rows = [
            (f"S{n % 1000}", "US-AZ", *["1"] * (len(header) - 2)) for n in range(4000)
        ]
        write_text_feed(tmp_path / f"{feed}_AZ.txt.gz", [header, *rows])
    with recorded(spark) as event_log:
        counts = ingest.checklist_feed_counts(spark, str(tmp_path)).collect()
    assert sorted(counts) == [
        (feed, "US-AZ", 4000, 1000) for feed in ("checklists", "sightings")
    ]
    assert get_reader_task_memory(event_log) == {0}


def test_gzip_file_is_not_buffered_with_many_shuffle_partitions(
    spark, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", 300)
    # Synthetic test records.
    rows = [(f"S{n}", "US-AZ", "Calypte anna", "1") for n in range(10)]
    write_text_feed(
        tmp_path / "sightings_AZ.txt.gz", [FEED_HEADERS["sightings"].values(), *rows]
    )
    with recorded(spark) as event_log:
        feed_df = materialise_feed(
            spark, get_feed_glob(str(tmp_path), "sightings"), "sightings"
        )
    assert sorted(feed_df.collect()) == rows
    assert get_reader_task_memory(event_log) == {0}


def test_quotes_and_backslashes_are_read_literally(spark, tmp_path):
    # Synthetic records with malformed quoting.
    rows = [
        ('"opens', "S1", "US-AZ", '"Calypte" anna', " 3 "),
        ("ends in \\", "S2", "US-AZ", '""', None),
        ('#closes"', "S3", "US-AZ", "\\N", "X"),
    ]
    header = ["COMMENTS", *FEED_HEADERS["sightings"].values()]
    write_text_feed(tmp_path / "sightings_AZ.txt.gz", [header, *rows])
    feed_df = read_feed(spark, get_feed_glob(str(tmp_path), "sightings"), "sightings")
    assert feed_df.collect() == [row[1:] for row in rows]


def test_read_feed_raises_on_missing_files_or_columns(spark, feeds_dir, tmp_path):
    with pytest.raises(MissingDataError, match="No sightings files"):
        read_feed(spark, get_feed_glob(str(tmp_path), "sightings"), "sightings")
    with pytest.raises(ValueError, match="SCIENTIFIC NAME"):
        read_feed(spark, get_feed_glob(feeds_dir, "checklists"), "sightings")


def test_read_folder_raises_without_data_files(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(MissingDataError, match="holds no data files"):
        read_folder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        ingest.validate_occurrence_interim,
        ingest.validate_zero_fill,
        ingest.validate_merged_occurrences,
    ],
)
def test_validation_raises_on_missing_table(job, spark, tiny_dir, tmp_path):
    with pytest.raises(MissingDataError, match="holds no data files"):
        job(spark, tiny_dir, str(tmp_path))


def test_validation_handles_empty_tables(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, checklists=[], sightings=[], occurrence_reports=[]
    )
    assert [
        row[2:]
        for row in ingest.validate_occurrence_interim(spark, tables_dir).collect()
    ] == [(0, 0, 0)] * 5
    assert ingest.validate_merged_occurrences(spark, tables_dir).collect() == [
        ("all", 0, 0, *[None] * 7)
    ]


def test_rejected_reports_are_quarantined_unchanged(spark, data_dir, duck, tmp_path):
    ingest.occurrence_reject_audit(spark, data_dir, str(tmp_path))
    outcomes_sql = f"SELECT DISTINCT record_id, modified_at, outcome FROM ({ingest_sql.REPORTS_WITH_OUTCOME})"
    rejected_sql = f"""FROM occurrence_reports JOIN ({outcomes_sql}) USING (record_id, modified_at)
        WHERE outcome != 'kept'"""
    assert_same_rows(
        read_folder(spark, f"{tmp_path}/quarantine/occurrence_reports"),
        duck.sql(rejected_sql),
    )


def test_species_table_is_overwritten_on_rerun(spark, tiny_dir, tmp_path):
    initial_count = ingest.target_species_table(spark, tiny_dir, str(tmp_path)).count()
    assert (
        ingest.target_species_table(spark, tiny_dir, str(tmp_path)).count()
        == initial_count
    )
    assert spark.table(ingest.SPECIES_TABLE).count() == initial_count > 0
