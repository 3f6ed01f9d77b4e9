from datetime import date, datetime

import pytest

from civicframe.sources.tables import SCHEMAS
from civicframe.streaming.crime_facts import CrimeFactStream
from civicframe.streaming.delivery_sessions import DeliverySessionStream
from civicframe.streaming.fetch_health import FetchHealthStream, compute_window_health
from civicframe.streaming.inbox import run_available_now, read_inbox
from civicframe.streaming.waste_totals import WasteTotalStream, build_id_range_filter
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.data import DataFolder
from tests.support.samples import (
    COMMUNES,
    make_waste_record_row,
    make_crime_report_row,
    timestamp_at_minute,
    report,
)
from tests.support.stops import stop_after_commit, stop_before_commit


@pytest.fixture(params=[stop_before_commit, stop_after_commit])
def run(request, spark, tmp_path):
    """Return a helper that streams two micro-batches, injects a failure in the second, and restarts the job."""

    def run_with_failure(job_class, table_name, first_batch, second_batch):
        def run_job():
            job = job_class(spark, str(tmp_path / "job"))
            run_available_now(
                job.writer(read_inbox(spark, str(tmp_path / "inbox"), table_name))
            )
            return job

        DataFolder(tmp_path / "inbox/1").put(**{table_name: first_batch})
        run_job()
        DataFolder(tmp_path / "inbox/2").put(**{table_name: second_batch})
        with request.param():
            run_job()
        return run_job()

    return run_with_failure


def test_newer_report_replaces_all_facts_for_key(run):
    def make_html(*rows):
        return report(*rows, header=["Enero"])

    first_batch = [
        make_crime_report_row(1, make_html(("Hurtos", 1), ("Riña", 1)), 1),
        make_crime_report_row(5, make_html(("Hurtos", 5)), 2),
        make_crime_report_row(7, make_html(("Incivilidades", 0)), 3),
    ]
    late_or_failed = [
        make_crime_report_row(4, make_html(("Hurtos", 4)), 2),
        make_crime_report_row(6, make_html(("Hurtos", 6)), 3),
        make_crime_report_row(9, None, 1),
    ]
    job = run(
        CrimeFactStream,
        "crime_reports",
        first_batch,
        [
            make_crime_report_row(2, make_html(("Hurtos", 2)), 1),
            *late_or_failed,
            *first_batch,
        ],
    )
    assert_rows_equal(
        job.read(),
        [
            (1, 2022, 2, date(2022, 1, 1), "Hurtos", 2.0),
            (2, 2022, 5, date(2022, 1, 1), "Hurtos", 5.0),
        ],
    )


def test_late_fetches_count_in_event_time_windows_without_duplicates(run):
    first_batch = [
        make_crime_report_row(1, None, at=600),
        make_crime_report_row(2, report(("Hurtos", 1)), at=15),
    ]
    job = run(
        FetchHealthStream,
        "crime_reports",
        first_batch,
        [*first_batch, make_crime_report_row(3, "", at=14)],
    )
    earlier_windows = [
        (-45, 1, 0, 1, True),
        *((start, 2, 0, 1, False) for start in (-30, -15, 0)),
        (15, 1, 0, 0, False),
    ]
    later_windows = [(start, 1, 1, 0, True) for start in (555, 570, 585, 600)]
    assert_rows_equal(
        job.read(),
        [
            (timestamp_at_minute(start), *counts)
            for start, *counts in earlier_windows + later_windows
        ],
    )


def test_late_row_merges_two_sessions(run):
    first_batch = [
        make_waste_record_row(1, 0),
        make_waste_record_row(2, 60, "s/i"),
        make_waste_record_row(3, 90.01),
        make_waste_record_row(4, 0, code="x"),
    ]
    job = run(
        DeliverySessionStream,
        "waste_records",
        first_batch,
        [*first_batch, make_waste_record_row(1, 30, code="13902.0")],
    )
    assert_rows_equal(
        job.read(),
        [
            (13902, timestamp_at_minute(0), timestamp_at_minute(60), 3, 1),
            (13902, timestamp_at_minute(90.01), timestamp_at_minute(90.01), 1, 0),
        ],
    )


def test_correction_fully_retracts_previous_version(spark, run):
    first_batch = [
        make_waste_record_row(1, 0, "0,1"),
        make_waste_record_row(2, 0, "1e15"),
        make_waste_record_row(3, 0, "1e300"),
        make_waste_record_row(4, 5, "2", code="5602"),
    ]
    first_batch += [
        make_waste_record_row(5, 0, code="13502"),
        make_waste_record_row(6, 0, code="1"),
    ]
    corrections = [
        make_waste_record_row(2, 1, "3", code="5602"),
        make_waste_record_row(3, 1, "1e200", treatment="x"),
        make_waste_record_row(5, 1, "-1"),
    ]
    job = run(
        WasteTotalStream,
        "waste_records",
        first_batch,
        [*corrections, make_waste_record_row(4, 0, "99"), *first_batch],
    )
    expected = [
        (13902, "Valorización", "Buin", 1, 0.1),
        (13902, "Eliminación", "Buin", 1, 1e200),
        (5602, "Valorización", "Algarrobo", 2, 5.0),
    ]
    assert_rows_equal(
        job.read(spark.createDataFrame(COMMUNES * 2, SCHEMAS["communes"])).drop("anio"),
        expected,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a new streaming job with one micro-batch per list of rows."""

    def process_batches(job_class, table_name, *batches):
        job = job_class(spark, str(tmp_path / "job"))
        for batch_id, batch in enumerate(batches):
            DataFolder(tmp_path / f"inbox/{batch_id}").put(**{table_name: batch})
            run_available_now(
                job.writer(read_inbox(spark, str(tmp_path / "inbox"), table_name))
            )
        return job

    return process_batches


@pytest.mark.parametrize(
    "batches",
    [[[0, 1, 2, 3]], [[0, 1], [2], [3]], [[1], [0, 3], [2]], [[3, 2], [1, 0]]],
)
def test_totals_are_independent_of_batching_with_extreme_amounts(
    spark, deliver, batches
):
    rows = [
        make_waste_record_row(1, 0, "1,1E+17"),
        make_waste_record_row(2, 0, "3,3E+30"),
        make_waste_record_row(1, 1, "1"),
        make_waste_record_row(2, 1, "2"),
    ]
    job = deliver(
        WasteTotalStream,
        "waste_records",
        *[[rows[i] for i in batch] for batch in batches],
    )
    totals_df = job.read(spark.createDataFrame(COMMUNES, SCHEMAS["communes"]))
    assert collect_rows(totals_df.select("n_records", "toneladas")) == [(2, 3.0)]


def test_single_old_correction_does_not_widen_id_range_filter(spark):
    batch_df = spark.createDataFrame([(7,), (99_990,), (99_999,)], "record_id bigint")
    assert (
        spark.range(100_000)
        .toDF("record_id")
        .filter(build_id_range_filter(batch_df))
        .count()
        == 11
    )


@pytest.mark.parametrize(
    ("job_class", "part"),
    [
        (CrimeFactStream, "reports"),
        (DeliverySessionStream, "slots"),
        (WasteTotalStream, "adjustments"),
    ],
)
def test_batch_writes_only_affected_commune(spark, deliver, tmp_path, job_class, part):
    def make_yearly_rows(code):
        if job_class is CrimeFactStream:
            return [
                make_crime_report_row(
                    10 * code + year_offset,
                    report(("Hurtos", 1, 2)),
                    code,
                    2020 + year_offset,
                )
                for year_offset in range(3)
            ]
        return [
            make_waste_record_row(
                10 * code + year_offset,
                year_offset * 600_000,
                code=str(code),
                year=f"202{year_offset}",
            )
            for year_offset in range(3)
        ]

    table_name = "crime_reports" if job_class is CrimeFactStream else "waste_records"
    deliver(
        job_class,
        table_name,
        make_yearly_rows(1) + make_yearly_rows(2),
        make_yearly_rows(3),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/job/{part}/load=2").select("cut_comuna"),
        [(3,)] * 3,
    )


def test_windows_ignore_dst_transitions_in_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    dst_gap_timestamp = datetime(2024, 9, 8, 0, 30)
    reports_df = spark.createDataFrame(
        [(1, 1, 2022, dst_gap_timestamp, None)], SCHEMAS["crime_reports"]
    )
    assert_rows_equal(
        compute_window_health(reports_df, slide="1 hour").select("window_start"),
        [(datetime(2024, 9, 8),)],
    )


def test_drops_only_rows_exceeding_max_lateness(spark, tmp_path):
    job = DeliverySessionStream(spark, str(tmp_path / "job"))
    for batch_id, batch in enumerate(
        [
            [make_waste_record_row(1, 5000)],
            [make_waste_record_row(2, 0), make_waste_record_row(3, 4990)],
        ]
    ):
        DataFolder(tmp_path / f"inbox/{batch_id}").put(waste_records=batch)
        run_available_now(
            job.writer(
                read_inbox(spark, str(tmp_path / "inbox"), "waste_records"),
                max_lateness="1 day",
            )
        )
    assert_rows_equal(
        job.read(),
        [(13902, timestamp_at_minute(4990), timestamp_at_minute(5000), 2, 0)],
    )
