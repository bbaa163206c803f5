"""Tests for the command-line interface."""

import json
from datetime import datetime, timedelta

import pytest

from parceltide import cli, operations
from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC
from parceltide.plans import views
from parceltide.result_store import ResultStore
from parceltide.sources.replay import Slicing
from tests.builders import time_at, feed, message, order, scan, values


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    drill_args = parse(
        "fault_drill data --rate 0.5 --max-delay 90 --started-at 2025-01-02T03:00".split()
    )
    assert (drill_args.rate, drill_args.max_delay, drill_args.seed) == (
        0.5,
        timedelta(seconds=90),
        42,
    )
    assert drill_args.started_at == datetime(2025, 1, 2, 3)
    assert parse("replay_with_wide_lag data --modes fault".split()).modes == ["fault"]
    assert parse("lag_tradeoff data --lags 1 60".split()).lags == [
        timedelta(seconds=1),
        timedelta(minutes=1),
    ]
    assert parse(
        "stream_zone_status data --slicing 60,1000".split()
    ).slicing == Slicing(timedelta(minutes=1), 1000)


def test_every_job_is_listed_with_a_description():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_gate_sets_exit_status(spark, awkward_dir):
    assert cli.main(["gate", awkward_dir], spark) == 1
    assert cli.main(["gate", awkward_dir, "--tolerance", "1000"], spark) == 0


def test_save_option_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "earliest_sla_windows",
                awkward_dir,
                "--count",
                "3",
                "--save",
                f"{tmp_path}/first",
            ],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/first"), "position") == [1, 2, 3]


def test_sql_command_can_query_views(spark, awkward_dir, capsys):
    cli.main(
        ["sql", awkward_dir, "SELECT count(*) > 0 AS any_alert FROM seller_alerts"],
        spark,
    )
    assert "true" in capsys.readouterr().out


@pytest.mark.streaming
def test_live_pipeline_runs_end_to_end(spark, tmp_path):
    late_message = message(SCANS_TOPIC, scan(), time_at(hours=3))
    on_time_messages = [
        message(ORDERS_TOPIC, order()),
        message(SCANS_TOPIC, scan("other", time_at(hours=2)), time_at(hours=2)),
    ]
    feed(
        tmp_path,
        topic_messages=[*on_time_messages, late_message, message("refund", "{}")],
    )
    output_dir = f"{tmp_path}/out"
    assert (
        cli.main(
            ["live", f"{tmp_path}/topic_messages", output_dir, "--reconcile"], spark
        )
        == 0
    )

    def read_live_values(column, table):
        return values(
            operations.live_sql(spark, output_dir, f"SELECT * FROM {table}"), column
        )

    assert read_live_values("within_sla_count", "fulfillment_sla") == [0]
    assert read_live_values("reason", "quarantine") == ["unknown_topic"]
    assert read_live_values("message_id", "dropped_events") == [
        late_message["message_id"]
    ]
    assert values(
        ResultStore(spark, f"{output_dir}/store").audit.table.read(), "status"
    ) == ["diverged"]
    assert cli.main(["gate", f"{output_dir}/store"], spark) == 1

    assert cli.main(["export_events", output_dir, f"{tmp_path}/data"], spark) == 0
    assert values(
        views.fulfillment_sla(spark, f"{tmp_path}/data"), "within_sla_count"
    ) == [1]


@pytest.mark.streaming
def test_live_fault_drill_diverges_then_converges(spark, tmp_path):
    control_file = tmp_path / "faults.json"
    messages_dir = f"{tmp_path}/producer/topic_messages"
    output_dir = f"{tmp_path}/out"

    def run_step(events, mode="unchanged"):
        feed(tmp_path, **{ORDERS_TOPIC: events})
        operations.live_faults(
            spark,
            f"{tmp_path}/{ORDERS_TOPIC}",
            ORDERS_TOPIC,
            str(control_file),
            f"{tmp_path}/producer",
        )
        operations.live(spark, messages_dir, output_dir, mode, reconcile=True)
        return cli.main(["gate", f"{output_dir}/store"], spark)

    feed(tmp_path / "producer", topic_messages=[message(SCANS_TOPIC, scan("drilled"))])
    assert run_step([order("first", time_at(minutes=59), seller_id="first")]) == 0
    control_file.write_text(
        json.dumps(
            {
                "active": True,
                "late_arrival_rate": 1,
                "late_arrival_max_delay_seconds": 18_000,
            }
        )
    )
    assert (
        run_step(
            [
                order(
                    "drilled",
                    time_at(minutes=60),
                    seller_id="drilled",
                    event_id="drilled",
                )
            ]
        )
        == 1
    )
    assert run_step([], "fault") == 0
    audit_rows = values(
        ResultStore(spark, f"{output_dir}/store").audit.table.history(),
        "write_id",
        "seller_id",
        "status",
    )
    assert [row[1:] for row in audit_rows] == [
        ("first", "within_tolerance"),
        ("drilled", "diverged"),
        ("drilled", "converged"),
        ("first", "within_tolerance"),
    ]
