"""Tests for the CLI and its settings."""

from pathlib import Path

import pytest

from tests.support import at, to_multiset, make_event, frame
from tillstream.cli import main
from tillstream.plans.catalog import discover_plans, summary
from tillstream.schemas import PENDING_EVENT_SCHEMA
from tillstream.settings import Settings


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs a subcommand on a topic and tables in ``tmp_path`` and returns its stdout."""

    def run(*args):
        path_args = [
            "--topic-folder",
            "topic",
            "--tables",
            "tables",
            "--checkpoints",
            "checkpoints",
        ]
        main(
            [
                *(
                    arg if arg.startswith("--") else str(tmp_path / arg)
                    for arg in path_args
                ),
                *map(str, args),
            ]
        )
        return capsys.readouterr().out

    return run


def test_end_to_end_from_generated_events_to_report(spark, tmp_path, command):
    command("generate", "--count", 200)
    command("stream", "--job", "raw-landing", "--backlog")
    assert "|inserted|  200|" in command("repair-log")
    assert "inserted" in command("backfill")
    assert "Recovered 0 events" in command("replay-rejects")
    assert "|spark_order_events|200 " in command("check")

    assert "Moved 0 rows" in command("retire-orders")
    command("compact-tables")

    command("snapshot", tmp_path / "snapshot")
    assert "|resumed|" in command(
        "import-offsets", tmp_path / "snapshot" / "offset_commits.parquet"
    )
    command("run", "consumer_lag", tmp_path / "snapshot", "--output", tmp_path / "lag")
    assert {
        row.unread_messages
        for row in spark.read.parquet(str(tmp_path / "lag")).collect()
    } == {0}


def test_end_to_end_from_pending_events_to_downstream_exports(spark, tmp_path, command):
    pending = [make_event(1), make_event(2, order_id=8, event_time=at("10:09:00"))]
    frame(spark, PENDING_EVENT_SCHEMA, pending).write.parquet(str(tmp_path / "pending"))
    assert " 75.00|" in command("load-all", tmp_path / "pending")
    assert "Kept 2 rows and skipped 2" in command("merge-tables")
    assert "|2024-01-01|2 " in command("archive", tmp_path / "archive")

    command("closed-windows", tmp_path / "closed", "--backlog")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "closed")), "window_start"
    ) == {(at("10:00:00"),): 1}

    command("republish")
    command("latest-per-key", tmp_path / "latest")
    assert to_multiset(spark.read.parquet(str(tmp_path / "latest")), "msg_key") == {
        (b"7",): 1,
        (b"8",): 1,
    }


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ for name, plan in discover_plans().items()
    )


def test_guide_lists_every_plan():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [
        name
        for name, plan in discover_plans().items()
        if f"| `{name}` | {summary(plan)} |" not in guide
    ] == []


def test_settings_default_to_local_broker_and_no_database():
    settings = Settings.from_environment({})
    assert (settings.brokers, settings.topic, settings.event_trigger) == (
        "localhost:9092",
        "order-events",
        "5 seconds",
    )
    assert settings.database is None


# The host and credentials are dummy values.
@pytest.mark.parametrize(
    "environment",
    [
        {
            "JDBC_HOST": "db",
            "JDBC_DATABASE": "shop",
            "JDBC_USER": "loader",
            "JDBC_PASSWORD": "not-a-secret",
        },
        {
            "DB_HOST": "db",
            "DB_NAME": "shop",
            "DB_USER": "loader",
            "DB_PASSWORD": "not-a-secret",
        },
    ],
)
def test_database_host_selects_postgresql_and_repr_hides_password(environment):
    settings = Settings.from_environment(environment)
    assert settings.database.url == "jdbc:postgresql://db:5432/shop"
    assert settings.database.login == {"user": "loader", "password": "not-a-secret"}
    assert "not-a-secret" not in repr(settings)
