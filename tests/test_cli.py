"""In-process CLI tests. The requests in the second test are synthetic."""

import json
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from emenda.cli import main
from emenda.model.spec import ObjectType, Property
from emenda.sources.schemas import request_columns
from tests.support.expected import check_result
from tests.support.tables import create_arrow_table, at, collect_rows


def test_setup_query_and_write_commands(spark, awkward, tmp_path):
    def run_cli(*arguments):
        main(
            [
                "--schema",
                "cli_staff",
                "--location",
                str(tmp_path / "tables"),
                *arguments,
            ]
        )

    def table_glob(table):
        return f"{awkward}/{table}[.]parquet"

    source_path, hot_path, durable_path = map(
        table_glob, ("employee_base", "employee_write", "employee_app_changes")
    )
    run_cli(
        "setup", "--source", source_path, "--hot", hot_path, "--durable", durable_path
    )
    run_cli(
        "--output",
        str(tmp_path / "page"),
        "search",
        "--term",
        "lab",
        "--columns",
        "first_name",
        "department",
    )
    check_result(
        "console_page",
        awkward,
        collect_rows(spark.read.parquet(str(tmp_path / "page"))),
    )
    run_cli("--output", str(tmp_path / "drift"), "check", "--what", "drift")
    check_result(
        "overlay_gold_drift",
        awkward,
        collect_rows(spark.read.parquet(str(tmp_path / "drift"))),
    )
    run_cli("--once", "stream-bridge", "--edit-feed", table_glob("employee_write_feed"))
    check_result(
        "stream_bridge",
        awkward,
        collect_rows(spark.table("cli_staff.employee_app_changes")),
    )
    run_cli("apply", "--requests", table_glob("action_requests"), "--ops", "delete")
    check_result(
        "delete_objects", awkward, collect_rows(spark.table("cli_staff.employee_write"))
    )


def test_write_through_supports_type_loaded_from_json(spark, tmp_path, capsys):
    machine_spec = ObjectType(
        "machine",
        (
            Property("serial_no", "bigint", "key"),
            Property("run_hours", "int", "editable", default="0"),
            Property("is_due", "boolean", "computed", expression="run_hours > 500"),
        ),
    )
    (tmp_path / "model.json").write_text(json.dumps([asdict(machine_spec)]))
    requests = [
        {"seq": seq, "ts": at(seq), "op": op, "serial_no": 4711, "body": body}
        for seq, (op, body) in enumerate(
            [("create", "{}"), ("edit", '{"runHours": 501}')]
        )
    ]
    pq.write_table(
        create_arrow_table(request_columns(machine_spec), requests),
        tmp_path / "log.parquet",
    )
    common_args = [
        "--schema",
        "cli_plant",
        "--model",
        str(tmp_path / "model.json"),
        "--type",
        "machine",
    ]
    main([*common_args, "setup"])
    main([*common_args, "write-through", "--requests", str(tmp_path / "log.parquet")])
    assert "4711" in capsys.readouterr().out
    assert collect_rows(spark.table("cli_plant.machine_gold")) == [
        {"serial_no": 4711, "run_hours": 501, "is_due": True}
    ]


@pytest.mark.parametrize(
    "arguments",
    [["--schema", "a;b", "bridge"], ["--schema", "hr", "--type", "cat", "bridge"]],
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
