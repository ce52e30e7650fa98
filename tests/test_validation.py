"""Edge-case tests for request body validation. All bodies are synthetic, and many are deliberately malformed."""

import json
from datetime import date
from decimal import Decimal

from emenda.model.workforce import EMPLOYEE, PROJECT
from emenda.operators.validation import validate_actions
from emenda.sources.schemas import request_columns
from tests.support.tables import at, create_dataframe, collect_rows

CREATE_EMPLOYEE_BODY = {
    "firstName": "Ada",
    "department": "Lab",
    "hireDate": "2024-02-29",
}


def validate(spark, op, bodies, spec=EMPLOYEE, key="app-1", **options):
    requests = [
        {"seq": seq, "ts": at(0), "op": op, spec.keys[0]: key, "body": body}
        for seq, body in enumerate(bodies)
    ]
    return collect_rows(
        validate_actions(
            spec, create_dataframe(spark, request_columns(spec), requests), **options
        ).orderBy("seq")
    )


def test_salaries_are_validated_before_rounding(spark):
    valid_salaries = {
        "1.005": "1.01",
        '"1.005"': "1.01",
        "0.0049999999999999999999": "0.00",
        "1.25e5": "125000.00",
        '"\\t1E+2\\u00a0"': "100.00",
        "9999999999.99": "9999999999.99",
        "-0.0": "0.00",
        '"1e-999999999"': "0.00",
        "null": "0.00",
        '" "': "0.00",
        "1.00499999999999999999e0": "1.00",
        '"0.00499999999999999999999999999999"': "0.00",
        "0.00" + "4" + "9" * 2000: "0.00",
        "0.0000999999999999E+14": "9999999999.99",
        '5, "x": 1, "x": 2, "salary": 2.67499999999999999999': "2.67",
    }
    rows = validate(
        spark, "edit", [f'{{"salary": {raw_value}}}' for raw_value in valid_salaries]
    )
    assert [row["salary"] for row in rows] == [
        Decimal(value) for value in valid_salaries.values()
    ]

    invalid_salaries = [
        "-0.001",
        '"-1e-60"',
        "9999999999.991",
        "1e30",
        "1e400",
        '"1e2147483647"',
        '"+1"',
        '"01"',
    ]
    invalid_salaries += [
        '".5"',
        '"1."',
        '"NaN"',
        '"0x10"',
        '"1d"',
        "true",
        "[1]",
        "{}",
        '{"a": 1, "a": 2}',
    ]
    invalid_salaries += [
        '9999999999.9900001, "x": 1, "x": 2',
        "9.9999999999900001e9",
        '"-1e-400"',
        f"9999999999.99{'0' * 60}1",
    ]
    rows = validate(
        spark, "edit", [f'{{"salary": {raw_value}}}' for raw_value in invalid_salaries]
    )
    assert [row["error"] for row in rows] == ["salary"] * len(invalid_salaries)


def test_body_must_be_a_single_strict_json_object(spark):
    bodies = [
        None,
        "",
        "null",
        "7",
        '[{"salary": 1}]',
        '{"salary": 1}]',
        '{"salary": 1}, {}',
        '{"salary": 1} {}',
    ]
    bodies += [
        '{"salary": 1,}',
        "{'salary': 1}",
        "{salary: 1}",
        '{"salary": NaN}',
        '{"salary": 1, "note": "a\tb"}',
    ]
    bodies += [
        '{"salary": 1},{"_end_of_body": 0}]',
        '{"salary": 1} // comment',
        "[" * 5000,
    ]
    bodies += [
        '{"salary": 1, "status": [,]}',
        '{"firstName": "a\t, "salary": 1}',
        '{"status": "\\u00", "salary": 1}',
    ]
    bodies += [
        '{"salary": 1, 12 : 2}',
        '{"salary": 01}',
        '{"salary": 1, "note": "x\\1}',
        '{"salary": 1.}',
    ]
    assert [row["error"] for row in validate(spark, "edit", bodies)] == ["body"] * len(
        bodies
    )
    assert [row["error"] for row in validate(spark, "delete", bodies)] == [None] * len(
        bodies
    )


def test_top_level_fields_match_exactly_and_last_duplicate_wins(spark):
    bodies = [
        '{"salary": -1, "salary": 2}',
        '{"\\u0073alary": 3}',
        '{"Salary": 4}',
        '{"old": {"salary": 5}}',
    ]
    actual = [(row["error"], row["salary"]) for row in validate(spark, "edit", bodies)]
    assert actual == [(None, 2), (None, 3), ("empty", None), ("empty", None)]


def test_nested_duplicate_keys_are_valid_json(spark):
    nested = '[{}, {"a": {"b": 1, "b": 2}}]'
    bodies = [
        f'{{"firstName": {nested}, "salary": 1}}',
        f'{{"status": "active", "status": {nested}}}',
    ]
    assert [row["error"] for row in validate(spark, "edit", bodies)] == [None, "status"]


def test_create_reports_first_validation_error(spark):
    cases = [
        ("firstName", {"firstName": 7, "department": "", "salary": -1}),
        ("firstName", {"firstName": "x" * 121}),
        ("department", {"department": "\N{IDEOGRAPHIC SPACE}", "hireDate": None}),
        ("hireDate", {"hireDate": "2023-02-29"}),
        ("hireDate", {"hireDate": "2024-02-29\n"}),
        ("hireDate", {"hireDate": "0000-01-01"}),
        ("status", {"status": None}),
    ]
    rows = validate(
        spark,
        "create",
        [json.dumps(CREATE_EMPLOYEE_BODY | overrides) for _, overrides in cases],
    )
    assert [row["error"] for row in rows] == [error for error, _ in cases]
    assert all(
        row["body"] and row["first_name"] is row["status"] is None for row in rows
    )
    assert (
        validate(spark, "create", ["broken"], key="emp-1")[0]["error"] == "employee_id"
    )


def test_create_trims_strings_measures_length_in_characters_and_applies_defaults(spark):
    name = "\N{ROCKET}" * 120
    (row,) = validate(
        spark,
        "create",
        [
            json.dumps(
                CREATE_EMPLOYEE_BODY | {"firstName": f"\N{NO-BREAK SPACE}{name}\n"}
            )
        ],
    )
    assert (row["first_name"], row["hire_date"]) == (name, date(2024, 2, 29))
    assert (row["salary"], row["status"]) == (None, "active")


def test_edit_ignores_protected_fields_unless_strict(spark):
    bodies = [
        '{"salary": 1, "hireDate": null}',
        '{"salary": 1, "isHighRisk": false}',
        '{"firstName": "Ada"}',
    ]
    assert [row["error"] for row in validate(spark, "edit", bodies)] == [
        None,
        None,
        "empty",
    ]
    strict_rows = validate(spark, "edit", bodies, strict=True)
    assert [row["error"] for row in strict_rows] == [
        "hireDate",
        "isHighRisk",
        "firstName",
    ]


def test_validation_rules_are_derived_from_property_declarations(spark):
    valid_fields = {
        "priority": 3,
        "progress": 0.5,
        "isBillable": False,
        "dueAt": "2026-03-01T00:01:00Z",
        "tags": ["a", None],
        "site": {"city": "Umea", "floorNo": 2},
    }
    invalid_fields = {
        "priority": 1.5,
        "budget": "3",
        "progress": None,
        "isBillable": "true",
        "dueAt": "2026-03-01",
    }
    invalid_fields |= {"tags": ["a", 1], "site": {"floorNo": "2"}}
    bodies = [
        json.dumps(valid_fields),
        *(json.dumps({field: value}) for field, value in invalid_fields.items()),
    ]
    valid_row, *invalid_rows = validate(spark, "edit", bodies, PROJECT)
    parsed = [
        valid_row[name]
        for name in (
            "error",
            "priority",
            "progress",
            "is_billable",
            "due_at",
            "tags",
            "site",
        )
    ]
    assert parsed == [
        None,
        3,
        0.5,
        False,
        at(1),
        ["a", None],
        {"city": "Umea", "floor_no": 2},
    ]
    assert [row["error"] for row in invalid_rows] == list(invalid_fields)
