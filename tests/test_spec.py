from dataclasses import asdict

import pytest

from emenda.model.spec import DeclarationError, ObjectType, Property
from emenda.model.workforce import ASSIGNMENT, EMPLOYEE, WORKFORCE

KEY = Property("id", "string", "key")


@pytest.mark.parametrize("spec", WORKFORCE.values(), ids=WORKFORCE)
def test_workforce_types_are_valid_and_round_trip_through_dict(spark, spec):
    spec.check(spark)
    assert ObjectType.from_dict(asdict(spec)) == spec


@pytest.mark.parametrize(
    "declare",
    [
        lambda: ObjectType("thing", (Property("size", "int", "editable"),)),
        lambda: ObjectType("a thing", (KEY,)),
        lambda: ObjectType("thing", (KEY, Property("ID", "int", "source"))),
        lambda: Property("size; DROP TABLE t", "int", "source"),
        lambda: Property("is_deleted", "boolean", "source"),
        lambda: Property("size", "int", "optional"),
        lambda: Property("is_big", "boolean", "computed"),
        lambda: Property("size", "int", "source", expression="1"),
        lambda: Property("owner_id", "string", "link"),
    ],
)
def test_malformed_declarations_raise_on_construction(declare):
    with pytest.raises(DeclarationError):
        declare()


@pytest.mark.parametrize(
    "prop",
    [
        Property("size", "huge", "source"),
        Property("photo", "binary", "source"),
        Property("waits", "array<interval day>", "editable"),
        Property("size", "INTEGER", "editable"),
        Property("is_big", "boolean", "computed", expression="size > 3"),
        Property("is_big", "boolean", "computed", expression="id >"),
    ],
    ids=lambda prop: prop.expression or prop.type,
)
def test_check_rejects_unsupported_types_and_invalid_expressions(spark, prop):
    with pytest.raises(DeclarationError):
        ObjectType("thing", (KEY, prop)).check(spark)


def test_computed_properties_are_never_stored():
    for columns in (
        EMPLOYEE.source_columns,
        EMPLOYEE.hot_columns,
        EMPLOYEE.durable_columns,
    ):
        assert "is_high_risk" not in columns


def test_actions_are_derived_from_property_kinds():
    writable = {
        action.op: [prop.field for prop in action.properties]
        for action in EMPLOYEE.actions("create", "edit")
    }
    assert writable["create"] == [
        "firstName",
        "department",
        "hireDate",
        "salary",
        "status",
    ]
    assert writable["edit"] == ["salary", "status"]
    assert [action.op for action in EMPLOYEE.link_actions()] == [
        "set_department",
        "revert_department",
    ]
    assert [action.op for action in ASSIGNMENT.actions()] == [
        "link",
        "edit_link",
        "revert_link",
        "unlink",
    ]
