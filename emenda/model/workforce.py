"""The workforce model that ships with the library: employees, departments, projects and assignments."""

from emenda.model.spec import ObjectType, Property

# Business rules for employees: the risk threshold and request validation constraints.
HIGH_RISK_SALARY = 200000
SALARY_BOUNDS = ("0", "9999999999.99")
LABEL_LENGTH = (1, 120)
STATUSES = ("active", "on_leave", "terminated")
USER_KEY_PREFIX = "app-"

EMPLOYEE = ObjectType(
    "employee",
    (
        Property("employee_id", "string", "key"),
        Property("first_name", "string", "source", required=True, length=LABEL_LENGTH),
        Property("department", "string", "source", required=True, length=LABEL_LENGTH),
        Property("hire_date", "date", "source", required=True),
        Property(
            "salary", "decimal(12,2)", "editable", bounds=SALARY_BOUNDS, from_form=True
        ),
        Property("status", "string", "editable", choices=STATUSES, default="active"),
        Property(
            "department_id",
            "string",
            "link",
            target="department",
            link_name="department",
        ),
        Property(
            "is_high_risk",
            "boolean",
            "computed",
            expression=f"salary > {HIGH_RISK_SALARY}",
        ),
    ),
    key_prefix=USER_KEY_PREFIX,
)

DEPARTMENT = ObjectType(
    "department",
    (
        Property("department_id", "string", "key"),
        Property("department_name", "string", "editable"),
        Property("cost_center", "string", "editable"),
    ),
    key_prefix=USER_KEY_PREFIX,
    mirrored=True,
)

PROJECT = ObjectType(
    "project",
    (
        Property("project_id", "string", "key"),
        Property(
            "project_name", "string", "source", required=True, length=LABEL_LENGTH
        ),
        Property(
            "parent_project_id", "string", "link", target="project", link_name="parent"
        ),
        Property(
            "lead_employee_id", "string", "link", target="employee", link_name="lead"
        ),
        Property("priority", "int", "editable"),
        Property("budget", "decimal(14,2)", "editable"),
        Property("spent", "decimal(14,2)", "source"),
        Property("progress", "double", "editable"),
        Property("is_billable", "boolean", "editable"),
        Property("due_at", "timestamp", "editable"),
        Property("tags", "array<string>", "editable"),
        Property("site", "struct<city:string,floor_no:int>", "editable"),
        Property("legacy_code", "string", "retired"),
        Property(
            "remaining_budget", "decimal(15,2)", "computed", expression="budget - spent"
        ),
        Property("is_over_budget", "boolean", "computed", expression="spent > budget"),
        Property("tag_count", "int", "computed", expression="array_size(tags)"),
    ),
    key_prefix=USER_KEY_PREFIX,
    mirrored=True,
    clearable=True,
)

ASSIGNMENT = ObjectType(
    "assignment",
    (
        Property("employee_id", "string", "key", target="employee"),
        Property("project_id", "string", "key", target="project"),
        Property("role", "string", "editable"),
        Property("start_date", "date", "editable"),
    ),
)

WORKFORCE = {spec.name: spec for spec in (EMPLOYEE, DEPARTMENT, PROJECT, ASSIGNMENT)}
