"""Generate small random workforce tables dense in edge cases. All names, addresses and request bodies are synthetic.

Keys, values and timestamps have low cardinality, so ties and conflicting requests are frequent. The data is skewed:
one employee and one project account for a third of the rows.
"""

import json
from datetime import date
from decimal import Decimal
from random import Random

from tests.support.tables import at

EMPLOYEES = (
    [f"emp-{n}" for n in range(24)]
    + [f"app-{n}" for n in range(14)]
    + ["EMP-1", "emp-1 ", "", "é-1", "p-3"]
)
PROJECTS = [f"p-{n}" for n in range(30)]
DEPARTMENTS = ["d-1", "d-2", "d-closed", "d-unknown", ""]

# Deliberately malformed or unusual request bodies.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"salary": 1} trailing',
    '{"salary": 1,}',
    "{'salary': 1}",
    '{"salary": NaN}',
    '{"salary": -1, "salary": 2, "property": "x", "property": "salary", "role": 1, "role": "twice"}',
    '{"previous": {"salary": 5, "isHighRisk": true}}',
    '{"salary": 7, "firstName": null, "employeeId": "emp-9", "isHighRisk": false}',
]

FIELD_VALUES = {
    "firstName": ["Vorne", " Ada\t", "Ada", "Lab", "x" * 120, "x" * 121, " ", 7],
    "department": ["Freight Lab", "R_D", "100%", "Desk", "Desk", None],
    "hireDate": [
        "2020-02-29",
        "1999-12-31",
        "2026-01-05",
        "2026-01-05",
        "2021-02-29",
        "2020-2-9",
    ],
    "salary": [
        250000,
        "199999.995",
        1.005,
        "1e5",
        " 12.5 ",
        200000,
        "",
        None,
        -0.001,
        "9999999999.991",
        "1,5",
        True,
    ],
    "status": [
        "active",
        "on_leave",
        "terminated",
        "active",
        "on_leave",
        "Active",
        None,
    ],
    "role": ["lead", "", " member", "member", "tester", 3],
    "startDate": ["2026-01-01", "2026-02-02", "2026-03-03", "2026-04-04", None],
    "departmentId": [*DEPARTMENTS, "d-1", "d-2", 1],
}

OP_FIELDS = {
    "create": ("firstName", "department", "hireDate", "salary", "status"),
    "edit": ("salary", "status"),
    "link": ("role", "startDate"),
    "edit_link": ("role", "startDate"),
    "set_department": ("departmentId",),
}
REVERTIBLE = {"revert": ["salary", "status"], "revert_link": ["role", "startDate"]}
OP_WEIGHTS = {
    "create": 14,
    "edit": 24,
    "revert": 14,
    "delete": 1.2,
    "link": 14,
    "edit_link": 8,
    "revert_link": 6,
    "unlink": 9,
    "set_department": 4,
    "revert_department": 3,
    "get": 2,
    "search": 3,
    "EDIT": 1,
}
# JSON-encoded values for each project request field. The first two values in each list are valid.
PROJECT_FIELDS = {
    "projectName": ['" Apex "', '"B"', '" "', "7"],
    "spent": ["10", "-1.005", '"1"', "null"],
    "priority": ["3", "-2147483648", "2147483648", "1.0", "1e1", '"3"', "null"],
    "budget": ["999999999999.994", "1.5e-2", "999999999999.995", '"5"', "true"],
    "progress": ["0.25", "1", "1e999", '"0.5"'],
    "isBillable": ["true", "false", '"true"', "0"],
    "dueAt": [
        '"2026-03-01T23:59:59Z"',
        '"2024-02-29T00:00:00Z"',
        '"2026-03-01T24:00:00Z"',
        '"2026-03-01 10:00:00"',
    ],
    "tags": ["[]", r'["a", null, "7", "\"\u00e9"]', "[7]", '[["a"]]', '"a"', "null"],
    "site": [
        "{}",
        '{"city": 1, "city": "Umea", "floorNo": 2, "x": [1]}',
        '{"floorNo": 1.5}',
        '{"city": null}',
        "[]",
    ],
}
PROJECT_OP_WEIGHTS = {
    "create": 4,
    "edit": 12,
    "revert": 4,
    "clear": 3,
    "delete": 0.4,
    "set_lead": 4,
    "get": 1,
}
SEARCH_TERMS = [
    None,
    " ",
    "lab",
    " LAB",
    "_",
    "%",
    "r\\_d",
    "r_d",
    "100\\",
    "\\desk",
    "v%e",
    "EMP-1",
    "É",
    "nothing",
    "a\\\\",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    pairs = sorted({(rng.hot(EMPLOYEES), rng.hot(PROJECTS)) for _ in range(90)})
    source_ids = EMPLOYEES[:20] + EMPLOYEES[-6:]
    return {
        "employee_base": rng.with_copies(
            [rng.source_row(rng.hot(source_ids)) for _ in range(70)]
        ),
        "employee_write": [
            rng.edit_row(key) | {"updated_at": rng.time()}
            for key in rng.sample(EMPLOYEES[1:], 16)
        ]
        + [
            rng.edit_row(EMPLOYEES[0])
            | {"is_new": False, "is_deleted": False, "updated_at": at(0)}
        ],
        "employee_app_changes": [
            rng.edit_row(key)
            | {"src_updated_at": rng.or_null(rng.time()), "synced_at": rng.time()}
            for key in rng.sample(EMPLOYEES, 22)
        ],
        "employee_extract": rng.with_copies(
            [rng.line(line_id) for line_id in range(120)]
        ),
        "employee_base_feed": rng.with_copies([rng.change() for _ in range(260)]),
        "employee_write_feed": rng.with_copies(
            [
                rng.edit_row(key)
                | {"updated_at": at(rng.randrange(20)), "pulled_at": at(700 * run)}
                for key, run in sorted(
                    {(rng.hot(EMPLOYEES), rng.randrange(60)) for _ in range(200)}
                )
            ]
        ),
        "action_requests": rng.with_copies(rng.requests(pairs)),
        "departments": [
            {
                "department_id": key,
                "department_name": rng.or_null("Desk"),
                "is_deleted": key == "d-closed",
            }
            for key in ("d-1", "d-2", "d-closed", "d-empty")
        ],
        "project_sync": [rng.project(key) for key in PROJECTS[:26]],
        "project_write": [
            rng.project_edit(key) for key in rng.sample(PROJECTS[1:], 16)
        ],
        "assignment_base": rng.with_copies(
            [rng.link(rng.choice(pairs)) | rng.lineage() for _ in range(70)]
        ),
        "assignment_edits": [
            rng.link(pair)
            | rng.control()
            | {
                "updated_at": rng.or_null(rng.time()),
                "synced_at": rng.or_null(rng.time()),
                "tier": tier,
            }
            for tier in ("hot", "durable", "other")
            for pair in rng.sample(pairs, 20)
        ],
        "project_requests": rng.with_copies(
            [rng.project_request(index) for index in range(400)]
        ),
        "project_extract": rng.with_copies(
            [
                rng.project(rng.hot([*PROJECTS, "app-1", "", None]))
                | rng.pick(0, run_id=["r1", "r2"], batch_ts=[at(-3), at(9)])
                | {"line_id": line_id}
                for line_id in range(50)
            ]
        ),
    }


class _RandomDataGenerator(Random):
    def hot(self, keys):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def or_null(self, value, null_rate=0.2):
        return None if self.random() < null_rate else value

    def time(self):
        return at(self.randrange(5))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def pick(self, null_rate, **choices):
        return {
            name: self.or_null(self.choice(values), null_rate)
            for name, values in choices.items()
        }

    def employee(self, key, null_rate):
        return {"employee_id": key} | self.pick(
            null_rate,
            first_name=["Vorne", "vor e", "", "Émile", "a\\"],
            department=["Freight Lab", "R_D", "R&D", "100%"],
            hire_date=[date(1970, 1, 1), date(2020, 4, 1), date(2027, 1, 1)],
            salary=[
                Decimal(text)
                for text in ("-5", "0", "50.50", "200000", "200000.01", "9999999999.99")
            ],
            status=["active", "active", "on_leave", "Active"],
            department_id=DEPARTMENTS,
        )

    def lineage(self):
        return self.pick(0.2, _etl_run_id=["run-a", "run-b"], _etl_ts=[at(-2), at(-1)])

    def control(self):
        flags = {"is_new": self.random() < 0.25, "is_deleted": self.random() < 0.2}
        return flags | self.pick(0.2, editor=["ada@example.com", ""])

    def source_row(self, key):
        return self.employee(key, 0.2) | self.lineage()

    def edit_row(self, key):
        return self.employee(key, self.choice([0.5, 0.8, 1])) | self.control()

    def line(self, line_id):
        return (
            self.employee(self.or_null(self.hot(EMPLOYEES), 0.05), 0.2)
            | self.pick(
                0.1,
                hire_date=["2020-02-29"] * 8
                + ["2021-02-29", "2020-1-1", "2020-01-01\n", ""],
            )
            | self.pick(
                0.1,
                salary=["12", "-3.5", "0200000.01"] * 4
                + ["1.234", " 1", "1e3", "1\n", "12345678901"],
            )
            | self.pick(
                0,
                run_id=["r1", "r2"],
                run_mode=["refresh", "append", "Refresh"],
                batch_ts=[at(-3), at(9)],
            )
            | {"line_id": line_id}
        )

    def change(self):
        version = self.randrange(24)
        change_type = self.choice(
            [
                "insert",
                "update_preimage",
                "update_postimage",
                "delete",
                "delete",
                "truncate",
            ]
        )
        committed_at = at(1500 * (version + self.choice([0, 0, 0, -2])))
        cdc_metadata = {
            "_change_type": change_type,
            "_commit_version": version,
            "_commit_timestamp": committed_at,
        }
        return self.source_row(self.hot(EMPLOYEES)) | cdc_metadata

    def project(self, key, null_rate=0.15):
        return {"project_id": key} | self.pick(
            null_rate,
            project_name=["Apex", ""],
            parent_project_id=[*PROJECTS, "p-unknown"],
            lead_employee_id=EMPLOYEES,
            priority=[0, 3],
            budget=[Decimal("0"), Decimal("999999999999.99")],
            spent=[Decimal("-999999999999.99"), Decimal("10")],
            progress=[0.0, 0.5],
            is_billable=[False, True],
            due_at=[at(1)],
            tags=[[], [None], ["b", "a", "b"], ["Restricted"], [None, "restricted"]],
            site=[{"city": None, "floor_no": None}, {"city": "Umea", "floor_no": 0}],
        )

    def project_edit(self, key):
        override_choices = [
            [],
            [None],
            ["budget", "budget", "tags"],
            ["Budget", "project_id"],
            ["legacy_code", "site"],
        ]
        extra_columns = self.pick(
            0.5, legacy_code=["x-1", ""], null_overrides=override_choices
        )
        return (
            self.project(key, 0.7)
            | extra_columns
            | self.control()
            | {"updated_at": self.time()}
        )

    def link(self, pair):
        values = self.pick(
            0.4,
            role=["lead", "Lead", ""],
            start_date=[date(2025, 1, 1), date(2025, 6, 1)],
        )
        return {"employee_id": pair[0], "project_id": pair[1]} | values

    def requests(self, pairs):
        request_log = []
        candidate_pairs = pairs[len(pairs) // 3 :] + pairs
        for index in range(1500):
            op = self.choices(list(OP_WEIGHTS), list(OP_WEIGHTS.values()))[0]
            employee_id, project_id = (
                self.hot(candidate_pairs)
                if "link" in op
                else (self.hot(EMPLOYEES), None)
            )
            if op in ("create", "delete") and index < 1300:
                employee_id = self.choice(
                    EMPLOYEES[24:] if op == "create" else EMPLOYEES[1:]
                )
            request_log.append(
                {
                    "seq": index * 7 - 3000,
                    "ts": at(1500 * (index // 64) + self.randrange(4)),
                    "op": op,
                    "employee_id": self.or_null(employee_id, 0.02),
                    "project_id": self.or_null(project_id, 0.02),
                    "body": self.body(op),
                    "search_term": self.choice(SEARCH_TERMS),
                    "batch_id": self.or_null(-((index + self.randrange(9)) // 2), 0.3),
                    "expected_updated_at": self.or_null(
                        at(1500 * ((index - 20) // 64) + self.randrange(4))
                    ),
                }
                | self.pick(
                    0.4,
                    email=["ada@example.com", "ADA@example.com", ""],
                    user_name=["bo"],
                )
            )
        return request_log

    def body(self, op):
        if self.random() < (0.2 if op == "edit" else 0.06):
            return self.choice(EDGE_CASE_BODIES)
        if op in REVERTIBLE:
            return json.dumps(
                {"property": self.choice(REVERTIBLE[op] * 6 + ["start_date"])}
            )
        valid_only = self.random() < 0.6
        fields = [
            name
            for name in OP_FIELDS.get(op, ())
            if self.random() < (0.95 if op == "create" else 0.75)
        ]
        return json.dumps(
            {
                name: self.choice(FIELD_VALUES[name][: 4 if valid_only else None])
                for name in fields
            }
        )

    def project_request(self, index):
        op = self.choices(list(PROJECT_OP_WEIGHTS), list(PROJECT_OP_WEIGHTS.values()))[
            0
        ]
        app_ids = [f"app-{n}" for n in range(8)]
        key = (
            self.choice(app_ids)
            if op == "create"
            else (self.choice if op == "delete" else self.hot)(PROJECTS + app_ids)
        )
        if op in ("revert", "clear"):
            fields = {
                "property": json.dumps(
                    self.choice(["leadEmployeeId", "parentProjectId", *PROJECT_FIELDS])
                )
            }
        elif op == "set_lead":
            fields = {
                "leadEmployeeId": json.dumps(self.choice([*EMPLOYEES[:14], 7, None]))
            }
        else:
            names = [
                name
                for name in PROJECT_FIELDS
                if self.random() < (0.8 if op == "create" else 0.25)
            ]
            fields = {
                name: self.choice(PROJECT_FIELDS[name][: self.choice([2, 2, 2, None])])
                for name in names
            }
        body = (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in fields.items())
            + "}"
        )
        return {
            "seq": 3 * index,
            "ts": at(index // 50 + self.randrange(3)),
            "op": op,
            "project_id": self.or_null(key, 0.02),
            "body": body if self.random() < 0.95 else self.choice(EDGE_CASE_BODIES),
        } | self.pick(0.4, email=["ada@example.com", ""], user_name=["bo"])
