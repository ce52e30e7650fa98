"""State machine for a key's lifecycle: its states, and the transition and outcome for each request."""

# absent: the key does not exist. source: it exists only upstream. edited: it has an edit row.
# created: a user created it. deleted and withdrawn: tombstones for edited and created keys, respectively.
VISIBLE_STATES = ("source", "edited", "created")
TOMBSTONE_STATES = ("deleted", "withdrawn")
USER_CREATED_STATES = ("created", "withdrawn")
UNSTORED_STATES = ("absent", "source")

# The HTTP status code that an editing service returns for each outcome.
STATUS_CODES = {
    "ok": 200,
    "created": 201,
    "deleted": 204,
    "invalid": 400,
    "not_found": 404,
    "conflict": 409,
}
ACCEPTED_OUTCOMES = ("ok", "created", "deleted")

# The editor recorded for requests without a user identity.
DEFAULT_EDITOR = "local-demo-user"

Transitions = dict[str, dict[str, tuple[str, str]]]

# verb -> state -> (outcome, next state). Unlisted combinations return not_found and leave the state unchanged.
OBJECT_TRANSITIONS: Transitions = {
    "create": {
        "absent": ("created", "created"),
        **{state: ("conflict", state) for state in VISIBLE_STATES + TOMBSTONE_STATES},
    },
    "edit": {
        "source": ("ok", "edited"),
        "edited": ("ok", "edited"),
        "created": ("ok", "created"),
    },
    "revert": {
        "edited": ("ok", "edited"),
        "deleted": ("ok", "deleted"),
        **{state: ("conflict", state) for state in USER_CREATED_STATES},
    },
    "delete": {
        "source": ("deleted", "deleted"),
        "edited": ("deleted", "deleted"),
        "created": ("deleted", "withdrawn"),
    },
}

# A deleted object cannot be recreated, but an unlinked pair can be linked again.
LINK_TRANSITIONS: Transitions = OBJECT_TRANSITIONS | {
    "create": OBJECT_TRANSITIONS["create"]
    | {state: ("created", "created") for state in TOMBSTONE_STATES}
}
