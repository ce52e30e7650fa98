"""Audit trail, alerts and lag metrics derived from the feed of edit row states pulled by the bridge."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from emenda.functions.logic import first_matching_label, build_struct
from emenda.functions.times import BRIDGE_INTERVAL, to_micros, utc_day
from emenda.model.spec import ObjectType
from emenda.plans.keyed import aggregate, unpivot_properties, join_lookup
from emenda.plans.timeline import Timeline

# The relative rank error of percentile_approx is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def deduplicate_pulls(spec: ObjectType, feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed by key and ``updated_at``, keeping the earliest pull as the bridge does."""
    dedup_keys = [*spec.keys, "updated_at"]
    payload_struct = build_struct(
        name for name in feed_df.columns if name not in dedup_keys
    )
    return aggregate(
        feed_df, dedup_keys, _first=f"min_by({payload_struct}, pulled_at)"
    ).selectExpr(*dedup_keys, "_first.*")


def get_new_edit_states(
    spec: ObjectType, feed_df: DataFrame, durable_df: DataFrame
) -> DataFrame:
    """Return the distinct states in ``feed_df`` that are newer than their key's row in ``durable_df``, if any."""
    states_df = deduplicate_pulls(spec, feed_df)
    joined_df = join_lookup(
        states_df, durable_df.selectExpr(*spec.keys, "src_updated_at"), spec.keys
    )
    return joined_df.filter(
        "src_updated_at IS NULL OR updated_at > src_updated_at"
    ).drop("src_updated_at")


def edit_audit_trail(
    spec: ObjectType, feed_df: DataFrame, durable_df: DataFrame
) -> DataFrame:
    """Return an audit row for each override set, changed or reverted, and each object deleted or restored.

    Each row includes the editor and the old and new values as strings.
    """
    keys = spec.keys
    audited_columns = [*spec.values, "is_deleted"]
    timeline = Timeline.of(feed_df, keys, "unix_micros(updated_at)")
    baseline_df = durable_df.selectExpr(
        *keys,
        f"{build_struct(['src_updated_at AS updated_at', *audited_columns])} AS _held",
    )
    states_df = timeline.attach(deduplicate_pulls(spec, feed_df), baseline_df).filter(
        "(updated_at > _held.updated_at) IS NOT FALSE"
    )
    states_df = timeline.with_earlier(
        states_df, _earlier=("last", build_struct(["updated_at", *audited_columns]))
    )

    old_value_exprs = [
        f"coalesce(_earlier, _held).{name} AS {name}" for name in spec.values
    ]
    old_struct = build_struct(
        [*old_value_exprs, "coalesce(_earlier, _held).is_deleted IS TRUE AS is_deleted"]
    )
    unpivoted_df = unpivot_properties(
        states_df.selectExpr("*", f"{old_struct} AS _old"),
        [*keys, "updated_at", "editor"],
        audited_columns,
        old_value="CAST(_old.{0} AS string)",
        new_value="CAST({0} AS string)",
    )
    change_conditions = {
        "delete": "property = 'is_deleted' AND new_value = 'true'",
        "restore": "property = 'is_deleted'",
        "set": "old_value IS NULL",
        "revert": "new_value IS NULL",
    }
    change_type_expr = first_matching_label(change_conditions, "change")
    return unpivoted_df.filter("NOT old_value <=> new_value").selectExpr(
        *keys,
        "updated_at",
        "property",
        "editor",
        "old_value",
        "new_value",
        f"{change_type_expr} AS change_type",
    )


def flag_alerts(
    spec: ObjectType,
    states_df: DataFrame,
    baseline_df: DataFrame,
    mirror_df: DataFrame,
    flag: str,
    inputs: Sequence[str],
) -> DataFrame:
    """Label each edit state with an ``alert``: ``raised`` or ``cleared`` if it toggles a computed ``flag``, else null.

    ``inputs`` are the properties that the flag is computed from; each is returned with its previous value.
    ``baseline_df`` holds the edit row that precedes ``states_df`` for each key. The flag is false for deleted objects.
    """
    keys = spec.keys
    state_struct = build_struct(["updated_at", "is_deleted", *inputs])
    timeline = Timeline.of(states_df, keys, "unix_micros(updated_at)")
    df = states_df.selectExpr(*keys, "updated_at", "editor", f"{state_struct} AS _new")
    df = timeline.attach(df, baseline_df.selectExpr(*keys, f"{state_struct} AS _held"))
    df = timeline.attach(
        df, mirror_df.selectExpr(*keys, f"{build_struct(inputs)} AS source")
    )
    df = timeline.with_earlier(df, _earlier=("last", "_new")).selectExpr(
        "*", "coalesce(_earlier, _held) AS _old"
    )
    for edit_column, prefix in (("_old", "previous_"), ("_new", "")):
        reconciled_df = df.selectExpr(
            "*",
            *[
                f"coalesce({edit_column}.{name}, source.{name}) AS {name}"
                for name in inputs
            ],
        )
        flag_expr = f"({spec[flag].expression}) IS TRUE AND {edit_column}.is_deleted IS NOT TRUE AS {edit_column}_is_on"
        df = reconciled_df.selectExpr(
            *df.columns, flag_expr, *[f"{name} AS {prefix}{name}" for name in inputs]
        )
    alert_expr = first_matching_label(
        {"raised": "_new_is_on > _old_is_on", "cleared": "_new_is_on < _old_is_on"}
    )
    value_columns = [prefix + name for name in inputs for prefix in ("previous_", "")]
    return df.selectExpr(
        *keys, "updated_at", "editor", f"{alert_expr} AS alert", *value_columns
    )


def bridge_lag_quantiles(
    spec: ObjectType,
    feed_df: DataFrame,
    durable_df: DataFrame,
    cadence: timedelta = BRIDGE_INTERVAL,
) -> DataFrame:
    """Summarize bridge lag of new edit states per UTC day: quantiles in microseconds and the count over ``cadence``."""
    states_df = get_new_edit_states(
        spec, feed_df.selectExpr(*spec.keys, "updated_at", "pulled_at"), durable_df
    )
    lag_expr = "unix_micros(pulled_at) - unix_micros(updated_at)"
    lags_df = states_df.selectExpr(
        f"{utc_day('pulled_at')} AS pull_day", f"{lag_expr} AS lag"
    )
    quantiles_expr = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return aggregate(
        lags_df,
        ["pull_day"],
        states="count(*)",
        over_cadence=f"count_if(lag > {to_micros(cadence)})",
        max_lag_us="max(lag)",
        p50_lag_us=f"{quantiles_expr}[0]",
        p90_lag_us=f"{quantiles_expr}[1]",
        p99_lag_us=f"{quantiles_expr}[2]",
    )
