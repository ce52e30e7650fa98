"""Resample sources to target weights with entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each source's target word count, this selects the ones that minimize relative
entropy to a baseline of one copy per document. With one Lagrange multiplier (tilt) per source in the convex dual:

    rate = min(max_copies, exp(tilt * size))

This changes the fewest documents, because long ones are dropped or duplicated first. The tilts are solved with Newton's
method, using one distributed aggregation per iteration. The rates are then rounded to integer copy counts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from emenda.llm.corpus import WORD_PATTERN, quoted_col, explode_copies, select_texts
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage, stage_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_NEWTON_STEPS = 100

# Approximate documents per rounding bucket (lane). Bucketing keeps a large source from landing on a single task.
LANE_ROWS = 1000

# Fixed-point scale (units per copy) for rounding. Integer sums do not depend on summation order.
_PARTS = 1 << 20


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        partitioned_df = sources_df.repartitionByRange(asc_nulls_last("source"))
        partitioned_df = stage(
            partitioned_df.selectExpr("*", "spark_partition_id() AS part")
        )
        partition_counts_df = aggregate(partitioned_df, ["part"], n="count(*)")
        offsets_df = partition_counts_df.selectExpr(
            "part", "sum(n) OVER (ORDER BY part) - n AS start"
        )
        rank = expr(
            "start + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
        )
        weight = lit([float(weight) for weight in pattern])[
            (rank % len(pattern)).cast("int")
        ]
        return partitioned_df.join(offsets_df, "part").select(
            *sources_df.columns, weight.alias("weight")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    tolerance: float = 1e-5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's sampling rate and copy count to match the target source weights.

    Returns one row per input row, with columns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``source``, ``rate`` and ``copies``.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    Rates meet each target within the relative ``tolerance``, and the rounding error per bucket is at most half the size
    of its longest document. The output is deterministic for a given ``seed``, including tie-breaking.

    Null is treated as a regular source. Documents with no words do not affect totals and get one copy. Rows with null
    or duplicate IDs each get their own copy count and may make up any fraction of a source.
    """
    if max_copies < 1 or share < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative"
        )
    texts_df = select_texts(
        docs, id_col, text_col, source=quoted_col(source_col).cast("string")
    )
    doc_sizes_df = texts_df.selectExpr(
        "doc_id",
        "source",
        "coalesce(concat('=', source), '') AS source_key",
        f"bigint(regexp_count(text, r'{WORD_PATTERN}')) AS size",
    )
    # Collapse identical rows into a count. They are expanded and indexed later so they can go to different buckets.
    doc_sizes_df, duplicate_metrics = stage_with_metrics(
        aggregate(doc_sizes_df, doc_sizes_df.columns, copies="count(*)"),
        most="coalesce(max(copies), 1)",
    )
    # Documents with the same source and size share a rate, so the solver only needs their count.
    cells = stage(
        aggregate(doc_sizes_df, ["source_key", "source", "size"], docs="sum(copies)")
    )
    sources_df = aggregate(
        cells,
        ["source_key", "source"],
        source_size="sum(size * docs)",
        lanes=f"ceil(sum(docs) / {LANE_ROWS})",
        shortest="min(nullif(size, 0))",
        longest="max(nullif(size, 0))",
        typical="try_divide(sum(double(size) * size * docs), sum(size * docs))",
    )
    tilts_df = _solve_tilts(
        cells,
        _with_targets(weight_fn(sources_df), share, max_copies),
        max_copies,
        tolerance,
    )
    rates_df = join_lookup(doc_sizes_df, tilts_df, ["source_key"], "inner").selectExpr(
        "*", f"{_sampling_rate_expr(max_copies)} AS rate"
    )
    return _with_copy_counts(
        explode_copies(rates_df, duplicate_metrics["most"]), seed
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def _with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, redistributing the excess from capped sources."""
    sources_df, metrics = stage_with_metrics(
        sources_df, words="sum(source_size)", weight="sum(weight)", lowest="min(weight)"
    )
    if (metrics["lowest"] or 0) < 0:
        raise ValueError("weights must not be negative")
    budget = share * (metrics["words"] or 0)
    cap = f"source_size * {max_copies}"
    words_per_weight = 0.0
    prev_capped_count = 0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        is_capped = f"weight * {words_per_weight!r}D > {cap}"
        capped_count, capped_words, uncapped_weight = sources_df.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if capped_count == prev_capped_count:
            break
        prev_capped_count = capped_count
    return sources_df.selectExpr(
        "*", f"least(weight * {words_per_weight!r}D, {cap}) AS target"
    )


def _sampling_rate_expr(max_copies: int) -> str:
    return f"least({max_copies}D, exp(tilt * size))"


def _solve_tilts(
    cells: DataFrame, sources_df: DataFrame, max_copies: int, tolerance: float
) -> DataFrame:
    """Solve for each source's tilt using Newton's method on the dual problem.

    Sources share no documents, so the Hessian is diagonal and all tilts are updated in parallel.

    Each tilt is bracketed by the values that would give the shortest and the longest document the source's mean rate.
    If a Newton step would leave the bracket, the solver falls back to geometric bisection.
    """
    log_mean_rate = "ln(try_divide(target, source_size))"
    is_capped = f"target >= source_size * {max_copies}"
    is_unused = "target <= 0"
    passthrough_cols = ["source_key", "source_size", "target", "lanes"]
    state_df = sources_df.selectExpr(
        *passthrough_cols,
        f"CASE WHEN {is_unused} THEN -1000D WHEN {is_capped} THEN 1000D ELSE {log_mean_rate} / typical END AS tilt",
        f"least({log_mean_rate} / shortest, {log_mean_rate} / longest) AS low",
        f"greatest({log_mean_rate} / shortest, {log_mean_rate} / longest) AS high",
    )
    rate_expr = _sampling_rate_expr(max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives_df = aggregate(
            join_lookup(cells, state_df, ["source_key"], "inner"),
            state_df.columns,
            gradient=f"sum({rate_expr} * size * docs) - target",
            curvature=f"sum(IF({rate_expr} < {max_copies}, {rate_expr} * size * size * docs, 0))",
        )
        bracketed_df = derivatives_df.selectExpr(
            *passthrough_cols,
            "tilt",
            "tilt - try_divide(gradient, curvature) AS newton",
            "IF(gradient < 0, tilt, low) AS low",
            "IF(gradient > 0, tilt, high) AS high",
            f"abs(gradient) <= {tolerance!r}D * target AS is_solved",
        )
        next_tilt_expr = """CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton
                     ELSE signum(tilt) * sqrt(low * high) END AS tilt"""
        state_df, metrics = stage_with_metrics(
            bracketed_df.selectExpr(
                *passthrough_cols, next_tilt_expr, "low", "high", "is_solved"
            ),
            unsolved="count_if(NOT is_solved)",
        )
        if not metrics["unsolved"]:
            # Round to single precision to drop the low-order bits, where floating-point sums vary between runs.
            return state_df.selectExpr(*passthrough_cols, "double(float(tilt)) AS tilt")
    raise ArithmeticError(
        f"{metrics['unsolved']} sources are not within {tolerance} of their targets"
    )


def _with_copy_counts(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round sampling rates to integer copy counts using error diffusion within each bucket (``lane``).

    Documents are processed longest first and round up when the accumulated error (``owed``), including their own
    fractional part, reaches half their size. The residual carries forward, so the short documents at the end absorb it.
    The rounding direction is flipped if the later documents, given their capacity (``room``), could not otherwise match
    the remaining word budget (``due``).
    """
    base_bucket = f"pmod(xxhash64(coalesce(doc_id, size), {seed}), lanes)"
    bucketed_df = rates_df.selectExpr(
        "*",
        f"({base_bucket} + copy) % lanes AS lane",
        f"bigint(rint(rate * {_PARTS})) AS parts",
    )
    sort_struct = f"struct(size, xxhash64({seed}, doc_id) AS draw, parts, doc_id, rate)"
    bucket_cols = ["source", "source_size", "target", "lane"]
    grouped_df = aggregate(
        bucketed_df, bucket_cols, docs=f"sort_array(collect_list({sort_struct}), false)"
    )
    fractional_size = f"doc.parts % {_PARTS} * doc.size"
    round_up_size = f"IF(doc.parts % {_PARTS} > 0, {_PARTS} * doc.size, 0)"
    accumulated_error = f"(so_far.owed + {fractional_size})"
    remaining_capacity = f"(so_far.room - {round_up_size})"
    is_unconstrained = f"so_far.due BETWEEN {round_up_size} AND {remaining_capacity}"
    round_up = f"int({round_up_size} > 0 AND IF({is_unconstrained}, 2 * {accumulated_error} >= {round_up_size}, 2 * so_far.due > {round_up_size} + {remaining_capacity}))"
    total_budget, total_capacity = (
        f"aggregate(docs, 0L, (total, doc) -> total + {size_expr})"
        for size_expr in (fractional_size, round_up_size)
    )
    initial_state = f"struct(0L AS owed, {total_budget} AS due, {total_capacity} AS room, '' AS ups)"
    next_state = f"struct({accumulated_error} - {round_up} * {round_up_size}, so_far.due - {round_up} * {round_up_size}, {remaining_capacity}, so_far.ups || string({round_up}))"
    round_up_flags = f"aggregate(docs, {initial_state}, (so_far, doc) -> {next_state}, total -> split(total.ups, ''))"
    rounded_struct = (
        f"struct(doc.doc_id, doc.size, doc.rate, int(doc.parts DIV {_PARTS}) + int(up))"
    )
    explode_expr = (
        f"inline(zip_with(docs, {round_up_flags}, (doc, up) -> {rounded_struct}))"
    )
    return grouped_df.selectExpr(
        *bucket_cols, f"{explode_expr} AS (doc_id, size, rate, copies)"
    )
