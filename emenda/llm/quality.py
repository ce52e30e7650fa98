"""Quality rules evaluated as a short-circuit cascade, using only SQL functions.

Each rule's cost and rejection rate are profiled on a sample. The rules then run as one ``CASE`` expression, in
descending order of rejections per unit of time, so a rejected document skips the remaining rules. The sample only
determines the order: every document is evaluated on its full text, and whether it passes is independent of the order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, when

from emenda.llm.corpus import WORD_PATTERN, bind_once, select_texts

_POSITION_BITS = 31


def _repeated_word_count_expr() -> str:
    """Build a SQL expression that counts the words covered by trigrams occurring more than once.

    Sorting integers is far cheaper than sorting strings, so each trigram is first packed into an integer, with its
    hash in the high bits and its position in the low bits. Only trigrams with a duplicate hash are then sorted and
    compared by their words.
    """

    def filter_to_duplicates(sorted_array: str, key: str) -> str:
        current_key, prev_key, next_key = (
            key.format(item)
            for item in (
                "x",
                f"get({sorted_array}, i - 1)",
                f"get({sorted_array}, i + 1)",
            )
        )
        return f"filter({sorted_array}, (x, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"

    packed = f"""sort_array(transform(sequence(0, size(words) - 3),
        i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), {_POSITION_BITS}) | i))"""
    candidates = filter_to_duplicates("packed", f"shiftright({{}}, {_POSITION_BITS})")
    positions = f"transform({candidates}, x -> int(x & {(1 << _POSITION_BITS) - 1}))"
    trigrams = f"""sort_array(transform({bind_once("packed", packed, positions)},
        p -> named_struct('words', concat_ws(' ', words[p], words[p + 1], words[p + 2]), 'at', p)))"""
    covered = f"flatten(transform({filter_to_duplicates('windows', '{}.words')}, x -> array(x.at, x.at + 1, x.at + 2)))"
    return f"IF(size(words) < 4, 0, size(array_distinct({bind_once('windows', trigrams, covered)})))"


# Document measures available to rules, as SQL expressions over ``text``, ``words`` and the non-blank ``lines``.
MEASURES = {
    "n_words": "size(words)",
    "n_lines": "size(lines)",
    "word_chars": "char_length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count_expr(),
    "n_letterless_words": r"size(filter(words, word -> word NOT RLIKE r'\p{L}'))",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}


@dataclass(frozen=True)
class Rule:
    """A named quality rule.

    ``rejects`` is a SQL predicate over ``text``, ``words``, ``lines`` and ``{name}`` placeholders for :data:`MEASURES`.
    """

    name: str
    rejects: str


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's evaluation time per document, and its rejection rate among the sampled documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


BASE_RULES = (
    Rule("too_short", "{n_words} < 50"),
    Rule("repeated_phrases", "100 * {n_repeat_words} > 50 * {n_words}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", "100 * {n_symbols} > 10 * {n_words}"),
    Rule(
        "odd_word_length", "{word_chars} NOT BETWEEN 2 * {n_words} AND 12 * {n_words}"
    ),
    Rule("repeated_lines", "100 * {n_dup_lines} > 50 * {n_lines}"),
    Rule("few_letters", "100 * {n_letterless_words} > 30 * {n_words}"),
    Rule("shouting", "100 * {n_capitals} > 50 * {word_chars}"),
    Rule("bullet_list", "100 * {n_bullet_lines} > 90 * {n_lines}"),
    Rule("teasers", "{n_lines} > 3 AND 100 * {n_ellipsis_lines} > 30 * {n_lines}"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, ``kept`` and ``rejected_by`` (the first failed rule) per row.

    Reported measures are computed for every document and reused by the rules; all others are computed only for the
    documents that reach their rule. Rule order is based on timings, so ``rejected_by`` can vary between runs for a
    document that fails several rules. A text without words has all measures equal to zero and is ``too_short``.
    """
    estimates = order_rules(docs, rules, report, sample_rows, id_col, text_col)
    measures = _build_measure_exprs(report)
    first_failed_rule = when(lit(False), "")
    for rule in (estimate.rule for estimate in estimates):
        first_failed_rule = first_failed_rule.when(
            expr(rule.rejects.format_map(measures)), rule.name
        )
    evaluated = _with_measures(select_texts(docs, id_col, text_col), report).withColumn(
        "rejected_by", first_failed_rule
    )
    # The generator blocks predicate pushdown. Without it, a filter on ``kept`` would evaluate the cascade twice.
    return evaluated.selectExpr(
        "doc_id",
        f"inline(array(struct({', '.join([*report, 'rejected_by IS NULL AS kept', 'rejected_by'])})))",
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Choose the evaluation order by profiling all rules in one pass over about ``sample_rows`` documents.

    Executors record a timestamp between rules. Rules are selected greedily by rejections per nanosecond among the
    documents that passed the earlier rules, so overlapping rejections are counted only once.
    """
    if not rules:
        return []
    texts = select_texts(docs, id_col, text_col)
    sample = _with_measures(
        texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed=0), report
    )
    nano_time = "bigint(reflect('java.lang.System', 'nanoTime'))"
    measures = _build_measure_exprs(report)
    timed_exprs = [
        f"IF({rule.rejects.format_map(measures)}, 1L, 0L), {nano_time}"
        for rule in rules
    ]
    trace = col("trace")
    rule_indices = range(len(rules))
    outcomes = (
        sample.selectExpr(f"array({nano_time}, {', '.join(timed_exprs)}) AS trace")
        .groupBy(array([trace[2 * i + 1] for i in rule_indices]).alias("objects"))
        .agg(
            count("*").alias("docs"),
            array([F.sum(trace[2 * i + 2] - trace[2 * i]) for i in rule_indices]).alias(
                "nanoseconds"
            ),
        )
        .collect()
    )
    n_sampled = max(1, sum(outcome.docs for outcome in outcomes))
    costs = {
        i: max(1.0, sum(outcome.nanoseconds[i] for outcome in outcomes) / n_sampled)
        for i in rule_indices
    }
    estimates = []
    while costs:
        n_remaining = max(1, sum(outcome.docs for outcome in outcomes))
        rates = {
            i: sum(outcome.docs * outcome.objects[i] for outcome in outcomes)
            / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rates[i] / costs[i], -costs[i]))
        estimates.append(RuleEstimate(rules[best], costs.pop(best), rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.objects[best]]
    return estimates


def _build_measure_exprs(report: Sequence[str]) -> Mapping[str, str]:
    return {
        name: name if name in report else f"bigint({sql})"
        for name, sql in MEASURES.items()
    }


def _with_measures(texts: DataFrame, report: Sequence[str]) -> DataFrame:
    """Add ``words``, ``lines`` and the measures in ``report`` as columns.

    The generator materializes ``words`` and ``lines``, so Spark cannot inline them into the measures' lambdas.
    """
    words = f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"
    lines = rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    tokenized = texts.selectExpr(
        "*", f"inline(array(struct({words} AS words, {lines} AS lines)))"
    )
    return tokenized.selectExpr(
        "*", *[f"bigint({MEASURES[name]}) AS {name}" for name in report]
    )
