"""Format conversations into training windows that fit a token budget.

Each turn is rendered as ``<turn role>text</turn>`` followed by a newline. To prevent tag injection, ``<turn`` and
``</turn`` in the text are escaped by inserting a backslash after the ``<``, in addition to any already there.

Turns are assigned to spans using prefix sums of their token counts, which avoids looping over the conversation. A
window consists of the leading system turn, as many trailing turns of the previous span as fit the history budget, and
one span. Its loss mask covers only the assistant text in that span, so each response is a target exactly once.

Conversations too large for one task are summed in parallel slices, and a task collects at most one window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.ordered import OrderedGroups

BUDGET_TOKENS, HISTORY_TOKENS = 2_048, 256
TURN_START, TURN_END = "<turn ", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_MAX_TURN = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def estimate_tokens(text: Column, bytes_per_token: float = 4) -> Column:
    """Estimate the token count from the byte length.

    Four bytes per token is typical for prose in the tokenizer's own language. Other languages need more tokens.
    """
    return F.ceil(F.octet_length(text) / bytes_per_token)


def format_conversations(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history_budget: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    counts_column: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window has ``conv_id``, a zero-based ``window_index``, ``text``, ``loss_spans`` (zero-based, in code points),
    ``repeated_turns`` (the number of leading turns repeated as context), ``n_tokens`` and ``over_budget``.
    ``count_tokens`` receives the full formatted turn. If ``counts_column`` provides exact token counts for each text,
    the estimate is used only for the turn tags and for rows with a null count. Turns are never split: one that doesn't
    fit alongside the system turn gets its own window, flagged as over budget.

    Null roles and texts are treated as empty, and null turn numbers sort last. Ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored,
    and empty input produces no windows.
    """
    if budget < 1 or history_budget < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    text_tokens = (
        (F.col(counts_column) if counts_column else F.lit(None))
        .cast("bigint")
        .alias("tokens")
    )
    normalized = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.struct(role, text).alias("entry"),
        text_tokens,
    )
    conversations = OrderedGroups(normalized, ["conv_id"], ["turn", "entry"])

    entry = F.col("entry")
    tokens_with_tags = F.col("tokens") + count_tokens(
        F.concat(_format_opening_tag(entry), F.lit(TURN_END))
    )
    turn_tokens = F.greatest(
        F.coalesce(tokens_with_tags, count_tokens(_format_turn(entry))), F.lit(1)
    ).cast("bigint")
    with_offsets = conversations.annotate(
        normalized.withColumn("tokens", turn_tokens),
        sums_before={"before": F.col("tokens")},
        totals={"total": F.col("tokens")},
        firsts={
            "system": F.when(F.col("entry.role") == SYSTEM, F.struct("entry", "tokens"))
        },
    )
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    capacity = F.greatest(budget - system_tokens, F.lit(1))
    overlap = F.least(F.lit(history_budget), F.floor(capacity / 2))

    spans = _group_turns_into_spans(with_offsets, system_tokens, capacity, overlap)
    spans = spans.withColumn(
        "tail", F.filter("turns", lambda turn: turn.start >= F.col("stop") - overlap)
    )
    with_previous = conversations.annotate(
        spans, previous=["tail"], sums_before={"window_index": F.lit(1)}
    )
    history = F.filter(
        F.coalesce("previous.tail", F.array()),
        lambda turn: turn.start >= F.col("stop") - capacity,
    )
    n_tokens = (
        system_tokens + F.col("stop") - F.coalesce(F.get("history", 0).start, "start")
    )
    windows = with_previous.withColumn("history", history).withColumn(
        "n_tokens", n_tokens
    )
    return _render_windows(windows).withColumn(
        "over_budget", F.col("n_tokens") > budget
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` (``role``, ``text``) and the ``targets`` in its loss spans."""

    def parse_turn(segment: Column) -> Column:
        parts = F.split(F.substr(segment, F.lit(len(TURN_START) + 1)), ">", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    segments = F.split("text", TURN_END)
    n_repeated = F.col("repeated_turns")
    turns = F.transform(
        F.slice(segments, n_repeated + 1, F.size(segments) - n_repeated - 1), parse_turn
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span.start + 1, span.length)),
    )
    return windows.withColumns({"turns": turns, "targets": targets})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def _format_opening_tag(entry: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(entry.role), F.lit(">"))


def _format_turn(entry: Column) -> Column:
    return F.concat(_format_opening_tag(entry), escape(entry.text), F.lit(TURN_END))


def _group_turns_into_spans(
    turns: DataFrame, system_tokens: Column, capacity: Column, overlap: Column
) -> DataFrame:
    """Group the turns after the system turn into spans with ``start`` and ``stop`` token offsets.

    The conversation is divided into chunks of ``capacity`` tokens that overlap by ``overlap``. Each turn is assigned
    to the first chunk that contains its end. A turn that starts before that chunk gets its own span.
    """
    is_system = F.col("system").isNotNull() & (F.col("before") == 0)
    start = F.greatest(F.col("before") - system_tokens, F.lit(0))
    stop = F.col("before") + F.col("tokens") - system_tokens
    chunk_idx = F.greatest(F.ceil((stop - capacity) / (capacity - overlap)), F.lit(0))
    span_id = 2 * chunk_idx - (start < chunk_idx * (capacity - overlap)).cast("int")
    dialogue_turn = F.when(~is_system, F.struct(start.alias("start"), "entry"))
    return (
        turns.filter(~is_system | (F.col("tokens") == F.col("total")))
        .groupBy("conv_id", "system", span_id.alias("span"))
        .agg(
            F.min("turn").alias("turn"),
            F.min(start).alias("start"),
            F.max(stop).alias("stop"),
            F.sort_array(F.collect_list(dialogue_turn)).alias("turns"),
        )
        .withColumnRenamed("span", "entry")
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def render_turns(column_name: str) -> Column:
        return F.array_join(F.transform(column_name, _format_turn), "")

    def make_accumulator(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.cast(_SPANS_SCHEMA).alias("spans"))

    def accumulate_spans(acc: Column, entry: Column) -> Column:
        target = F.struct(
            acc.at + F.length(_format_opening_tag(entry)), F.length(escape(entry.text))
        )
        spans = F.when(
            entry.role == ASSISTANT,
            F.concat(acc.spans, F.array(target).cast(_SPANS_SCHEMA)),
        )
        return make_accumulator(
            acc.at + F.length(_format_turn(entry)), spans.otherwise(acc.spans)
        )

    context = F.concat(F.array_compact(F.array("system.entry")), F.col("history.entry"))
    initial_acc = make_accumulator(F.length(render_turns("context")), F.array())
    return windows.withColumn("context", context).select(
        "conv_id",
        "window_index",
        F.concat(render_turns("context"), render_turns("turns.entry")).alias("text"),
        F.aggregate(
            "turns.entry", initial_acc, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
        F.when(F.col("window_index") > 0, F.size("context"))
        .otherwise(0)
        .alias("repeated_turns"),
        "n_tokens",
    )
