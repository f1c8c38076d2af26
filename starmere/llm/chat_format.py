"""Split conversations into training windows that fit a token budget, using built-in Spark functions.

Prefix sums of the token counts determine spans of whole turns. Every window starts with the system turn and repeats
some history for context. The loss mask covers an assistant turn only in the first window that contains it.

To limit skew, conversations are processed in *sections* of about 32 token budgets. Nearly all conversations fit in one
section and are shuffled once. For longer ones, prefix sums are first computed per slice to assign turns to sections.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmere.llm import chat_template
from starmere.llm.rows import let, text_or_empty
from starmere.llm.tasks import use_small_batches
from starmere.operators.skew import Lookup, lookup_join
from starmere.settings import Threshold
from starmere.storage.scratch import ScratchDirectory

# The range of turn numbers per slice when computing the prefix sums of a long conversation.
SLICE_TURNS = Threshold("spark.starmere.llm.sliceTurns", 4096)
# Conversations whose windows exceed this total size are hashed incrementally rather than in a single row.
DIGEST_BYTES = Threshold("spark.starmere.llm.digestBytes", 16 << 20)

_BUDGETS_PER_SECTION = 32
# Template overhead per turn: the start marker, the role, the end marker and their newlines.
_TEMPLATE_TOKENS = 5
_TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


@dataclass(frozen=True)
class TokenBudget:
    """A limit of `tokens` per window, of which up to `history_tokens` are used to repeat preceding turns."""

    tokens: int = 1024
    history_tokens: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens:
            raise ValueError("history_tokens must be at least 0 and less than tokens")


def format_chats(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    *,
    text_tokens: Column | None = None
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per training window:

    * `conv_id` and `first_turn`, the zero-based position of the first turn not included in an earlier window;
    * `repeated_turns` and `new_turns`: the number of turns repeated from earlier windows, and of those that follow;
    * `n_tokens`, and the formatted `text`;
    * `loss_spans`: the zero-based `start` and the `length` of each new assistant text, in code points;
    * `total_turns`: the conversation's turn count, equal to the sum of `new_turns` over its windows.

    `text_tokens` is the token count of a row's text and defaults to counting words and symbols. Text is never
    truncated: a turn that does not fit with the system turn gets its own window, whose `n_tokens` exceeds the budget.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation. Rows are ordered by
    `turn`, nulls last, then by role and text. Duplicate rows are separate turns. Only a leading system turn is
    repeated in every window. Other columns are ignored.
    """
    text = text_or_empty()
    token_count = (
        F.regexp_count(text, F.lit(_TOKEN_PATTERN))
        if text_tokens is None
        else text_tokens
    )
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text.alias("text"),
        (F.greatest(token_count.cast("bigint"), F.lit(0)) + _TEMPLATE_TOKENS).alias(
            "tokens"
        ),
        F.floor(F.col("turn") / SLICE_TURNS.get(conversations.sparkSession)).alias(
            "slice"
        ),
    )
    return _render_windows(_windows(_build_sections(turns, budget), budget))


def compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    """Hash each conversation as reconstructed from its windows and loss masks, to verify that formatting is lossless.

    `turns_sha256` covers the role, newline, text and newline of each of the `n_turns`. `loss_sha256` covers the
    `loss_chars` in the loss mask. `formatted_chars` and `n_windows` measure the output. Single-window conversations
    are hashed map-side, so only the texts of longer ones are shuffled. Spark's SHA-256 needs the whole text in one
    row, so conversations larger than `DIGEST_BYTES` are instead hashed in Python, one window at a time.
    """
    new_turns = F.slice(
        chat_template.parse_turns(F.col("text")),
        F.col("repeated_turns") + 1,
        F.col("new_turns"),
    )
    serialized = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = chat_template.extract_loss_targets(F.col("text"), F.col("loss_spans"))
    is_single_window = F.col("new_turns") == F.col("total_turns")
    parts = windows.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.when(~is_single_window, F.octet_length("text")).alias("part_bytes"),
        F.when(
            is_single_window,
            let(serialized, lambda turns: _digest_struct(turns, targets)),
        ).alias("digests"),
        F.when(
            ~is_single_window,
            F.struct("first_turn", serialized.alias("turns"), targets.alias("targets")),
        ).alias("part"),
    )
    scratch = ScratchDirectory(windows.sparkSession)
    parts = scratch.keep(parts)
    sizes = parts.groupBy("conv_id").agg(F.sum("part_bytes").alias("bytes"))
    oversized, metrics = scratch.keep_measured(
        sizes.where(F.col("bytes") > DIGEST_BYTES.get(windows.sparkSession))
    )
    if not metrics["rows"]:
        return _compute_aggregated_digests(parts)
    oversized_ids = Lookup(oversized.select("conv_id"), ["conv_id"], scratch)
    aggregated = _compute_aggregated_digests(
        oversized_ids.join(parts, "left_anti", match_nulls=True)
    )
    return aggregated.unionByName(
        _compute_streamed_digests(
            oversized_ids.join(parts, "left_semi", match_nulls=True), aggregated.schema
        )
    )


def _compute_streamed_digests(parts: DataFrame, schema: StructType) -> DataFrame:
    """Compute digests incrementally. Spark sorts the windows, spilling if needed; Python holds one batch at a time."""
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, windows in groupby(rows, lambda row: row["conv_id"]):
            hashers = {"turns_sha256": sha256(), "loss_sha256": sha256()}
            totals = dict.fromkeys(
                ["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0
            )
            for window in windows:
                for name, hasher in hashers.items():
                    hasher.update(window[name])
                for name in totals:
                    totals[name] += window[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **digests}], arrow_schema
            )

    use_small_batches(parts.sparkSession)
    hash_inputs = parts.select(
        "conv_id",
        "part.first_turn",
        F.array_join("part.turns", "").cast("binary").alias("turns_sha256"),
        F.array_join("part.targets", "").cast("binary").alias("loss_sha256"),
        F.size("part.turns").alias("n_turns"),
        F.length(F.array_join("part.targets", "")).alias("loss_chars"),
        F.col("chars").alias("formatted_chars"),
        F.lit(1).alias("n_windows"),
    )
    return (
        hash_inputs.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(hash_conversations, schema)
    )


def _compute_aggregated_digests(parts: DataFrame) -> DataFrame:
    aggregated = parts.groupBy("conv_id").agg(
        F.max("digests").alias("digests"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    digests = F.coalesce(
        "digests", _digest_struct(F.flatten("parts.turns"), F.flatten("parts.targets"))
    )
    return aggregated.select(
        "conv_id", F.inline(F.array(digests)), "formatted_chars", "n_windows"
    )


def _digest_struct(turns: Column, targets: Column) -> Column:
    loss_text = F.array_join(targets, "")
    return F.struct(
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )


def _build_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per section, with its `turns` (including `start` and `end` token offsets) and `system` turn."""
    section_tokens = budget.tokens * _BUDGETS_PER_SECTION
    long_slices = Lookup(
        _slice_long_conversations(turns, section_tokens), ["conv_id", "slice"]
    )
    long_conv_turns = long_slices.join(turns, match_nulls=True)
    short_conv_turns = long_slices.join(
        turns, "left_anti", match_nulls=True
    ).withColumns({"section": F.lit(0), "is_new": F.lit(True)})
    assigned_turns = _assign_to_sections(
        long_conv_turns, section_tokens, budget.history_tokens
    )

    running_window = _turn_order_window(["conv_id", "section"], "position")
    is_system = (F.col("position") == 0) & (F.col("role") == "system")
    turn = F.struct(
        "position",
        (F.col("end") - F.col("tokens")).alias("start"),
        "end",
        "is_new",
        "role",
        "text",
    )
    sections = (
        short_conv_turns.unionByName(assigned_turns, allowMissingColumns=True)
        .withColumns(
            {
                "position": F.coalesce(
                    "position", F.row_number().over(running_window) - 1
                ),
                "end": F.sum("tokens").over(running_window),
            }
        )
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list(F.when(~is_system, turn))).alias("turns"),
            F.max(F.when(is_system, F.struct("text", "tokens"))).alias("own_system"),
            F.coalesce(F.max("total_turns"), F.count("*")).alias("total_turns"),
        )
    )
    system_turns = (
        _with_positions(long_conv_turns.where(F.col("turns_before") == 0))
        .where(is_system)
        .select("conv_id", F.struct("text", "tokens").alias("far_system"))
    )
    with_system = lookup_join(
        sections, system_turns, ["conv_id"], "left", match_nulls=True
    )
    system = F.coalesce("own_system", "far_system")
    return with_system.select(
        "conv_id", "section", "turns", "total_turns", system.alias("system")
    )


def _slice_long_conversations(turns: DataFrame, section_tokens: int) -> DataFrame:
    """Return the slices of conversations longer than one section, with each slice's turn and token offsets."""
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy(F.asc_nulls_last("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        turns.groupBy("conv_id", "slice")
        .agg(F.count("*").alias("turns"), F.sum("tokens").alias("tokens"))
        .select(
            "conv_id",
            "slice",
            F.zeroifnull(F.sum("turns").over(preceding_window)).alias("turns_before"),
            F.zeroifnull(F.sum("tokens").over(preceding_window)).alias("tokens_before"),
            F.sum("turns").over(conv_window).alias("total_turns"),
            (F.sum("tokens").over(conv_window) > section_tokens).alias("is_long"),
        )
        .where("is_long")
        .drop("is_long")
    )


def _with_positions(long_conv_turns: DataFrame) -> DataFrame:
    running_window = _turn_order_window(["conv_id", "slice"])
    return long_conv_turns.withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(running_window) - 1,
            "tokens_before": F.col("tokens_before")
            + F.sum("tokens").over(running_window)
            - F.col("tokens"),
        }
    )


def _assign_to_sections(
    long_conv_turns: DataFrame, section_tokens: int, history_tokens: int
) -> DataFrame:
    """Assign each turn to the section where it starts, and copy turns near the end to the next section as history."""
    first_section = F.floor(F.col("tokens_before") / section_tokens)
    last_section = F.floor((F.col("tokens_before") + history_tokens) / section_tokens)
    return (
        _with_positions(long_conv_turns)
        .withColumn("section", F.explode(F.sequence(first_section, last_section)))
        .withColumn("is_new", F.col("section") == first_section)
        .drop("turns_before", "tokens_before")
    )


def _turn_order_window(partition_cols: list[str], *order_cols: str) -> WindowSpec:
    """Build a running window over turns. `order_cols` sort first and break ties between otherwise identical rows."""
    window_spec = Window.partitionBy(*partition_cols).orderBy(
        *order_cols, F.asc_nulls_last("turn"), "role", "text", "tokens"
    )
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _windows(sections: DataFrame, budget: TokenBudget) -> DataFrame:
    """Greedily pack new turns into spans, reserving tokens for history, then prepend the history that fits."""
    capacity = budget.tokens - F.zeroifnull("system.tokens")
    section_start = F.get("turns", 0)["start"]

    def add_turn(spans: Column, turn: Column) -> Column:
        current = F.try_element_at(spans, F.lit(-1))
        history_tokens = F.least(
            current["start"] - section_start, F.lit(budget.history_tokens)
        )
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), current.withField("end", turn["end"])
        )
        appended = F.array_append(
            spans,
            F.struct(
                *(turn[name].alias(name) for name in ("position", "start", "end"))
            ),
        )
        return F.when(
            turn["end"] - current["start"] + history_tokens <= capacity, extended
        ).otherwise(appended)

    empty_spans = F.array().cast(
        "array<struct<position: bigint, start: bigint, end: bigint>>"
    )
    spans = F.aggregate(
        F.filter("turns", lambda turn: turn["is_new"]), empty_spans, add_turn
    )
    start = F.col("span.start")
    end = F.col("span.end")
    min_start = F.least(
        start, F.greatest(start - budget.history_tokens, end - capacity)
    )
    return (
        sections.select("*", F.posexplode_outer(spans).alias("number", "span"))
        .withColumn("is_first", (F.col("section") == 0) & (F.zeroifnull("number") == 0))
        .where(F.col("span").isNotNull() | F.col("is_first"))
        .withColumn(
            "turns",
            F.filter(
                "turns",
                lambda turn: (turn["start"] >= min_start) & (turn["end"] <= end),
            ),
        )
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def build_piece(
        role: Column, text: Column, tokens: Column, is_new: Column
    ) -> Column:
        return F.struct(
            chat_template.header(role).alias("header"),
            chat_template.escape_special_tokens(text).alias("body"),
            tokens.alias("tokens"),
            is_new.alias("is_new"),
            (is_new & (role == "assistant")).alias("is_target"),
        )

    def render_turn(turn: Column) -> Column:
        return build_piece(
            turn["role"],
            turn["text"],
            turn["end"] - turn["start"],
            turn["start"] >= F.col("span.start"),
        )

    system_piece = build_piece(
        F.lit("system"), F.col("system.text"), F.col("system.tokens"), F.col("is_first")
    )
    prefix = F.array_compact(F.array(F.when(F.col("system").isNotNull(), system_piece)))
    return windows.select(
        "conv_id",
        F.when(F.col("is_first"), 0)
        .otherwise(F.col("span.position"))
        .alias("first_turn"),
        F.inline(
            F.array(
                let(
                    F.concat(prefix, F.transform("turns", render_turn)),
                    _build_window_struct,
                )
            )
        ),
        "total_turns",
    )


def _build_window_struct(pieces: Column) -> Column:
    def update_mask(mask: Column, piece: Column) -> Column:
        start = mask["chars"] + F.length(piece["header"])
        length = F.length(piece["body"])
        with_span = F.array_append(
            mask["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length + len(chat_template.TURN_END)).alias("chars"),
            F.when(piece["is_target"], with_span)
            .otherwise(mask["spans"])
            .alias("spans"),
        )

    empty_mask = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    texts = F.transform(
        pieces,
        lambda piece: F.concat(
            piece["header"], piece["body"], F.lit(chat_template.TURN_END)
        ),
    )
    new_turns = F.size(F.filter(pieces, lambda piece: piece["is_new"]))
    return F.struct(
        (F.size(pieces) - new_turns).alias("repeated_turns"),
        new_turns.alias("new_turns"),
        F.aggregate(
            pieces["tokens"],
            F.lit(0).cast("bigint"),
            lambda total, tokens: total + tokens,
        ).alias("n_tokens"),
        F.array_join(texts, "").alias("text"),
        F.aggregate(pieces, empty_mask, update_mask)["spans"].alias("loss_spans"),
    )
