"""Prefix deduplication of chat logs and rendering as training text.

Chat services often log a full snapshot of the conversation after every turn. A rolling hash over
the turns fingerprints every prefix, and an anti-join drops conversations whose full fingerprint
matches a proper prefix of another. Deduplication runs on digests, so the text is shuffled only
once, for concatenation. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.operators.ordered import (
    RunningAggregate,
    running_count,
    running_sum,
    add_running_aggregates,
)
from tillstream.sources.workspace import (
    materialize_and_free_shuffle,
    materialize_to_parquet,
)

# A fingerprint consists of two 64-bit hashes.
_FINGERPRINT_COLUMNS = ("half_1", "half_2")
_TURN_KEY = ["conv_id", "turn", "content"]
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 2**20
) -> DataFrame:
    """Deduplicate and render chats from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Loss spans are
    zero-based, end-exclusive character ranges covering the text and closing delimiter of each
    ``learned_role`` turn. A conversation is a single row (part 0) unless it exceeds ``part_chars``.
    Part n then contains the turns that start in the n-th block of ``part_chars`` characters, so no
    task has to hold the whole conversation.

    ``turn`` is used only for ordering: nulls sort first, and ties are broken by a hash of role and
    text. Duplicate rows and conversations that are proper prefixes of others are dropped. Among
    identical conversations, the smallest id is kept. A null role defaults to ``unknown`` and null
    text to an empty string. Rows with a null ``conv_id`` are dropped and extra columns are ignored.
    """
    normalised = _normalise_turns(turns, template)
    turn_lengths = normalised.select(
        *_TURN_KEY, "learned_from", length("rendered").alias("chars")
    ).distinct()
    running_aggs = {"place": running_count(), "end": running_sum("chars")}
    start = col("end") - col("chars")
    turn_offsets = add_running_aggregates(
        turn_lengths, ["conv_id"], ["turn", "content"], **running_aggs
    )
    turn_offsets = materialize_and_free_shuffle(
        turn_offsets.withColumns({"start": start, "part": floor(start / part_chars)})
    )

    deduplicated = lookup(
        turn_offsets, _maximal_conversations(turn_offsets), "conv_id", "left_semi"
    )
    deduplicated = materialize_and_free_shuffle(
        deduplicated.groupBy(*_PART_KEY).agg(count("*").alias("n_turns"), _loss_spans())
    )

    # Few turns fall outside part 0, so this table is usually small enough for Spark to broadcast.
    overflow_turns = materialize_to_parquet(
        turn_offsets.filter("part > 0").select(*_TURN_KEY, "part")
    )
    sorted_turns = sort_array(collect_set(struct("turn", "content", "rendered")))
    turns_with_part = lookup(normalised, overflow_turns, _TURN_KEY).fillna({"part": 0})
    parts = (
        turns_with_part.groupBy(*_PART_KEY)
        .agg(sorted_turns.alias("turns"))
        .join(deduplicated, _PART_KEY)
    )
    text = array_join("turns.rendered", "").alias("text")
    return parts.select(*_PART_KEY, "n_turns", text, "loss_spans")


def _normalise_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    header = concat(lit(template.before_role), role, lit(template.after_role))
    digest = sha2(concat_ws(":", length(role), role, text), 256)
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        # Wrap the turn in a struct to make it a null-safe join key.
        struct("turn").alias("turn"),
        unhex(substring(digest, 1, 32)).alias("content"),
        concat(header, text, lit(template.after_text)).alias("rendered"),
        when(role == template.learned_role, length(header)).alias("learned_from"),
    )


def _maximal_conversations(turn_offsets: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` per turn sequence that is not a proper prefix of another.

    A fingerprint is the XOR of the turn hashes, each salted with its position. XOR supports
    partial aggregation, so a very long conversation can be hashed across many tasks.
    """
    turn_hashes = turn_offsets.select(
        "conv_id",
        "place",
        *(
            xxhash64(lit(name), "place", "content").alias(name)
            for name in _FINGERPRINT_COLUMNS
        )
    )
    prefix_aggs = {
        name: RunningAggregate(
            col(name),
            bit_xor,
            lambda column, _: bit_xor(column),
            includes_current=False,
        )
        for name in _FINGERPRINT_COLUMNS
    }
    prefixes = add_running_aggregates(
        turn_hashes, ["conv_id"], ["place"], **prefix_aggs
    ).filter("place > 1")
    fingerprints = turn_hashes.groupBy("conv_id").agg(
        *(bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS)
    )
    deduplicated = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("conv_id").alias("conv_id")
    )
    distinct_prefixes = prefixes.select(*_FINGERPRINT_COLUMNS).distinct()
    return deduplicated.join(
        distinct_prefixes, list(_FINGERPRINT_COLUMNS), "left_anti"
    ).select("conv_id")


def _loss_spans() -> Column:
    """Collect the spans of a part's ``learned_role`` turns, relative to the start of the part."""
    span = struct((col("start") + col("learned_from")).alias("start"), "end")
    spans = sort_array(collect_list(when(col("learned_from").isNotNull(), span)))

    def to_relative_span(span: Column) -> Column:
        return struct(
            *((span[field] - F.min("start")).alias(field) for field in ("start", "end"))
        )

    return transform(spans, to_relative_span).alias("loss_spans")
