"""Format conversations as training text with a loss mask, verified by round-trip parsing."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.llm.arrays import to_struct_array
from studytide.llm.batches import map_partition_rows
from studytide.llm.chat_template import ChatTemplate, Turn
from studytide.operators.ranking import with_running_total
from studytide.sources.files import materialize_with_count

PART_CHARS = 2**22
_TURN_CHARS = 32  # fixed overhead added to each turn's length, which caps the number of turns per part
_TURNS_PER_BUCKET = 2**12

_PART_COLUMNS = ("conv_id", "part", "whole")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED_SCHEMA = (
    "struct<formatted: string, loss_spans: array<struct<start: long, end: long>>>"
)
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, whole, formatted, loss_spans).

    ``loss_spans`` contains the code point range of each ``trained_role`` text. Each conversation becomes one row with
    ``whole`` set, unless it exceeds ``part_chars``, in which case it is split at turn boundaries into ordered parts.
    Turns are sorted by ``turn`` (nulls last), then role and text; duplicate rows are kept. Null text is treated as
    empty. Null and unknown roles are preserved. Rows with a null id form one conversation. Other columns are ignored.
    """

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def render(conversations: pa.Array, part_numbers: pa.Array) -> pa.Array:
        texts, loss_spans = [], []
        for rows, part in zip(conversations, part_numbers.to_pylist()):
            formatted, parsed_turns = template.format(
                [Turn(row["role"], row["text"]) for row in rows.as_py()], part == 0
            )
            texts.append(formatted)
            loss_spans.append(
                [
                    (parsed.start, parsed.end)
                    for parsed in parsed_turns
                    if parsed.turn.role == trained_role
                ]
            )
        return to_struct_array(
            formatted=pa.array(texts, pa.string()),
            loss_spans=pa.array(loss_spans, _SPANS_TYPE),
        )

    entry_expr = "struct(turn is null as is_last, turn, role, coalesce(text, '') as text) as entry"
    entries_df = turns_df.selectExpr(
        "conv_id", entry_expr, f"coalesce(length(text), 0) + {_TURN_CHARS}L as chars"
    )
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("rows")
    parts_df = (
        _split_long_conversations(entries_df, part_chars)
        .groupBy("conv_id", "part")
        .agg(sorted_entries)
    )
    parts_df = parts_df.selectExpr(
        "conv_id", "coalesce(part, 0) as part", "part is null as whole", "rows"
    )
    return parts_df.select(*_PART_COLUMNS, render("rows", "part").alias("out")).select(
        *_PART_COLUMNS, "out.*"
    )


def _split_long_conversations(entries_df: DataFrame, part_chars: int) -> DataFrame:
    """Number the parts of each oversized conversation without moving it to a single task. Others get a null ``part``."""
    sizes_df = entries_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("chars").alias("total")
    )
    oversized_df, oversized_count = materialize_with_count(
        sizes_df.filter(F.col("total") > part_chars), "overlong"
    )
    unsplit_exprs = "conv_id", "bigint(null) as part", "entry"
    if not oversized_count:
        return entries_df.selectExpr(*unsplit_exprs)
    unsplit_df, split_df = (
        entries_df.join(oversized_df, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    bucket = F.expr(f"coalesce(entry.turn div {_TURNS_PER_BUCKET}, {2**63 - 1})")
    split_df = with_running_total(
        split_df, ["conv_id"], bucket, ["entry"], F.col("chars")
    )
    split_df = split_df.selectExpr(
        "conv_id", f"(_position - chars) div {part_chars} as part", "entry"
    )
    return unsplit_df.selectExpr(*unsplit_exprs).union(split_df)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of each conversation's formatted text and loss mask, to reconcile with the source.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline; a null role is hashed
    as empty. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Unsplit conversations
    need no shuffle. Split ones are repartitioned by id and streamed part by part, because hashing is sequential.
    """

    def hash_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_count = 0
        loss_chars = 0
        total_chars = 0
        for part in parts:
            text = part["formatted"]
            parsed_turns = template.parse(text)
            if parsed_turns is None:
                raise ValueError(f"conversation {conv_id} does not follow the template")
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(
                    f"{parsed.turn.role or ''}\n{parsed.turn.text}\n"
                    for parsed in parsed_turns
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            turn_count = turn_count + len(parsed_turns)
            loss_chars = loss_chars + len(loss_text)
            total_chars = total_chars + len(text)
        return (
            conv_id,
            turn_count,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            total_chars,
        )

    def hash_partition(parts: Iterator[dict]) -> Iterator[tuple]:
        return starmap(hash_conversation, groupby(parts, lambda part: part["conv_id"]))

    parts_df = formatted_df.select(*_PART_COLUMNS, "formatted", "loss_spans")
    split_df = (
        parts_df.filter("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partition_rows(
        parts_df.filter("whole"), hash_partition, _DIGESTS_SCHEMA
    ).union(map_partition_rows(split_df, hash_partition, _DIGESTS_SCHEMA))
