"""Format conversations as training text: a state machine validates role order and emits segments with loss flags.

No task holds a whole conversation in memory. Turns are split by turn number into chunks (the `stretch`
column). Each chunk computes its exit state for every possible entry state, these transitions are composed
in order, and each chunk is then formatted from its resolved entry state.
"""

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from flatledger.llm.batches import rows_to_batches, batches_to_rows
from flatledger.llm.chat_template import INVALID_STATE, ChatTemplate
from flatledger.llm.frames import stored, text_or_empty
from flatledger.operators.keyed import broadcast_if_small, null_safe_join

_LAST_CHUNK_ID = 2**63 - 1

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_CHUNK_TRANSITIONS_SCHEMA = pa.schema(
    {"conv_id": _ID, "stretch": _ID, "turns": _ID, "exits": pa.list_(_TEXT)}
)
_ENTRY_STATES_SCHEMA = pa.schema(
    {"conv_id": _ID, "stretch": _ID, "position": _ID, "state": _TEXT}
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "conv_id": _ID,
        "position": _ID,
        "part": _ID,
        "text": _TEXT,
        "loss": _FLAG,
        "state": _TEXT,
    }
)
_SUMMARIES_SCHEMA = pa.schema(
    {
        "conv_id": _ID,
        "n_turns": _ID,
        "turns_sha256": _TEXT,
        "loss_chars": _ID,
        "loss_sha256": _TEXT,
        "formatted_chars": _ID,
        "first_illegal_turn": _ID,
        "complete": _FLAG,
    }
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_chunk: int = 256
) -> DataFrame:
    """Format each turn (`conv_id`, `turn`, `role`, `text`) as three segments: header, text and footer.

    Concatenated in order, the segments form the formatted conversation. Each has its turn's zero-based
    `position`, its `part` index within the turn, its `text` and `loss` flag, and the `state` after the turn.
    From the first invalid turn on, the state is `INVALID_STATE`; these turns are still formatted so that
    the caller can decide what to drop.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers sort last.
    Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns are dropped.
    """
    states = template.states
    chunk_keys = ["conv_id", "stretch"]
    sort_cols = [asc_nulls_last("turn"), "role"]
    chunked = turns.select(
        col("conv_id").cast("bigint"),
        expr(
            f"coalesce(bigint(turn) div {turns_per_chunk:d}, {_LAST_CHUNK_ID}) AS stretch"
        ),
        col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def compute_transitions(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        exit_states, n_turns = states, 0
        for _, role in rows:
            exit_states, n_turns = [
                template.step(state, role) for state in exit_states
            ], n_turns + 1
        yield *key, n_turns, exit_states

    def resolve_entry_states(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        position, state = 0, template.start
        for chunk_id, n_turns, exit_states in rows:
            if position:
                yield *key, chunk_id, position, state
            position = position + n_turns
            state = exit_states[states.index(state)]

    def emit_segments(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        state = None
        for offset, (_, role, text, position, entry_state) in enumerate(rows):
            state = template.step(state or entry_state or template.start, role)
            for part, segment in enumerate(template.segments(role, text)):
                yield key[0], (position or 0) + offset, part, *segment, state

    transitions = _map_sorted_groups(
        chunked.drop("text"),
        chunk_keys,
        sort_cols,
        compute_transitions,
        _CHUNK_TRANSITIONS_SCHEMA,
    )
    entry_states = broadcast_if_small(
        stored(
            _map_sorted_groups(
                transitions,
                ["conv_id"],
                ["stretch"],
                resolve_entry_states,
                _ENTRY_STATES_SCHEMA,
            )
        )
    )
    return _map_sorted_groups(
        null_safe_join(chunked, entry_states, chunk_keys, "left"),
        chunk_keys,
        [*sort_cols, "text"],
        emit_segments,
        _SEGMENTS_SCHEMA,
    )


def audit_conversations(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse the formatted text using only its markup, and return one summary row per conversation.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. `first_illegal_turn` is a position or null, and
    `complete` means the state machine ended in an accepting state with no unparsed text. SHA-256 can't be
    parallelized, so a single task streams each conversation, buffering one turn at a time.
    """

    def audit(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        buffer = ""
        first_invalid = None
        for position, _, text, loss, state in rows:
            n_chars = n_chars + len(text)
            buffer = buffer + text
            first_invalid = (
                position
                if first_invalid is None and state == INVALID_STATE
                else first_invalid
            )
            if loss:
                loss_chars += len(unescaped := template.unescaped(text))
                loss_hash.update(unescaped.encode())
            while turn := template.read_turn(buffer):
                role, content, buffer = turn
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
        complete = state in template.accepting and not buffer
        yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars, first_invalid, complete

    return _map_sorted_groups(
        segments.select(*_SEGMENTS_SCHEMA.names),
        ["conv_id"],
        ["position", "part"],
        audit,
        _SUMMARIES_SCHEMA,
    )


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each group's sorted rows through `func(key, rows)`.

    `keys` must be the leading columns of `df`. They are passed as `key` and omitted from `rows`.
    """
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(batches_to_rows(batches), get_key)
        return rows_to_batches(
            (row for key, group in groups for row in func(key, map(get_values, group))),
            schema,
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *sort_cols)
        .mapInArrow(map_partition, from_arrow_schema(schema))
    )
