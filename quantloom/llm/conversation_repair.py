"""Detect faults in conversations and repair their structure with minimum-cost edits.

A conversation that fits in one part is repaired in the task that aggregates it. A longer one is repaired across
multiple tasks with the same result: each part computes the shortest path through its edit lattice for every pair of
states, a second search over those costs selects the states at the part boundaries, and each part is then repaired
between its entry and exit states.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    element_at,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from quantloom.llm import batches
from quantloom.llm.conversations import (
    MAX_COUNT,
    PartLimits,
    iter_conversations,
    split_conversations,
    repartition_and_sort_parts,
    aggregate_conversation_parts,
)
from quantloom.llm.edit_lattice import (
    FINAL_LAYER,
    EXPECTED_NEXT_ROLE,
    END,
    ROLE_NAMES,
    START,
    Edit,
    find_shortest_path,
    build_row_layer,
)
from quantloom.operators.joins import lookup_join
from quantloom.runtime import stored

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# ASCII whitespace, sentence-ending punctuation, and the allowed role transitions as pairs of initials.
WHITE_SPACE = " \t\n\v\f\r"
FULL_STOPS = ".!?"
LEGAL_PAIRS = ("su", "ua", "au")

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_REPAIR_RESULT_TYPE = pa.struct(
    dict.fromkeys(COUNT_COLUMNS, pa.int64())
    | {"audit": pa.string(), "turns": _TURNS_TYPE}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("label", "cost", "before", "after"), pa.int64()))
)
_PART_CONTEXT_TYPE = pa.struct(
    {
        "row": pa.int64(),
        "first": pa.int32(),
        "last": pa.int32(),
        "prior_turn": pa.int64(),
        "prior_role": pa.string(),
    }
)
_SOLVER_CACHE_SIZE = 4096

# Maps a signature (role initial and fault per row), an entry state and an exit state to the minimum-cost edits.
Solver = Callable[[tuple[tuple[str, str | None], ...], int, int], list[Edit] | None]


def repair_conversations(
    turns: DataFrame, size: PartLimits = PartLimits()
) -> DataFrame:
    """Repair conversations given as ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, part, is_whole``, :data:`COUNT_COLUMNS`, ``audit`` and ``turns``.

    Only the first matching fault of a row is counted: ``blank``, ``duplicate`` (same role and text as an earlier row),
    or ``truncated`` (no sentence-ending punctuation). ``gaps`` counts missing turn numbers, capped at the maximum long
    value, and ``illegal`` counts disallowed role transitions between adjacent turns. ``audit`` has one letter per
    edit: K (keep), R (reassign role), D (delete) or I (insert an empty turn). Cost ties are broken by the ASCII order
    of the audit. ``turns`` holds the repaired roles and texts.

    A long conversation spans several rows; sum their counts and concatenate their audits and turns in ``part`` order.
    A single text is never split. A null role or text is treated as empty. Null turn numbers sort first, ties are
    broken by role and then text, and a repeated row counts as a duplicate. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and an empty input gives an empty result.
    """
    parts_df = split_conversations(turns, size, nulls_first=True)
    whole_df = parts_df.where("is_whole").withColumns(
        {"first": lit(START), "last": lit(END)}
    )
    split_df = stored(
        parts_df.where("NOT is_whole").withColumn("row", monotonically_increasing_id()),
        "long-conversations",
    )
    split_df = split_df.join(_find_cross_part_duplicates(split_df), "row", "left")
    resolved_df = split_df.join(_resolve_part_contexts(split_df), "row").unionByName(
        whole_df, allowMissingColumns=True
    )
    repaired = _map_parts(
        _repair_part, _REPAIR_RESULT_TYPE, "turns", "repeats", *_PART_CONTEXT_TYPE.names
    ).alias("mended")
    return (
        resolved_df.select("conv_id", "part", "is_whole", repaired)
        .select("*", "mended.*")
        .drop("mended")
    )


def build_repair_report(
    turns: DataFrame, expected: DataFrame | None = None, size: PartLimits = PartLimits()
) -> DataFrame:
    """Summarize :func:`repair_conversations` per ``conv_id``: :data:`COUNT_COLUMNS`, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns, formatted as one ``role:text`` line each. Any ``conv_id`` in ``expected``
    that has no turns is reported as an empty conversation.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    transcript = when(F.size("turns") > 0, array_join(lines, "\n"))
    parts_df = repair_conversations(turns, size).withColumn(
        "repaired_sha256", transcript
    )
    report_df = aggregate_conversation_parts(
        parts_df, COUNT_COLUMNS, ["repaired_sha256"], ["audit"], separator="\n"
    )
    if expected is None:
        return report_df
    missing_df = (
        expected.select("conv_id")
        .distinct()
        .subtract(turns.select("conv_id").distinct())
    )
    return report_df.union(
        missing_df.select(
            "conv_id", *(lit(0) for _ in COUNT_COLUMNS), lit(""), sha2(lit(""), 256)
        )
    )


def _find_cross_part_duplicates(split_df: DataFrame) -> DataFrame:
    """Return, per ``row``, the positions (``repeats``) of turns whose role and text occur in an earlier part."""
    hash_expr = (
        "unhex(sha2(concat_ws(':', length(turn.role), turn.role, turn.text), 256))"
    )
    turns_df = split_df.selectExpr(
        "conv_id", "row", "part", "posexplode(turns) AS (place, turn)"
    )
    turns_df = turns_df.selectExpr(
        "row", "part", "place", f"struct(conv_id, {hash_expr} AS content) AS saying"
    )
    part_ranges_df = turns_df.groupBy("saying").agg(
        F.min("part").alias("earliest"), F.max("part").alias("latest")
    )
    duplicates_df = lookup_join(
        turns_df, part_ranges_df.where("earliest < latest"), ["saying"], "row"
    ).where("part > earliest")
    return stored(
        duplicates_df.groupBy("row").agg(collect_list("place").alias("repeats")),
        "repeated-turns",
    )


def _resolve_part_contexts(split_df: DataFrame) -> DataFrame:
    """Return, per ``row``, its entry and exit states on the minimum-cost path and the previous part's last turn."""

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, conversation_parts in iter_conversations(record_batches):
            parts = list(conversation_parts)
            layers = [
                [Edit(**transition) for transition in part.pop("passages")]
                for part in parts
            ]
            states = [
                edit.before
                for edit in find_shortest_path([*layers, FINAL_LAYER], START, END)[
                    : len(parts)
                ]
            ]
            prior_turns = [
                (None, None),
                *((part["turn"], part["role"]) for part in parts),
            ]
            contexts = zip(parts, pairwise([*states, END]), prior_turns)
            yield pa.record_batch(
                pa.array(
                    [
                        (part["row"], *state_pair, *prior)
                        for part, state_pair, prior in contexts
                    ],
                    _PART_CONTEXT_TYPE,
                )
            )

    transitions = _map_parts(
        _compute_part_transitions, _TRANSITIONS_TYPE, "turns", "repeats"
    ).alias("passages")
    last_turn = element_at("turns", -1)
    last_turn_cols = last_turn["turn"].alias("turn"), substring(
        last_turn["role"], 1, 1
    ).alias("role")
    summaries_df = repartition_and_sort_parts(
        split_df.select("conv_id", "part", "row", transitions, *last_turn_cols)
    )
    return summaries_df.mapInArrow(
        resolve_partition, from_arrow_type(_PART_CONTEXT_TYPE)
    )


def _map_parts(
    part_fn: Callable[[dict, Solver], object], result_type: pa.DataType, *columns: str
) -> Column:
    def solve(signature: tuple, entry_state: int, exit_state: int) -> list[Edit] | None:
        layers = {
            row_signature: build_row_layer(*row_signature)
            for row_signature in set(signature)
        }
        return find_shortest_path(
            [*map(layers.get, signature), *[FINAL_LAYER] * (exit_state == END)],
            entry_state,
            exit_state,
        )

    def process_batch(parts: pa.Array) -> Iterator[pa.Array]:
        solver = functools.lru_cache(_SOLVER_CACHE_SIZE)(solve)
        turns = parts.field("turns")
        sizes = batches.list_sums(
            pc.binary_length(turns.flatten().field("text")).to_numpy(),
            batches.list_sizes(turns),
        )
        for chunk in batches.runs(sizes, batches.SLICE_BYTES):
            yield pa.array(
                [part_fn(part, solver) for part in parts[chunk].to_pylist()],
                result_type,
            )

    return batches.map_arrays(
        process_batch, from_arrow_type(result_type).simpleString(), struct(*columns)
    )


def _part_signature(part: dict) -> Iterator[tuple[str, str | None]]:
    """Yield the role initial and first matching fault of each turn."""
    seen = set()
    duplicate_positions = set(part["repeats"] or ())
    for position, turn in enumerate(part["turns"]):
        dedup_key = (turn["role"], turn["text"])
        last_char = turn["text"].rstrip(WHITE_SPACE)[-1:]
        fault_flags = (
            not last_char,
            dedup_key in seen or position in duplicate_positions,
            last_char not in FULL_STOPS,
        )
        yield turn["role"][:1], (
            FAULTS[fault_flags.index(True)] if any(fault_flags) else None
        )
        seen.add(dedup_key)


def _compute_part_transitions(
    part: dict, solver: Solver
) -> list[tuple[int, int, int, int]]:
    """Return a part's minimum-cost path for each pair of states, as a single edit labelled by its audit's rank.

    Every audit ends with the part's last row, so none is a prefix of another and concatenation preserves their order.
    """
    signature = tuple(_part_signature(part))
    paths = filter(
        None,
        (
            solver(signature, entry_state, exit_state)
            for entry_state in EXPECTED_NEXT_ROLE
            for exit_state in EXPECTED_NEXT_ROLE
        ),
    )
    ranked_paths = enumerate(sorted(paths, key=_format_audit))
    return [
        (rank, sum(edit.cost for edit in path), path[0].before, path[-1].after)
        for rank, path in ranked_paths
    ]


def _repair_part(part: dict, solver: Solver) -> dict:
    signature = tuple(_part_signature(part))
    rows = iter(part["turns"])
    repaired_turns = []
    path = [
        edit for edit in solver(signature, part["first"], part["last"]) if edit.label
    ]
    for edit in path:
        row = next(rows) if edit.rows else {"text": ""}
        if edit.label != "D":
            repaired_turns.append(
                (
                    row["role"] if edit.label == "K" else ROLE_NAMES[edit.after],
                    row["text"],
                )
            )

    initials, faults = zip(*signature)
    role_pairs = pairwise(
        initial for initial in (part["prior_role"], *initials) if initial is not None
    )
    turn_numbers = {part["prior_turn"], *(turn["turn"] for turn in part["turns"])} - {
        None
    }
    return {fault: faults.count(fault) for fault in FAULTS} | {
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), MAX_COUNT
            )
            if turn_numbers
            else 0
        ),
        "illegal": sum(
            prev_role + next_role not in LEGAL_PAIRS
            for prev_role, next_role in role_pairs
        ),
        "cost": sum(edit.cost for edit in path),
        "audit": _format_audit(path),
        "turns": repaired_turns,
    }


def _format_audit(path: list[Edit]) -> str:
    return "".join(edit.label for edit in path)
