"""All conversations in these tests are synthetic and deliberately malformed."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from quantloom.llm.conversation_repair import repair_conversations, build_repair_report
from quantloom.llm.conversations import PartLimits
from quantloom.llm.edit_lattice import (
    FINAL_LAYER,
    END,
    START,
    find_shortest_path,
    build_row_layer,
)
from tests.helpers import max_partition_rows, create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def choices(role: str, fault: str | None) -> list[tuple[int, str, str | None]]:
    """Return the cost, label and resulting role of each edit allowed for a row."""
    keep_edits = (
        [(0, "K", role), (2, "R", "user"), (2, "R", "assistant")]
        if fault in (None, "truncated")
        else []
    )
    return [
        (3, "D", None),
        *(
            (cost + bool(fault), label, new_role)
            for cost, label, new_role in keep_edits
        ),
    ]


def find_min_cost_edit_script(
    rows: list[tuple[str, str, str | None]], merge: bool
) -> tuple[int, str, tuple]:
    """Find the cheapest valid edit script by enumeration. With ``merge``, prune to the best prefix per last role."""

    def filter_valid(scripts, pattern="s?(ua)*u?"):
        valid = [
            s
            for s in scripts
            if re.fullmatch(pattern, "".join(role[:1] or "?" for role, _ in s[2]))
        ]
        ordered = sorted(valid, reverse=True)
        return (
            list(
                {
                    script[2] and script[2][-1][0][0]: script for script in ordered
                }.values()
            )
            if merge
            else valid
        )

    def expand_with_inserts(scripts):
        inserts = [
            roles
            for count in range(3)
            for roles in product(("user", "assistant"), repeat=count)
        ]
        for (cost, labels, turns), roles in product(scripts, inserts):
            yield cost + 2 * len(roles), labels + "I" * len(roles), (
                *turns,
                *((role, "") for role in roles),
            )

    scripts = [(0, "", ())]
    for role, text, fault in rows:
        scripts = filter_valid(
            (
                cost + edit_cost,
                labels + label,
                turns if new_role is None else (*turns, (new_role, text)),
            )
            for (cost, labels, turns), (edit_cost, label, new_role) in product(
                expand_with_inserts(scripts), choices(role, fault)
            )
        )
    return min(filter_valid(expand_with_inserts(scripts), "(s?(ua)+)?"))


def reference_report(rows) -> set[tuple]:
    conversations, report = defaultdict(list), set()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        messages, faults = [row[2:] for row in sorted(conv_rows)], []
        for i, (role, text) in enumerate(messages):
            if not text.encode().strip():
                faults.append("blank")
            elif (role, text) in messages[:i]:
                faults.append("duplicate")
            else:
                faults.append(
                    None if text.encode().strip()[-1] in b".!?" else "truncated"
                )
        turn_numbers = {row[1] for row in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, labels, turns = find_min_cost_edit_script(
            [(*row, fault) for row, fault in zip(messages, faults)], merge=True
        )
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report.add(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, labels, digest)
        )
    return report


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        None,
        "",
        " \n",
        "\xa0",
        "Yes.",
        "No! \t",
        "cut off",
        *(f"Line {i}?" for i in range(25)),
    ]
    synthetic_rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * size)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in zip(
            [None, *range(150)], [5, 90, 40, *rng.choices(range(1, 10), k=148)]
        )
        for _ in range(size)
    ]
    return [
        *synthetic_rows,
        *synthetic_rows[::20],
        *((900, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]


def test_shortest_path_matches_brute_force():
    turn_types = [*product("suax", (None, "truncated")), ("u", "blank")]
    sequences = [
        *(
            sequence
            for size in range(3)
            for sequence in product(turn_types, repeat=size)
        )
    ]
    sequences += [random.Random(seed).choices(turn_types, k=4) for seed in range(40)]
    for sequence in sequences:
        path = find_shortest_path(
            [*(build_row_layer(*turn_type) for turn_type in sequence), FINAL_LAYER],
            START,
            END,
        )
        expected = find_min_cost_edit_script(
            [(role_initial, "", fault) for role_initial, fault in sequence], merge=False
        )
        assert (
            sum(edit.cost for edit in path),
            "".join(edit.label for edit in path),
        ) == expected[:2]


def test_repair_drops_duplicate_turn_and_inserts_missing_reply(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("assistant", "Hello!"),
        ("user", "Bye."),
    ]
    turns_df = create_dataframe(
        spark, TURNS_SCHEMA, [(1, 2 * i, *turn) for i, turn in enumerate(messages)]
    )
    (row,) = repair_conversations(turns_df).collect()
    assert row[3:-1] == (4, 0, 1, 1, 1, 6, "KKDKKI")
    assert list(map(tuple, row.turns)) == [
        *messages[:2],
        *messages[3:],
        ("assistant", ""),
    ]


@pytest.mark.parametrize(
    "size", [PartLimits(), PartLimits(turns=1), PartLimits(turns=4, text_bytes=40)]
)
def test_report_matches_reference_regardless_of_part_limits(spark, rows, size):
    turns_df = with_clashing_columns(
        create_dataframe(spark, TURNS_SCHEMA, rows)
    ).repartition(3)
    report = build_repair_report(turns_df, size=size).collect()
    assert len(report) == 152 and set(map(tuple, report)) == reference_report(rows)


def test_report_handles_empty_conversations_and_max_turn_gap(spark):
    empty_df = create_dataframe(spark, TURNS_SCHEMA, [])
    expected_ids_df = create_dataframe(spark, "conv_id long", [(1,), (1,)])
    assert build_repair_report(empty_df).collect() == []
    assert build_repair_report(empty_df, expected_ids_df).collect() == [
        (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
    max_gap_df = create_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")],
    )
    assert [
        row[1:-1] for row in build_repair_report(max_gap_df, expected_ids_df).collect()
    ] == [(2**63 - 1, 0, 0, 0, 0, 0, "KK")]


@pytest.mark.usefixtures("tiny_tasks")
def test_long_conversation_is_repaired_across_partitions(spark):
    turns_df = create_dataframe(
        spark, TURNS_SCHEMA, [(1, None, "user", f"{i % 3000}.") for i in range(4000)]
    )
    parts_df = repair_conversations(
        turns_df.repartition(3), PartLimits(turns=100)
    ).checkpoint()
    assert max_partition_rows(parts_df) < parts_df.count() / 2
    assert parts_df.selectExpr("sum(duplicate)", "sum(cost)").first() == (
        1000,
        1000 * 3 + 1500 * 2,
    )
