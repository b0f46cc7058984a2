"""Test conversation repairs against an exhaustive search over edits. All chat turns here are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from slatewise.llm import derivations, jobs
from slatewise.llm.conversations import FAULT_TYPES, repair_conversations
from slatewise.llm.derivations import CLOSED, START, EditCosts
from slatewise.llm.tables import TABLE_SCHEMAS
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table


def enumerate_repairs(rows: list[tuple], costs: EditCosts):
    """Return the cheapest (cost, audit, turns) for each valid role sequence.

    ``rows`` holds (role, text, fault) tuples. A turn may be inserted in any gap.
    """
    inserts = [
        (0, "", []),
        *[(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")],
    ]
    slots = [inserts]
    for role, text, fault in rows:
        edits, penalty = [(costs.delete, "D", [])], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits.append((penalty, "K", [(role, text)]))
            edits += [
                (costs.rerole + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        slots += [edits, inserts]
    prefixes = {"": (0, "", [])}
    for options in [*slots, inserts]:
        candidates = sorted(
            (a[0] + b[0], a[1] + b[1], a[2] + b[2])
            for a, b in product(prefixes.values(), options)
        )
        best_by_roles = {
            "".join(role[:1] or " " for role, _ in repair[2]): repair
            for repair in reversed(candidates)
        }
        prefixes = {
            initials: repair
            for initials, repair in best_by_roles.items()
            if re.fullmatch("s?(ua)*u?", initials)
        }
    return [
        repair
        for initials, repair in prefixes.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    ]


def reference_repair(
    conv_id, turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[dict, list]:
    """Return the expected report and repaired (role, text) pairs for one conversation's (turn, role, text) rows."""
    filled_turns = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in turns
    ]
    rows = []
    for _, role, text in sorted(
        filled_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text[-50:]) or re.findall(
            r"[^\x20\x09-\x0D]", text
        )
        fault_flags = (
            not non_whitespace,
            (role, text) in [row[:2] for row in rows],
            non_whitespace and non_whitespace[-1] not in ".!?",
        )
        rows.append(
            (
                role,
                text,
                next(
                    (
                        fault
                        for fault, has_fault in zip(FAULT_TYPES, fault_flags)
                        if has_fault
                    ),
                    None,
                ),
            )
        )
    cost, audit, repaired = min(enumerate_repairs(rows, costs))
    turn_numbers = {turn for turn, *_ in turns} - {None}
    fault_counts = Counter(row[2] for row in rows)
    report = {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: fault_counts[fault] for fault in FAULT_TYPES},
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
    return report, repaired


def reference_repairs(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    return {
        key: reference_repair(key, [row[1:] for row in rows if row[0] == key], costs)
        for key in {r[0] for r in rows}
    }


def generate_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    rows = [(99, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
    for conv_id, length in [
        (None, 5),
        (0, 70),
        (1, 27),
        *[(i, rng.randint(1, 9)) for i in range(2, 60)],
    ]:
        for turn in range(length):
            text = rng.choice(
                [f"Line {turn}."] * 6
                + ["Yes!", "Why? \n", "cut of", "so. ", " \t", "", None]
            )
            row = (
                conv_id,
                rng.choice([turn] * 8 + [None, 2, turn + 5]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows + [(98, 1, "user", "Again.")] * 30


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(7, 9, 1, 0), EditCosts(0, 0, 2, 3)],
)
def test_min_cost_and_audit_match_exhaustive_search_on_short_sequences(costs):
    faults = {
        derivations.SOUND: None,
        derivations.TRUNCATED: "truncated",
        derivations.USELESS: "blank",
    }
    steps = {
        symbol: derivations.build_turn_steps(*symbol, costs)
        for symbol in product("suat", faults)
    }
    for sequence in (
        sequence for length in (1, 2, 3) for sequence in product(steps, repeat=length)
    ):
        spans = derivations.find_min_cost_spans(
            [steps[symbol] for symbol in sequence], [START]
        )
        best = next(step for step in spans if step.target == CLOSED)
        assert (
            best[2:]
            == min(
                enumerate_repairs(
                    [(role, "", faults[status]) for role, status in sequence], costs
                )
            )[:2]
        )


def test_items_are_finalised_in_weight_order(monkeypatch):
    weights = []
    original_search = derivations.lightest_derivations

    def record_weights(*args):
        for item, weight in original_search(*args):
            weights.append(weight)
            yield item, weight

    monkeypatch.setattr(derivations, "lightest_derivations", record_weights)
    turn_steps = [
        derivations.build_turn_steps(role, derivations.SOUND, EditCosts())
        for role in "suauuaa"
    ]
    assert len(
        list(derivations.find_min_cost_spans(turn_steps, derivations.OPEN_STATES))
    ) > 10 and weights == sorted(weights)


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_edge_case_repairs_are_independent_of_segment_and_slice_boundaries(
    spark, request, segment_turns
):
    if segment_turns == 3:
        request.getfixturevalue("tiny_slices")
    rows = generate_edge_case_turns()
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("conversation", "part", "fault", "copy", "audit")
    }
    turns_df = table(spark, rows, TABLE_SCHEMAS["conversations"]).withColumns(
        conflicting_columns
    )
    repairs = repair_conversations(turns_df, segment_turns=segment_turns)
    expected = reference_repairs(rows)
    assert collect_by_id(repairs.report(), "conv_id") == {
        key: report for key, (report, _) in expected.items()
    }
    expected_turns = [
        (key, turn, *row)
        for key, (_, repaired) in expected.items()
        for turn, row in enumerate(repaired)
    ]
    assert Counter(
        map(tuple, repairs.turns().drop("source_turn").collect())
    ) == Counter(expected_turns)


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(table(spark, [], TABLE_SCHEMAS["conversations"]))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()


def test_job_matches_reference_on_sample_data(spark, small, tmp_path):
    expected = reference_repairs(
        [tuple(row.values()) for row in read_table_rows(small, "conversations")]
    )
    report = collect_by_id(jobs.conversation_repairs(spark, small, tmp_path), "conv_id")
    assert report == {
        key: expected_report for key, (expected_report, _) in expected.items()
    }
    assert len(read_table_rows(tmp_path, "repaired_turns")) == sum(
        len(repaired) for _, repaired in expected.values()
    )
