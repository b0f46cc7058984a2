"""Detect faults in chat transcripts and repair them into alternating turns at minimum cost.

Turns are shuffled once, by conversation, and stored in segments of bounded length. The Python solver only receives a
segment's *shape* (two characters per turn) and solves each distinct shape once. Multi-segment conversations are solved
with a tree reduction: each node holds the minimum-cost path between every pair of states, and the path selected at the
root is propagated back to the leaves. The result does not depend on the segment boundaries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from slatewise.llm import derivations
from slatewise.llm.derivations import (
    CLOSED,
    OPEN_STATES,
    START,
    EditCosts,
    Step,
    find_min_cost_spans,
)
from slatewise.llm.texts import SMALL_BATCH_CONF
from slatewise.operators.frames import repartition_for_parallelism, union_by_name
from slatewise.operators.groups import OrderedGroups, Running, split_groups_by_size
from slatewise.session import apply_default_settings
from slatewise.sources.folders import materialize

SEGMENT_TURNS = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Allowed pairs of consecutive roles, identified by their initials.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")

_SEGMENT_KEYS = ["conversation", "part"]
_STEPS_SCHEMA = "array<struct<source: int, target: int, cost: bigint, audit: string>>"
_REPAIR_SCHEMA = (
    "struct<cost: bigint, audit: string, plan: array<struct<place: int, role: string>>>"
)


def _get_role_initial(role: Column | str) -> Column:
    return F.rpad(role, 1, " ")


def _diagnose_segments(groups: OrderedGroups, segment_turns: int) -> DataFrame:
    """Return (conversation, part, turns), with each turn's first fault, numbering gap and illegal-transition flag."""
    turns_df = (
        groups.pin(groups.rows)
        if groups.slices
        else groups.rows.repartition(*groups.keys)
    )
    hashed_df = turns_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    counted_df = groups.pin(
        groups.before(
            hashed_df, {"n_equal": Running.sum(F.lit(1))}, within=["role", "digest"]
        )
    )
    lagged_df = groups.lag(
        counted_df, {"last_role": ("role", 1), "last_turn": ("turn", 1)}
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault_conditions = (
        last_char == "",
        F.col("n_equal").isNotNull(),
        ~last_char.isin(*_SENTENCE_TERMINATORS),
    )
    diagnostics = {
        "fault": F.coalesce(*map(F.when, fault_conditions, FAULT_TYPES)),
        "gap": F.greatest(F.col("turn") - F.col("last_turn") - 1, F.lit(0)),
        "illegal": ~F.concat(
            _get_role_initial("last_role"), _get_role_initial("role")
        ).isin(*_VALID_ROLE_TRANSITIONS),
    }
    return groups.collect(
        lagged_df.withColumns(diagnostics),
        ["turn", "role", "text", *diagnostics],
        "turns",
        segment_turns,
    )


def _build_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    def encode_turn(turn: Column) -> Column:
        condition = F.when(turn["fault"].isNull(), derivations.SOUND)
        condition = condition.when(
            turn["fault"] == "truncated", derivations.TRUNCATED
        ).otherwise(derivations.USELESS)
        return F.concat(_get_role_initial(turn["role"]), condition)

    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        *[
            F.coalesce(F.make_valid_utf8(name), F.lit(" ")).alias(name)
            for name in ("role", "text")
        ],
        # Duplicate rows are interchangeable. This tie-breaker only allows a large run of them to be split.
        F.monotonically_increasing_id().alias("copy"),
    )
    groups_by_size = split_groups_by_size(
        normalized_df, ["conversation"], ["turn", "role", "text", "copy"]
    )
    segments_df = union_by_name(
        _diagnose_segments(groups, segment_turns) for groups in groups_by_size
    )
    is_whole = (F.col("part") == 0) & (F.size("turns") < segment_turns)
    return materialize(
        segments_df.withColumns(
            {
                "shape": F.array_join(F.transform("turns", encode_turn), ""),
                "whole": is_whole,
            }
        )
    )


def _get_candidate_steps(shape: str, costs: EditCosts) -> list[list[Step]]:
    symbols = list(zip(shape[::2], shape[1::2]))
    steps_by_symbol = {
        symbol: derivations.build_turn_steps(*symbol, costs) for symbol in set(symbols)
    }
    return [steps_by_symbol[symbol] for symbol in symbols]


def _apply_memoized(func, return_ddl: str, column: Column) -> Column:
    """Apply ``func`` to a string column, evaluating it once per distinct value in each batch."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            [func(value) for value in encoded.dictionary.to_pylist()], arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(apply_to_batch, return_type).asNondeterministic()(column)


def _merge_child_spans(children: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_STEPS_SCHEMA))

    def merge_batch(nodes: pa.Array) -> pa.Array:
        node_candidates = (
            [
                derivations.compact_audits(Step(**step) for step in child)
                for child in node.as_py()
            ]
            for node in nodes
        )
        return pa.array(
            [
                list(find_min_cost_spans(candidates, OPEN_STATES))
                for candidates in node_candidates
            ],
            arrow_type,
        )

    return F.arrow_udf(merge_batch, _STEPS_SCHEMA)(children)


def _resolve_boundary_states(
    parts_df: DataFrame, max_part: int, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Return each segment's ``source`` and ``target`` state in the minimum-cost repair of its conversation."""
    spans = _apply_memoized(
        lambda shape: list(
            find_min_cost_spans(_get_candidate_steps(shape, costs), OPEN_STATES)
        ),
        _STEPS_SCHEMA,
        "shape",
    )
    nodes_df = repartition_for_parallelism(
        parts_df.select(*_SEGMENT_KEYS, "shape"), *_SEGMENT_KEYS
    ).select(*_SEGMENT_KEYS, spans.alias("steps"))
    levels = []
    while max_part:
        siblings = nodes_df.groupBy(
            "conversation", F.expr(f"part div {fan_in}").alias("parent")
        )
        parents_df = siblings.agg(
            F.sort_array(F.collect_list(F.struct("part", "steps")))["steps"].alias(
                "children"
            )
        )
        nodes_df = materialize(
            parents_df.select(
                "conversation", "parent", _merge_child_spans("children")
            ).toDF(*_SEGMENT_KEYS, "steps")
        )
        levels = [nodes_df, *levels]
        max_part = max_part // fan_in

    boundaries_df = nodes_df.select(
        *_SEGMENT_KEYS, F.lit(START).alias("source"), F.lit(CLOSED).alias("target")
    )
    audit_sql = (
        "filter(steps, step -> step.source = source AND step.target = target)[0].audit"
    )
    states = F.expr(
        f"array_prepend(CAST(regexp_extract_all({audit_sql}, '[0-9]', 0) AS array<int>), source)"
    )
    for nodes_df in levels:
        paths_df = nodes_df.join(boundaries_df, _SEGMENT_KEYS).select(
            *_SEGMENT_KEYS, states.alias("states")
        )
        boundaries_df = paths_df.selectExpr(
            "*", "explode(sequence(0, size(states) - 2)) AS child"
        ).selectExpr(
            "conversation",
            f"part * {fan_in} + child AS part",
            "states[child] AS source",
            "states[child + 1] AS target",
        )
    return boundaries_df


def _repair_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    def find_best_repair(encoded_segment: str) -> tuple:
        source = int(encoded_segment[0])
        target = int(encoded_segment[1])
        shape = encoded_segment[2:]
        best = next(
            step
            for step in find_min_cost_spans(
                _get_candidate_steps(shape, costs), [source]
            )
            if step.target == target
        )
        return best.cost, best.audit, list(derivations.replay_edits(best, shape[::2]))

    def build_repaired_turn(plan_entry: Column) -> Column:
        original = F.get("turns", plan_entry["place"])
        role = F.coalesce(plan_entry["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(
            original["turn"].alias("source_turn"),
            role.alias("role"),
            text.alias("text"),
        )

    def count_turns(condition: str) -> Column:
        return F.expr(f"bigint(size(filter(turns, turn -> turn.{condition})))")

    return segments_df.withColumn(
        "repair",
        _apply_memoized(
            find_best_repair, _REPAIR_SCHEMA, F.concat("source", "target", "shape")
        ),
    ).select(
        "conversation.conv_id",
        "part",
        F.expr("aggregate(turns.gap, 0L, (total, gap) -> total + gap) AS gaps"),
        *[count_turns(f"fault = '{fault}'").alias(fault) for fault in FAULT_TYPES],
        count_turns("illegal").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.plan", build_repaired_turn).alias("repaired"),
    )


def _merge_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, lambda row: row["conv_id"]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for segment in segments:
            totals = {name: totals[name] + segment[name] for name in COUNT_COLUMNS}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update((separator + segment["transcript"]).encode())
                separator = "\n"
        report = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments: single-segment conversations in ``whole``, and segments of longer ones, if any, in ``parts``."""

    whole: DataFrame
    parts: DataFrame | None

    def turns(self) -> DataFrame:
        """Return (conv_id, 0-based turn, source_turn, role, text). Inserted turns have a null source and empty text."""
        segment_dfs = [self.whole.withColumn("earlier", F.lit(0))]
        if self.parts is not None:
            keyed_df = materialize(
                self.parts.withColumn("conversation", F.struct("conv_id"))
            )
            turn_offset = {"earlier": Running.sum(F.size("repaired"))}
            segment_dfs += [
                groups.before(groups.rows, turn_offset)
                for groups in split_groups_by_size(keyed_df, ["conversation"], ["part"])
            ]
        exploded_df = union_by_name(segment_dfs).select(
            "conv_id", "earlier", F.posexplode("repaired").alias("place", "new")
        )
        return exploded_df.selectExpr(
            "conv_id", "bigint(nvl(earlier, 0) + place) AS turn", "new.*"
        )

    def report(self) -> DataFrame:
        """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

        Partial digests cannot be merged, so a long conversation's segments are streamed in order through a single
        task. That task only buffers the audit, one letter per turn.
        """
        transcript = F.expr(
            r"array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\n')"
        )
        report_df = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(transcript, 256).alias("repaired_sha256"),
        )
        if self.parts is None:
            return report_df
        parts_df = self.parts.select(
            "conv_id", "part", *COUNT_COLUMNS, "audit", transcript.alias("transcript")
        )
        sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
        schema = report_df.schema
        arrow_schema = to_arrow_schema(schema)
        return report_df.union(
            sorted_df.mapInArrow(
                lambda batches: _merge_segments(batches, arrow_schema), schema
            )
        )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Repair conversations given as (conv_id, turn, role, text) so that their role initials match ``(s?(ua)+)?``.

    Only a turn's first fault is counted: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (does not end in . ! or ?). Blank and duplicate turns are always deleted. ``gaps``
    counts missing turn numbers, and ``illegal`` counts role transitions other than system-user, user-assistant and
    assistant-user. The ``audit`` has one letter per edit: Keep, Rerole, Delete or Insert. Cost ties are broken by the
    lexicographically smallest audit.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated as a single space,
    rows with a null id form one conversation, and repeated rows count as duplicates. Extra columns are ignored
    regardless of name, and empty input produces empty output. Each task must fit the text of ``segment_turns`` turns
    in memory, however long they are.
    """
    if segment_turns < 2:
        raise ValueError("segment_turns must be at least 2")
    apply_default_settings(turns_df.sparkSession, SMALL_BATCH_CONF)
    segments_df = _build_segments(turns_df, segment_turns)
    whole_df = _repair_segments(
        segments_df.where("whole").withColumns(
            {"source": F.lit(START), "target": F.lit(CLOSED)}
        ),
        costs,
    )
    parts_df = segments_df.where("NOT whole")
    max_part = parts_df.agg(F.max("part")).first()[0]
    if max_part is None:
        return RepairResult(whole_df, None)
    boundaries_df = materialize(
        _resolve_boundary_states(parts_df, max_part, costs, segment_turns)
    )
    return RepairResult(
        whole_df, _repair_segments(parts_df.join(boundaries_df, _SEGMENT_KEYS), costs)
    )
