"""Repair conversation structure with minimum-cost edits and record an audit trail of each edit.

Conversations are repaired in *segments* with a bounded row count; most fit in a single segment. Only each row's role
initial and fault are sent to Python, where `edit_paths` selects the edits.

Longer conversations are sorted and checked for duplicates across many tasks. Each segment is reduced to a single step
between its boundary states, and groups of steps are reduced recursively until one group remains. The best path through
that group then determines the boundary states of its members. The edits match those of a single pass over all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from haulhouse.llm.corpus import materialize_lookup, limit_arrow_batches, stored
from haulhouse.llm.edit_paths import (
    BLANK,
    DONE,
    DUPLICATE,
    AUDIT_LETTERS,
    START,
    TRUNCATED,
    Move,
    Step,
    find_best_path,
    path_to_turns,
    row_moves,
    compose_steps,
)
from haulhouse.llm.row_streams import map_rows
from haulhouse.operators.numbering import with_row_numbers
from haulhouse.operators.skew import splittable

SEGMENT_ROWS = 1024

# Pairs of role initials allowed in consecutive turns.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\v\f\r"
_FAULTS = (None, BLANK, DUPLICATE, TRUNCATED)
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_SORT_COLUMNS = ("turn", "role", "text")


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Repair conversations and return segments for `get_repaired_turns`, `list_edits` or `build_repair_report`.

    `turns` has the columns `conv_id`, `turn`, `role` and `text`. A row's fault is the first that applies: *blank* (only
    ASCII whitespace), *duplicate* (same role and text as an earlier row) or *truncated* (does not end in one of ".!?").
    Roles are matched by their first letter. Keeping a row costs 0, changing its role to user or assistant 2, deleting
    it 3, and inserting an empty turn 2. Blank and duplicate rows are always deleted, and keeping a truncated row adds
    1. Ties between minimum-cost repairs go to the one whose `audit` sorts first.

    The result has one row per `segment` of a conversation, numbered in ascending order, with its `rows`, `cost`,
    `audit` and `repaired` turns. `segment_rows` bounds task memory and does not affect the edits.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, and texts are
    never shortened. Repeated rows are duplicates, and all rows with a null `conv_id` form one conversation. Extra
    columns are ignored, and empty input gives an empty result.
    """
    if segment_rows < 2:
        raise ValueError("A segment holds at least two rows.")
    limit_arrow_batches(turns.sparkSession)
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    oversized = materialize_lookup(
        rows.groupBy("conversation").count().where(F.col("count") > segment_rows),
        "long",
    )
    segments = _group_whole_conversations(
        rows.join(oversized, "conversation", "left_anti")
    )
    if not oversized.isEmpty():
        segments = segments.unionByName(
            _segment_conversations(
                rows.join(oversized, "conversation", "left_semi"), segment_rows
            )
        )

    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        role = F.coalesce(edit["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    edits_udf = _make_memoized_udf(
        _compute_edits,
        "cost long, audit string, turns array<struct<row: int, role: string>>",
    )
    return segments.withColumn(
        "edits", edits_udf(_segment_signature(), "start", "end")
    ).select(
        "conversation.conv_id",
        "segment",
        "whole",
        "rows",
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_turn).alias("repaired"),
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the `role` and `text` of each repaired turn. `segment` and `place` give its order within a `conv_id`.

    `turn` is the original turn number, or null for an inserted turn.
    """
    exploded = segments.select(
        "conv_id", "segment", F.posexplode("repaired").alias("place", "repaired")
    )
    return exploded.select("conv_id", "segment", "place", "repaired.*")


def list_edits(segments: DataFrame) -> DataFrame:
    """Return one row per edit. `segment` and `place` (the index in its audit) give the order within a `conv_id`.

    `edit` is the audit letter: D, I or R. `turn`, `role`, `text` and `fault` describe the row before its deletion or
    role change, and are null for an insert. Unchanged conversations produce no rows.
    """

    def build_edit(letter: Column, position: Column) -> Column:
        rows_before = F.length(F.translate(F.substring("audit", 1, position), "I", ""))
        row = F.when(letter != "I", F.get("rows", rows_before))
        return F.when(
            letter != "K",
            F.struct(position.alias("place"), letter.alias("edit"), row.alias("row")),
        )

    edits = F.inline(F.array_compact(F.transform(F.split("audit", ""), build_edit)))
    return segments.select("conv_id", "segment", edits).select(
        "conv_id", "segment", "place", "edit", "row.*"
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return the fault counts, repair `cost`, `audit` and `repaired_sha256` for each `conv_id`.

    `gaps` counts missing turn numbers between the first and last turn; `blank`, `duplicate` and `truncated` count the
    rows with each fault; and `illegal` counts invalid role transitions between adjacent rows. The digest covers the
    repaired turns as `role:text` lines. Hashing is sequential, so all segments of a long conversation are streamed
    through a single task.
    """
    rows = F.col("rows")
    turn_numbers = F.array_compact("rows.turn")

    def is_illegal(row: Column, i: Column) -> Column:
        return ~F.concat(_role_initial(F.get(rows, i - 1)), _role_initial(row)).isin(
            *VALID_ROLE_PAIRS
        )

    def count_fault(fault: str) -> Column:
        return (
            F.size(F.filter(rows, lambda row: row["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    gaps = (
        F.array_max(turn_numbers)
        - F.array_min(turn_numbers)
        - F.size(F.array_distinct(turn_numbers))
        + 1
    )
    lines = F.array_join(
        F.transform(
            "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        ),
        "\n",
    )
    segment_stats = segments.select(
        "*",
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *map(count_fault, (BLANK, DUPLICATE, TRUNCATED)),
        F.size(F.filter(rows, is_illegal)).cast("long").alias("illegal"),
        lines.cast("binary").alias("lines"),
    )
    complete_reports = segment_stats.where("whole").select(
        "conv_id",
        *_COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    boundary_rows = F.array(
        *(F.element_at(rows, position).dropFields("text") for position in (1, -1))
    ).alias("ends")
    partial_reports = segment_stats.where("NOT whole").select(
        "conv_id", "segment", *_COUNT_COLUMNS, "audit", "lines", boundary_rows
    )
    sorted_partials = partial_reports.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in complete_reports.dtypes)
    return complete_reports.union(
        map_rows(
            sorted_partials,
            _merge_segment_reports,
            schema,
            lambda report: len(report["audit"]),
        )
    )


def _role_initial(row: Column) -> Column:
    return F.substring(row["role"], 1, 1)


def _collect_segment_rows(is_duplicate: Column) -> Column:
    """Return an aggregate expression that collects a segment's sorted `rows`, each with its `fault`."""
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    row = F.struct(*_SORT_COLUMNS, is_duplicate.alias("seen"), fault.alias("fault"))
    return F.transform(
        F.sort_array(F.collect_list(row)),
        lambda sorted_row: sorted_row.dropFields("seen"),
    ).alias("rows")


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged = rows.repartition("conversation").withColumn(
        "seen", F.row_number().over(dedup_window) > 1
    )
    segment_columns = {
        "segment": F.lit(0).cast("long"),
        "whole": F.lit(True),
        "start": F.lit(START),
        "end": F.lit(DONE),
    }
    return (
        flagged.groupBy("conversation")
        .agg(_collect_segment_rows(F.col("seen")))
        .withColumns(segment_columns)
    )


def _segment_conversations(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments, each with its start and end state on the optimal repair path."""
    # Break ties by input partition id, so that even identical rows can be sorted across multiple tasks.
    salted = rows.withColumn("task", F.spark_partition_id())
    numbered = with_row_numbers(
        salted, "number", ["conversation", *_SORT_COLUMNS, "task"]
    )
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = splittable(
        numbered.groupBy(dedup_keys).agg(F.min("number").alias("first"))
    )
    segments = numbered.join(first_occurrences, dedup_keys).groupBy(
        "conversation", F.expr(f"number DIV {segment_rows} AS segment")
    )
    segments = stored(
        segments.agg(_collect_segment_rows(F.col("number") > F.col("first"))),
        "segments",
    )
    steps = segments.select(
        "conversation",
        "segment",
        _make_compose_steps_udf(_steps_from_signature)(_segment_signature()).alias(
            "moves"
        ),
    )
    with_states = segments.join(
        _compute_boundary_states(steps, segment_rows), ["conversation", "segment"]
    )
    return with_states.withColumn("whole", F.lit(False))


def _compute_boundary_states(steps: DataFrame, fan_in: int) -> DataFrame:
    """Return the `start` and `end` state of each `segment` on the best path through its conversation's `moves`."""
    groups = steps.groupBy("conversation", F.expr(f"segment DIV {fan_in} AS group"))
    groups = groups.agg(
        F.sort_array(F.collect_list(F.struct("segment", "moves"))).alias("members")
    )
    groups = stored(groups.withColumnRenamed("group", "segment"), "steps")
    if groups.groupBy("conversation").count().where("count > 1").isEmpty():
        groups = groups.withColumns({"start": F.lit(START), "end": F.lit(DONE)})
    else:
        parent_steps = groups.select(
            "conversation",
            "segment",
            _make_compose_steps_udf(_deserialize_steps)("members.moves").alias("moves"),
        )
        groups = groups.join(
            _compute_boundary_states(parent_steps, fan_in), ["conversation", "segment"]
        )
    states = _make_memoized_udf(
        _compute_state_transitions, "array<struct<start: int, end: int>>"
    )("members.moves", "start", "end")
    member_states = groups.select("conversation", "members", states.alias("states"))
    member_states = member_states.select(
        "conversation", F.inline(F.arrays_zip("members", "states"))
    )
    return member_states.select("conversation", "members.segment", "states.*")


def _segment_signature() -> Column:
    """Encode each of the `rows` as two characters: role initial and fault code. No other row data affects the edits."""

    def encode_row(row: Column) -> Column:
        fault_code = F.coalesce(
            F.array_position(F.lit(list(_FAULTS[1:])), row["fault"]), F.lit(0)
        )
        return F.concat(F.rpad(_role_initial(row), 1, "?"), fault_code.cast("string"))

    return F.array_join(F.transform("rows", encode_row), "")


def _make_memoized_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` to each row, evaluating it once per distinct input in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        arguments = list(zip(*(column.to_pylist() for column in columns)))
        results = {
            key: func(*values)
            for key, values in dict(zip(map(repr, arguments), arguments)).items()
        }
        return pa.array([results[repr(values)] for values in arguments], arrow_type)

    return F.arrow_udf(process_batch, return_type)


def _make_compose_steps_udf(
    parse_steps: Callable[..., list[Step]],
) -> Callable[..., Column]:
    moves_schema = "array<struct<source: int, target: int, cost: long, digits: string>>"
    return _make_memoized_udf(
        lambda value: list(map(tuple, compose_steps(parse_steps(value)))), moves_schema
    )


def _steps_from_signature(shape: str) -> list[Step]:
    cached_row_moves = cache(row_moves)
    return [
        cached_row_moves(initial, _FAULTS[int(fault_code)])
        for initial, fault_code in zip(shape[::2], shape[1::2])
    ]


def _deserialize_steps(steps: list[list[dict]]) -> list[Step]:
    return [[Move(**move) for move in moves] for moves in steps]


def _compute_state_transitions(
    steps: list[list[dict]], start: int, end: int
) -> list[tuple[int, int]]:
    path = find_best_path(_deserialize_steps(steps), start, end)
    return list(pairwise([*(move.source for move in path[: len(steps)]), end]))


def _compute_edits(shape: str, start: int, end: int) -> tuple[int, str, list[tuple]]:
    path = find_best_path(_steps_from_signature(shape), start, end)
    audit = "".join(move.digits for move in path).translate(AUDIT_LETTERS)
    return sum(move.cost for move in path), audit, path_to_turns(path)


def _merge_segment_reports(segments: Iterator[dict]) -> Iterator[dict]:
    for conv_id, reports in groupby(segments, itemgetter("conv_id")):
        counts, audits, digest = dict.fromkeys(_COUNT_COLUMNS, 0), [], hashlib.sha256()
        prev_row, separator = None, b""
        for report in reports:
            counts = {name: total + report[name] for name, total in counts.items()}
            if prev_row:
                first_row = report["ends"][0]
                counts["illegal"] += (
                    prev_row["role"][:1] + first_row["role"][:1] not in VALID_ROLE_PAIRS
                )
                counts["gaps"] += (
                    0
                    if prev_row["turn"] is None
                    else max(0, first_row["turn"] - prev_row["turn"] - 1)
                )
            if report["lines"]:
                digest.update(separator + report["lines"])
                separator = b"\n"
            audits.append(report["audit"])
            prev_row = report["ends"][1]
        yield {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
