"""Repairs the structure of chat logs with minimum-cost edits and keeps an audit trail.

Rows are sorted once and split into segments of bounded size. Nearly every conversation fits in one
segment and is repaired locally. For the rest, each segment independently computes its transitions
for every cost vector and every state. Only those small tables are propagated between segments, so
even a heavily skewed conversation is repaired in parallel, with the same result as a single task.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from frostline.llm.arrays import binary_array, list_array, factorize, mark_run_starts
from frostline.llm.edit_tables import (
    ASSISTANT,
    BLANK,
    DELETE,
    DUPLICATE,
    END,
    INSERT,
    KEEP,
    OTHER,
    SOUND,
    START,
    STATES,
    SYSTEM,
    TRUNCATED,
    USER,
    BlockTables,
    EditCosts,
)
from frostline.llm.texts import iter_batch_slices
from frostline.sources.scratch import materialize, releasing_shuffles

_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_VALID_TRANSITION_PATTERN = (
    f"{SYSTEM}(?={USER})|{USER}(?={ASSISTANT})|{ASSISTANT}(?={USER})"
)
_SENTENCE_ENDS = [b".", b"!", b"?"]

# ``segment`` is the position of the segment's first row in the global sort order.
_SEGMENT_SCHEMA = (
    "segment long, is_whole boolean, roles string, faults string, "
    "rows array<struct<turn: long, role: string, text: string>>"
)
_EDIT_SCRIPT_SCHEMA = (
    "audit string, cost long, steps array<struct<edit: string, row: int, role: string>>"
)


@dataclass(frozen=True)
class RepairedConversations:
    """The result of :func:`repair_conversations`, stored as one row per segment."""

    segments: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired rows: ``conv_id``, a consecutive 0-based ``turn``, ``role``, ``text``, the
        ``edit`` that produced the row, and its original ``source_turn`` (null if inserted).
        """
        exploded = self.segments.select("conv_id", "first_turn", F.posexplode("mended"))
        return exploded.select(
            "conv_id", (F.col("first_turn") + F.col("pos")).alias("turn"), "col.*"
        )

    @property
    def report(self) -> DataFrame:
        """One row per ``conv_id``, summarising the faults found and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count faulty rows, and ``illegal`` counts invalid role
        transitions. ``cost`` is the total edit cost and ``audit`` lists the one-letter edit codes.
        ``repaired_sha256`` hashes the repaired rows as ``role:text`` lines. SHA-256 cannot be
        parallelised, so a conversation's segments are streamed through a single task to hash them.
        """
        lines = F.transform(
            "mended", lambda row: F.concat_ws(":", row["role"], row["text"])
        )
        turn_numbers = F.array_distinct(F.array_compact(F.col("rows.turn")))
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        valid_transitions = F.regexp_count("roles", F.lit(_VALID_TRANSITION_PATTERN))
        segment_stats = self.segments.withColumn("lines", lines).select(
            *("conv_id", "segment", "is_whole", "cost", "audit"),
            *(
                F.regexp_count("faults", F.lit(code)).alias(name)
                for name, code in fault_codes.items()
            ),
            (F.length("roles") - valid_transitions).alias("unmatched"),
            F.left("roles", F.lit(1)).alias("first_role"),
            F.right("roles", F.lit(1)).alias("last_role"),
            F.array_min("rows.turn").alias("least"),
            F.array_max("rows.turn").alias("greatest"),
            F.size(turn_numbers).alias("numbers"),
            F.when(F.col("is_whole"), F.sha2(F.array_join("lines", "\n"), 256)).alias(
                "digest"
            ),
            F.when(~F.col("is_whole"), F.col("lines"))
            .cast("array<binary>")
            .alias("lines"),
        )
        segment_stats = materialize(segment_stats, "repair-report")
        partial_stats = segment_stats.where(~F.col("is_whole")).drop("digest")
        segment_stats = (
            segment_stats.where("is_whole")
            .drop("lines")
            .unionByName(
                _scan_segments(partial_stats, "lines", _update_digest, "digest string")
            )
        )

        window = Window.partitionBy("conv_id").orderBy("segment")
        boundary_roles = F.concat(F.lag("last_role").over(window), F.col("first_role"))
        continues_turn = F.lag("greatest").over(window) == F.col("least")
        distinct_turns = F.sum("numbers") - F.count_if("goes_on")
        missing_turns = F.max("greatest") - F.min("least") + 1 - distinct_turns
        audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
        return (
            segment_stats.withColumns(
                {
                    "is_legal": boundary_roles.rlike(_VALID_TRANSITION_PATTERN),
                    "goes_on": continues_turn,
                }
            )
            .groupBy("conv_id")
            .agg(
                F.coalesce(missing_turns, F.lit(0)).alias("gaps"),
                *(F.sum(name).alias(name) for name in fault_codes),
                (F.sum("unmatched") - 1 - F.count_if("is_legal")).alias("illegal"),
                F.sum("cost").alias("cost"),
                F.array_join(audits, "").alias("audit"),
                F.max_by("digest", "segment").alias("repaired_sha256"),
            )
        )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = 4 << 20,
) -> RepairedConversations:
    """Repair each conversation so it is empty, or an optional system turn and user/assistant pairs.
    Expects ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are ignored.

    A row is blank if it contains only whitespace, otherwise a duplicate if an earlier row has the
    same role and text, otherwise truncated if it lacks sentence-ending punctuation. Blank and
    duplicate rows are deleted. Other rows are kept, deleted or reassigned to ``user`` or
    ``assistant``, and empty turns may be inserted. Ties between minimum-cost edit scripts are
    broken by the lexicographic order of their edit codes.

    Roles are identified by their first letter, ``s``, ``u`` or ``a``; any other role, or null, is
    invalid. Null text is blank. Rows are ordered by turn, role and text with nulls first, so a
    repeated row is a duplicate. Null ids form one conversation, and empty input gives empty output.
    Each task needs memory for at least one full text, plus about five times its size in overhead.
    """
    tables = BlockTables.build(costs)
    with releasing_shuffles(conversations.sparkSession):
        segments = materialize(
            _build_segments(conversations, segment_bytes), "segments", "zstd"
        )
    whole_segments = segments.where("is_whole").withColumns(
        {
            "behind": F.lit(None).cast("int"),
            "state": F.lit(START),
            "first_turn": F.lit(0),
        }
    )
    partial_segments = segments.where(~F.col("is_whole"))
    partial_segments = partial_segments.drop("faults").join(
        _compute_segment_contexts(partial_segments, tables), "segment"
    )

    def compute_edit_script(
        roles: str, faults: str, state: int, behind: int | None
    ) -> tuple:
        edits, new_roles, cost, _ = tables.trace(roles, faults, state, behind)
        return edits, cost, list(_iter_edit_steps(edits, new_roles))

    def apply_edit(step: Column) -> Column:
        source = F.get("rows", step["row"])
        return F.struct(
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    with_scripts = whole_segments.unionByName(partial_segments).withColumn(
        "script",
        _map_segments(
            compute_edit_script,
            _EDIT_SCRIPT_SCHEMA,
            "roles",
            "faults",
            "state",
            "behind",
        ),
    )
    repaired_rows = F.transform("script.steps", apply_edit).alias("mended")
    return RepairedConversations(
        with_scripts.select("*", "script.audit", "script.cost", repaired_rows)
    )


def _build_segments(conversations: DataFrame, segment_bytes: int) -> DataFrame:
    """Sort the rows and group them into single-conversation segments. ``is_whole`` is false for
    segments at a batch boundary, whose conversation may continue in an adjacent batch.
    """
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long"),
        *(F.col(c).cast("string") for c in ("role", "text")),
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row_slice in iter_batch_slices(
                batch["text"].fill_null(""), segment_bytes
            ):
                yield _runs(batch[row_slice], row_offset + row_slice.start)
            row_offset += len(batch)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return (
        # Salt with the source partition id so that even identical rows spread across partitions.
        rows.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*rows.columns, "origin")
        .drop("origin")
        .sortWithinPartitions(*rows.columns)
        .mapInArrow(segment_partition, f"conv_id {id_type}, {_SEGMENT_SCHEMA}")
    )


def _runs(batch: pa.RecordBatch, row_offset: int) -> pa.RecordBatch:
    """Group sorted rows into one segment per conversation and flag segment-local faults."""
    conversation, role, text = (
        pc.dictionary_encode(batch[name], null_encoding="encode")
        for name in ("conv_id", "role", "text")
    )
    keys = np.stack(
        [column.indices.to_numpy() for column in (conversation, role, text)], axis=1
    )
    is_duplicate = np.ones(len(batch), bool)
    is_duplicate[factorize(keys.view(np.uint8))[1]] = False
    trimmed = pc.ascii_rtrim_whitespace(batch["text"].fill_null("")).cast("binary")
    is_blank = pc.binary_length(trimmed).to_numpy() == 0
    ends_sentence = np.any(
        [pc.ends_with(trimmed, suffix) for suffix in _SENTENCE_ENDS], axis=0
    )
    faults = np.select(
        [is_blank, is_duplicate, ~ends_sentence], [BLANK, DUPLICATE, TRUNCATED], SOUND
    )
    initials = [(name or "")[:1] for name in role.dictionary.to_pylist()]
    roles = np.array(
        [i if i in (SYSTEM, USER, ASSISTANT) else OTHER for i in initials]
    )[keys[:, 1]]

    segment_starts = np.flatnonzero(mark_run_starts(keys[:, 0]))
    offsets = np.r_[segment_starts, len(batch)]

    def concat_codes(codes: np.ndarray) -> pa.Array:
        return binary_array(codes.astype("S1").view(np.uint8), offsets).cast("string")

    return pa.record_batch(
        {
            "conv_id": batch["conv_id"].take(segment_starts),
            "segment": row_offset + segment_starts,
            "is_whole": (segment_starts > 0) & (offsets[1:] < len(batch)),
            "roles": concat_codes(roles),
            "faults": concat_codes(faults),
            "rows": list_array(
                batch.drop_columns("conv_id").to_struct_array(), offsets
            ),
        }
    )


def _compute_segment_contexts(segments: DataFrame, tables: BlockTables) -> DataFrame:
    """Compute the values that depend on other segments of the same conversation: ``faults``
    including cross-segment duplicates, the cost vector id of the following rows (``behind``), and
    the segment's initial ``state`` and ``first_turn``."""
    first_occurrences = (
        segments.select("conv_id", "segment", F.posexplode("rows"))
        .groupBy("conv_id", "col.role", F.unhex(F.sha2("col.text", 256)))
        .agg(
            F.min("segment").alias("segment"),
            F.min(F.col("segment") + F.col("pos")).alias("row"),
        )
        .groupBy("segment")
        .agg(F.collect_list(F.col("row") - F.col("segment")).alias("firsts"))
    )

    def compute_transitions(
        roles: str, faults: str, behind: int | None
    ) -> list[tuple[int, int]]:
        scripts = (tables.trace(roles, faults, state, behind) for state in STATES)
        return [(script.state, len(script.roles)) for script in scripts]

    def propagate_cost_vector(vector_id: int | None, transitions: list[int]) -> tuple:
        return (vector_id,), transitions[vector_id or END]

    def propagate_state(
        entry: tuple[int, int] | None, transitions: list[list[int]]
    ) -> tuple:
        state, turn = entry or (START, 0)
        return (state, turn), (transitions[state][0], turn + transitions[state][1])

    contexts = (
        segments.select("conv_id", "segment", "roles", "faults")
        .join(first_occurrences, "segment", "left")
        .withColumn(
            "faults", _map_segments(_mark_duplicates, "string", "faults", "firsts")
        )
        .withColumn(
            "ahead",
            _map_segments(tables.vectors_ahead, "array<int>", "roles", "faults"),
        )
        .drop("firsts")
    )
    contexts = _scan_segments(
        contexts, "ahead", propagate_cost_vector, "behind int", backward=True
    ).withColumn(
        "exits",
        _map_segments(
            compute_transitions, "array<array<int>>", "roles", "faults", "behind"
        ),
    )
    contexts = _scan_segments(
        contexts, "exits", propagate_state, "state int, first_turn long"
    )
    return contexts.drop("conv_id", "roles")


def _mark_duplicates(faults: str, firsts: list[int] | None) -> str:
    first_rows = set(firsts or ())
    return "".join(
        f if f == BLANK or i in first_rows else DUPLICATE for i, f in enumerate(faults)
    )


def _iter_edit_steps(
    edits: str, roles: str
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield the edit code, source row index and new role for each output turn of an edit script."""
    row_index, role_iter = 0, iter(roles)
    for edit in edits:
        if edit != DELETE:
            role = next(role_iter)
            yield edit, None if edit == INSERT else row_index, (
                None if edit == KEEP else _ROLE_NAMES[role]
            )
        row_index += edit != INSERT


def _update_digest(digest: Any, lines: list[bytes]) -> tuple:
    """Add lines to a running SHA-256 hash. ``digest`` stays None until the first line is seen."""
    if digest and lines:
        digest.update(b"\n" + b"\n".join(lines))
    elif lines:
        digest = hashlib.sha256(b"\n".join(lines))
    return ((digest or hashlib.sha256()).hexdigest(),), digest


def _map_segments(func: Callable, return_ddl: str, *columns: str) -> Column:
    """Apply ``func`` to a few small columns of each segment using a batched Arrow UDF."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(arguments: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in arguments.flatten())
        return pa.array([func(*args) for args in zip(*values)], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each use of its result.
    return apply.asNondeterministic()(F.struct(*columns))


def _scan_segments(
    segments: DataFrame,
    column: str,
    step_func: Callable,
    result_ddl: str,
    backward: bool = False,
) -> DataFrame:
    """Scan each conversation's segments in order, replacing ``column`` with ``result_ddl`` columns.

    ``step_func`` takes the accumulator (initially None) and a segment's ``column`` value. It
    returns the new column values and the accumulator for the next segment.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id, acc = None, None
        for batch in batches:
            results = []
            for conv_id, value in zip(batch["conv_id"].to_pylist(), batch[column]):
                result, acc = step_func(
                    acc if conv_id == current_id else None, value.as_py()
                )
                current_id = conv_id
                results.append(result)
            passthrough = batch.drop_columns(column)
            new_columns = pa.array(results, arrow_type).flatten()
            yield pa.record_batch(
                [*passthrough.columns, *new_columns],
                [*passthrough.column_names, *result_schema.names],
            )

    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in segments.drop(column).schema
    ]
    sort_order = F.desc("segment") if backward else F.asc("segment")
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", sort_order
    )
    return sorted_segments.mapInArrow(
        scan_partition, StructType([*passthrough_fields, *result_schema])
    )
