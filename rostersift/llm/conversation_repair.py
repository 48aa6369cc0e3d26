"""Detect faults in conversations and compute minimum-cost edits that make their roles valid.

Planning uses narrow rows with a digest in place of each text, so texts are shuffled only once, when
the plan is applied. Conversations of any length are planned in parts of ``PART_TURNS`` turns. For a
long conversation, each part first computes its transition costs between all pairs of grammar
states. Only these small matrices are sent to a single task, which selects the boundary states.
"""

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays, edit_paths, tasks
from rostersift.llm.edit_paths import EDITS, FINAL, EditGraph, RepairRules
from rostersift.llm.tasks import Batches
from rostersift.operators.keyed import skew_join
from rostersift.operators.ordered import with_window_columns, hot_key_blocks
from rostersift.sources.scratch import materialize, scratch_scope

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
PART_TURNS = 4096

# Working arrays use about 1 KB per turn.
_TURNS_PER_BATCH = 2**14
_TIEBREAK_CHARS = 24
_WHITE_SPACE = " \t\n\v\f\r"
_PART_KEY = ["conversation", "part"]
_STEPS_SCHEMA = "array<struct<edit: string, turn: int, role: string, cost: int>>"


def plan_repairs(
    turns: DataFrame, rules: RepairRules = RepairRules(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Plan minimum-cost edits so that conversations (conv_id, turn, role, text) satisfy ``rules``.

    Returns one row per original or inserted turn, ordered within its conv_id by ``step``. ``edit``
    is K (keep), R (reassign role), D (delete) or I (insert). Cost ties are broken by the
    lexicographically smallest edit sequence. Each row also has its ``cost`` and ``new_role``, plus
    the original ``turn``, ``role``, ``content`` digest and validation results:

    - ``fault`` is the first that applies of blank (only ASCII whitespace), duplicate (same role and
      text as an earlier turn) and truncated (does not end in ``.``, ``!`` or ``?``). Blank and
      duplicate turns must be deleted; keeping a truncated turn incurs a penalty.
    - ``is_illegal`` is true if the role transition from the previous turn is not allowed.
    - ``gap`` counts the turn numbers missing immediately before this turn.

    A null role or text is treated as a single space. Null turn numbers sort first, and ties are
    broken by role, text prefix, then digest. Repeated rows are duplicates, and rows with a null
    conv_id form one conversation. Texts and conversations may have any length. Other columns are
    ignored, and empty input returns no rows.
    """
    with scratch_scope(turns.sparkSession) as materialize_result:
        parts = materialize(
            _group_into_parts(_classify_turns(turns, rules), part_turns), "parts"
        )
        is_multipart = (F.col("part") > 0) | ~F.col("is_last")
        boundaries = _resolve_boundary_states(parts.filter(is_multipart), rules)
        bounded = skew_join(parts, boundaries, _PART_KEY, "left").fillna(
            {"entry": 0, "exit": FINAL}
        )
        return materialize_result(_edits(bounded, rules), "edits")


def apply_repairs(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the ``edits`` from ``plan_repairs`` and renumber each conversation's turns from 0.

    Returns conv_id, turn, role and text. Inserted turns have empty text.
    """
    retained = edits.filter(F.col("edit") != "D").select(
        "conv_id", "step", "new_role", "content"
    )
    order = [F.col("step")]
    blocks = hot_key_blocks(retained, ["conv_id"], order)
    numbered = with_window_columns(
        retained, ["conv_id"], order, blocks, totals={"ordinal": F.lit(1)}
    )
    # Salt the null join keys of inserted turns with non-matching values to avoid skew.
    join_key = F.coalesce(
        "content", F.xxhash64("conv_id", "step").cast("string").cast("binary")
    )
    texts = (
        _normalize_turns(turns).select("content", "text").dropDuplicates(["content"])
    )
    return (
        numbered.withColumn("content", join_key)
        .join(texts, "content", "left")
        .select(
            "conv_id",
            (F.col("ordinal") - 1).alias("turn"),
            F.col("new_role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )


def repair_report(
    edits: DataFrame, repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize fault counts, repair cost and repair result for each conversation.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit (the edit sequence)
    and repaired_sha256 (of the ``repaired`` turns as ``role:text`` lines). A conv_id that is in
    ``expected`` but has no turns gets zeros, an empty audit and the digest of the empty string.
    """
    metrics = {
        "gaps": F.col("gap"),
        **{fault: F.col("fault") == fault for fault in FAULTS},
        "illegal": F.col("is_illegal"),
        "cost": F.col("cost"),
    }

    def aggregate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        edit_codes = F.sort_array(F.collect_list(F.struct("step", "audit")))["audit"]
        return df.groupBy(*keys).agg(
            F.min("step").alias("step"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics),
            F.array_join(edit_codes, "").alias("audit"),
            F.max("repaired_sha256").alias("repaired_sha256"),
        )

    metric_columns = (value.cast("long").alias(name) for name, value in metrics.items())
    df = edits.select("conv_id", "step", F.col("edit").alias("audit"), *metric_columns)
    df = df.unionByName(_compute_digests(repaired), allowMissingColumns=True)
    if expected is not None:
        df = df.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    report = aggregate_by(
        aggregate_by(df, "conv_id", F.shiftright("step", 32)), "conv_id"
    ).drop("step")
    return report.fillna(hashlib.sha256().hexdigest(), "repaired_sha256")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(" "))).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", role, text
    )
    hash_prefix = F.to_json(F.struct("conversation", "role"))
    content_hash = F.unhex(
        F.left(F.sha2(F.concat(hash_prefix, "text"), 256), F.lit(32))
    )
    return normalized.withColumn("content", content_hash)


def _classify_turns(turns: DataFrame, rules: RepairRules) -> DataFrame:
    """Compute each turn's ``ordinal``, validation results and edit graph ``kind``; drop its text."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    projected = _normalize_turns(turns).select(
        *("conversation", "turn", "role", "content", last_char.alias("ending")),
        F.left("text", F.lit(_TIEBREAK_CHARS)).alias("opening"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    projected = materialize(projected, "turns")

    position = F.struct("turn", "row_id")
    occurrences = projected.groupBy("content").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    order = [F.col(name) for name in ("turn", "role", "opening", "content", "row_id")]
    role_initial = F.left("role", F.lit(1))
    ordered = with_window_columns(
        projected,
        ["conversation"],
        order,
        hot_key_blocks(projected, ["conversation"], order),
        totals={"ordinal": F.lit(1)},
        previous={"turn_before": F.col("turn"), "initial_before": role_initial},
        following={"has_next": F.lit(True)},
    )
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(F.col("first") != position, DUPLICATE)
        .when(~F.col("ending").isin(*".!?"), TRUNCATED)
    )
    condition = (
        F.when(fault.isNull(), edit_paths.SOUND)
        .when(fault == TRUNCATED, edit_paths.TRUNCATED)
        .otherwise(edit_paths.UNUSABLE)
    )
    role_index = F.array_position(F.lit(rules.initials), role_initial)
    is_legal = F.concat("initial_before", role_initial).isin(rules.legal_pairs)
    return skew_join(
        ordered, occurrences.filter("n > 1"), ["content"], "left"
    ).withColumns(
        {
            "fault": fault,
            "is_illegal": is_legal.eqNullSafe(False),
            "gap": F.greatest(F.try_subtract("turn", "turn_before") - 1, F.lit(0)),
            "kind": (role_index * len(edit_paths.CONDITIONS) + condition).cast("int"),
        }
    )


def _group_into_parts(classified_turns: DataFrame, part_turns: int) -> DataFrame:
    turn = F.struct(
        "ordinal", "kind", "turn", "role", "content", "fault", "is_illegal", "gap"
    )
    part = F.expr(f"(ordinal - 1) div {part_turns}").alias("part")
    return classified_turns.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.bool_or(F.isnull("has_next")).alias("is_last"),
    )


def _resolve_boundary_states(parts: DataFrame, rules: RepairRules) -> DataFrame:
    """Find each part's entry and exit states on the optimal path of a multipart conversation."""
    matrix_size = rules.n_states**2

    def compute_transitions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for kinds, offsets, (is_last,) in _iter_part_slices(
            batches, _TURNS_PER_BATCH // rules.n_states
        ):
            matrices = edit_paths.compute_transition_costs(
                rules, kinds, offsets, is_last
            )
            matrix_offsets = matrix_size * np.arange(len(offsets))
            costs, ranks = (
                arrays.list_array(matrix.ravel(), matrix_offsets) for matrix in matrices
            )
            yield tasks.struct_array({"costs": costs, "ranks": ranks})

    def select_states(transitions: pa.Table) -> pa.Table:
        transitions = transitions.sort_by("part")
        shape = -1, rules.n_states, rules.n_states
        matrices = (
            transitions[name].combine_chunks().flatten() for name in ("costs", "ranks")
        )
        entries = edit_paths.entry_states(
            *(matrix.to_numpy().reshape(shape) for matrix in matrices)
        )
        states = {"entry": entries, "exit": np.append(entries[1:], np.int32(FINAL))}
        return pa.table(
            {name: transitions[name] for name in ("conv_id", "part")} | states
        )

    transitions_udf = tasks.make_arrow_udf(
        compute_transitions, "costs array<int>, ranks array<int>"
    )
    df = parts.withColumn("crossing", transitions_udf("turns.kind", "is_last"))
    df = df.select("conversation.conv_id", "part", "crossing.*")
    schema = f"conv_id {df.dtypes[0][1]}, part long, entry int, exit int"
    boundaries = df.groupBy("conv_id").applyInArrow(select_states, schema)
    return boundaries.withColumn("conversation", F.struct("conv_id")).drop("conv_id")


def _edits(parts: DataFrame, rules: RepairRules) -> DataFrame:
    def trace_paths(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        edit_codes = pa.array(list(EDITS))
        roles = pa.array([None, *rules.assignable], pa.string())
        for kinds, offsets, (entries, exits) in _iter_part_slices(
            batches, _TURNS_PER_BATCH
        ):
            paths = EditGraph(rules, kinds, offsets, exits).paths(
                np.arange(len(exits)), entries
            )
            steps = {
                "edit": edit_codes.take(paths.edit),
                "turn": paths.turn.astype(np.int32),
                "role": roles.take(paths.role + 1),
                "cost": paths.cost,
            }
            yield arrays.list_array(tasks.struct_array(steps), paths.offsets)

    def attach_turn(step: Column) -> Column:
        return step.withField(
            "turn", F.when(step["edit"] != "I", F.get("turns", step["turn"]))
        )

    steps = tasks.make_arrow_udf(trace_paths, _STEPS_SCHEMA)(
        "turns.kind", "entry", "exit"
    )
    exploded = parts.withColumn("steps", steps).select(
        *_PART_KEY,
        F.posexplode(F.transform("steps", attach_turn)).alias("index", "step"),
    )
    edit = F.col("step.edit")
    turn = F.col("step.turn")
    new_role = F.when(edit == "K", turn["role"]).when(edit != "D", F.col("step.role"))
    turn_fields = ("turn", "role", "content", "fault", "is_illegal", "gap")
    return exploded.select(
        "conversation.conv_id",
        (F.shiftleft("part", 32) + F.col("index")).alias("step"),
        edit,
        "step.cost",
        new_role.alias("new_role"),
        *(turn[name].alias(name) for name in turn_fields),
    )


def _iter_part_slices(
    batches: Iterator[tuple[pa.Array, ...]], max_turns: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield the turn kinds, offsets and remaining column values for each slice of parts."""
    for kinds, *other_columns in batches:
        sizes = kinds.value_lengths().to_numpy()
        for chunk in arrays.slice_by_size(sizes, max_turns):
            values = [
                column[chunk].to_numpy(zero_copy_only=False) for column in other_columns
            ]
            yield kinds[chunk].flatten().to_numpy(), arrays.lengths_to_offsets(
                sizes[chunk]
            ), values


def _compute_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its turns through one task, as SHA-256 is sequential."""
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string"
    to_batches = tasks.make_batch_builder(schema)

    def hash_conversation(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        hasher, separator = hashlib.sha256(), b""
        for _, line in rows:
            hasher.update(separator + line)
            separator = b"\n"
        return conv_id, hasher.hexdigest()

    def compute_partition_digests(batches: Batches) -> Batches:
        conversations = itertools.groupby(
            tasks.iter_rows(batches), key=lambda row: row[0]
        )
        return to_batches(itertools.starmap(hash_conversation, conversations))

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = ordered.select(
        "conv_id", F.concat("role", F.lit(":"), "text").cast("binary")
    )
    return tasks.map_batches(lines, compute_partition_digests, schema)
