"""Resample sources to target mixture weights using pivotal dependent rounding in pure Spark SQL.

A source's target gives each of its documents a fractional copy count. Rounding these independently
would miss the target through sampling variance. The pivotal method (Deville and Tillé 1998) takes
two unrounded documents and randomly transfers mass (expected words) between them until one has an
integer copy count. Each step preserves both expected values and the total mass.

Documents are rounded in groups of about ``fan_in``, as in a tree aggregation. Each group passes one
unrounded document to the next level, so tasks only handle small groups however large a source is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lodgelens.llm.corpus import (
    WORD_PATTERN,
    document_key,
    pack_keyed_rows,
    get_shuffle_partitions,
    checkpoint,
    text_hash,
    select_texts,
    hash_to_unit_interval,
)
from lodgelens.operators.cleaning import prevent_filter_pushdown
from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.ordering import with_row_number_two_pass

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_UNIT_COLUMNS = ("doc_id", "text_hash", "size", "n_rows")
_SOURCE_COLUMNS = ("source", "source_size", "target")
_REPEATS_PER_RUN = 1024


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number_two_pass(
            sources, [asc_nulls_last("source")], "position"
        )
        cycle_idx = ((col("position") - 1) % len(cycle)).cast("int")
        return numbered.withColumn("weight", lit([float(w) for w in cycle])[cycle_idx])

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. A budget of ``budget_share`` times the total word count
    is split across sources by weight. Each ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed to the other sources by weight. Each source
    ends up within half a document of its target. The plan is deterministic for a given seed and
    input, regardless of row order.

    Rows with the same id, text and source are aggregated into one plan row, with their count in
    ``n_rows`` and their combined ``copies``. Null ids and sources are treated as regular values. A
    null or empty text has size zero and no copies. Long texts count in full and are never
    truncated. Empty input gives empty output.
    """
    if fan_in < 2:
        raise ValueError("groups need at least two documents")
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = select_texts(docs, "source").select(
        "doc_id", text_hash(), "source", size
    )
    sampling_units = checkpoint(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    sources = sampling_units.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(count("*") / fan_in).alias("n_groups"),
    )
    weighted = checkpoint(weighting(checkpoint(sources)))
    targets = _allocate_source_targets(weighted, budget_share, max_epochs).select(
        *_SOURCE_COLUMNS, "n_groups"
    )

    epochs = least(try_divide("target", "source_size"), lit(float(max_epochs)))
    # Sum the expected copies of duplicate rows first, so only one fractional copy needs rounding.
    expected_copies = epochs * col("n_rows")
    whole_copies = when(col("size") > 0, floor(expected_copies)).otherwise(0)
    n_words = col("size").cast("double")
    sampling_hash = xxhash64("doc_id", "text_hash", lit(seed))
    entries = join_group_summary(sampling_units, targets, ["source"]).select(
        *_SOURCE_COLUMNS,
        pmod(sampling_hash, col("n_groups")).alias("group"),
        xxhash64(sampling_hash).alias("ticket"),
        n_words.alias("words"),
        (n_words * (expected_copies - whole_copies)).alias("mass"),
        struct(*_UNIT_COLUMNS, whole_copies.alias("whole")).alias("unit"),
    )
    n_groups = max(_get_column_max(weighted, "n_groups"), 1)
    copies = col("unit.whole") + col("rounds_up").cast("bigint")
    rounded = _round_hierarchically(entries, n_groups, fan_in)
    return rounded.select("unit.*", *_SOURCE_COLUMNS, copies.alias("copies")).drop(
        "whole"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan, preserving its id and all other columns.

    Rows with the same id, text and source are deduplicated to the minimum by their other columns.
    They are combined map-side before the shuffle, so any amount of duplication is safe.
    """
    join_key = struct(document_key(), "source").alias("key")
    copies = plan.filter("copies > 0").select(join_key, "copies")
    rows = pack_keyed_rows(docs).select(struct("key", "row.source").alias("key"), "row")
    if _get_column_max(plan, "n_rows") > 1:
        rows = rows.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
    return _replicate_rows(
        rows.join(copies, "key"), "copies", _get_column_max(plan, "copies")
    ).select("row.*")


def allocate_copies_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row. Duplicates split copies as evenly as possible."""
    rows = _replicate_rows(plan, "n_rows", _get_column_max(plan, "n_rows"))
    copies_per_row = expr("(copies + n_rows - turn) div n_rows")
    return rows.withColumn("copies", copies_per_row).drop("n_rows", "turn")


def _get_column_max(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _replicate_rows(df: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Repeat each row ``count_col`` times, with a one-based copy index in ``turn``.

    Large counts are split into chunks and repartitioned across tasks to avoid skew.
    """
    one = lit(1)
    is_large = col(count_col) > _REPEATS_PER_RUN
    if max_count <= _REPEATS_PER_RUN:
        return df.withColumn("turn", explode(sequence(one, count_col)))
    chunk_starts = explode(sequence(one, count_col, lit(_REPEATS_PER_RUN)))
    chunks = (
        df.filter(is_large)
        .withColumn("first", chunk_starts)
        .repartition(get_shuffle_partitions(df))
    )
    chunk_end = least(col("first") + _REPEATS_PER_RUN - 1, count_col)
    exploded = chunks.withColumn("turn", explode(sequence("first", chunk_end))).drop(
        "first"
    )
    return _replicate_rows(df.filter(~is_large), count_col, _REPEATS_PER_RUN).union(
        exploded
    )


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget to sources by weighted water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            F.min(coalesce(weight, lit(-1.0))),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("every source needs a weight of zero or more")
        next_scale = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _round_hierarchically(entries: DataFrame, n_groups: int, fan_in: int) -> DataFrame:
    """Set ``rounds_up`` for every entry by tree-reducing ``n_groups`` groups to one."""
    rounded_dfs = []
    while n_groups:
        level_df = checkpoint(_round_within_groups(entries, len(rounded_dfs)))
        rounded_dfs.append(level_df.filter("rounds_up IS NOT NULL"))
        unrounded_df = level_df.filter("rounds_up IS NULL")
        entries = unrounded_df.withColumn("group", expr(f"group div {fan_in}"))
        n_groups = math.ceil(n_groups / fan_in) if n_groups > 1 else 0
    # The last entry of each source cannot be paired, so round it to the nearest integer.
    rounded_dfs.append(entries.withColumn("rounds_up", 2 * col("mass") > col("words")))
    return reduce(DataFrame.unionByName, rounded_dfs)


def _round_within_groups(entries: DataFrame, level: int) -> DataFrame:
    """Set ``rounds_up`` for all but one entry per group, which carries the residual mass."""

    def build_state(entry: Column, mass: Column, rounded_up: Column) -> Column:
        return entry.withField("mass", mass).withField("winners", rounded_up)

    def round_pair(acc: Column, entry: Column) -> Column:
        total_mass = acc["mass"] + entry["mass"]
        rounded_up = acc["winners"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            """Round ``recipient`` up if there is enough mass, otherwise round ``donor`` down."""
            residual = total_mass - recipient["words"]
            with_recipient = array_append(rounded_up, recipient["at"])
            overflow = build_state(donor, residual, with_recipient)
            return when(residual >= 0, overflow).otherwise(
                build_state(recipient, total_mass, rounded_up)
            )

        # Move ``acc`` to its maximum or minimum mass, with probabilities that preserve its mean.
        max_mass = least(acc["words"], total_mass)
        min_mass = greatest(total_mass - entry["words"], lit(0.0))
        uniform_draw = hash_to_unit_interval(xxhash64(entry["ticket"], lit(level)))
        acc_is_recipient = uniform_draw * (max_mass - min_mass) < acc["mass"] - min_mass
        return when(acc_is_recipient, transfer_mass(acc, entry)).otherwise(
            transfer_mass(entry, acc)
        )

    def to_indexed_entry(member: Column, pos: Column) -> Column:
        return member.dropFields("unit").withField("at", pos)

    members = sort_array(collect_list(struct("ticket", "unit", "words", "mass")))
    groups = entries.groupBy(*_SOURCE_COLUMNS, "group").agg(members.alias("members"))
    first_entry = to_indexed_entry(col("members")[0], lit(0))
    initial_state = build_state(
        first_entry, first_entry["mass"], array().cast("array<int>")
    )
    remaining_entries = F.slice(
        transform("members", to_indexed_entry), 2, F.size("members")
    )
    rounded_groups = groups.withColumn(
        "outcome", aggregate(remaining_entries, initial_state, round_pair)
    )
    rows = prevent_filter_pushdown(rounded_groups, ["outcome"]).select(
        *_SOURCE_COLUMNS,
        "group",
        "outcome",
        posexplode("members").alias("at", "member"),
    )
    is_rounded_up = expr("array_contains(outcome.winners, at) AND member.words > 0")
    return rows.select(
        *_SOURCE_COLUMNS,
        "group",
        "member.ticket",
        "member.unit",
        "member.words",
        "outcome.mass",
        when(col("at") != col("outcome.at"), is_rounded_up).alias("rounds_up"),
    )
