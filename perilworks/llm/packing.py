"""Best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (remaining capacity) of the open
sequences, largest first. In that order, a gap pushes slots onto a stack and a piece pops one, which
assigns it the smallest free gap that fits. When pieces compete for a gap, the higher-ranked piece
gets it and the others get the next larger gaps. The stack is never materialised: its height is a
prefix sum, and a piece matches the preceding push at the same height. Gaps are then reduced by the
sizes of their assigned pieces before the next round. Only a histogram of sizes is collected to the
driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, collect_sorted_list
from perilworks.llm.corpus import row_as_struct
from perilworks.llm.ordering import add_prefix_sums
from perilworks.llm.workspace import Workspace
from perilworks.operators.relational import union_all

# Each round places at least the pieces longer than this fraction of the longest pending piece.
_SURE_SHARE = 0.9
_GAP, _WAITING, _PLACED = range(3)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing each sequence contiguously from 0.

    Every row, including duplicates, is a separate piece and keeps its other columns. Pieces of
    equal ``length`` are processed in input order. A length that is null, below 1 or above
    ``capacity`` gets nulls in both columns. Empty input produces empty output.
    """
    workspace = Workspace(pieces.sparkSession)
    size = F.col("length").cast("bigint")
    indexed_df = workspace.write(
        pieces.select(
            row_as_struct(),
            *alias_columns(id=F.monotonically_increasing_id(), size=size),
        )
    )
    states = [
        _build_initial_state(
            indexed_df.filter(F.col("size").between(1, capacity)), capacity
        )
    ]
    num_opened = 0
    while (histogram := _compute_size_histogram(states[-1], capacity))[_WAITING].any():
        num_to_open = _count_sequences_to_open(histogram)
        new_gaps = pieces.sparkSession.range(
            num_opened, num_opened + num_to_open
        ).select(
            *alias_columns(
                kind=F.lit(_GAP), id=2 * F.col("id") + 1, size=F.lit(capacity)
            )
        )
        num_opened += num_to_open
        histogram[_GAP, capacity] += num_to_open
        active_df = (
            states[-1]
            .filter(F.col("kind") != _PLACED)
            .select(new_gaps.columns)
            .union(new_gaps)
        )
        with Workspace(pieces.sparkSession) as round_workspace:
            states.append(
                workspace.write(
                    _update_gaps(
                        _match_pieces_to_gaps(active_df, histogram, round_workspace),
                        capacity,
                    )
                )
            )

    placements = (
        union_all(states)
        .filter(F.col("kind") == _PLACED)
        .select("id", "sequence_id", "offset")
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return indexed_df.join(placements, "id", "left").select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = collect_sorted_list(F.struct("doc_id", "offset", "ids"), "offset").alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        *alias_columns(ids=ids, doc_ids="pieces.doc_id", offsets="pieces.offset"),
    )


def _build_initial_state(pieces: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence with an even id for each piece over half the capacity.

    No two such pieces can share a sequence. All other pieces start as pending.
    """
    is_long = 2 * F.col("size") > capacity
    sequence_id = 2 * F.col("id")
    long_pieces = pieces.filter(is_long)
    placed = long_pieces.select(
        "id", "size", *alias_columns(kind=F.lit(_PLACED), sequence_id=sequence_id)
    )
    gaps = long_pieces.select(
        *alias_columns(kind=F.lit(_GAP), id=sequence_id, size=capacity - F.col("size"))
    )
    pending = pieces.filter(~is_long).select(
        "id", "size", F.lit(_WAITING).alias("kind")
    )
    placed_with_offset = placed.withColumn("offset", F.lit(0).cast("bigint"))
    return union_all([placed_with_offset, gaps.filter(F.col("size") > 0), pending])


def _compute_size_histogram(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the gaps and pending pieces of each size."""
    histogram = np.zeros((2, capacity + 1), np.int64)
    active_df = state.filter(F.col("kind") != _PLACED)
    for kind, size, count in active_df.groupBy("kind", "size").count().collect():
        histogram[kind, size] = count
    return histogram


def _count_sequences_to_open(histogram: np.ndarray) -> int:
    """Count the new sequences needed to cover both the total pending size and the longest pieces."""
    (gap_counts, pending_counts), sizes = histogram, np.arange(histogram.shape[1])
    capacity, (shortest, longest) = sizes[-1], np.flatnonzero(pending_counts)[[0, -1]]
    excess_volume = pending_counts @ sizes - gap_counts[shortest:] @ sizes[shortest:]
    pieces_per_sequence = capacity // longest
    must_place = sizes > min(
        capacity // (pieces_per_sequence + 1), _SURE_SHARE * longest
    )
    excess_pieces = pending_counts[must_place].sum() - gap_counts @ (sizes // longest)
    return int(
        max(0, -(-excess_volume // capacity), -(-excess_pieces // pieces_per_sequence))
    )


def _match_pieces_to_gaps(
    active_df: DataFrame, histogram: np.ndarray, workspace: Workspace
) -> DataFrame:
    """Add ``sequence_id``: a gap's own id, or a piece's best-fit gap id (null if unmatched).

    A gap provides one slot for each time the longest piece fits into it, with a minimum of one.
    """
    longest = int(np.flatnonzero(histogram[_WAITING])[-1])
    initial_slots = histogram[_GAP] @ (np.arange(histogram.shape[1]) // longest)
    surplus_slots = int(initial_slots - histogram[_WAITING].sum())

    is_gap = F.col("kind") == _GAP
    order = [F.desc("size"), "kind", "id"]
    height_delta = F.when(
        is_gap, F.greatest(F.expr(f"size div {longest}"), F.lit(1))
    ).otherwise(-1)
    scanned_df = add_prefix_sums(
        active_df.withColumn("step", height_delta), order, workspace, before="step"
    )
    top = F.col("before") + F.greatest("step", F.lit(0))
    bottom = F.least(F.greatest("before", F.lit(surplus_slots)) + 1, top)
    slots = scanned_df.withColumn("height", F.explode(F.sequence(bottom, top)))
    # The stack crosses each height at most twice per size, which bounds the window partition size.
    preceding_gap_id = F.lag(F.when(is_gap, F.col("id"))).over(
        Window.partitionBy("height").orderBy(order)
    )
    matched = slots.withColumn(
        "sequence_id", F.when(is_gap, F.col("id")).otherwise(preceding_gap_id)
    )
    return matched.filter(F.col("height") == top).select(
        "kind", "id", "size", "sequence_id"
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Append matched pieces to their sequences, and drop the gaps of full or empty sequences."""
    is_gap = F.col("kind") == _GAP
    is_unmatched = F.isnull("sequence_id")
    grouped = matched.withColumn("group", F.coalesce("sequence_id", -1 - F.col("id")))
    sequence_window = Window.partitionBy("group")
    remaining_capacity = F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size")))
    updated = grouped.select(
        F.when(is_gap | is_unmatched, F.col("kind")).otherwise(_PLACED).alias("kind"),
        "id",
        F.when(is_gap, remaining_capacity.over(sequence_window))
        .otherwise(F.col("size"))
        .alias("size"),
        "sequence_id",
        (
            capacity
            - remaining_capacity.over(sequence_window.orderBy("kind", "id"))
            - F.col("size")
        ).alias("offset"),
    )
    return updated.filter(~is_gap | F.col("size").between(1, capacity - 1))
