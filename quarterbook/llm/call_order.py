"""Topologically sort tool calls while preserving the logged order as far as possible.

A call is keyed by its ``conversation`` and its log position, ``place``. It keeps that position unless
it depends, directly or transitively, on a later call. In that case it moves to just after the latest
such call, its ``anchor``. Calls that share an anchor are ordered by ``depth``, using Kahn's algorithm.

Two implementations give the same result. ``order_calls_with_arrays`` collects each conversation into
one row, so conversations must be small. ``order_calls_with_joins`` joins individual calls, so no
conversation has to fit in a task, but it takes one iteration per edge in the longest chain of
reordered calls.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import with_column_no_pushdown
from quarterbook.core.joins import lookup_join
from quarterbook.core.storage import observe_count, materialize, materialize_with_count
from quarterbook.llm.spans import let

# Sentinel depth for a call that depends, directly or transitively, on a cycle in its anchor group.
CYCLIC_DEPTH = 2**31 - 1

_CALL_KEYS = ["conversation", "place"]


def _join_dependencies(edges: DataFrame, calls: DataFrame, how: str) -> DataFrame:
    """Join each dependency edge to its target in ``calls``, tolerating skew on popular targets."""
    targets = calls.withColumnRenamed("place", "needed")
    join_keys = ["conversation", "needed"]
    return lookup_join(
        edges, targets, join_keys, how, spread_by=["place"], bounded_by=edges
    )


def _compute_anchors(edges: DataFrame) -> DataFrame:
    """Return the ``anchor`` of each call that has to move."""
    candidates = edges.select(*_CALL_KEYS, F.col("needed").alias("anchor"))
    anchors = candidates.limit(0)
    while True:
        updated = (
            candidates.filter("anchor > place")
            .unionByName(
                anchors.withColumn("before", F.col("anchor")), allowMissingColumns=True
            )
            .groupBy(*_CALL_KEYS)
            .agg(F.max("anchor").alias("anchor"), F.max("before").alias("before"))
        )
        has_changed = ~F.col("anchor").eqNullSafe(F.col("before"))
        updated, get_changed_count = observe_count(updated, where=has_changed)
        updated = materialize(updated)
        anchors = updated.drop("before")
        if not get_changed_count():
            return anchors
        candidates = _join_dependencies(
            edges, updated.filter(has_changed), "inner"
        ).select(*_CALL_KEYS, "anchor")


def _compute_depths(edges: DataFrame) -> DataFrame:
    """Return the iteration of Kahn's algorithm that resolves each call with dependencies."""
    pending, edge_count = materialize_with_count(edges)
    depths = pending.select(*_CALL_KEYS, F.lit(1).alias("depth"))
    for depth in count(2):
        if edge_count == 0:
            break
        blocked = _join_dependencies(
            pending, pending.select(*_CALL_KEYS).distinct(), "semi"
        )
        (pending, edge_count), previous_count = (
            materialize_with_count(blocked),
            edge_count,
        )
        has_cycle = edge_count == previous_count
        depths = depths.union(
            pending.select(*_CALL_KEYS, F.lit(CYCLIC_DEPTH if has_cycle else depth))
        )
        if has_cycle:
            break
    return depths.groupBy(*_CALL_KEYS).agg(F.max("depth").alias("depth"))


def _find_reordered_calls(edges: DataFrame) -> DataFrame:
    """Return the ``anchor`` and ``depth`` of the calls that must be reordered."""
    anchors = _compute_anchors(edges)
    with_target_anchor = _join_dependencies(
        edges, anchors.withColumnRenamed("anchor", "needed_anchor"), "left"
    )
    with_both_anchors = lookup_join(
        materialize(with_target_anchor), anchors, _CALL_KEYS, spread_by=["needed"]
    )
    same_anchor_edges = with_both_anchors.filter(
        "coalesce(anchor, place) = coalesce(needed_anchor, needed)"
    )
    depths = _compute_depths(same_anchor_edges.select(*_CALL_KEYS, "needed"))
    return depths.join(anchors, _CALL_KEYS, "left")


def order_calls_with_joins(calls: DataFrame) -> DataFrame:
    """Add ``anchor``, ``depth`` and ``dangles`` (has an unresolved reference) to every call.

    Each call has a ``call_id`` that is unique within its conversation, and lists the ids it depends
    on in ``references``. Sorting by anchor, depth and place puts every call after all of its
    dependencies, unless its depth is ``CYCLIC_DEPTH``.
    """
    calls = materialize(calls)
    id_keys = ["conversation", "call_id"]
    references = calls.select(*_CALL_KEYS, F.explode("references").alias("call_id"))
    targets = calls.select(*id_keys, F.col("place").alias("needed"))
    resolved = lookup_join(
        references, targets, id_keys, spread_by=["place"], bounded_by=calls
    )
    edges = materialize(resolved.select(*_CALL_KEYS, "needed"))
    dangling = edges.filter("needed is null").select(
        *_CALL_KEYS, F.lit(True).alias("dangles")
    )
    return (
        calls.join(
            _find_reordered_calls(edges.filter("needed is not null")),
            _CALL_KEYS,
            "left",
        )
        .join(dangling.distinct(), _CALL_KEYS, "left")
        .withColumn("anchor", F.coalesce("anchor", "place"))
        .fillna({"depth": 0, "dangles": False})
    )


def _iterate_to_fixed_point(
    initial: Column, step: Callable[[Column], Column]
) -> Column:
    """Apply ``step`` to the array ``initial`` until it converges, at most once per element."""

    def make_state(values: Column, has_converged: Column) -> Column:
        return F.struct(values.alias("numbers"), has_converged.alias("is_settled"))

    def advance(state: Column, _: Column) -> Column:
        next_state = let(
            step(state.numbers),
            lambda values: make_state(values, values == state.numbers),
        )
        return F.when(state.is_settled, state).otherwise(next_state)

    return F.aggregate(initial, make_state(initial, F.lit(False)), advance).numbers


def _max_at_indexes(values: Column, indexes: Column) -> Column:
    """Return the maximum of ``values`` at ``indexes``, or -1 if there are none."""
    return F.aggregate(indexes, F.lit(-1), lambda acc, i: F.greatest(acc, values[i]))


def _compute_anchor_indexes(dependencies: Column) -> Column:
    """Return each call's anchor index, given the indexes of each call's ``dependencies``."""

    def propagate(anchors: Column) -> Column:
        return F.transform(
            dependencies, lambda deps, i: F.greatest(i, _max_at_indexes(anchors, deps))
        )

    return _iterate_to_fixed_point(
        F.sequence(F.lit(0), F.size(dependencies) - 1), propagate
    )


def _compute_kahn_depths(dependencies: Column, anchors: Column) -> Column:
    """Return each call's depth. A call counts as cyclic until all its dependencies are resolved."""

    def filter_same_anchor(deps: Column, anchor: Column) -> Column:
        return F.filter(deps, lambda i: anchors[i] == anchor)

    def resolve_depths(same_anchor_deps: Column) -> Column:
        def update_depths(depths: Column) -> Column:
            max_depths = F.transform(
                same_anchor_deps, lambda deps: _max_at_indexes(depths, deps)
            )
            return F.transform(
                max_depths, lambda depth: F.least(depth, F.lit(CYCLIC_DEPTH - 1)) + 1
            )

        return _iterate_to_fixed_point(
            F.array_repeat(F.lit(CYCLIC_DEPTH), F.size(same_anchor_deps)), update_depths
        )

    return let(F.zip_with(dependencies, anchors, filter_same_anchor), resolve_depths)


def order_calls_with_arrays(calls: DataFrame) -> DataFrame:
    """Single-shuffle ``order_calls_with_joins``, for conversations with few calls and references."""
    call_array = F.col("calls")
    dependencies = F.col("needs")
    anchors = F.col("anchors")

    def resolve_references(call: Column) -> Column:
        indexes = F.transform(
            call.references, lambda ref: F.array_position(F.col("ids"), ref) - 1
        )
        return F.filter(indexes.cast("array<int>"), lambda i: i >= 0)

    def add_order_fields(call: Column, i: Column) -> Column:
        return (
            call.withField("anchor", call_array[anchors[i]].place)
            .withField("depth", F.col("depths")[i])
            .withField("dangles", F.size(dependencies[i]) < F.size(call.references))
        )

    call_struct = F.struct("place", *calls.drop(*_CALL_KEYS).columns)
    return (
        calls.groupBy("conversation")
        .agg(F.sort_array(F.collect_list(call_struct)).alias("calls"))
        .transform(with_column_no_pushdown, "ids", call_array.call_id)
        .transform(
            with_column_no_pushdown,
            "needs",
            F.transform(call_array, resolve_references),
        )
        .transform(
            with_column_no_pushdown, "anchors", _compute_anchor_indexes(dependencies)
        )
        .transform(
            with_column_no_pushdown,
            "depths",
            _compute_kahn_depths(dependencies, anchors),
        )
        .select("conversation", F.inline(F.transform(call_array, add_order_fields)))
    )
