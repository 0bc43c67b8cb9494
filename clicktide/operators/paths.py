"""Model user paths through a session as a Markov chain over event types."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import all_of, sum_or_zero
from clicktide.operators.conversion import PURCHASE
from clicktide.operators.sequences import link_typed_events
from clicktide.operators.sessions import SESSION_GAP
from clicktide.runtime import create_small_dataframe
from clicktide.storage import materialize

# Maximum number of event types in the linear system solved on the driver.
MAX_CORE_TYPES = 500
TOLERANCE = 1e-10
_STATE_SCHEMA = (
    "event_type string, total_events bigint, likelihood double, undecided double"
)


def _transition_struct(source: Column, target: Column, count: Column) -> Column:
    return F.struct(
        source.alias("from_type"), target.alias("to_type"), count.alias("transitions")
    )


def count_transitions(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Count transitions between consecutive event types within a session, skipping events with a null type.

    A null ``from_type`` marks the start of a session and a null ``to_type`` its end.
    """
    return count_linked_transitions(link_typed_events(events, gap_seconds).as_ticks())


def count_linked_transitions(ticks: DataFrame) -> DataFrame:
    """Count transitions like :func:`count_transitions`, for typed events that are already linked.

    Session exits need no lookahead: they equal a type's incoming transitions minus its outgoing ones.
    """
    source = F.col("from_type")
    target = F.col("to_type")
    session_exit = F.lit(None).cast("string")
    arrivals = F.col("arrivals")
    transition_deltas = F.array(
        _transition_struct(source, target, arrivals),
        _transition_struct(target, target, F.col("repeats")),
        _transition_struct(target, session_exit, arrivals),
        _transition_struct(source, session_exit, -arrivals),
    )
    return (
        ticks.groupBy(
            F.when(F.col("continues"), F.col("prev_type")).alias("from_type"),
            F.col("event_type").alias("to_type"),
        )
        .agg(
            F.count("*").alias("arrivals"), F.sum(F.col("copies") - 1).alias("repeats")
        )
        .select(F.inline(transition_deltas))
        .groupBy("from_type", "to_type")
        .agg(F.sum("transitions").alias("transitions"))
        .filter(F.col("transitions") > 0)
    )


def with_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of all transitions with the same ``from_type``."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return transitions.withColumn("share", F.col("transitions") / total_outgoing)


class _CoreLinearSystem:
    """Linear system over the most frequent event types (the core), small enough to solve directly on the driver."""

    def __init__(self, type_counts: DataFrame, steps: DataFrame, max_types: int):
        self.spark = type_counts.sparkSession
        self.counts = dict(
            type_counts.orderBy(F.desc("total_events"), "event_type").take(max_types)
        )
        self.equations = np.identity(len(self.counts))
        core_steps = steps.filter(self.holds("from_type", "to_type"))
        for source, target, share in core_steps.select(
            self._index("from_type"), self._index("to_type"), "share"
        ).collect():
            self.equations[source, target] -= share

    def _index(self, column: str) -> Column:
        return (
            F.array_position(
                F.lit(list(self.counts)).cast("array<string>"), F.col(column)
            )
            - 1
        )

    def holds(self, *columns: str) -> Column:
        """Return whether the event types in all ``columns`` belong to the core."""
        return all_of(self._index(column) >= 0 for column in columns)

    def solve(self, constant_terms: Mapping[str, tuple[float, float]]) -> DataFrame:
        """Solve for each core type's ``likelihood`` and ``undecided``, given the terms with no intra-core transition."""
        rhs = np.array(
            [constant_terms.get(event_type, (0, 0)) for event_type in self.counts]
        ).reshape(-1, 2)
        solutions = np.linalg.solve(self.equations, rhs).clip(0, 1).tolist()
        rows = [
            (*type_and_count, *solution)
            for type_and_count, solution in zip(self.counts.items(), solutions)
        ]
        return create_small_dataframe(self.spark, rows, _STATE_SCHEMA)


def _propagate_state(
    type_counts: DataFrame, steps: DataFrame, state: DataFrame, goal_indicator: Column
) -> DataFrame:
    """Update each event type to the mean ``state`` of its successors, weighted by transition probability."""
    successor_states = steps.join(state, F.col("to_type") == F.col("event_type")).drop(
        "event_type", "total_events"
    )
    return (
        type_counts.join(
            successor_states, F.col("event_type") == F.col("from_type"), "left"
        )
        .groupBy("event_type", "total_events")
        .agg(
            (goal_indicator + sum_or_zero(F.col("share") * F.col("likelihood"))).alias(
                "likelihood"
            ),
            sum_or_zero(F.col("share") * F.col("undecided")).alias("undecided"),
        )
    )


def compute_goal_probabilities(
    transitions: DataFrame, goal: str = PURCHASE, max_core_types: int = MAX_CORE_TYPES
) -> DataFrame:
    """Compute each type's event count and its probability of reaching ``goal`` before the session ends.

    Iterates on Spark until ``undecided``, the residual probability of a longer path, is within tolerance for every
    type. Each iteration solves a *core* of frequent types exactly, including cycles of any length within it.
    ``max_core_types`` therefore affects the number of iterations but not the result.
    """
    source = F.col("from_type")
    target = F.col("to_type")
    chain = materialize(transitions.filter(source.isNotNull()), "chain")
    type_counts = chain.groupBy(source.alias("event_type")).agg(
        F.sum("transitions").alias("total_events")
    )
    # Self-loops only delay the outcome, so dropping them speeds up convergence without changing the result.
    steps = with_transition_shares(
        chain.filter(~source.eqNullSafe(target) & (source != goal))
    ).filter(target.isNotNull())
    core = _CoreLinearSystem(type_counts, steps, max_core_types)
    non_core_steps = materialize(
        steps.filter(~core.holds("from_type", "to_type")), "steps"
    )
    goal_indicator = (F.col("event_type") == goal).cast("double")
    in_core = core.holds("event_type")
    state = type_counts.withColumns(
        {"likelihood": goal_indicator, "undecided": 1 - goal_indicator}
    )
    while not state.filter(F.col("undecided") > TOLERANCE).isEmpty():
        propagated = materialize(
            _propagate_state(type_counts, non_core_steps, state, goal_indicator),
            "likelihoods",
        )
        constant_terms = {
            row.event_type: (row.likelihood, row.undecided)
            for row in propagated.filter(in_core).collect()
        }
        state = propagated.filter(~in_core).unionByName(core.solve(constant_terms))
    return state.drop("undecided")
