"""Parallel simulation of a per-key token bucket over historical demand.

Each decision depends on all earlier ones, which no window function can express, and looping over a key's
rows would put a hot key into a single task. Time is therefore split into blocks. Only a block that is still
active near its end can affect the next one; each such block gets a transition table mapping every possible
initial state to its final state. These small tables are composed hierarchically with a bounded fan-in, and a
chain ends at the first idle block. Once its initial state is known, each block is replayed independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import floor_to_multiple
from faultline.operators.scaling import Stages
from faultline.operators.selection import drop_nulls


@dataclass(frozen=True)
class TokenBucket:
    """Rate limiter that starts full with ``capacity`` tokens, adds ``refill`` per tick and consumes ``cost`` per item.

    Its state is ``full_at``: the time at which the bucket will be full again, measured in tokens refilled since tick 0.
    A row holds at most ``block_ticks`` ticks or ``fan_in`` transition tables, however long a key stays active.
    """

    capacity: int
    refill: int
    cost: int = 1
    block_ticks: int = 900
    fan_in: int = 64

    def serve(
        self,
        demand: DataFrame,
        keys: Sequence[str],
        *,
        refusals_only: bool = False,
        stages: Stages | None = None,
    ) -> DataFrame:
        """Apply the rate limit, adding ``granted`` (items allowed) and ``level`` (tokens left after the tick).

        ``demand`` has one row per key and integer ``tick``, with the number of requested items in ``wanted``.
        ``refusals_only`` returns only throttled ticks, and skips blocks whose demand is too low to be throttled.
        Blocks and transition tables are materialized in ``stages``, which must stay open until the result is read.
        """
        passthrough_cols = [
            name for name in demand.columns if name not in (*keys, "tick", "wanted")
        ]
        blocks = (
            drop_nulls(
                demand.withColumn(
                    "start", floor_to_multiple(F.col("tick"), self._block_length)
                ),
                *keys,
                "start",
            )
            .groupBy(*keys, "start")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("tick", "wanted", *passthrough_cols))
                ).alias("events")
            )
        )
        may_throttle = F.array_max("events.wanted") * self.cost > min(
            self.refill, self.capacity
        )
        needs_replay = may_throttle if refusals_only else F.lit(True)
        stages = stages or Stages()
        blocks = stages.materialize(
            blocks.filter(needs_replay | self._is_busy_to_the_end())
        )
        transitions = blocks.filter(self._is_busy_to_the_end()).select(
            *keys, "start", self._exits("events", self._advance)
        )
        initial_states = self._carried_over(
            transitions, keys, self._block_length, 0, stages
        )

        initial_state = F.coalesce("full_at", F.col("start") * self.refill)
        steps = (
            blocks.filter(needs_replay)
            .join(initial_states, [*keys, "start"], "left")
            .select(
                *keys, F.inline(_scan(F.col("events"), initial_state, self._advance))
            )
        )
        granted = self._granted(F.col("before"), F.col("item"))
        level = self._level(F.col("after"), F.col("item"))
        result = steps.select(
            *keys, "item.*", granted.alias("granted"), level.alias("level")
        )
        return (
            result.filter(F.col("granted") < F.col("wanted"))
            if refusals_only
            else result
        )

    def _is_busy_to_the_end(self) -> Column:
        """Check whether a block's last tick is too late for an empty bucket to refill by the end of the block."""
        refilled_by = F.element_at("events", -1).tick * self.refill + self.capacity
        return refilled_by > (F.col("start") + self._block_length) * self.refill

    def _carried_over(
        self,
        transitions: DataFrame,
        keys: Sequence[str],
        length: int,
        origin: int,
        stages: Stages,
    ) -> DataFrame:
        """Compute the ``full_at`` state that each segment of ``length`` ticks carries over to the next ``start``.

        Boundaries shift by one segment per recursion level, so that no tick lies on a boundary at every level.
        """
        start = F.col("start")
        span = length * self.fan_in
        origin = origin - length
        chain_agg = F.sort_array(
            F.collect_list(F.struct(F.col("own").alias("start"), "exits"))
        ).alias("chain")
        aligned = transitions.withColumns(
            {"own": start, "start": floor_to_multiple(start - origin, span) + origin}
        )
        chains = stages.materialize(aligned.groupBy(*keys, "start").agg(chain_agg))

        initial_state = start * self.refill
        boundary_chains = chains.filter(
            F.element_at("chain", -1).start + length == start + span
        )
        if not boundary_chains.isEmpty():
            composed = boundary_chains.select(
                *keys, "start", self._exits("chain", self._pass_through)
            )
            chains = chains.join(
                self._carried_over(composed, keys, span, origin, stages),
                [*keys, "start"],
                "left",
            )
            initial_state = F.coalesce("full_at", initial_state)
        steps = chains.select(
            *keys, F.inline(_scan(F.col("chain"), initial_state, self._pass_through))
        )
        return steps.select(
            *keys,
            (F.col("item.start") + length).alias("start"),
            F.col("after").alias("full_at"),
        )

    def _exits(
        self, items_col: str, step: Callable[[Column, Column], Column]
    ) -> Column:
        """Build a segment's transition table: its final state for each possible initial token deficit."""

        def compute_final_state(deficit: Column) -> Column:
            return F.aggregate(items_col, F.col("start") * self.refill + deficit, step)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.capacity)), compute_final_state
        ).alias("exits")

    def _pass_through(self, full_at: Column, segment: Column) -> Column:
        return segment.exits[
            F.greatest(full_at - segment.start * self.refill, F.lit(0)).cast("int")
        ]

    @property
    def _block_length(self) -> int:
        """Block length in ticks, long enough for the bucket to refill completely during an idle block."""
        return max(self.block_ticks, math.ceil(self.capacity / self.refill))

    def _level(self, full_at: Column, event: Column) -> Column:
        return self.capacity - F.greatest(full_at - event.tick * self.refill, F.lit(0))

    def _granted(self, full_at: Column, event: Column) -> Column:
        return F.least(event.wanted, F.floor(self._level(full_at, event) / self.cost))

    def _advance(self, full_at: Column, event: Column) -> Column:
        return (
            F.greatest(full_at, event.tick * self.refill)
            + self._granted(full_at, event) * self.cost
        )


def _scan(
    items: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Run a prefix scan over an array, returning each ``item`` with the state ``before`` and ``after`` it."""

    def append_next_state(states: Column, item: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), item))

    def zip_with_states(states: Column) -> Column:
        def attach_states(item: Column, index: Column) -> Column:
            return F.struct(
                item.alias("item"),
                states[index].alias("before"),
                states[index + 1].alias("after"),
            )

        return F.transform(items, attach_states)

    return F.aggregate(
        items, F.array(initial_state), append_next_state, zip_with_states
    )
