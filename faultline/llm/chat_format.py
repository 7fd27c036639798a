"""Repair the role order of conversations at minimum cost and render them for training.

A valid conversation is a path through a small state machine: an optional system message, then alternating user
and assistant messages. Each input turn has a matrix of minimum state transition costs, where a transition keeps
the turn, merges it into the previous message, relabels it, or inserts empty messages before it. Dynamic
programming finds the minimum-cost path through these matrices.

Cost matrices compose under the min-plus product, so a conversation of any length can be split into parts. The parts'
matrices are combined by tree reduction, then the required start and end states are propagated back to each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultline.llm.columns import sanitize_text
from faultline.operators.scaling import (
    Stages,
    materialize,
    skew_safe_join,
    with_balanced_blocks,
)

START, END = "start", "end"

# Allowed next roles for each state, where the state is the role of the previous message.
ALTERNATING_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", END),
}

# Common aliases mapped to canonical role names.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}

_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format. ``reserved`` strings in message text are escaped with a space so they cannot act as delimiters."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        return reduce(
            lambda acc, marker: acc.replace(marker, f"{marker[0]} {marker[1:]}"),
            self.reserved,
            text,
        )


@dataclass(frozen=True)
class RepairAction:
    """A turn's repair: its cost, the roles of empty messages inserted before it, and merge and relabel flags."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and the cost of each repair. Assigning a missing role is cheapest by default."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: ALTERNATING_TRANSITIONS
    )
    merge: int = 2
    insert: int = 3
    relabel: int = 4
    assign: int = 1

    @property
    def states(self) -> list[str]:
        return [START, *(state for state in self.follows if state != START), END]

    def moves(self, role: str | None) -> list[list[RepairAction]]:
        """Return the minimum-cost action for each (source, target) state pair, given a turn's role or ``END``."""
        return [
            [self._move(role, source, target) for target in self.states]
            for source in self.states
        ]

    def _move(self, role: str | None, source: str, target: str) -> RepairAction:
        if source == END or target == START or (role == END) != (target == END):
            return RepairAction(math.inf)
        label_cost = (
            0
            if role == target
            else self.relabel if role in self.follows and role != START else self.assign
        )
        candidates = (
            [
                RepairAction(
                    label_cost + self.merge, merged=True, relabelled=label_cost > 0
                )
            ]
            if source == target
            else []
        )
        if (inserted_roles := self._detour(source, target)) is not None:
            candidates.append(
                RepairAction(
                    label_cost + self.insert * len(inserted_roles),
                    inserted_roles,
                    relabelled=label_cost > 0,
                )
            )
        return min(
            candidates, key=lambda action: action.cost, default=RepairAction(math.inf)
        )

    def _detour(self, source: str, target: str) -> tuple[str, ...] | None:
        """Find the shortest sequence of roles between two states by breadth-first search, or None if unreachable."""
        paths, visited = [(source,)], {source}
        for path in paths:
            next_states = self.follows.get(path[-1], ())
            if target in next_states:
                return path[1:]
            paths += [(*path, state) for state in next_states if state not in visited]
            visited.update(next_states)
        return None


def format_conversations(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Repair and render conversations from (conv_id, turn, role, text) rows. Other columns are ignored.

    Returns one row per part of up to ``turns_per_part`` turns, with conv_id, part, text, ``roles`` (of the messages
    that start in the part), n_turns, n_merged, n_relabelled, n_inserted and cost. Concatenating the parts' texts
    in order gives the transcript, and their costs sum to the minimum cost of making the whole conversation valid.

    Turns are sorted by turn number (nulls last), role and text. Exact duplicate rows are deduplicated, null text is
    treated as empty, and turns with a null or unknown role are assigned one. Rows with a null conv_id form a single
    conversation. Repairs never drop text, and ties between equal-cost repairs are broken deterministically.
    """
    if turns_per_part < 2:
        raise ValueError("a part must hold at least two turns")
    repairer = _ConversationRepairer(rules, template)
    rows = turns_df.select("conv_id", _build_turn_struct(rules).alias("turn"))
    with Stages() as intermediates:
        turn_counts_df = rows.groupBy("conv_id").agg(F.count("*").alias("n"))
        long_convs_df = materialize(turn_counts_df.where(F.col("n") > turns_per_part))
        short_conv_groups = skew_safe_join(
            rows, long_convs_df, ["conv_id"], "left_anti"
        ).groupBy("conv_id")
        parts_df = short_conv_groups.agg(
            F.lit(0).cast("long").alias("part"),
            F.sort_array(F.collect_set("turn")).alias("turns"),
        )
        parts_df = parts_df.withColumn("ends", repairer.whole_path())
        if max_turns := long_convs_df.agg(F.max("n")).first()[0]:
            numbered_df = _add_turn_positions(
                skew_safe_join(
                    rows, long_convs_df, ["conv_id"], "left_semi"
                ).distinct(),
                intermediates,
            )
            parts_df = parts_df.unionByName(
                materialize(
                    _split_long_conversations(
                        numbered_df, max_turns, turns_per_part, repairer, intermediates
                    )
                )
            )
    render_udf = F.arrow_udf(repairer.render, from_arrow_schema(_RESULT_SCHEMA))
    return parts_df.select(
        "conv_id", "part", render_udf("turns", "ends").alias("rendered")
    ).select("conv_id", "part", "rendered.*")


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], start: int, end: int
) -> list[int]:
    """Return the states on a minimum-cost path from ``start`` to ``end`` inclusive, with one transition per matrix."""
    costs_to_end = [np.where(np.arange(len(cost_matrices[0])) == end, 0.0, np.inf)]
    for matrix in reversed(cost_matrices[1:]):
        costs_to_end.append((matrix + costs_to_end[-1]).min(axis=1))
    path = [start]
    for matrix, remaining_cost in zip(cost_matrices, reversed(costs_to_end)):
        path.append(int((matrix[path[-1]] + remaining_cost).argmin()))
    return path


class _ConversationRepairer:
    """Executor-side repair logic. Cost matrices are passed as flat arrays, and endpoints as (start, end) states."""

    def __init__(self, rules: TurnRules, template: ChatTemplate) -> None:
        self.states = rules.states
        self.template = template
        self.moves = {role: rules.moves(role) for role in (None, *self.states[1:])}
        self.costs = {
            role: np.array([[action.cost for action in row] for row in actions])
            for role, actions in self.moves.items()
        }

    def whole_path(self) -> Column:
        return F.array(F.lit(0), F.lit(len(self.states) - 1))

    def compose_turns(self, roles: pa.Array, is_last: pa.Array) -> pa.Array:
        parts = zip(roles.to_pylist(), is_last.to_pylist())
        return self._products(
            [self.costs[role] for role in part_roles + [END] * is_last_part]
            for part_roles, is_last_part in parts
        )

    def compose(self, matrices: pa.Array) -> pa.Array:
        return self._products(map(self._square, matrices.to_pylist()))

    def share_out(self, matrices: pa.Array, endpoints: pa.Array) -> pa.Array:
        """Return the (start, end) states of each matrix in a chain, given the endpoints of the whole chain."""
        paths = (
            find_min_cost_path(self._square(chain), *pair)
            for chain, pair in zip(matrices.to_pylist(), endpoints.to_pylist())
        )
        return pa.array(
            [list(zip(path, path[1:])) for path in paths],
            pa.list_(pa.list_(pa.int32())),
        )

    def render(self, turns: pa.Array, endpoints: pa.Array) -> pa.Array:
        rendered = (
            self._render(part_turns.as_py(), *pair)
            for part_turns, pair in zip(turns, endpoints.to_pylist())
        )
        return pa.array(rendered, pa.struct(_RESULT_SCHEMA), size=len(turns))

    def _render(self, turns: list[dict], start: int, end: int) -> tuple:
        steps = [(turn["role"], turn["text"]) for turn in turns] + [(END, "")] * (
            self.states[end] == END
        )
        path = find_min_cost_path([self.costs[role] for role, _ in steps], start, end)
        actions = [
            self.moves[role][source][target]
            for (role, _), source, target in zip(steps, path, path[1:])
        ]
        fragments, message_roles = [], []
        for (_, text), action, source, target in zip(steps, actions, path, path[1:]):
            if action.merged:
                fragments.append(self.template.joiner)
            else:
                roles = [
                    role
                    for role in (*action.inserted, self.states[target])
                    if role != END
                ]
                headers = [self.template.opening.format(role=role) for role in roles]
                fragments.append(
                    self.template.closing.join(
                        [""] * (source != 0)
                        + headers
                        + [""] * (self.states[target] == END)
                    )
                )
                message_roles += roles
            fragments.append(self.template.defused(text))
        repair_stats = (
            (action.merged, action.relabelled, len(action.inserted), int(action.cost))
            for action in actions
        )
        return (
            "".join(fragments),
            message_roles,
            len(turns),
            *map(sum, zip(*repair_stats)),
        )

    def _square(self, matrices: list[list[float]]) -> np.ndarray:
        return np.array(matrices).reshape(-1, len(self.states), len(self.states))

    @staticmethod
    def _products(chains: Iterator[Sequence[np.ndarray]]) -> pa.Array:
        products = (
            reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), chain)
            for chain in chains
        )
        return pa.array(
            [product.ravel() for product in products], pa.list_(pa.float64())
        )


def _build_turn_struct(rules: TurnRules) -> Column:
    """Build a turn struct that sorts in conversation order, with the role normalized to one in ``rules`` or null.

    The trailing raw role and null-text flag keep rows that match only after normalization from being deduplicated.
    """
    roles = rules.states[1:-1]
    role_mapping = {
        alias: role for alias, role in ROLE_ALIASES.items() if role in roles
    } | {role: role for role in roles}
    role = F.create_map(
        *(F.lit(name) for pair in role_mapping.items() for name in pair)
    )[F.lower(F.trim("role"))]
    sort_cols = (
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        sanitize_text("text").alias("text"),
    )
    return F.struct(
        *sort_cols,
        F.col("role").alias("written_role"),
        F.col("text").isNull().alias("is_null"),
    )


def _add_turn_positions(rows: DataFrame, intermediates: Stages) -> DataFrame:
    """Add each turn's zero-based position (``place``) and ``is_last`` flag, using balanced blocks to avoid skew."""
    blocks_df = with_balanced_blocks(rows, ["conv_id", "turn"], "block", intermediates)
    block_sizes_df = blocks_df.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    conv_window = Window.partitionBy("conv_id")
    offsets_df = block_sizes_df.select(
        "conv_id",
        "block",
        (F.sum("n").over(conv_window.orderBy("block")) - F.col("n")).alias("offset"),
        F.sum("n").over(conv_window).alias("total"),
    )
    numbered_df = blocks_df.withColumn(
        "within",
        F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn")),
    )
    position = F.col("offset") + F.col("within") - 1
    joined_df = skew_safe_join(numbered_df, offsets_df, ["conv_id", "block"])
    return joined_df.select(
        "conv_id",
        "turn",
        position.alias("place"),
        (position == F.col("total") - 1).alias("is_last"),
    )


def _split_long_conversations(
    numbered_df: DataFrame,
    max_turns: int,
    fan_in: int,
    repairer: _ConversationRepairer,
    intermediates: Stages,
) -> DataFrame:
    """Split long conversations into (conv_id, part, turns, ends) rows, aggregating at most ``fan_in`` rows per group."""
    compose_turns_udf = F.arrow_udf(repairer.compose_turns, "array<double>")
    compose_udf = F.arrow_udf(repairer.compose, "array<double>")
    child_endpoints_udf = F.arrow_udf(repairer.share_out, "array<array<int>>")
    part_groups = numbered_df.groupBy(
        "conv_id", F.expr(f"place div {fan_in}").alias("part")
    )
    parts_df = intermediates.materialize(
        part_groups.agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("is_last").alias("is_last"),
        )
    )

    level_df = parts_df.select(
        "conv_id", "part", compose_turns_udf("turns.role", "is_last").alias("matrix")
    )
    levels = []
    turns_per_node = fan_in
    while turns_per_node < max_turns:
        children = F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias(
            "children"
        )
        levels.append(
            intermediates.materialize(
                level_df.groupBy(
                    "conv_id", F.expr(f"part div {fan_in}").alias("part")
                ).agg(children)
            )
        )
        level_df = levels[-1].select(
            "conv_id", "part", compose_udf("children.matrix").alias("matrix")
        )
        turns_per_node = turns_per_node * fan_in

    endpoints_df = levels[-1].select(
        "conv_id", "part", repairer.whole_path().alias("ends")
    )
    for level_df in reversed(levels):
        child_endpoints_df = skew_safe_join(
            level_df, endpoints_df, ["conv_id", "part"]
        ).select(
            "conv_id",
            F.col("children.part").alias("part"),
            child_endpoints_udf("children.matrix", "ends").alias("ends"),
        )
        endpoints_df = child_endpoints_df.select(
            "conv_id", F.inline(F.arrays_zip("part", "ends"))
        )
    return skew_safe_join(parts_df, endpoints_df, ["conv_id", "part"]).drop("is_last")
