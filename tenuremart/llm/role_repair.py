"""Find the minimum-cost edits that make a sequence of chat roles valid.

Valid sequences are defined by a state machine whose state is the role of the last emitted turn.
Each message either starts a new turn, possibly relabelled or preceded by inserted empty turns, or
is merged into the previous turn. Dynamic programming over messages and states (Viterbi) finds the
minimum-cost path.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

START_STATE = "start"
UNKNOWN_ROLE = "unknown"

# The roles that may follow each role.
ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant", "tool"),
}

# Maps role labels used by other chat datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}


class RepairAction(NamedTuple):
    """The edit for one message: empty turns to insert before it, its role, and whether to merge."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool = False


@dataclass(frozen=True)
class TurnRules:
    """A state machine of valid role transitions, with a cost for each type of edit."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    last_role: str = "assistant"
    merge_cost: float = 3
    insert_cost: float = 4
    relabel_cost: float = 5
    name_unknown_cost: float = 1

    @cached_property
    def states(self) -> list[str]:
        """The states in the order of `follows`. Cost ties are broken by this order."""
        return list(self.follows)

    def role_of(self, label: str | None) -> str:
        """Map a label to its role or `UNKNOWN_ROLE`, ignoring case and surrounding whitespace."""
        label = (label or "").strip().lower()
        role = label if label in self.follows else ROLE_ALIASES.get(label)
        return role if role in self.follows and role != START_STATE else UNKNOWN_ROLE

    def repair(
        self,
        roles: Sequence[str],
        first_state: str = START_STATE,
        last_state: str | None = None,
    ) -> tuple[list[RepairAction], tuple[str, ...]]:
        """Return the optimal action for each message and the empty turns to append at the end.

        To repair a segment of a longer conversation, pass its `first_state` and `last_state`.
        """
        path = self.cheapest_path(
            [self._costs[role] for role in roles], first_state, last_state
        )
        actions = [
            self._moves[role][transition]
            for role, transition in zip(roles, pairwise(path))
        ]
        return actions, () if last_state else self._fillers[path[-1]][self.last_role]

    def transfer(self, roles: Sequence[str]) -> np.ndarray:
        """Return the minimum cost of these messages for each (start state, end state) pair."""
        total = np.where(np.eye(len(self.states)), 0, np.inf)
        for role in roles:
            total = (total[:, :, None] + self._costs[role]).min(axis=1)
        return total

    def cheapest_path(
        self,
        cost_matrices: Sequence[np.ndarray],
        first_state: str = START_STATE,
        last_state: str | None = None,
    ) -> list[str]:
        """Return the minimum-cost state sequence through `cost_matrices`, including both ends."""
        best_costs = np.where(np.array(self.states) == first_state, 0, np.inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = best_costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            best_costs = candidate_costs.min(axis=0)
        path = [
            (
                self.states.index(last_state)
                if last_state
                else (best_costs + self._endings).argmin()
            )
        ]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return [self.states[state] for state in reversed(path)]

    @cached_property
    def _fillers(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest sequence of empty turns from each state to every reachable state (BFS)."""
        fillers = {}
        for source in self.states:
            paths, queue = {source: ()}, [source]
            for state in queue:
                for role in self.follows[state]:
                    if role not in paths:
                        paths[role] = (*paths[state], role)
                        queue.append(role)
            if self.last_role not in paths:
                raise ValueError(f"No conversation can end after {source}.")
            fillers[source] = paths
        return fillers

    @cached_property
    def _endings(self) -> np.ndarray:
        turn_counts = [
            len(self._fillers[state][self.last_role]) for state in self.states
        ]
        return self.insert_cost * np.array(turn_counts)

    @cached_property
    def _moves(self) -> dict[str, dict[tuple[str, str], RepairAction]]:
        """The minimum-cost action for each input role and state transition."""
        actions_by_role = {
            input_role: {} for input_role in (*self.states, UNKNOWN_ROLE)
        }
        for input_role, best_actions in actions_by_role.items():
            for state in self.states:
                for action in sorted(self._options(input_role, state)):
                    best_actions.setdefault((state, action.role), action)
        return actions_by_role

    @cached_property
    def _costs(self) -> dict[str, np.ndarray]:
        costs = {
            input_role: np.full((len(self.states),) * 2, np.inf)
            for input_role in self._moves
        }
        for input_role, actions in self._moves.items():
            for transition, action in actions.items():
                costs[input_role][
                    tuple(map(self.states.index, transition))
                ] = action.cost
        return costs

    def _options(self, input_role: str, state: str) -> list[RepairAction]:
        relabel_cost = (
            self.name_unknown_cost if input_role == UNKNOWN_ROLE else self.relabel_cost
        )
        actions = [
            RepairAction(
                self.insert_cost * len(inserted) + relabel_cost * (role != input_role),
                inserted,
                role,
            )
            for reachable_state, inserted in self._fillers[state].items()
            for role in self.follows[reachable_state]
        ]
        if state != START_STATE:
            actions.append(
                RepairAction(
                    self.merge_cost + relabel_cost * (state != input_role),
                    (),
                    state,
                    True,
                )
            )
        return actions
