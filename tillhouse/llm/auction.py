"""Shortest paths through a lattice with integer costs, using Bertsekas's auction algorithm.

A lattice is a list of steps. Each step lists the outgoing arcs of every source state, sorted by
label. Ties between shortest paths are broken by the lexicographic order of their labels.
"""

from collections.abc import Sequence
from itertools import accumulate, chain
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    label: str
    target: int
    cost: int


Step = Sequence[Sequence[Arc]]


class Auction:
    """Maintains node prices to find shortest paths that end in state `goal` after the last step.

    A node's price never exceeds an outgoing arc's cost plus its target's price, so the prices are dual
    feasible and a lower bound on the remaining cost. They are initialized to the sum of each remaining
    step's minimum arc cost, never decrease, and can be reused across origins.
    """

    def __init__(self, steps: Sequence[Step], goal: int):
        self.steps = steps
        states = range(len(steps[0]))
        lower_bounds = accumulate(
            min((arc.cost for arc in chain(*step)), default=inf)
            for step in reversed(steps)
        )
        self.prices = [[bound for _ in states] for bound in lower_bounds][::-1]
        self.prices.append([0 if state == goal else inf for state in states])

    def cheapest_path(self, origin: int) -> list[Arc] | None:
        """Return the shortest path from state `origin` to the goal, one arc per step, or None if it is unreachable."""
        self._bid(origin)
        return self._trace(origin) if self.prices[0][origin] < inf else None

    def _bid(self, origin: int) -> None:
        """Extend the path while its last node has a tight arc; otherwise raise that node's price and backtrack."""
        path = [origin]
        while len(path) <= len(self.steps) and self.prices[0][origin] < inf:
            depth, state = len(path) - 1, path[-1]
            best_cost = inf
            best_target = None
            next_prices = self.prices[depth + 1]
            for _, target, cost in self.steps[depth][state]:
                if cost + next_prices[target] < best_cost:
                    best_cost = cost + next_prices[target]
                    best_target = target
            if self.prices[depth][state] == best_cost:
                path.append(best_target)
            else:
                self.prices[depth][state] = best_cost
                if depth:
                    path.pop()

    def _trace(self, state: int) -> list[Arc]:
        """Reconstruct the path by following the first tight arc of each node.

        All shortest paths are tight at the converged prices. Bidding also took the first tight arc, and
        the slack of earlier arcs has only increased since, so the trace never reaches a dead end.
        """
        path = []
        for step, prices, next_prices in zip(self.steps, self.prices, self.prices[1:]):
            path.append(
                next(
                    arc
                    for arc in step[state]
                    if arc.cost + next_prices[arc.target] == prices[state]
                )
            )
            state = path[-1].target
        return path


def collapse_steps(steps: Sequence[Step]) -> Step:
    """Collapse steps into one, with an arc for the shortest path between each pair of states, in label order.

    Later auctions only need the order, so the labels are dropped to keep the step small.
    """
    arcs_by_origin = [[] for _ in steps[0]]
    for goal in range(len(arcs_by_origin)):
        auction = Auction(steps, goal)
        for origin, arcs in enumerate(arcs_by_origin):
            if path := auction.cheapest_path(origin):
                states = [origin, *(arc.target for arc in path)]
                arc_indices = [
                    step[state].index(arc)
                    for step, state, arc in zip(steps, states, path)
                ]
                arcs.append((arc_indices, Arc("", goal, sum(arc.cost for arc in path))))
    return [[arc for _, arc in sorted(arcs)] for arcs in arcs_by_origin]
