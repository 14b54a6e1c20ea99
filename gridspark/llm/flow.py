"""Allocate tokens from each source membership pattern to its sources, given the total token count per pattern."""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
SourcePattern = tuple[Source, ...]


def allocate_by_weight(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess by weight."""
    allocations = dict.fromkeys(limits, 0.0)
    sorted_sources = sorted(
        (s for s in limits if weights.get(s, 0) > 0),
        key=lambda s: limits[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sorted_sources)
    for source in sorted_sources:
        allocations[source] = float(
            min(
                limits[source],
                total * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        total -= allocations[source]
        remaining_weight -= weights[source]
    return allocations


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 8,
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute a maximum flow of tokens from patterns to their sources' quotas that minimizes the cost of repetition.

    The cost is convex and piecewise linear: each additional ``1 / steps_per_epoch`` of an epoch over a pattern costs
    more per token than the previous step. All other arcs have zero cost, so a path's cost is that of its first arc,
    and successive shortest paths reduces to adding each step's capacity in order. Any such cost gives the same flow.
    """
    network = _FlowNetwork(quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * steps_per_epoch):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.push(
                pattern,
                sizes[pattern] * (step + 1) // steps_per_epoch - network.drawn(pattern),
            )
        ]
    return {
        pattern: {source: network.flows[source].get(pattern, 0) for source in pattern}
        for pattern in sizes
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.quotas = quotas
        self.spare = dict(quotas)
        self.flows: dict[Source, dict[SourcePattern, int]] = defaultdict(dict)
        self.blocked: set[Source] = set()

    def drawn(self, pattern: SourcePattern) -> int:
        return sum(self.flows[source].get(pattern, 0) for source in pattern)

    def push(self, pattern: SourcePattern, tokens: int) -> bool:
        """Push up to ``tokens`` additional tokens from ``pattern``. Return whether all of them were routed."""
        while tokens and (path := self._path(pattern)):
            reverse_arcs = [
                (source, next_pattern)
                for (_, source), (next_pattern, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                tokens,
                self.spare[path[-1][1]],
                *(
                    self.flows[source][arc_pattern]
                    for source, arc_pattern in reverse_arcs
                ),
            )
            for arc_pattern, source in path:
                self.flows[source][arc_pattern] = (
                    self.flows[source].get(arc_pattern, 0) + bottleneck
                )
            for source, arc_pattern in reverse_arcs:
                self.flows[source][arc_pattern] -= bottleneck
                if not self.flows[source][arc_pattern]:
                    del self.flows[source][arc_pattern]
            self.spare[path[-1][1]] -= bottleneck
            tokens -= bottleneck
        return not tokens

    def _path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find the shortest augmenting path to a source with remaining quota, using breadth-first search.

        Each saturated source on the path reroutes flow from one of its patterns to the next source.
        """
        queue = deque([(start, [])])
        seen_sources = set()
        seen_patterns = {start}
        while queue:
            pattern, path = queue.popleft()
            if unsaturated := [source for source in pattern if self.spare[source]]:
                return [
                    *path,
                    (
                        pattern,
                        max(
                            unsaturated,
                            key=lambda source: self.spare[source] / self.quotas[source],
                        ),
                    ),
                ]
            for source in pattern:
                if source not in seen_sources and source not in self.blocked:
                    seen_sources.add(source)
                    neighbors = [
                        neighbor
                        for neighbor in self.flows[source]
                        if neighbor not in seen_patterns
                    ]
                    seen_patterns.update(neighbors)
                    queue.extend(
                        (neighbor, [*path, (pattern, source)]) for neighbor in neighbors
                    )
        # Remaining quota never increases, so no later augmenting path can pass through these sources either.
        self.blocked |= seen_sources
        return []
