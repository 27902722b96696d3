"""Pivot-based Voronoi partitioning of a region in the Jaccard metric space.

A region member is a *resident* (the build side of the join), a *probe* or both. Joining a region
finds the matches between its probes and its residents. A split assigns each resident to one child
region and replicates each probe to every child where the triangle inequality allows a match.

With k pivots there are 2k + 1 children. Each pivot's Voronoi cell has a *core*, whose residents
match the pivot, and an *outer ring*. Residents beyond the cell radius of every pivot are roughly
equidistant from all pivots, so they are grouped into a single *outlier* region.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from random import Random
from typing import NamedTuple

import numpy as np

from vitalspark.llm.jaccard.sets import SetOverlapIndex

PIVOT_CANDIDATES = 16
# A split has stalled if more than this fraction of the comparisons remains.
STALL_RATIO = 0.8
_BRUTE_FORCE_THRESHOLD = 64
# Ensures rounding errors can only widen a search window. Matching itself uses integer arithmetic.
_TOLERANCE = 1e-9

# An edge: two nodes and their similarity, which is None if the edge only records connectivity.
Link = tuple[int, int, float | None]


class RegionMember(NamedTuple):
    node: int
    shingles: np.ndarray
    resident: bool
    probe: bool


@dataclass(frozen=True)
class JoinRule:
    """The match threshold, and whether to emit all edges or only enough to span each component."""

    threshold: Fraction
    spanning: bool

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def measure(
        self, index: SetOverlapIndex, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard similarity to each indexed set and whether it meets the threshold."""
        intersection, union = index.overlaps(shingles)
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return intersection / union, is_match


class Pivots:
    """Selects central, well-separated residents as pivots and routes members to child regions.

    A region is ``mutual`` if either all or none of its residents are also probes.
    """

    def __init__(
        self, candidates: Sequence[RegionMember], rule: JoinRule, mutual: bool
    ) -> None:
        index = SetOverlapIndex([member.shingles for member in candidates])
        distances = 1 - np.array(
            [rule.measure(index, member.shingles)[0] for member in candidates]
        )
        self._reach = max(0.5, rule.radius)
        pivot_indices: list[int] = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[candidate, pivot_indices] > self._reach).all():
                pivot_indices.append(candidate)
        self._rule = rule
        self._mutual = mutual
        self._nodes = np.array([candidates[i].node for i in pivot_indices])
        self._index = SetOverlapIndex([candidates[i].shingles for i in pivot_indices])

    def route(
        self, member: RegionMember
    ) -> tuple[list[tuple[int, RegionMember]], list[Link]]:
        """Return a member's child assignments and the pivot edges that let it skip other children.

        For two residents of a mutual region, only the one in the higher-numbered child probes the
        other. In other regions that resident might not be a probe, so probes are replicated to
        higher-numbered children as well. In spanning mode, a core is connected through its pivot,
        so a member that matches the pivot does not need to probe the core.
        """
        similarity, is_match = self._rule.measure(self._index, member.shingles)
        distances = 1 - similarity
        probe_mask = self._windows(distances)
        edges = []
        if self._rule.spanning:
            probe_mask[: len(is_match)] &= ~is_match
            edges = [
                (member.node, pivot, None) for pivot in self._nodes[is_match].tolist()
            ]
        assignments = []
        if member.resident:
            home_child = self._home(distances, is_match)
            assignments.append(
                (
                    home_child,
                    member._replace(
                        probe=member.probe and bool(probe_mask[home_child])
                    ),
                )
            )
            probe_mask[home_child] = False
            if self._mutual:
                probe_mask[home_child:] = False
        if member.probe:
            replica = member._replace(resident=False)
            assignments += [
                (child, replica) for child in np.flatnonzero(probe_mask).tolist()
            ]
        return assignments, edges

    def _home(self, distances: np.ndarray, is_match: np.ndarray) -> int:
        nearest = int(distances.argmin())
        num_pivots = len(distances)
        if is_match[nearest]:
            return nearest
        return (
            num_pivots + nearest
            if distances[nearest] <= self._reach
            else 2 * num_pivots
        )

    def _windows(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the children that may contain a match, given a set's pivot distances."""
        radius = self._rule.radius + _TOLERANCE
        near_boundary = distances - distances.min() <= 2 * radius
        core_mask = distances <= 2 * radius
        ring_mask = near_boundary & (distances <= self._reach + radius)
        return np.concatenate(
            [core_mask, ring_mask, [distances.min() >= self._reach - radius]]
        )


def join_region(members: Sequence[RegionMember], rule: JoinRule) -> Iterator[Link]:
    """Yield a region's edges, splitting it recursively for as long as that reduces comparisons."""
    num_comparisons = _count_comparisons(members)
    if num_comparisons > _BRUTE_FORCE_THRESHOLD:
        residents = [member for member in members if member.resident]
        candidates = Random(num_comparisons).sample(
            residents, min(PIVOT_CANDIDATES, len(residents))
        )
        pivots = Pivots(
            candidates, rule, mutual=len({member.probe for member in residents}) == 1
        )
        children, edges = defaultdict(list), []
        for assignments, pivot_edges in map(pivots.route, members):
            edges += pivot_edges
            for child, member in assignments:
                children[child].append(member)
        if (
            sum(map(_count_comparisons, children.values()))
            <= STALL_RATIO * num_comparisons
        ):
            yield from edges
            for child in children.values():
                yield from join_region(child, rule)
            return
    if num_comparisons:
        yield from _compare_members(members, rule)


def _count_comparisons(members: Sequence[RegionMember]) -> int:
    return sum(member.resident for member in members) * sum(
        member.probe for member in members
    )


def _compare_members(members: Sequence[RegionMember], rule: JoinRule) -> Iterator[Link]:
    """Compare each probe to all residents. Spanning mode yields one edge per matched component."""
    residents = [member for member in members if member.resident]
    index = SetOverlapIndex([member.shingles for member in residents])
    nodes = np.array([member.node for member in residents])
    component_ids = nodes.copy()
    for probe in (member for member in members if member.probe):
        similarity, is_match = rule.measure(index, probe.shingles)
        if not rule.spanning:
            matches = zip(nodes[is_match].tolist(), similarity[is_match].tolist())
            yield from ((probe.node, node, score) for node, score in matches)
        elif is_match.any():
            matched_components = np.unique(component_ids[is_match])
            component_ids[np.isin(component_ids, matched_components[1:])] = (
                matched_components[0]
            )
            yield from (
                (probe.node, node, None) for node in matched_components.tolist()
            )
