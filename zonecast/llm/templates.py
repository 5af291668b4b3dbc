"""In-memory path template trees: merging statistically similar branches and computing smoothed purity scores.

Paths can be arbitrarily deep, so all traversals are iterative.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

MAX_LISTED_SEGMENTS = 8
"""The template is repeated for every page, so larger sibling groups are named by their first segment and a count."""

LabelCounts = tuple[int, int]
"""The number of labelled pages, and how many of them are unwanted."""


@dataclass(slots=True)
class Branch:
    """A tree node with label counts for its whole subtree. ``leaves`` lists the generalised paths that end here."""

    labelled: int = 0
    unwanted: int = 0
    leaves: list[str] = field(default_factory=list)
    children: dict[str | None, Branch] = field(default_factory=dict)

    def absorb(self, other: Branch) -> None:
        """Merge ``other`` into this subtree in place. Its nodes are reused, so it must not be used afterwards."""
        stack = [(self, other)]
        while stack:
            target, source = stack.pop()
            target.labelled += source.labelled
            target.unwanted += source.unwanted
            target.leaves += source.leaves
            for segment, child in source.children.items():
                if target.children.setdefault(segment, child) is not child:
                    stack.append((target.children[segment], child))


def build_tree(leaves: Iterable[tuple[str, int, int]], level: int = 0) -> Branch:
    """Build a tree from (generalised path, labelled, unwanted) tuples, skipping the first ``level`` path segments.

    A child keyed by None marks the end of a path.
    """
    root = Branch()
    for leaf, labelled, unwanted in leaves:
        branch = Branch(labelled, unwanted, [leaf])
        for segment in [None, *reversed(leaf.split("/")[level:] if leaf else [])]:
            branch = Branch(labelled, unwanted, children={segment: branch})
        root.absorb(branch)
    return root


def _compare_rates(subset: LabelCounts, totals: LabelCounts, z: float) -> int:
    """Compare a subset's rate with that of the remaining pages using a two-proportion z-test.

    Return 1 if it is more than ``z`` standard errors higher, -1 if it is that much lower, and 0 otherwise.
    """
    (labelled, unwanted), (all_labelled, all_unwanted) = subset, totals
    n_others = all_labelled - labelled
    pooled = all_unwanted / all_labelled
    if not n_others:
        return 0
    rate_diff = unwanted / labelled - (all_unwanted - unwanted) / n_others
    threshold = z * math.sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / n_others))
    return (rate_diff > threshold) - (rate_diff < -threshold)


def group_by_rate(
    frequencies: Mapping[LabelCounts, int], z: float
) -> dict[LabelCounts, int]:
    """Assign group ids so that no sibling's rate differs significantly from the rest of its group.

    ``frequencies`` maps label counts to the number of siblings that have them.
    """
    group_ids, stack = {}, [list(frequencies)]
    while stack:
        pool, splits = stack.pop(), defaultdict(list)
        totals = tuple(
            sum(frequencies[counts] * counts[position] for counts in pool)
            for position in (0, 1)
        )
        for counts in pool:
            splits[_compare_rates(counts, totals, z)].append(counts)
        if len(splits) > 1:
            stack += splits.values()
        else:
            group_ids |= dict.fromkeys(pool, len(group_ids))
    return group_ids


def _find_outliers(members: dict[str, Branch], z: float) -> set[str]:
    """Return the names of members whose rate differs significantly from the others at any shared node."""
    outliers, stack = set(), [members]
    while stack:
        nodes, children_by_segment = stack.pop(), defaultdict(dict)
        totals = sum(node.labelled for node in nodes.values()), sum(
            node.unwanted for node in nodes.values()
        )
        for name, node in nodes.items():
            if _compare_rates((node.labelled, node.unwanted), totals, z):
                outliers.add(name)
            for segment, child in node.children.items():
                if child.labelled:
                    children_by_segment[segment][name] = child
        stack += (shared for shared in children_by_segment.values() if len(shared) > 1)
    return outliers


def merge_similar(root: Branch, z: float) -> Branch:
    """Merge labelled siblings top-down when their rates are similar both overall and at every shared descendant."""
    stack = [root]
    while stack:
        children, groups = stack.pop().children, defaultdict(dict)
        counts = {
            name: (child.labelled, child.unwanted)
            for name, child in children.items()
            if name and child.labelled
        }
        group_ids = group_by_rate(Counter(counts.values()), z)
        for name in counts:
            groups[group_ids[counts[name]]][name] = children[name]
        for members in groups.values():
            while outliers := _find_outliers(members, z):
                members = {
                    name: child
                    for name, child in members.items()
                    if name not in outliers
                }
            if len(members) > 1:
                merged = children[_group_name(sorted(members))] = Branch()
                for name in members:
                    merged.absorb(children.pop(name))
        stack += children.values()
    return root


def _group_name(segments: list[str]) -> str:
    # Paths never contain "?", so these names cannot collide with a literal segment.
    if len(segments) > MAX_LISTED_SEGMENTS:
        return f"(?:{segments[0]}|?{len(segments) - 1} more)"
    return f"(?:{'|'.join(segments)})"


def score_templates(
    root: Branch, prior: float, strength: float, template: str = ""
) -> Iterator[dict]:
    """Yield each leaf with its template, the template's label counts, and its smoothed rate of unwanted pages.

    A branch's prior is the rate of its siblings, smoothed in turn by their parent's prior. This avoids
    counting a page twice, and lets a template without labels inherit the rate of the nearest labelled branches.
    """
    parts, stack = [], [(root, prior, 0, template)]
    while stack:
        branch, prior, depth, part = stack.pop()
        parts[depth:] = [part]
        if branch.leaves:
            purity = (branch.unwanted + strength * prior) / (branch.labelled + strength)
            counts = {"labelled": branch.labelled, "unwanted": branch.unwanted}
            scored = {"template": "".join(parts) or "/", "purity": purity, **counts}
            yield from ({"leaf": leaf, **scored} for leaf in branch.leaves)
        for segment, child in branch.children.items():
            n_others = branch.labelled - child.labelled
            child_prior = (branch.unwanted - child.unwanted + strength * prior) / (
                n_others + strength
            )
            stack.append(
                (
                    child,
                    child_prior,
                    depth + 1,
                    "" if segment is None else f"/{segment}",
                )
            )
