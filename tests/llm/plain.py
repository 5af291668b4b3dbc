"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix


def one_edit_apart(a, b):
    pos = len(commonprefix([a, b]))
    return a != b and (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos:] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
    )


def spelling_groups(counts, min_length=6, min_count=5, dominance=5):
    """Group spelling variants by comparing all candidate pairs for an edit distance of one.

    Candidates are blocked by prefix and suffix, because one edit to a longer word leaves either its
    first two or its last two letters unchanged.
    """
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    affix_len = 2 * (min_length > 4)
    blocks = defaultdict(set)
    affixes = {
        word: (word[:affix_len] + "-", "-" + word[len(word) - affix_len :])
        for word in counts
    }
    for word in counts:
        for affix in affixes[word]:
            blocks[affix].add(word)
    neighbors = {
        w: [o for o in blocks[pre] | blocks[suf] if one_edit_apart(w, o)]
        for w, (pre, suf) in affixes.items()
    }
    top_neighbor = {
        word: min(others, key=lambda o: (-counts[o], o))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        {
            "word": w,
            "form": form,
            "root": find_root(w),
            "n": n,
            "n_near": len(neighbors[w]),
            "form_n": counts.get(form),
        }
        for w, n in counts.items()
        for form in [forms.get(w)]
    ]


def repair_conversation(rows, rerole=1, delete=2, insert=5, truncated=5):
    """Repair one conversation's (turn, role, text) rows using a best-first search over all edit scripts."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        truncation_defect = "truncated" if stripped[-1:] not in ".!?" else None
        defects.append(
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else truncation_defect
        )
        seen.add((role, text))

    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, role_seq, lines = heapq.heappop(queue)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_seq):
            break
        if (pos, role_seq) in visited or not re.fullmatch("s?(ua)*u?", role_seq):
            continue
        visited.add((pos, role_seq))
        edits = [(insert, "I", 0, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(
                queue, (cost + delete, audit + "D", pos + 1, role_seq, lines)
            )
            (_, role, text), penalty = rows[pos], truncated * (
                defects[pos] == "truncated"
            )
            if defects[pos] not in ("blank", "duplicate"):
                edits += [(penalty, "K", 1, role, text)]
                edits += [
                    (penalty + rerole, "R", 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, step, role, text in edits:
            entry = (
                cost + edit_cost,
                audit + op,
                pos + step,
                role_seq + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, entry)

    turns = {turn for turn, _, _ in rows} - {None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: defects.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def source_targets(sizes, weight_cycle, max_copies):
    """Allocate the total word count by source weight, capping at ``max_copies`` and redistributing the excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[rank % len(weight_cycle)]
        for rank, name in enumerate(sources)
    }
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > max_copies * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = max_copies * sizes[name]
            del weights[name]


def pivotal_sample_probabilities(sizes, rate):
    """Return the probability of each pivotal sampling outcome.

    Documents are paired in input order, and the last undecided one is resolved by rounding.
    """
    branches = [([size * rate for size in sizes], 0, 1.0)]
    for doc in range(1, len(sizes)):
        prev_branches, branches = branches, []
        for masses, pivot, prob in prev_branches:
            up = min(sizes[pivot] - masses[pivot], masses[doc])
            down = min(masses[pivot], sizes[doc] - masses[doc])
            for shift, odds in ((up, down), (-down, up)):
                updated = [
                    mass + shift * ((i == pivot) - (i == doc))
                    for i, mass in enumerate(masses)
                ]
                branches.append(
                    (
                        updated,
                        doc if updated[pivot] in (0, sizes[pivot]) else pivot,
                        prob * odds / (up + down),
                    )
                )
    outcomes = defaultdict(float)
    for masses, _, prob in branches:
        outcomes[
            tuple(int(2 * mass >= size) for mass, size in zip(masses, sizes))
        ] += prob
    return {outcome: prob for outcome, prob in outcomes.items() if prob}


def path_templates(pages, min_support=3, z=1.96, strength=2.0):
    """Compute each (host, path, unwanted) page's template and purity, recursing over page lists instead of counts."""

    def count_labels(labels):
        non_null = [label for label in labels if label is not None]
        return len(non_null), sum(non_null)

    def z_test(members, subpath=()):
        """Compare each member's unwanted rate at a node with that of the other members labelled there.

        Map each member to 1 if its rate is significantly higher, -1 if significantly lower, and 0 otherwise.
        """
        label_counts = {
            name: count_labels(
                label
                for _, rest, label in rows
                if (*rest, None)[: len(subpath)] == subpath
            )
            for name, rows in members.items()
        }
        total, unwanted = map(sum, zip(*label_counts.values()))
        signs = dict.fromkeys(members, 0)
        for name, (n, k) in label_counts.items():
            if 0 < n < total:
                rate_diff = k / n - (unwanted - k) / (total - n)
                pooled_rate = unwanted / total
                if abs(rate_diff) > z * math.sqrt(
                    pooled_rate * (1 - pooled_rate) * (1 / n + 1 / (total - n))
                ):
                    signs[name] = math.copysign(1, rate_diff)
        return signs

    def cluster_siblings(members):
        signs = z_test(members)
        if len(set(signs.values())) > 1:
            parts = (
                {name: members[name] for name in members if signs[name] == sign}
                for sign in set(signs.values())
            )
            return [group for part in parts for group in cluster_siblings(part)]
        nodes = {
            (*rest, None)[:n]
            for rows in members.values()
            for _, rest, _ in rows
            for n in range(len(rest) + 2)
        }
        while members and (
            outliers := {
                name
                for node in nodes
                for name, sign in z_test(members, node).items()
                if sign
            }
        ):
            members = {
                name: rows for name, rows in members.items() if name not in outliers
            }
        return [sorted(members)] if len(members) > 1 else []

    def assign_templates(rows, template, prior):
        children = defaultdict(list)
        for page_index, rest, label in rows:
            children[rest[0] if rest else None].append((page_index, rest[1:], label))
        labelled = {
            name: child
            for name, child in children.items()
            if name and any(row[2] is not None for row in child)
        }
        for group in cluster_siblings(labelled) if labelled else []:
            name = (
                "|".join(group)
                if len(group) <= 8
                else f"{group[0]}|?{len(group) - 1} more"
            )
            children[f"(?:{name})"] = [
                row for member in group for row in children.pop(member)
            ]
        total, unwanted = count_labels(row[2] for row in rows)
        for name, child in children.items():
            n, k = count_labels(row[2] for row in child)
            child_prior = (unwanted - k + strength * prior) / (total - n + strength)
            if name is None:
                yield from (
                    (
                        row[0],
                        template or "/",
                        (k + strength * child_prior) / (n + strength),
                    )
                    for row in child
                )
            else:
                yield from assign_templates(child, f"{template}/{name}", child_prior)

    parsed = [
        (host, re.findall("[^/]+", re.sub("[0-9]+", "{n}", path)), label)
        for host, path, label in pages
    ]
    support = Counter(
        (host, *indexed_part)
        for host, parts, _ in parsed
        for indexed_part in enumerate(parts)
    )
    by_host = defaultdict(list)
    for page_index, (host, parts, label) in enumerate(parsed):
        masked = (
            part if part == "{n}" or support[host, i, part] >= min_support else "*"
            for i, part in enumerate(parts)
        )
        by_host[host].append((page_index, tuple(masked), label))
    total, unwanted = count_labels(label for *_, label in pages)
    return sorted(
        row
        for rows in by_host.values()
        for row in assign_templates(rows, "", unwanted / (total + strength))
    )
