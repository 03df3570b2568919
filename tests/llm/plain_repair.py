"""Brute-force reference for the conversation repair operator: tries every edit at each position."""

import hashlib
import re
from functools import cache
from itertools import pairwise

from stemwood.llm.turn_edits import EditCosts


def find_violations(rows):
    seen, violations = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_edits(rows, costs=EditCosts()):
    """Return the cost, audit and repaired (role, text) pairs for sorted (turn, role, text) rows."""
    violations = find_violations(rows)

    @cache
    def solve(index, prev_role, n_inserted):
        choices = []
        if n_inserted < 3:
            choices += [(costs.insert, "I", role, "") for role in ("user", "assistant")]
        if index < len(rows) and violations[index] in (None, "truncated"):
            (_, row_role, text), penalty = rows[index], costs.truncated * bool(
                violations[index]
            )
            choices += [
                (penalty + costs.rerole, "R", role, text)
                for role in ("user", "assistant")
            ]
            choices.append((penalty, "K", row_role or "", text))
        results = [(0, "", ())] if index == len(rows) and prev_role in "^a" else []
        if index < len(rows) and (suffix := solve(index + 1, prev_role, 0)):
            results.append((costs.delete + suffix[0], f"D{suffix[1]}", suffix[2]))
        for cost, edit, role, text in choices:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                next_index, n_inserts = (
                    (index, n_inserted + 1) if edit == "I" else (index + 1, 0)
                )
                if suffix := solve(next_index, role[0], n_inserts):
                    results.append(
                        (cost + suffix[0], edit + suffix[1], ((role, text), *suffix[2]))
                    )
        return min(results, default=None)

    return solve(0, "^", 0)


def reference_report(rows):
    """Return the counts, cost, audit and digest for one conversation's rows, given in any order."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = {row[0] for row in rows} - {None}
    violations = find_violations(rows)
    role_initials = [(role or "")[:1] for _, role, _ in rows]
    cost, audit, messages = find_min_cost_edits(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in pairwise(role_initials)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
    )
