"""Reference conversation repair in pure Python, using brute force and shortest-path search."""

import hashlib
import heapq
import itertools
import re
from collections import defaultdict

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
WHITESPACE = " \t\n\x0b\x0c\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def _candidate_edits(role, fault, costs):
    yield costs.delete, "D", ""
    if fault in "-t":
        penalty = costs.truncated * (fault == "t")
        yield penalty, "K", role
        yield from ((costs.rerole + penalty, "R", new_role) for new_role in "ua")


def solve_by_brute_force(roles, faults, costs):
    """Return (cost, edits, roles) of the optimal edit script with up to two insertions per gap."""
    insertions = [
        (costs.insert * len(added), "I" * len(added), added)
        for added in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for row in zip(roles, faults):
        choices += [list(_candidate_edits(*row, costs)), insertions]
    scripts = (tuple(zip(*script)) for script in itertools.product(*choices))
    return min(
        (sum(step_costs), "".join(edits), "".join(new_roles))
        for step_costs, edits, new_roles in scripts
        if VALID_ROLE_SEQUENCE.fullmatch("".join(new_roles))
    )


def solve_by_shortest_path(roles, faults, costs):
    """Return (cost, edits, roles) of the optimal edit script for a conversation of any length.

    Runs Dijkstra's algorithm over (rows consumed, last role) states.
    """
    queue, visited = [(0, "", "", 0)], {}
    while True:
        cost, edits, new_roles, position = heapq.heappop(queue)
        if position == len(roles) and VALID_ROLE_SEQUENCE.fullmatch(new_roles):
            return cost, edits, new_roles
        if (position, new_roles[-1:]) in visited:
            continue
        visited[position, new_roles[-1:]] = cost
        edges = [(costs.insert, "I", role, 0) for role in "ua"]
        if position < len(roles):
            edges += [
                (*edge, 1)
                for edge in _candidate_edits(roles[position], faults[position], costs)
            ]
        for step_cost, edit, role, advance in edges:
            if not role or new_roles[-1:] + role in ("s", "u", "su", "ua", "au"):
                heapq.heappush(
                    queue,
                    (
                        cost + step_cost,
                        edits + edit,
                        new_roles + role,
                        position + advance,
                    ),
                )


def repair(rows, costs):
    """Return the report and repaired turns for (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    report = []
    turns = []
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    for conv_id, conv_rows in conversations.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        roles, faults, seen = (
            "".join((role or "?")[0] for _, role, _ in conv_rows),
            "",
            set(),
        )
        for _, role, text in conv_rows:
            last_char = (text or "").rstrip(WHITESPACE)[-1:]
            faults += (
                "b"
                if not last_char
                else "d" if (role, text) in seen else "t-"[last_char in ".!?"]
            )
            seen.add((role, text))
        cost, edits, new_roles = solve_by_shortest_path(roles, faults, costs)
        source_rows, new_roles, repaired = iter(conv_rows), iter(new_roles), []
        for edit in edits:
            turn, role, text = (None, None, "") if edit == "I" else next(source_rows)
            if edit != "D":
                new_role = next(new_roles)
                repaired.append(
                    (role if edit == "K" else ROLE_NAMES[new_role], text, edit, turn)
                )
        turn_numbers = {turn for turn, _, _ in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)
        )
        digest = hashlib.sha256(
            "\n".join(f"{r[0]}:{r[1]}" for r in repaired).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(faults.count, "bdt"),
                invalid_transitions,
                cost,
                edits,
                digest,
            )
        )
        turns += [(conv_id, index, *row) for index, row in enumerate(repaired)]
    return report, turns
