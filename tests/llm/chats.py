"""Reference implementation of conversation repair that uses no grammar, for verifying the operator."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    violations = []
    for position, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in messages[:position]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(
    messages: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Search edit scripts in (cost, audit) order and return the first that yields a well-formed conversation."""
    violations = find_violations(messages)
    frontier = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_PREFIX.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(messages) and WELL_FORMED.fullmatch(role_codes):
            return cost, audit, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((3, "D", 1, []))
            if violations[position] in (None, "truncated"):
                penalty = violations[position] == "truncated"
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (2 + penalty, "R", 1, [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, added in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    repaired + added,
                ),
            )


def build_expected_report(rows: list[tuple], conv_ids: tuple = ()) -> set[tuple]:
    """Build the expected report for (conv_id, turn, role, text) rows and any additional ``conv_ids``."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    report = set()
    for conv_id, turns in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(turns)]
        turn_numbers = {number for has_number, number, _, _ in turns if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = [
            find_violations(messages).count(kind)
            for kind in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            left[0][:1] + right[0][:1] not in ("su", "ua", "au")
            for left, right in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        report.add(
            (conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest)
        )
    return report
