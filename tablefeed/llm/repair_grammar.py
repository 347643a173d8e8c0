"""Conversation repair grammar and its weighted CYK parser.

The role initials of a well-formed conversation match ``(s?(ua)+)?``, a state machine with a few phases.
The nonterminal (p, q) derives the rows whose repair transitions from phase p to phase q. The rules are in
Chomsky normal form::

    (p, r) -> (p, q) (q, r)    zero cost
    (p, q) -> row              cost of the row's edit plus any turns inserted before it

A chart cell stores the minimum (cost, audit) per nonterminal for one span, where the audit is a string of
edit codes. Every audit ends with the edit for its span's last row, so none is a prefix of another for the
same span, and the minimum audit of a span is the concatenation of the minimum audits of its subspans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Nonterminal = tuple[int, int]
Cell = dict[Nonterminal, tuple[int, str]]

EMPTY, PROMPTED, ASKED, ANSWERED, CLOSED = PHASES = range(5)
START_SYMBOL = (EMPTY, CLOSED)
# Maps each phase transition to the role initial that triggers it.
TRANSITIONS = {
    (EMPTY, PROMPTED): "s",
    (EMPTY, ASKED): "u",
    (PROMPTED, ASKED): "u",
    (ASKED, ANSWERED): "a",
    (ANSWERED, ASKED): "u",
}
KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# A row's terminal is its role initial (upper case if the row is truncated) or one of these special symbols.
OTHER_ROLE, DOOMED, END = "o", "x", "$"

CHART_ROWS = 12
MAX_CACHED_CELLS = 2**14


def terminal(role: str, is_truncated: bool) -> str:
    """Return the terminal symbol for a row that is eligible to be kept."""
    initial = role[0] if role.startswith(("s", "u", "a")) else OTHER_ROLE
    return initial.upper() if is_truncated else initial


def next_turn(phase: int, kept_role: str | None) -> tuple[int, str]:
    """Return the phase after the next turn and that turn's role: ``kept_role`` if set, otherwise the expected role."""
    if phase == ASKED:
        return ANSWERED, kept_role or "assistant"
    return PROMPTED if kept_role and kept_role[0] == "s" else ASKED, kept_role or "user"


def combine(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Compute a span's cell from the (left, right) cells at each split point."""
    cell: Cell = {}
    for left, right in splits:
        for (start_phase, mid_phase), (cost, audit) in left.items():
            for end_phase in PHASES:
                if suffix := right.get((mid_phase, end_phase)):
                    candidate = (cost + suffix[0], audit + suffix[1])
                    best = cell.get((start_phase, end_phase))
                    if best is None or candidate < best:
                        cell[start_phase, end_phase] = candidate
    return cell


def combine_all(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans using a pairwise tree reduction.

    Every repair passes through some phase at each split point, so all splits give the same cell and one is enough.
    """
    while len(cells) > 1:
        unpaired = cells[-1:] if len(cells) % 2 else []
        cells = [
            *(combine([split]) for split in zip(cells[::2], cells[1::2])),
            *unpaired,
        ]
    return cells[0]


class ChartParser:
    """A CYK parser that caches cells by terminal string, so identical spans are reused across conversations."""

    def __init__(self, chart_rows: int = CHART_ROWS):
        self._chart_rows = chart_rows
        self._terminals = _terminal_cells()
        self._chart = dict(self._terminals)

    def parse(self, terminals: str) -> Cell:
        """Return the cell covering ``terminals``. Spans up to ``chart_rows`` try every split; longer spans use one."""
        starts = range(0, len(terminals), self._chart_rows)
        return combine_all(
            [
                self._fill(terminals[start : start + self._chart_rows])
                for start in starts
            ]
        )

    def _fill(self, terminals: str) -> Cell:
        if terminals in self._chart:
            return self._chart[terminals]
        if len(self._chart) > MAX_CACHED_CELLS:
            self._chart = dict(self._terminals)
        chart = self._chart
        for length in range(2, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                span = terminals[start : start + length]
                if span not in chart:
                    chart[span] = combine(
                        (chart[span[:split]], chart[span[split:]])
                        for split in range(1, length)
                    )
        return chart[terminals]


def _terminal_cells() -> dict[str, Cell]:
    deletion = {
        (phase, phase): (EDIT_COSTS[DELETE], DELETE)
        for phase in PHASES
        if phase != CLOSED
    }
    cells = {
        DOOMED: deletion,
        END: {(EMPTY, CLOSED): (0, ""), (ANSWERED, CLOSED): (0, "")},
    }
    for initial in ("s", "u", "a", OTHER_ROLE):
        edits = {
            edge: KEEP if role == initial else REROLE
            for edge, role in TRANSITIONS.items()
            if role in (initial, "u", "a")
        }
        for symbol, penalty in ((initial, 0), (initial.upper(), TRUNCATION_COST)):
            cells[symbol] = deletion | {
                edge: (EDIT_COSTS[edit] + penalty, edit) for edge, edit in edits.items()
            }
    insertions = _insertion_closure()
    return {symbol: combine([(insertions, cell)]) for symbol, cell in cells.items()}


def _insertion_closure() -> Cell:
    """Compute the minimum-cost paths between phases using only inserted turns."""
    identity = {(phase, phase): (0, "") for phase in PHASES}
    closure = identity | {
        edge: (EDIT_COSTS[INSERT], INSERT)
        for edge, role in TRANSITIONS.items()
        if role != "s"
    }
    while (expanded := combine([(closure, closure)])) != closure:
        closure = expanded
    return closure
