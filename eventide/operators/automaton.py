"""Event patterns as automata, with all partial matches of a key in one shared buffer.

A state stands for one repetition of a step, and an arc for a row that may follow. Every row that reaches a
state becomes one node, linked to all nodes that it follows, whatever number of partial matches runs through
them (after Agrawal et al., *Efficient Pattern Matching over Event Streams*, SIGMOD 2008). Matches are read
back from a node that ends the pattern. A node remembers its latest possible start, so only paths that end in
a match within the time bound are followed, and nodes whose last start has run out are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

STRICT, RELAXED, ANY = "strict", "relaxed", "any"


@dataclass(frozen=True)
class Arc:
    """A way from one state to the next. ``unless`` names the loop that keeps a row to itself (greedy)."""

    source: int
    target: int
    how: str
    unless: int | None = None
    loops: bool = False


@dataclass
class Automaton:
    """States and arcs of a pattern; ``steps[s]`` is the number of the step that state ``s`` belongs to."""

    steps: list[int] = field(default_factory=list)
    arcs: list[Arc] = field(default_factory=list)
    begins: set[int] = field(default_factory=set)
    ends: set[int] = field(default_factory=set)
    grouped: bool = False

    def link(self, source: int, target: int, how: str, **kind) -> int:
        self.arcs.append(Arc(source, target, how, **kind))
        return len(self.arcs) - 1


@dataclass(frozen=True)
class _Part:
    """How a piece of a pattern is entered (states, and how their row must follow, if the piece says so) and
    left (states, and the greedy loop at each)."""

    entries: list[tuple[int, str | None]]
    exits: list[tuple[int, int | None]]
    skippable: bool


def _join(made: Automaton, exits: list, part: _Part, how: str) -> None:
    for source, loop in exits:
        for target, own in part.entries:
            made.link(source, target, own or how, unless=loop)


def _step(made: Automaton, step, number: int) -> _Part:
    states = range(len(made.steps), len(made.steps) + (step.max_times or step.min_times))
    made.steps.extend([number] * len(states))
    loops = {a: made.link(a, b, step.inner, loops=True) for a, b in zip(states, states[1:])}
    if step.max_times is None:
        loops[states[-1]] = made.link(states[-1], states[-1], step.inner, loops=True)
    exits = [(s, loops.get(s) if step.greedy else None) for s in states[step.min_times - 1 :]]
    return _Part([(states[0], None)], exits, step.optional)


def _sequence(made: Automaton, elements, numbers: dict[int, int]) -> _Part:
    entries, exits, skippable = [], [], True
    for place, element in enumerate(elements):
        part = _group(made, element, numbers) if hasattr(element, "elements") else _step(made, element, numbers[id(element)])
        _join(made, exits, part, element.follows)
        if skippable:
            entries += [(s, how or (element.follows if place else None)) for s, how in part.entries]
        exits = part.exits + (exits if part.skippable else [])
        skippable = skippable and part.skippable
    return _Part(entries, exits, skippable)


def _group(made: Automaton, group, numbers: dict[int, int]) -> _Part:
    made.grouped = True
    copies: list[_Part] = []
    for _ in range(group.max_times or group.min_times):
        copy = _sequence(made, group.elements, numbers)
        if copy.skippable:
            raise ValueError("a group needs a step that is not optional")
        if copies:
            _join(made, copies[-1].exits, copy, group.inner)
        copies.append(copy)
    if group.max_times is None:
        _join(made, copies[-1].exits, copies[-1], group.inner)
    return _Part(copies[0].entries, [e for c in copies[group.min_times - 1 :] for e in c.exits], group.optional)


def compile_pattern(elements, leaves) -> Automaton:
    """The automaton of a sequence of steps and groups; ``leaves`` lists its steps in order."""
    made = Automaton()
    whole = _sequence(made, elements, {id(step): j for j, step in enumerate(leaves)})
    made.begins, made.ends = {s for s, _ in whole.entries}, {s for s, _ in whole.exits}
    return made


@dataclass(slots=True, eq=False)
class _Node:
    ts: int
    seq: int
    state: int
    begins: bool
    latest: int  # the latest start among all partial matches that end here
    before: list  # (nodes, number of them that count)


@dataclass(slots=True, eq=False)
class _Waiting:
    """The nodes that wait for the row of one arc. A list never changes what its first nodes are."""

    nodes: list = field(default_factory=list)
    latest: int = -(1 << 62)
    check_at: int = 64


class MatchBuffer:
    """All partial matches of one key. Rows are given in event order."""

    def __init__(self, automaton: Automaton, within: int):
        self.automaton, self.within = automaton, within
        self.waiting = [_Waiting() for _ in automaton.arcs]
        self.leaving: dict[int, list[int]] = {}
        for a, arc in enumerate(automaton.arcs):
            self.leaving.setdefault(arc.source, []).append(a)

    def push(self, ts: int, seq: int, flags, stops=(), may_begin: bool = True) -> Iterator[list[tuple[int, int, int]]]:
        """Add a row and return the matches that it ends, as lists of (step, seq, ts).

        ``flags[j]`` says whether the row meets step j, and ``stops`` names the steps whose loops it ends."""
        made, floor = self.automaton, ts - self.within
        before = [(w.nodes, w.latest) for w in self.waiting]
        reached: dict[int, tuple[list, int]] = {}
        for a, arc in enumerate(made.arcs):
            nodes, latest = before[a]
            step = made.steps[arc.target]
            if nodes and arc.loops and step in stops:
                self.waiting[a] = _Waiting()
            elif nodes and flags[step]:
                if arc.unless is not None and before[arc.unless][0] and flags[made.steps[arc.source]]:
                    kept = set(map(id, before[arc.unless][0]))
                    nodes = [n for n in nodes if id(n) not in kept]
                    latest = max((n.latest for n in nodes), default=floor)
                if latest > floor:
                    links, best = reached.get(arc.target, ([], floor))
                    reached[arc.target] = ([*links, (nodes, len(nodes))], max(best, latest))
                if arc.how == RELAXED:
                    self.waiting[a] = _Waiting()
            if arc.how == STRICT and before[a][0]:
                self.waiting[a] = _Waiting()
        if may_begin:
            for state in made.begins:
                if flags[made.steps[state]]:
                    reached[state] = (reached.get(state, ([], ts))[0], ts)
        ended = []
        for state, (links, latest) in reached.items():
            begins = may_begin and state in made.begins
            node = _Node(ts, seq, state, begins, latest, links)
            for a in self.leaving.get(state, ()):
                self._wait(a, node, floor)
            if state in made.ends:
                ended.append(node)
        return self._matches(ended, floor) if ended else iter(())

    def _wait(self, a: int, node: _Node, floor: int) -> None:
        w = self.waiting[a]
        if len(w.nodes) >= w.check_at:
            live = [n for n in w.nodes if n.latest > floor]
            w = self.waiting[a] = _Waiting(live, w.latest, max(64, 2 * len(live)))
        w.nodes.append(node)
        w.latest = max(w.latest, node.latest)

    def _matches(self, ended: list[_Node], floor: int) -> Iterator[list[tuple[int, int, int]]]:
        """Follow the links back from the nodes that end the pattern, keeping one path at a time."""
        steps, seen = self.automaton.steps, set()
        path, open_ = [], [iter(ended)]
        while open_:
            node = next(open_[-1], None)
            if node is None:
                open_.pop()
                if path:
                    path.pop()
                continue
            path.append(node)
            open_.append(_earlier(node, floor))
            if node.begins and node.ts > floor:
                found = [(steps[n.state], n.seq, n.ts) for n in reversed(path)]
                if self.automaton.grouped:
                    # Different repetitions of a group can lead through the same rows.
                    if tuple(found) in seen:
                        continue
                    seen.add(tuple(found))
                yield found

    def dump(self, now: int) -> tuple[list, list, list]:
        """The buffer as flat lists of numbers, without what can't be part of a match after ``now``."""
        floor = now - self.within
        lists, nodes, found = {}, {}, []
        todo = [w.nodes for w in self.waiting]
        while todo:
            group = todo.pop()
            if id(group) in lists:
                continue
            lists[id(group)] = (len(lists), group)
            for n in group:
                if n.latest > floor and id(n) not in nodes:
                    nodes[id(n)] = len(found)
                    found.append(n)
                    todo.extend(g for g, _ in n.before)
        # A shorter list keeps the number of live nodes among those that counted.
        live = {k: [0] for k in lists}
        for k, (_, group) in lists.items():
            for n in group:
                live[k].append(live[k][-1] + (n.latest > floor))
        rows = [
            (n.ts, n.seq, n.state, n.begins, n.latest, [(lists[id(g)][0], live[id(g)][size]) for g, size in n.before])
            for n in found
        ]
        groups = [[nodes[id(n)] for n in group if n.latest > floor] for _, group in lists.values()]
        return rows, groups, [lists[id(w.nodes)][0] for w in self.waiting]

    def load(self, dumped: tuple[list, list, list]) -> "MatchBuffer":
        rows, groups, waiting = dumped
        nodes = [_Node(*row[:5], []) for row in rows]
        lists = [[nodes[k] for k in group] for group in groups]
        for node, row in zip(nodes, rows):
            node.before = [(lists[g], size) for g, size in row[5]]
        latest = lambda group: max((n.latest for n in group), default=-(1 << 62))
        self.waiting = [_Waiting(lists[g], latest(lists[g]), max(64, 2 * len(lists[g]))) for g in waiting]
        return self


def _earlier(node: _Node, floor: int) -> Iterator[_Node]:
    for nodes, size in node.before:
        for k in range(size):
            if nodes[k].latest > floor:
                yield nodes[k]
