"""Deterministic byte automata built from several regular expressions at once.

Patterns may hold ASCII literals, ``\\x20`` and punctuation escapes, ``[...]`` classes,
groups, ``|`` and the repeats ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

import re

_TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\[^\w\s]|\[(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|[^\\\[]")
_RANGE = re.compile(r"(\\x[0-9a-fA-F]{2}|\\.|[^\\])(?:-(\\x[0-9a-fA-F]{2}|\\.|[^\\]))?")


def _byte(text: str) -> int:
    return int(text[2:], 16) if text.startswith("\\x") else ord(text[-1])


def _either_case(codes: set[int]) -> set[int]:
    return codes | {ord(chr(c).swapcase()) for c in codes if chr(c).isascii() and chr(c).isalpha()}


def parse(pattern: str, ignore_case: bool = False):
    """A tree of ('set', bytes), ('cat', nodes), ('alt', nodes) and ('rep', node, least, most or None)."""
    tokens = _TOKEN.findall(pattern)
    if "".join(tokens) != pattern:
        raise ValueError(f"unsupported pattern: {pattern}")
    at = 0

    def choice():
        nonlocal at
        options = [sequence()]
        while at < len(tokens) and tokens[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("alt", options)

    def sequence():
        nonlocal at
        parts = []
        while at < len(tokens) and tokens[at] not in ("|", ")"):
            token = tokens[at]
            at += 1
            if token == "(":
                part = choice()
                at += 1
            elif token[0] == "[":
                part = ("set", {c for a, b in _RANGE.findall(token[1:-1]) for c in range(_byte(a), _byte(b or a) + 1)})
            else:
                part = ("set", {_byte(token)})
            if part[0] == "set" and ignore_case:
                part = ("set", _either_case(part[1]))
            if at < len(tokens) and (tokens[at] in ("?", "*", "+") or tokens[at][0] == "{" and len(tokens[at]) > 1):
                repeat = tokens[at]
                at += 1
                if repeat[0] == "{":
                    least, comma, most = repeat[1:-1].partition(",")
                    bounds = int(least), int(most) if most else None if comma else int(least)
                else:
                    bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}[repeat]
                part = ("rep", part, *bounds)
            parts.append(part)
        return ("cat", parts)

    tree = choice()
    if at != len(tokens):
        raise ValueError(f"unbalanced pattern: {pattern}")
    return tree


def reverse(tree):
    """The tree of the mirrored texts."""
    kind = tree[0]
    if kind == "set":
        return tree
    if kind == "rep":
        return ("rep", reverse(tree[1]), *tree[2:])
    parts = [reverse(part) for part in tree[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class Automaton:
    """The minimal automaton of several trees; ``search`` lets matches begin at any byte.

    ``classes`` maps each byte to a class. ``step[state + class]`` is the next state, where
    states are multiples of the number of classes and those from ``first_hit`` on end a
    match of the rules in ``hits``. ``dead`` is the state that no match can leave, if any.
    """

    def __init__(self, trees: list, search: bool):
        empty: list[list[int]] = []
        moves: list[tuple[set[int], int] | None] = []

        def new() -> int:
            empty.append([])
            moves.append(None)
            return len(moves) - 1

        def add(tree, start: int) -> int:
            kind = tree[0]
            if kind == "set":
                end = new()
                middle = new()
                empty[start].append(middle)
                moves[middle] = (tree[1], end)
                return end
            if kind == "cat":
                for part in tree[1]:
                    start = add(part, start)
                return start
            if kind == "alt":
                end = new()
                for part in tree[1]:
                    empty[add(part, start)].append(end)
                return end
            _, part, least, most = tree
            for _ in range(least):
                start = add(part, start)
            if most is None:
                loop, end = new(), new()
                empty[start] += [loop]
                empty[add(part, loop)].append(loop)
                empty[loop].append(end)
                return end
            end = new()
            empty[start].append(end)
            for _ in range(most - least):
                start = add(part, start)
                empty[start].append(end)
            return end

        root = new()
        ends = {}
        for rule, tree in enumerate(trees):
            entry = new()
            empty[root].append(entry)
            ends[add(tree, entry)] = rule

        kinds: dict[tuple, int] = {}
        sets = [move[0] for move in moves if move]
        self.classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        sample = [self.classes.index(k) for k in range(len(kinds))]

        def closure(nodes) -> frozenset[int]:
            seen, todo = set(nodes), list(nodes)
            while todo:
                for node in empty[todo.pop()]:
                    if node not in seen:
                        seen.add(node)
                        todo.append(node)
            return frozenset(node for node in seen if moves[node] or node in ends)

        begin = closure([root])
        numbers, todo, table = {begin: 0}, [begin], []
        while len(table) < len(todo):
            here = todo[len(table)]
            row = []
            for byte in sample:
                after = closure([moves[node][1] for node in here if moves[node] and byte in moves[node][0]])
                after = after | begin if search else after
                if after not in numbers:
                    numbers[after] = len(todo)
                    todo.append(after)
                row.append(numbers[after])
            table.append(row)
        rules = [tuple(sorted({ends[node] for node in state if node in ends})) for state in todo]
        self._minimise(table, rules)

    def _minimise(self, table: list[list[int]], rules: list[tuple[int, ...]]) -> None:
        """Merge states until no two differ in what they end or where they lead."""
        parts, count = {}, 0
        part = [parts.setdefault(r, len(parts)) for r in rules]
        while len(parts) != count:
            count, parts = len(parts), {}
            part = [parts.setdefault((part[s], *(part[t] for t in row)), len(parts)) for s, row in enumerate(table)]
        member = {p: s for s, p in reversed(list(enumerate(part)))}
        order = sorted(member, key=lambda p: (bool(rules[member[p]]), p))
        width = len(table[0])
        place = {p: i * width for i, p in enumerate(order)}
        self.start = place[part[0]]
        self.step = [place[part[t]] for p in order for t in table[member[p]]]
        self.hits = {place[p]: rules[member[p]] for p in order if rules[member[p]]}
        self.first_hit = min(self.hits, default=len(self.step))
        self.dead = next(
            (place[p] for p in order if not rules[member[p]] and all(part[t] == p for t in table[member[p]])), None
        )

    def longest(self, data: bytes) -> int:
        """The length of the longest match that begins at the first byte, or -1."""
        state, best = self.start, 0 if self.start in self.hits else -1
        step, classes = self.step, self.classes
        for at, byte in enumerate(data, 1):
            state = step[state + classes[byte]]
            if state >= self.first_hit:
                best = at
            elif state == self.dead:
                break
        return best
