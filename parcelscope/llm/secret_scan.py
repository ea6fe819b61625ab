"""Finding credentials in texts with one deterministic automaton for all rules.

The rules' regular expressions are compiled together: subset construction turns them
into one automaton over bytes, and minimisation merges its equal states.  A text is
read once, byte by byte, whatever the number of rules; lines in which no rule can
match end there.  In the few other lines a second automaton, anchored and labelled by
rule, gives the exact spans.  A private key's span goes on over the lines that hold the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import column, map_texts

ALNUM = "A-Za-z0-9"


@dataclass(frozen=True)
class Rule:
    """A secret: ``head`` followed by at least ``least`` characters of the class ``body``.

    ``head`` is a regular expression of literals, classes, groups, ``|`` and ``?*+``;
    with ``any_case`` its letters match in either case.  A match takes as many body
    characters as follow, and one with fewer than ``least`` is dropped.  With ``block`` the
    match is the first line of a private key, and the span covers the whole key.
    """

    kind: str
    head: str
    body: str
    least: int
    any_case: bool = False
    block: bool = False


BASE_RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", "A-Za-z0-9+/_.=-", 6, any_case=True),
    Rule("access", "AKIA", "A-Z0-9", 16),
    Rule("hex", "", "0-9a-f", 24),
)
MORE_RULES = (
    Rule("github", "gh[pousr]_", ALNUM, 36),
    Rule("slack", "xox[abprs]-", ALNUM + "-", 10),
    Rule("stripe", "[rs]k_live_", ALNUM, 16),
    Rule("google", "AIza", ALNUM + "_-", 35),
    Rule("jwt", "eyJ[A-Za-z0-9_-]+[.]eyJ", ALNUM + "_.-", 16),
    Rule("private_key", "----[- ]BEGIN ([A-Z0-9]+ )*PRIVATE KEY( BLOCK)? ?", "-", 4, block=True),
)

KEY_MARK = re.compile(rb"----[- ](BEGIN|END) (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)? ?-{4,}")
# What a key without an END line consists of: fields such as "Proc-Type: 4,ENCRYPTED", long
# runs of base64 between line breaks (also escaped ones), quotes or comment marks, and up to
# two short last lines.
KEY_TEXT = re.compile(
    rb"(?:\s*\n[A-Z][A-Za-z0-9-]*: [^\n]*)*+"
    rb"(?:(?:\s|\\[nr]|[\"'`,>#*|+])*+[A-Za-z0-9+/=]{16,})*+"
    rb"(?:(?:\s*\n|(?:\\r)?\\n)[ \t\"'>#*|]*[A-Za-z0-9+/=]{1,15}(?=[ \t]*(?:[\r\n\\\"'`]|\Z))){0,2}"
)


def key_end(text: bytes, at: int) -> int:
    """Where the private key ends whose first line ends at ``at``: after its END line, or with
    the key's characters if the text or another key comes first."""
    mark = KEY_MARK.search(text, at)
    return mark.end() if mark and mark[1] == b"END" else KEY_TEXT.match(text, at).end()


class Nfa:
    """A nondeterministic automaton built from rule expressions (Thompson's fragments)."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.labels: dict[int, object] = {}

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def on(self, start: int, allowed: frozenset) -> int:
        end = self.state()
        self.moves[start].append((allowed, end))
        return end

    def expression(self, text: str, at: int, start: int, any_case: bool) -> tuple[int, int]:
        """Add alternatives from ``text[at:]`` after ``start``; returns the end state and
        the position of the closing bracket or the end of the text."""
        end, last = self.state(), start
        while at < len(text) and text[at] != ")":
            if text[at] == "|":
                self.empty[last].append(end)
                last, at = start, at + 1
                continue
            first = self.state()
            self.empty[last].append(first)
            if text[at] == "(":
                last, at = self.expression(text, at + 1, first, any_case)
            elif text[at] == "[":
                close = text.index("]", at + 1)
                last, at = self.on(first, byte_class(text[at + 1 : close], any_case)), close
            else:
                last = self.on(first, byte_class(text[at], any_case))
            at += 1
            if at < len(text) and text[at] in "?*+":
                out = self.state()
                self.empty[last].append(out)
                if text[at] in "*+":
                    self.empty[last].append(first)
                if text[at] in "?*":
                    self.empty[first].append(out)
                last, at = out, at + 1
        self.empty[last].append(end)
        return end, at

    def closure(self, states: Iterable[int]) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for other in self.empty[todo.pop()]:
                if other not in found:
                    found.add(other)
                    todo.append(other)
        return frozenset(found)


def byte_class(members: str, any_case: bool = False) -> frozenset:
    """The bytes of a character class such as ``A-Za-z_-``."""
    found, i = set(), 0
    while i < len(members):
        last = i + 2 if members[i + 1 : i + 2] == "-" and i + 2 < len(members) else i
        found.update(range(ord(members[i]), ord(members[last]) + 1))
        i = last + 1
    if any_case:
        found |= {b ^ 32 for b in found if chr(b).isalpha()}
    return frozenset(found)


def determinise(nfa: Nfa, start: int, latch: bool) -> tuple[list[list[int]], list[frozenset]]:
    """Subset construction: transition rows of 256 states, and the labels of each state.

    State 0 is the start.  With ``latch`` a state that has a label keeps it whatever follows.
    """
    first = nfa.closure([start])
    number, order, table, labels = {first: 0}, [first], [], []
    while len(table) < len(order):
        states = order[len(table)]
        found = frozenset(nfa.labels[s] for s in states if s in nfa.labels)
        labels.append(found)
        if latch and found:
            table.append([len(table)] * 256)
            continue
        to: list[set] = [set() for _ in range(256)]
        for s in states:
            for allowed, end in nfa.moves[s]:
                for b in allowed:
                    to[b].add(end)
        row, known = [], {}
        for ends in map(frozenset, to):
            if ends not in known:
                closed = nfa.closure(ends)
                if closed not in number:
                    number[closed] = len(order)
                    order.append(closed)
                known[ends] = number[closed]
            row.append(known[ends])
        table.append(row)
    return table, labels


def minimise(table: list[list[int]], labels: list[frozenset]) -> tuple[list[list[int]], list[frozenset]]:
    """Merge states that no continuation tells apart, by refining classes of equal labels."""
    kinds: dict = {}
    group = [kinds.setdefault(found, len(kinds)) for found in labels]
    while True:
        kinds = {}
        finer = [kinds.setdefault((group[s], *(group[t] for t in row)), len(kinds)) for s, row in enumerate(table)]
        if len(kinds) == len(set(group)):
            break
        group = finer
    first = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(first, key=lambda g: first[g])
    place = {g: i for i, g in enumerate(order)}
    return [[place[group[t]] for t in table[first[g]]] for g in order], [labels[first[g]] for g in order]


class SecretScanner:
    """Spans of all rules in a text."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        search = Nfa()
        root = search.state()
        search.moves[root].append((frozenset(range(256)), root))
        for rule in self.rules:
            body = byte_class(rule.body)
            end, _ = search.expression(rule.head, 0, root, rule.any_case)
            # After a head one body character is rare enough to look closer.
            for _ in range(1 if rule.head else rule.least):
                end = search.on(end, body)
            search.labels[end] = True
        table, labels = minimise(*determinise(search, root, latch=True))
        # Each state is its own row of next states, which makes a step one look-up.
        rows: list[list] = [[] for _ in table]
        for row, to in zip(rows, table):
            row.extend(rows[t] for t in to)
        self.start, self.hits = rows[0], {id(row) for row, found in zip(rows, labels) if found}
        # Automata for matches at one place, by the rules that cannot start there.
        self.anchored: dict[frozenset, tuple[list[list[int]], list[frozenset], int]] = {}

    def _anchored(self, busy: frozenset) -> tuple[list[list[int]], list[frozenset], int]:
        """Transitions, labels and dead state for matches of all but the ``busy`` rules that
        start at the first byte."""
        if busy in self.anchored:
            return self.anchored[busy]
        exact = Nfa()
        anchor = exact.state()
        for i in set(range(len(self.rules))) - busy:
            head, _ = exact.expression(self.rules[i].head, 0, anchor, self.rules[i].any_case)
            exact.labels[head] = (i, "head")
            body = byte_class(self.rules[i].body)
            end = exact.on(head, body)
            exact.moves[end].append((body, end))
            exact.labels[end] = (i, "body")
        table, labels = minimise(*determinise(exact, anchor, latch=False))
        dead = next(i for i, row in enumerate(table) if set(row) == {i} and not labels[i])
        self.anchored[busy] = table, labels, dead
        return self.anchored[busy]

    def __reduce__(self):
        return SecretScanner, (self.rules,)

    def scan(self, text: bytes) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by start and then rule."""
        found: list[tuple[str, int, int]] = []
        start, hits, position, counted, characters = self.start, self.hits, 0, 0, 0
        for line in text.split(b"\n"):
            state = start
            for byte in line:
                state = state[byte]
            if id(state) in hits:
                characters += len(text[counted:position].decode("utf-8", "replace"))
                counted = position
                for rule, a, b in self._spans(line):
                    b = key_end(text, position + b) - position if rule.block else b
                    a, b = (len(text[position : position + x].decode("utf-8", "replace")) for x in (a, b))
                    found.append((rule.kind, characters + a, characters + b))
            position += len(line) + 1
        return found

    def _spans(self, line: bytes) -> list[tuple[Rule, int, int]]:
        """Leftmost matches of each rule that do not overlap, in byte positions.

        While a match goes on its rule is not tried again, so a line of heads that follow
        each other is read about once."""
        free = [0] * len(self.rules)
        spans, change = [], 0
        for at in range(len(line)):
            if at >= change:
                busy = frozenset(i for i, end in enumerate(free) if end > at)
                change = min((free[i] for i in busy), default=len(line))
                table, labels, dead = self._anchored(busy)
            state, head, body = 0, {}, {}
            for rule, _ in labels[0]:
                head[rule] = at
            for end in range(at, len(line)):
                state = table[state][line[end]]
                if state == dead:
                    break
                for rule, part in labels[state]:
                    (head if part == "head" else body)[rule] = end + 1
            for rule in sorted(body):
                if at >= free[rule]:
                    free[rule], change = body[rule], at + 1
                    if body[rule] - head[rule] >= self.rules[rule].least:
                        spans.append((self.rules[rule], at, body[rule]))
        return spans


def joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(documents: DataFrame, text: str = "text", rules=BASE_RULES + MORE_RULES, keep=None) -> DataFrame:
    """Add the secrets of each whole text to ``documents``, or to its columns ``keep``.

    ``spans`` lists them as ``kind:start:end`` (code points, end exclusive) by start and
    then rule; ``n_assign``, ``n_access``, ``n_hex`` count the base kinds and
    ``base_sha256`` is the digest of their spans alone.  A null or empty text has none;
    repeated rows are scanned each; an input column with such a name is replaced.
    Only private keys span lines; what other rules find inside one is listed too.
    """
    scanner = SecretScanner(rules)
    base = [rule.kind for rule in BASE_RULES]

    def compute(texts: list[bytes]) -> dict[str, list]:
        found = [scanner.scan(t) for t in texts]
        own = [[s for s in spans if s[0] in base] for spans in found]
        counts = {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in own] for kind in base}
        digests = [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in own]
        return {**counts, "base_sha256": digests, "spans": [joined(spans) for spans in found]}

    fields = {**{f"n_{kind}": "long" for kind in base}, "base_sha256": "string", "spans": "string"}
    return map_texts(documents, text, compute, fields, keep)


def redact(text: bytes, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each secret replaced by its kind in brackets, overlaps as one."""
    plain, parts, done = text.decode("utf-8", "replace"), [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [plain[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, plain[done:]])


def redact_secrets(documents: DataFrame, text: str = "text", rules=BASE_RULES + MORE_RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind, such as ``[access]``.

    All rows and columns stay, in their order of columns; a null text stays null.
    """
    scanner = SecretScanner(rules)

    def compute(texts: list[bytes]) -> dict[str, list]:
        found = [scanner.scan(t) for t in texts]
        return {"redacted_text": [redact(t, spans) if spans else None for t, spans in zip(texts, found)]}

    scanned = map_texts(documents, text, compute, {"redacted_text": "string"})
    return scanned.select(*(F.coalesce("redacted_text", column(c)).alias(c) if c == text else column(c) for c in documents.columns))
