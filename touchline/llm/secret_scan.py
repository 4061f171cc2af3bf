"""Secrets in texts: one automaton finds the places where any rule matches in a single pass over the bytes.

The rules are regular expressions. Subset construction turns all of them, reversed, into one deterministic automaton, and
minimisation merges its equal states. Reading a text from its end, the automaton knows at each byte which rules have a match
that starts there. A second automaton then reads forward from such a place to the longest end. So each rule gives its
leftmost, longest matches that don't overlap, whatever the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_pieces import slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` may use literals, classes, groups, ``(?i:``, alternatives and quantifiers; it never matches
    nothing. Matches that ``confirm`` doesn't match whole are dropped after they have taken their place in the text."""

    kind: str
    pattern: str
    confirm: str = r"[\s\S]+"


#: Assigned values, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
         r"[^:=]+[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", r".{20,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Keys and tokens with a published form of their own.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", r".{40,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]+", r".{20,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", r".{24,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", r".{39,}"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
)
RULES = BASE_RULES + TOKEN_RULES

_TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\{\d+(?:,\d*)?\}|\(\?i:|\(\?:|.", re.DOTALL)


class Expression:
    """States with edges for one or more patterns. ``build`` returns the state that reads a part and goes on to ``after``."""

    def __init__(self, backwards: bool):
        self.backwards, self.reads, self.targets = backwards, [], []

    def state(self, reads: frozenset[int] | None, targets: list[int]) -> int:
        self.reads.append(reads)  # None: goes on without reading
        self.targets.append(targets)
        return len(self.reads) - 1

    def parse(self, tokens: list[str], fold: bool = False) -> tuple:
        """The alternatives up to the closing bracket; ``tokens`` are in reverse order and used up."""
        options = [[]]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                options.append([])
            elif token.startswith("("):
                options[-1].append(self.parse(tokens, fold or token == "(?i:"))
                tokens.pop()
            elif token in ("?", "*", "+") or re.fullmatch(r"\{.+\}", token):
                least, comma, most = {"?": "0,1", "*": "0,", "+": "1,"}.get(token, token[1:-1]).partition(",")
                options[-1].append(("repeat", options[-1].pop(), int(least), int(most or least) if most or not comma else None))
            else:
                one = re.compile(token.encode(), re.IGNORECASE if fold else 0)
                options[-1].append(("read", frozenset(b for b in range(256) if one.fullmatch(bytes([b])))))
        return "either", options

    def build(self, part: tuple, after: int) -> int:
        kind, what, *bounds = part
        if kind == "read":
            return self.state(what, [after])
        if kind == "either":
            starts = []
            for option in what:
                start = after
                for x in option if self.backwards else reversed(option):
                    start = self.build(x, start)
                starts.append(start)
            return self.state(None, starts)
        (least, most), start = bounds, after
        if most is None:
            start = self.state(None, [after])
            self.targets[start].append(self.build(what, start))
        for _ in range((most or least) - least):
            start = self.state(None, [self.build(what, start), after])
        for _ in range(least):
            start = self.build(what, start)
        return start


class Automaton:
    """Minimal and deterministic. States are offsets into ``table``; those from ``accepting`` on end a match of ``rules``."""

    def __init__(self, patterns: list[str], backwards: bool, anywhere: bool):
        nfa = Expression(backwards)
        ends = [nfa.state(frozenset(), []) for _ in patterns]
        starts = [nfa.build(nfa.parse(_TOKEN.findall(p)[::-1]), end) for p, end in zip(patterns, ends)]
        sets = {s for s in nfa.reads if s}
        signature = [tuple(b in s for s in sets) for b in range(256)]  # bytes that no state tells apart are one class
        kinds = list(dict.fromkeys(signature))
        self.classes = bytes(map(kinds.index, signature))
        samples = list(map(signature.index, kinds))

        def closed(states) -> frozenset[int]:
            found, todo = set(), list(states)
            while todo:
                if (s := todo.pop()) not in found:
                    found.add(s)
                    todo += nfa.targets[s] if nfa.reads[s] is None else []
            return frozenset(s for s in found if nfa.reads[s] is not None)

        first = closed(starts)
        found, numbers, moves = [first], {first: 0}, []
        for states in found:  # grows on the way
            moves.append([])
            for b in samples:
                to = closed(t for s in states if b in nfa.reads[s] for t in nfa.targets[s]) | (first if anywhere else frozenset())
                if to not in numbers:
                    numbers[to] = len(found)
                    found.append(to)
                moves[-1].append(numbers[to])
        accepts = [tuple(i for i, end in enumerate(ends) if end in states) for states in found]
        self._minimise(np.array(moves), accepts)

    def _minimise(self, moves: np.ndarray, accepts: list[tuple[int, ...]]) -> None:
        """Split states by what they accept, then by where they lead, until nothing splits."""
        order = sorted(set(accepts))  # () first, so accepting states get the highest numbers
        label, n = np.array([order.index(a) for a in accepts]), 0
        while label.max() + 1 > n:
            n = label.max() + 1
            _, label = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)
            label = label.ravel()
        _, one = np.unique(label, return_index=True)
        width = moves.shape[1]
        self.table = (label[moves[one]] * width).ravel().tolist()
        self.rules = {i * width: accepts[s] for i, s in enumerate(one)}
        self.start, self.accepting = int(label[0]) * width, min(i for i, rules in self.rules.items() if rules)
        self.dead = next((i for i in self.rules if set(self.table[i:i + width]) == {i}), -1)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        patterns = [r.pattern for r in rules]
        self.starts = Automaton(patterns, backwards=True, anywhere=True)
        self.ends = Automaton(patterns, backwards=False, anywhere=False)
        self.confirm = [re.compile(r.confirm.encode()).fullmatch for r in rules]

    def _starts(self, text: bytes) -> list[tuple[int, tuple[int, ...]]]:
        """Places where matches start, last first, with the rules that they are of."""
        table, accepting, state, found = self.starts.table, self.starts.accepting, self.starts.start, []
        for i, c in enumerate(text.translate(self.starts.classes)[::-1], 1):
            state = table[state + c]
            if state >= accepting:
                found.append((len(text) - i, self.starts.rules[state]))
        return found

    def _end(self, text: bytes, at: int, rule: int) -> int:
        """The end of the longest match of a rule that starts at ``at``."""
        ends, end = self.ends, at
        state = ends.start
        while at < len(text) and state != ends.dead:
            state = ends.table[state + ends.classes[text[at]]]
            at += 1
            if state >= ends.accepting and rule in ends.rules[state]:
                end = at
        return end

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes of every confirmed match, in order."""
        free, found = [0] * len(self.confirm), []
        for at, rules in reversed(self._starts(text)):
            for rule in rules:
                if at >= free[rule]:
                    free[rule] = end = self._end(text, at, rule)
                    if self.confirm[rule](text, at, end):
                        found.append((at, rule, end))
        return found


def _characters(text: bytes, places: list[int]) -> dict[int, int]:
    """Places in bytes as places in characters."""
    out, at, n = {}, 0, 0
    for place in sorted(places):
        n, at = n + len(text[at:place].decode()), place
        out[place] = n
    return out


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """``key`` and ``secrets`` of every row: an array of (kind, start, end) by start, then in the order of the rules.

    Places count characters, and the end is exclusive. A rule's matches don't overlap; those of different rules may. A null or
    empty text has none. Rows that repeat others are scanned like them, and other columns are ignored.
    """
    scanner, kinds = Scanner(rules), [r.kind for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in slices(batches, "text"):
            found = []
            for value in batch["text"]:
                text = bytes(value.as_buffer() or b"")
                spans = scanner.spans(text)
                place = _characters(text, [p for start, _, end in spans for p in (start, end)])
                found.append([{"kind": kinds[rule], "start": place[start], "end": place[end]} for start, rule, end in spans])
            yield pa.record_batch({"id": batch["id"], "secrets": pa.array(found, pa.list_(secret))})

    rows = documents.select(F.col(key).cast("long").alias("id"), "text")
    return (rows.mapInArrow(run, "id long, secrets array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("id", key))
