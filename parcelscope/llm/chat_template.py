"""Chat formatting with compiled templates.

Templates are written in a small sandboxed language: text, ``{{ value | filter }}``,
``{% for x in list %}``, ``{% if a == b %}`` with ``{% else %}``, and
``{% generation %}`` around what the assistant wrote.  Values are names, their fields and
string constants; nothing can be called, and only the given filters exist.  A template
is parsed into a syntax tree, parts without variables are folded into text, and the rest
becomes nested Python closures, which render a conversation without reading the
template again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parcelscope.llm.common import column

TURN_TEMPLATE = (
    "{% for m in messages %}<turn {{ m.role | escape_name }}>\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g", "\n": "\\n"}
PLAIN = {code[1]: plain for plain, code in ESCAPES.items()}


def escape(text: str) -> str:
    """``text`` without turn marks: their ``<`` and every backslash are written as escapes."""
    return re.sub(r"<(?=/?turn)|\\", lambda m: ESCAPES[m[0]], text)


def escape_name(text: str) -> str:
    """Like ``escape``, for a role inside a turn mark."""
    return re.sub(r"[<>\n\\]", lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: PLAIN[m[1]], text)


FILTERS = {"escape": escape, "escape_name": escape_name, "trim": str.strip, "upper": str.upper, "lower": str.lower}
Output = list  # of (text, generated)
Render = Callable[[dict, Output, bool], None]
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
OPERAND = re.compile(r"\s*(?:'([^']*)'|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*))\s*((?:\|\s*\w+\s*)*)$")


class TemplateError(ValueError):
    """A template that does not parse or names something it may not use."""


def parse_value(text: str) -> tuple:
    """('value', constant or None, path, filters)."""
    match = OPERAND.match(text)
    if not match:
        raise TemplateError(f"cannot read the value {text.strip()!r}")
    filters = [f.strip() for f in match[3].split("|") if f.strip()]
    for name in filters:
        if name not in FILTERS:
            raise TemplateError(f"unknown filter {name!r}")
    return "value", match[1], match[2].split(".") if match[2] else [], filters


def parse(template: str) -> list[tuple]:
    """The syntax tree of a template, a list of nodes."""
    parts = iter(TAG.split(template))
    nodes, end = parse_block(parts)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return nodes


def parse_block(parts: Iterator[str]) -> tuple[list[tuple], str]:
    """Nodes up to an end tag or ``else``, which is returned too."""
    nodes: list[tuple] = []
    for part in parts:
        if part.startswith("{{"):
            nodes.append(parse_value(part[2:-2]))
        elif part.startswith("{%"):
            words = part[2:-2].split(None, 1)
            word, rest = (words + ["", ""])[:2]
            if word == "for":
                match = re.fullmatch(r"(\w+)\s+in\s+([\w.]+)\s*", rest)
                if not match:
                    raise TemplateError(f"cannot read the loop {rest!r}")
                body, end = parse_block(parts)
                expect(end, "endfor")
                nodes.append(("for", match[1], parse_value(match[2]), body))
            elif word == "if":
                sides = re.split(r"(==|!=)", rest)
                if len(sides) != 3:
                    raise TemplateError(f"cannot read the condition {rest!r}")
                then, end = parse_block(parts)
                otherwise: list[tuple] = []
                if end == "else":
                    otherwise, end = parse_block(parts)
                expect(end, "endif")
                nodes.append(("if", parse_value(sides[0]), sides[1] == "==", parse_value(sides[2]), then, otherwise))
            elif word == "generation":
                body, end = parse_block(parts)
                expect(end, "endgeneration")
                nodes.append(("generation", body))
            else:
                return nodes, word
        elif part:
            nodes.append(("text", part))
    return nodes, ""


def expect(found: str, wanted: str) -> None:
    if found != wanted:
        raise TemplateError(f"expected {wanted!r}, found {found or 'the end'!r}")


def apply(filters: list[str], value: str) -> str:
    for name in filters:
        value = FILTERS[name](value)
    return value


def fold(nodes: list[tuple]) -> list[tuple]:
    """The tree with constant values and conditions worked out and adjacent texts joined."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "value" and node[1] is not None:
            found = [("text", apply(node[3], node[1]))]
        elif node[0] == "if":
            _, left, equal, right, then, otherwise = node
            if left[1] is not None and right[1] is not None:
                found = fold(then if (apply(left[3], left[1]) == apply(right[3], right[1])) == equal else otherwise)
            else:
                found = [("if", left, equal, right, fold(then), fold(otherwise))]
        elif node[0] == "for":
            found = [(*node[:3], fold(node[3]))]
        elif node[0] == "generation":
            found = [("generation", fold(node[1]))]
        else:
            found = [node]
        for new in found:
            if new[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + new[1])
            else:
                out.append(new)
    return out


def value_of(node: tuple) -> Callable[[dict], object]:
    """A closure that looks the value up; a missing or null field reads as an empty string."""
    _, constant, path, filters = node
    if constant is not None:
        folded = apply(filters, constant)
        return lambda names: folded

    def look_up(names: dict) -> object:
        found: object = names
        for name in path:
            found = found.get(name) if isinstance(found, dict) else None
        found = "" if found is None else found
        return apply(filters, str(found)) if filters else found

    return look_up


def closure(nodes: list[tuple]) -> Render:
    steps = [step(node) for node in nodes]

    def render(names: dict, out: Output, generated: bool) -> None:
        for one in steps:
            one(names, out, generated)

    return steps[0] if len(steps) == 1 else render


def step(node: tuple) -> Render:
    if node[0] == "text":
        return lambda names, out, generated: out.append((node[1], generated))
    if node[0] == "value":
        value = value_of(node)
        return lambda names, out, generated: out.append((str(value(names)), generated))
    if node[0] == "generation":
        inner = closure(node[1])
        return lambda names, out, generated: inner(names, out, True)
    if node[0] == "for":
        items, body = value_of(node[2]), closure(node[3])

        def loop(names: dict, out: Output, generated: bool) -> None:
            for item in items(names):
                body({**names, node[1]: item}, out, generated)

        return loop
    left, right, then, otherwise = value_of(node[1]), value_of(node[3]), closure(node[4]), closure(node[5])

    def choose(names: dict, out: Output, generated: bool) -> None:
        (then if (left(names) == right(names)) == node[2] else otherwise)(names, out, generated)

    return choose


def compile_template(template: str) -> Callable[[dict], tuple[str, list[int]]]:
    """A function from names to the text and its generated spans, as start, end, start, ..."""
    render = closure(fold(parse(template)))

    def formatted(names: dict) -> tuple[str, list[int]]:
        out: Output = []
        render(names, out, False)
        spans: list[int] = []
        at = 0
        for text, generated in out:
            if generated and text:
                if spans and spans[-1] == at:
                    spans.pop()
                else:
                    spans.append(at)
                spans.append(at + len(text))
            at += len(text)
        return "".join(text for text, _ in out), spans

    return formatted


def format_conversations(
    turns: DataFrame, template: str = TURN_TEMPLATE, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, and ``loss_spans``.

    ``turns`` has one row per turn; they are taken by ``turn``, then role and text, nulls
    first, and repeated rows are repeated turns.  A null role or text reads as an empty
    one.  ``loss_spans`` lists start and end of everything generated, in code points.
    Rows with a null id form one conversation; other columns are left out; an empty table
    gives no rows.
    """
    keys = turns.select(column(conversation).alias("conversation"), column(turn).alias("turn"), column(role).alias("role"), column(text).alias("text"))
    ordered = keys.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist())

    id_field = T.StructField(conversation, keys.schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        first = next(iter(batches), None)
        if first is None:
            return
        id_type = first.schema.field(0).type

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        done: list[tuple] = []

        def made() -> pa.RecordBatch:
            ids, texts, spans = zip(*done)
            done.clear()
            arrays = [pa.array(ids, id_type), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(arrays, names=[conversation, "formatted", "loss_spans"])

        for key, group in groupby(rows(all_batches()), key=lambda r: r[0]):
            done.append((key, *render({"messages": [{"role": r, "text": t} for _, r, t in group]})))
            if len(done) >= 500:
                yield made()
        if done:
            yield made()

    fields = [id_field, T.StructField("formatted", T.StringType()), T.StructField("loss_spans", T.ArrayType(T.LongType()))]
    return ordered.mapInArrow(run, T.StructType(fields))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a text made with ``TURN_TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
