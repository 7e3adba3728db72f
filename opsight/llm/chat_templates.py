"""A small template language for conversations, compiled to Python closures.

Templates know ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% generation %}``, which marks text to be learned.  Expressions
have strings, names, fields, ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and the
filters in `FILTERS`.  Names reach only what the caller passes in, and fields only the
keys of mappings, so a template can neither call nor import anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"


def escape(text: str) -> str:
    """Make markers impossible inside a text: a backslash breaks every ``<|`` and doubles itself."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """`escape`, and on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S) if "\\" in text else text


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

CHAT_TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}")


class TemplateError(ValueError):
    """The template is not well formed."""


@dataclass
class Node:
    """A part of the syntax tree; ``kind`` says what ``value`` and ``parts`` hold."""

    kind: str
    value: object = None
    parts: list[Node] = field(default_factory=list)


_WORD = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[.|+()]))""", re.S)


class _Expression:
    """Recursive descent over the words of one expression, loosest operator first."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            m = _WORD.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append(("text", unescape(m[1][1:-1])) if m[1] is not None else ("name" if m[2] else "sign", m[2] or m[3]))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.words and self.words[0][0] != "text" and self.words[0][1] in wanted:
            return self.words.pop(0)[1]
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", parts=[node, self.both()])
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", parts=[node, self.negated()])
        return node

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", parts=[self.negated()])
        node = self.joined()
        if sign := self.take("==", "!="):
            node = Node(sign, parts=[node, self.joined()])
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", parts=[node, self.filtered()])
        return node

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take(".", "|"):
            kind, name = self.words.pop(0) if self.words else ("", "")
            if kind != "name" or sign == "|" and name not in FILTERS:
                raise TemplateError(f"{name!r} is no {'field' if sign == '.' else 'filter'}")
            node = Node("field" if sign == "." else "filter", name, [node])
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is open")
            return node
        kind, value = self.words.pop(0) if self.words else ("end", "")
        if kind not in ("text", "name"):
            raise TemplateError(f"a value is missing before {value!r}")
        return Node(kind, value)


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces = re.split(r"({{.*?}}|{%.*?%})", template, flags=re.S)
    at = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        body = Node("body")
        while at < len(pieces):
            piece = pieces[at]
            at += 1
            if piece.startswith("{{") and piece.endswith("}}"):
                body.parts.append(Node("print", parts=[_Expression(piece[2:-2]).whole()]))
            elif piece.startswith("{%") and piece.endswith("%}"):
                order, _, rest = piece[2:-2].strip().partition(" ")
                if order in ends:
                    return body, f"{order} {rest}"
                body.parts.append(statement(order, rest))
            elif piece:
                body.parts.append(Node("print", parts=[Node("text", piece)]))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return body, ""

    def statement(order: str, rest: str) -> Node:
        if order == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
            return Node("for", m[1], [_Expression(m[2]).whole(), block("endfor")[0]])
        if order == "generation":
            return Node("generation", parts=[block("endgeneration")[0]])
        if order == "if":
            body, end = block("elif", "else", "endif")
            other = Node("body")
            if end.startswith("elif"):
                other = statement("if", end[5:])
            elif end.startswith("else"):
                other = block("endif")[0]
            return Node("if", parts=[_Expression(rest).whole(), body, other])
        raise TemplateError(f"unknown statement {order!r}")

    return block()[0]


def fold(node: Node) -> Node:
    """Compute what is constant: operators on texts, decided conditions, and neighbouring pieces of text."""
    parts = [fold(p) for p in node.parts]
    if node.kind == "if" and parts[0].kind == "text":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "body":
        out: list[Node] = []
        for p in (q for p in parts for q in (p.parts if p.kind == "body" else [p])):
            if out and p.kind == out[-1].kind == "print" and p.parts[0].kind == out[-1].parts[0].kind == "text":
                out[-1] = Node("print", parts=[Node("text", out[-1].parts[0].value + p.parts[0].value)])
            else:
                out.append(p)
        return Node("body", parts=out)
    node = Node(node.kind, node.value, parts)
    if node.kind in ("+", "filter", "==", "!=", "not", "and", "or") and all(p.kind == "text" for p in parts):
        return Node("text", _value(node)({}))
    return node


def _value(node: Node) -> Callable[[dict], object]:
    """A closure that computes an expression."""
    parts, name = [_value(p) for p in node.parts], node.value
    match node.kind:
        case "text":
            return lambda names: name
        case "name":
            return lambda names: names.get(name, "")
        case "field":
            return lambda names: v.get(name, "") if isinstance(v := parts[0](names), dict) else ""
        case "filter":
            apply = FILTERS[name]
            return lambda names: apply(str(parts[0](names)))
        case "+":
            return lambda names: str(parts[0](names)) + str(parts[1](names))
        case "==":
            return lambda names: parts[0](names) == parts[1](names)
        case "!=":
            return lambda names: parts[0](names) != parts[1](names)
        case "and":
            return lambda names: parts[0](names) and parts[1](names)
        case "or":
            return lambda names: parts[0](names) or parts[1](names)
        case _:
            return lambda names: not parts[0](names)


Render = Callable[[dict, bool], Iterator[tuple[str, bool]]]


def _writer(node: Node) -> Render:
    """A closure that yields pieces of text, each with whether it is to be learned."""
    match node.kind:
        case "print":
            value = _value(node.parts[0])

            def run(names, learned):
                yield str(value(names)), learned
        case "for":
            many, body, name = _value(node.parts[0]), _writer(node.parts[1]), node.value

            def run(names, learned):
                for item in many(names) or ():
                    yield from body({**names, name: item}, learned)
        case "if":
            test, yes, no = _value(node.parts[0]), _writer(node.parts[1]), _writer(node.parts[2])

            def run(names, learned):
                yield from (yes if test(names) else no)(names, learned)
        case "generation":
            inner = _writer(node.parts[0])

            def run(names, learned):
                yield from inner(names, True)
        case _:
            parts = [_writer(p) for p in node.parts]

            def run(names, learned):
                for part in parts:
                    yield from part(names, learned)
    return run


def compile_template(template: str) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    """A function from names to pieces of text and learning marks; it takes items of a loop only as it needs them."""
    run = _writer(fold(parse(template)))
    return lambda names: run(names, False)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _format(template: str, part_chars: int):
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

    def parts(conv_id, pieces) -> Iterator[dict]:
        text, spans, size, n = [], [], 0, 0
        for piece, learned in pieces:
            if learned and piece:
                spans.append({"start": size, "stop": size + len(piece)})
            text.append(piece)
            size += len(piece)
            if size >= part_chars:
                yield {"conv_id": conv_id, "part": n, "formatted": "".join(text), "learned": spans}
                text, spans, size, n = [], [], 0, n + 1
        if text or not n:
            yield {"conv_id": conv_id, "part": n, "formatted": "".join(text), "learned": spans}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        out, size = [], 0
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
            for row in parts(conv_id, render({"messages": messages})):
                out.append(row)
                size += len(row["formatted"])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)
    return run


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = 1 << 16) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``role``, ``text``) with a template.

    Returns ``conv_id``, ``part``, ``formatted`` and ``learned``, the spans of code points
    to be learned.  A long conversation continues in further parts, which follow each
    other in the partition, so no task ever holds a whole one.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay.
    A null role or text is empty.  Rows without ``conv_id`` form one conversation.  Other
    columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _format(template, part_chars), "conv_id long, part long, formatted string, learned array<struct<start:int,stop:int>>")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    out = []
    for conv_id, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
        turns, loss, n, chars, total, rest, open_ = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, "", ""
        for part in parts:
            text = part["formatted"]
            total += len(text)
            for span in part["learned"]:
                learned = open_ + text[span["start"]:span["stop"]]
                # A part may end between a backslash and what it escapes.
                tail = (len(learned) - len(learned.rstrip("\\"))) % 2
                learned, open_ = (learned[:-1], "\\") if tail else (learned, "")
                learned = unescape(learned)
                chars += len(learned)
                loss.update(learned.encode())
            *done, rest = (rest + text).split(END + "\n")
            for turn in done:
                role, _, said = turn.removeprefix(TURN).partition("\n")
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n += 1
        out.append((conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), total))
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` under `CHAT_TEMPLATE` and digest what it holds.

    Must follow it directly, while the parts are in order.  Returns ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, text, each closed by a newline), ``loss_chars``,
    ``loss_sha256`` (the learned text) and ``formatted_chars``.
    """
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                            "formatted_chars long")
