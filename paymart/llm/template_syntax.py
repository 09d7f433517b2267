"""Parser for chat templates, a small sandboxed dialect of the Jinja language that chat models ship with.

- ``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. A ``-`` inside a delimiter strips the whitespace
  on that side of the tag.
- Statements are ``if`` / ``elif`` / ``else``, ``set name = expression``, ``for name in messages``, and ``generation``,
  which marks the output a model is trained on. All except ``set`` need a matching end tag, such as ``endif``.
- Expressions support strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, filters such as
  ``a | trim``, ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if b else c``.

Function calls, object attribute access and other loops are unsupported, so a template can only access the values
passed to it and always terminates.
"""

import re
from collections import deque
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts an unsupported operation."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter, identified by its symbol or name, applied to operands."""

    operator: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assignment:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    condition: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Loop:
    name: str
    body: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


Expression = Constant | Name | Operation
Statement = Output | Assignment | Branch | Loop | Generation
Body = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}})",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)

_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}

# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_COMPARISON_LEVEL = 2


class _TokenStream:
    """The tokens of a single tag, consumed left to right by recursive descent."""

    def __init__(self, source: str):
        self._source = source
        self._left = deque(_TOKEN.findall(source))

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source.strip()!r}")

    def accept(self, *expected: str) -> str | None:
        return (
            self._left.popleft() if self._left and self._left[0] in expected else None
        )

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise self.error(f"expected {expected!r}")

    def finish(self) -> None:
        if self._left:
            raise self.error(f"unexpected {self._left[0]!r}")

    def name(self) -> str:
        if not self._left or not self._left[0].isidentifier():
            raise self.error("expected a name")
        return self._left.popleft()

    def last_expression(self) -> Expression:
        node = self._expression()
        self.finish()
        return node

    def _expression(self) -> Expression:
        node = self._binary(0)
        if not self.accept("if"):
            return node
        condition = self._binary(0)
        return Operation(
            "if",
            (
                condition,
                node,
                self._expression() if self.accept("else") else Constant(""),
            ),
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Operation("not", (self._binary(level),))
        node = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
            node = Operation(
                "not in" if operator == "not" else operator,
                (node, self._binary(level + 1)),
            )
        return node

    def _postfix(self) -> Expression:
        node = self._primary()
        while token := self.accept(".", "[", "|"):
            if token == "|":
                name = self.name()
                node = Operation(
                    f"|{name}", (node, *(self._items(")") if self.accept("(") else ()))
                )
            else:
                node = Operation(
                    "item",
                    (
                        node,
                        *(
                            (Constant(self.name()),)
                            if token == "."
                            else self._items("]")
                        ),
                    ),
                )
        return node

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _primary(self) -> Expression:
        if self.accept("("):
            node = self._expression()
            self.expect(")")
            return node
        if self.accept("["):
            return Operation("list", self._items("]"))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._primary()))
        token = self._left[0] if self._left else ""
        if token.isdecimal():
            return Constant(int(self._left.popleft()))
        if len(token) > 1 and token[0] in "'\"":
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda m: _ESCAPES.get(m[1], m[1]),
                    self._left.popleft()[1:-1],
                )
            )
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )


def _tokenize_template(source: str) -> deque[Output | _TokenStream]:
    """Split a template into output nodes and one token stream per statement tag."""
    parts = ["", *_TAG.split(source), ""]
    segments = deque()
    for previous_tag, text, tag in zip(
        parts[::2], parts[1::2], parts[2::2], strict=False
    ):
        if unclosed_tag := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"unclosed tag {unclosed_tag[0]!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        segments.append(Output(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        tokens = _TokenStream(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith(("{{", "{%")):
            segments.append(
                Output(tokens.last_expression()) if tag[1] == "{" else tokens
            )
    return segments


def _parse_body(
    segments: deque[Output | _TokenStream], *terminators: str
) -> tuple[Body, str, _TokenStream | None]:
    """Parse up to one of `terminators` and return the statements, the terminator and its tag's remaining tokens."""
    statements = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, Output):
            statements.append(segment)
        elif terminator := segment.accept(*terminators):
            if terminator != "elif":
                segment.finish()
            return tuple(statements), terminator, segment
        else:
            statements.append(_parse_statement(segment.name(), segment, segments))
    if terminators:
        raise TemplateError(f"missing {terminators[-1]}")
    return tuple(statements), "", None


def _parse_statement(
    keyword: str, tag: _TokenStream, segments: deque[Output | _TokenStream]
) -> Statement:
    match keyword:
        case "if":
            condition = tag.last_expression()
            then, terminator, next_tag = _parse_body(segments, "elif", "else", "endif")
            if terminator == "elif":
                return Branch(
                    condition, then, (_parse_statement("if", next_tag, segments),)
                )
            return Branch(
                condition,
                then,
                _parse_body(segments, "endif")[0] if terminator == "else" else (),
            )
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assignment(name, tag.last_expression())
        case "for":
            name = tag.name()
            tag.expect("in")
            tag.expect("messages")
            tag.finish()
            return Loop(name, _parse_body(segments, "endfor")[0])
        case "generation":
            tag.finish()
            return Generation(_parse_body(segments, "endgeneration")[0])
    raise tag.error(f"unexpected {keyword!r}")


def parse(source: str) -> Body:
    """Parse a template into an AST."""
    return _parse_body(_tokenize_template(source))[0]
