"""Lexer, parser and AST for chat templates, which use a small subset of Jinja.

Literal text is emitted verbatim. ``{{ expression }}`` inserts a value and ``{# ... #}`` is a comment. ``{% ... %}``
supports ``if``, ``elif``, ``else``, ``for NAME in``, ``set NAME =`` and ``generation``; blocks close with ``endif``,
``endfor`` and ``endgeneration``. A ``-`` just inside a tag strips the whitespace on that side of it.

Expressions support strings, integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``, ``a | f(b)``,
``f(a)``, the operators in ``_PRECEDENCE``, ``not`` and ``a if b else c``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator, filter or function call with eagerly evaluated arguments."""

    function: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class ShortCircuit:
    """An ``and`` or ``or`` expression: evaluates to ``left`` if its truthiness equals ``decisive``, else ``right``."""

    decisive: bool
    left: Expression
    right: Expression


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Generation:
    """Marks the text that the model is trained to generate."""

    body: Body


type Expression = Constant | Name | Call | Conditional | ShortCircuit
type Statement = Output | Assign | If | For | Generation
type Body = tuple[Statement, ...]

# Binary operators, from lowest to highest precedence. "not" binds between "and" and the comparisons.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("//", "%"),
)
_COMPARISON_PRECEDENCE = 2
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_TAG = re.compile(r"(\{[{%#])(-?)")
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_TOKEN = re.compile(
    r"""\s*(?: -(?P<stripping>\}\}|%\})\s* | (?P<closing>\}\}|%\})
    | (?P<string>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*') | (?P<integer>[0-9]+)
    | (?P<sign>not\ in\b|[=!<>]=|//|[-+~%<>=|.,()\[\]]) | (?P<name>[A-Za-z][A-Za-z0-9_]*))""",
    re.VERBOSE | re.DOTALL,
)


class _Token(NamedTuple):
    kind: str
    text: str
    position: int


def parse(source: str) -> Body:
    """Parse a template into an abstract syntax tree."""
    return _Parser(source).template()


def _error(source: str, position: int, message: str) -> TemplateError:
    return TemplateError(f"line {source.count('\n', 0, position) + 1}: {message}")


def _tokens(source: str) -> Iterator[_Token]:
    position = 0
    while tag := _TAG.search(source, position):
        text = source[position : tag.start()]
        yield _Token("text", text.rstrip() if tag[2] else text, position)
        if tag[1] == "{#":
            if not (comment_end := _COMMENT_END.search(source, tag.end())):
                raise _error(source, tag.start(), "the comment is not closed")
            position = comment_end.end()
            continue

        yield _Token("sign", tag[1], tag.start())
        position, kind = tag.end(), ""
        while kind not in ("stripping", "closing"):
            if not (token := _TOKEN.match(source, position)):
                raise _error(
                    source, position, f"cannot read {source[position:][:20]!r}"
                )
            kind = token.lastgroup
            yield _Token(kind, token[kind], token.start(kind))
            position = token.end()
    yield _Token("text", source[position:], position)
    yield _Token("end", "the end", len(source))


class _Parser:
    """Recursive descent parser with one method per grammar rule."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._tokens = list(_tokens(source))
        self._next = 0

    def template(self) -> Body:
        body = self._body()
        if self._tokens[self._next].kind != "end":
            self._expect("{%")
            raise self._unexpected("a statement")
        return body

    def _body(self) -> Body:
        """Parse statements until the end of input or a tag that does not start a statement."""
        parsers = {
            "if": self._if,
            "for": self._for,
            "set": self._set,
            "generation": self._generation,
        }
        body: list[Statement] = []
        while (token := self._tokens[self._next]).kind != "end":
            if token.kind == "text":
                body.append(Output(Constant(self._take("text"))))
            elif self._accept("{{"):
                body.append(Output(self._expression()))
                self._expect("}}")
            elif parse_statement := parsers.get(self._tokens[self._next + 1].text):
                self._next += 2
                body.append(parse_statement())
            else:
                break
        return tuple(body)

    def _block(self) -> Body:
        self._expect("%}")
        body = self._body()
        self._expect("{%")
        return body

    def _if(self) -> If:
        test = self._expression()
        then_body = self._block()
        if self._accept("elif"):
            return If(test, then_body, (self._if(),))
        else_body = self._block() if self._accept("else") else ()
        self._expect("endif", "%}")
        return If(test, then_body, else_body)

    def _for(self) -> For:
        name = self._take("name")
        self._expect("in")
        loop = For(name, self._expression(), self._block())
        self._expect("endfor", "%}")
        return loop

    def _set(self) -> Assign:
        name = self._take("name")
        self._expect("=")
        assignment = Assign(name, self._expression())
        self._expect("%}")
        return assignment

    def _generation(self) -> Generation:
        body = self._block()
        self._expect("endgeneration", "%}")
        return Generation(body)

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self._accept("if"):
            return value
        return Conditional(
            self._binary(0),
            value,
            self._expression() if self._accept("else") else Constant(None),
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return (
                Call("-", (Constant(0), self._postfix()))
                if self._accept("-")
                else self._postfix()
            )
        if level == _COMPARISON_PRECEDENCE and self._accept("not"):
            return Call("not", (self._binary(level),))
        left = self._binary(level + 1)
        while op := self._accept(*_PRECEDENCE[level]):
            right = self._binary(level + 1)
            left = (
                ShortCircuit(op == "or", left, right)
                if op in ("and", "or")
                else Call(op, (left, right))
            )
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while op := self._accept(".", "[", "|"):
            if op == ".":
                value = Call("[]", (value, Constant(self._take("name"))))
            elif op == "[":
                value = Call("[]", (value, self._expression()))
                self._expect("]")
            else:
                value = Call(
                    self._take("name"),
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
        return value

    def _atom(self) -> Expression:
        kind = self._tokens[self._next].kind
        if kind == "string":
            raw_text = self._take(kind)[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda escape: _STRING_ESCAPES.get(escape[1], escape[1]),
                    raw_text,
                )
            )
        if kind == "integer":
            return Constant(int(self._take(kind)))
        if self._accept("["):
            return Call("[,]", self._items("]"))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        name = self._take("name")
        if name in _LITERALS:
            return Constant(_LITERALS[name])
        return Call(name, self._items(")")) if self._accept("(") else Name(name)

    def _items(self, closing_bracket: str) -> tuple[Expression, ...]:
        items: list[Expression] = []
        while not self._accept(closing_bracket):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _accept(self, *texts: str) -> str | None:
        token = self._tokens[self._next]
        return (
            self._take(token.kind)
            if token.kind != "text" and token.text in texts
            else None
        )

    def _expect(self, *texts: str) -> None:
        for text in texts:
            if not self._accept(text):
                raise self._unexpected(repr(text))

    def _take(self, kind: str) -> str:
        if self._tokens[self._next].kind != kind:
            raise self._unexpected(f"a {kind}")
        self._next += 1
        return self._tokens[self._next - 1].text

    def _unexpected(self, expected: str) -> TemplateError:
        token = self._tokens[self._next]
        return _error(
            self._source, token.position, f"expected {expected}, found {token.text}"
        )
