"""Chat template compiler: folds constants in the syntax tree, then compiles the result to nested closures.

Templates ship with downloaded models, so they run in a sandbox. No Python source is generated or evaluated. Dot
notation looks up keys and never attributes, only ``FUNCTIONS`` can be called, loops nest at most three deep, and no
operation may build a value larger than ``MAX_VALUE_SIZE``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

from tidemark.llm.template_syntax import (
    Assign,
    Body,
    Call,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Output,
    ShortCircuit,
    Statement,
    TemplateError,
    parse,
)

MAX_VALUE_SIZE = 1 << 27
_MAX_LOOP_DEPTH = 3

Scope = dict[str, Any]


def _to_text(value: Any) -> str:
    if isinstance(value, (tuple, dict)):
        raise TemplateError("a list or message cannot be written as text")
    return "" if value is None else str(value)


def _join(items: Sequence, separator: str = "") -> str:
    texts = [_to_text(item) for item in items]
    if sum(map(len, texts)) + len(texts) * len(separator) > MAX_VALUE_SIZE:
        raise TemplateError("the template builds too large a value")
    return _to_text(separator).join(texts)


def _get_item(container: Any, key: Any) -> Any:
    try:
        return container[key] if isinstance(container, (dict, tuple, str)) else None
    except (LookupError, TypeError):
        return None


def _make_integer_operator(
    function: Callable[[int, int], int],
) -> Callable[[Any, Any], int]:
    return lambda left, right: function(operator.index(left), operator.index(right))


def _raise_template_error(message: Any) -> None:
    raise TemplateError(_to_text(message))


FUNCTIONS: dict[str, Callable[..., Any]] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "not": operator.not_,
    "+": lambda left, right: (
        _join((left, right))
        if isinstance(left, str)
        else _make_integer_operator(operator.add)(left, right)
    ),
    "-": _make_integer_operator(operator.sub),
    "//": _make_integer_operator(operator.floordiv),
    "%": _make_integer_operator(operator.mod),
    "~": lambda left, right: _join((left, right)),
    "[]": _get_item,
    "[,]": lambda *items: items,
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "join": _join,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "raise_exception": _raise_template_error,
    "replace": lambda value, old, new: _join(_to_text(value).split(old), new),
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
}
_EVALUATION_ERRORS = (TypeError, ValueError, ZeroDivisionError)


@dataclass
class RenderedText:
    """Rendered text and the ``spans`` of its generation blocks, as half-open code point ranges."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[Scope, RenderedText], None]


class CompiledTemplate:
    """A template with exactly one top-level ``for ... in messages`` loop, compiled with named ``constants``.

    Inside a loop, ``loop`` exposes ``index``, ``index0``, ``first``, ``last`` and ``length``, and assignments are
    scoped to one iteration. Because ``messages`` is undefined elsewhere, any contiguous slice of a conversation can be
    rendered independently.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, str | int | bool | None] | None = None,
    ) -> None:
        self._constants = dict(constants or {})
        try:
            self._opening, self._turns, self._closing = self._compile(
                fold_constants(parse(source), dict(self._constants))
            )
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None

    def _compile(self, tree: Body) -> tuple[RenderStep, Callable, RenderStep]:
        loop_indices = [
            i
            for i, node in enumerate(tree)
            if isinstance(node, For) and node.items == Name("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "the template needs exactly one loop over messages at its top level"
            )
        compiler = _ClosureCompiler(set(self._constants))
        i = loop_indices[0]
        return (
            compiler.body(tree[:i]),
            compiler.loop(tree[i]),
            compiler.body(tree[i + 1 :]),
        )

    def render(
        self, messages: Sequence[dict], before: int = 0, total: int | None = None
    ) -> RenderedText:
        """Render a full conversation, or a slice at offset ``before`` of a conversation with ``total`` turns."""
        total = before + len(messages) if total is None else total
        scope = dict(self._constants)
        output = RenderedText()
        try:
            self._opening(scope, RenderedText() if before else output)
            self._turns(scope, output, messages, before, total)
            if before + len(messages) == total:
                self._closing(scope, output)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return output


def fold_constants(body: Body, constants: Scope) -> Body:
    """Evaluate expressions that depend only on ``constants``, eliminate dead branches and merge adjacent text.

    ``constants`` is updated in place to the values known after the body.
    """
    folded: list[Statement] = []
    for statement in (
        node for original in body for node in _fold_statement(original, constants)
    ):
        match folded[-1:], statement:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(_join((previous_text, text))))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement, constants: Scope) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield Output(_fold_expression(value, constants))
        case Assign(name, value):
            value = _fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            yield Assign(name, value)
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                yield from fold_constants(then if test.value else otherwise, constants)
                return
            else_constants = dict(constants)
            branches = fold_constants(then, constants), fold_constants(
                otherwise, else_constants
            )
            for name in list(constants):
                if (
                    name not in else_constants
                    or else_constants[name] is not constants[name]
                ):
                    del constants[name]
            yield If(test, *branches)
        case For(name, items, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield For(
                name,
                _fold_expression(items, constants),
                fold_constants(body, loop_constants),
            )
        case Generation(body):
            yield Generation(fold_constants(body, constants))


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case ShortCircuit(short_circuit_on, left, right):
            left = _fold_expression(left, constants)
            right = _fold_expression(right, constants)
            if isinstance(left, Constant):
                return left if bool(left.value) == short_circuit_on else right
            return ShortCircuit(short_circuit_on, left, right)
        case Call(function, arguments):
            arguments = tuple(_fold_expression(arg, constants) for arg in arguments)
            if function in FUNCTIONS and all(
                isinstance(arg, Constant) for arg in arguments
            ):
                # Defer a failing call to render time, so it raises only for conversations that reach it.
                with suppress(*_EVALUATION_ERRORS):
                    return Constant(
                        FUNCTIONS[function](*(arg.value for arg in arguments))
                    )
            return Call(function, arguments)
    return expression


@dataclass(frozen=True)
class _ClosureCompiler:
    """Compiles folded trees to closures, tracking ``names`` in scope, loop depth and any enclosing generation block."""

    names: set[str]
    loops: int = 0
    generating: bool = False

    def body(self, body: Body) -> RenderStep:
        steps = [self._statement(statement) for statement in body]

        def render_body(scope: Scope, output: RenderedText) -> None:
            for step in steps:
                step(scope, output)

        return steps[0] if len(steps) == 1 else render_body

    def loop(
        self, loop: For
    ) -> Callable[[Scope, RenderedText, Sequence, int, int], None]:
        if self.loops == _MAX_LOOP_DEPTH:
            raise TemplateError("loops are nested too deeply")
        step = _ClosureCompiler(
            self.names | {loop.name, "loop"}, self.loops + 1, self.generating
        ).body(loop.body)

        def render_loop(
            scope: Scope, output: RenderedText, items: Sequence, before: int, total: int
        ) -> None:
            for i, item in enumerate(items, before):
                state = {
                    "index0": i,
                    "index": i + 1,
                    "first": i == 0,
                    "last": i + 1 == total,
                    "length": total,
                }
                step(scope | {loop.name: item, "loop": state}, output)

        return render_loop

    def _statement(self, statement: Statement) -> RenderStep:
        match statement:
            case Output(Constant(constant)):
                text = _to_text(constant)
                return lambda scope, output: output.write(text)
            case Output(expression):
                evaluate = self._expression(expression)
                return lambda scope, output: output.write(_to_text(evaluate(scope)))
            case Assign(name, expression):
                evaluate = self._expression(expression)
                self.names.add(name)
                return lambda scope, output: scope.update({name: evaluate(scope)})
            case If():
                test = self._expression(statement.test)
                then = self.body(statement.then)
                otherwise = self.body(statement.otherwise)
                return lambda scope, output: (then if test(scope) else otherwise)(
                    scope, output
                )
            case For():
                return self._inner_loop(statement)
            case Generation(body):
                return self._generation(body)

    def _inner_loop(self, loop: For) -> RenderStep:
        evaluate_items = self._expression(loop.items)
        render_loop = self.loop(loop)

        def render_inner_loop(scope: Scope, output: RenderedText) -> None:
            if not isinstance(items := evaluate_items(scope), tuple):
                raise TemplateError("only a list can be looped over")
            render_loop(scope, output, items, 0, len(items))

        return render_inner_loop

    def _generation(self, body: Body) -> RenderStep:
        if self.generating:
            raise TemplateError("generation blocks cannot be nested")
        step = _ClosureCompiler(self.names, self.loops, generating=True).body(body)

        def render_generation(scope: Scope, output: RenderedText) -> None:
            start = output.length
            step(scope, output)
            output.spans.append((start, output.length))

        return render_generation

    def _expression(self, expression: Expression) -> Callable[[Scope], Any]:
        match expression:
            case Constant(value):
                return lambda scope: value
            case Name(name) if name in self.names:
                return lambda scope: scope.get(name)
            case Conditional():
                test, then, otherwise = map(
                    self._expression,
                    (expression.test, expression.then, expression.otherwise),
                )
                return lambda scope: then(scope) if test(scope) else otherwise(scope)
            case ShortCircuit(short_circuit_on):
                left = self._expression(expression.left)
                right = self._expression(expression.right)
                return lambda scope: (
                    left_value
                    if bool(left_value := left(scope)) == short_circuit_on
                    else right(scope)
                )
            case Call(name, arguments) if name in FUNCTIONS:
                function = FUNCTIONS[name]
                evaluators = [self._expression(arg) for arg in arguments]
                return lambda scope: function(
                    *[evaluate(scope) for evaluate in evaluators]
                )
            case Name(name) | Call(name):
                raise TemplateError(f"{name} is not known here")
