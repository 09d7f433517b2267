"""Chat template compiler: constant-folds the AST and compiles the result to closures."""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from paymart.llm.template_syntax import (
    Assignment,
    Body,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Operation,
    Output,
    Statement,
    TemplateError,
    parse,
)


def _to_string(value: Any) -> str:
    return "" if value is None else str(value)


# Allowlist of the operators and filters available to templates. Filter names are prefixed with "|".
_FUNCTIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_string(left) + _to_string(right),
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "list": lambda *items: items,
    "item": lambda container, key: (
        container.get(key) if isinstance(container, dict) else container[key]
    ),
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
    "|default": lambda value, default: default if value is None else value,
}

# For these operators, the first operand determines which of the others is evaluated.
_SHORT_CIRCUIT_OPERATORS = ("and", "or", "if")

_EVALUATION_ERRORS = (TypeError, LookupError, ArithmeticError)


def _fold_expression(
    node: Expression, bindings: Mapping[str, Expression]
) -> Expression:
    match node:
        case Name(name) if name not in bindings:
            raise TemplateError(f"unknown name {name!r}")
        case Name(name):
            return bindings[name]
        case Operation(name, (first, *rest)) if name in _SHORT_CIRCUIT_OPERATORS:
            first = _fold_expression(first, bindings)
            if not isinstance(first, Constant):
                return Operation(
                    name,
                    (first, *(_fold_expression(operand, bindings) for operand in rest)),
                )
            if_true, if_false = {
                "and": (rest[0], first),
                "or": (first, rest[0]),
                "if": rest,
            }[name]
            return _fold_expression(if_true if first.value else if_false, bindings)
        case Operation(name, _) if name not in _FUNCTIONS:
            raise TemplateError(f"unknown filter {name.removeprefix('|')!r}")
        case Operation(name, operands):
            node = Operation(
                name, tuple(_fold_expression(operand, bindings) for operand in operands)
            )
            if all(isinstance(operand, Constant) for operand in node.operands):
                return Constant(_compile_expression(node)({}))
    return node


def _fold_statement(node: Statement, bindings: dict[str, Expression]) -> Body:
    match node:
        case Output(value):
            return (Output(_fold_expression(value, bindings)),)
        case Assignment(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Assignment(name, value),)
        case Generation(body):
            return (Generation(fold_constants(body, bindings)),)
        case Loop(name, body):
            return (
                Loop(
                    name,
                    fold_constants(
                        body, bindings | {name: Name(name), "loop": Name("loop")}
                    ),
                ),
            )
    condition = _fold_expression(node.condition, bindings)
    if isinstance(condition, Constant):
        return fold_constants(
            node.then if condition.value else node.otherwise, bindings
        )
    then_bindings = dict(bindings)
    else_bindings = dict(bindings)
    branch = Branch(
        condition,
        fold_constants(node.then, then_bindings),
        fold_constants(node.otherwise, else_bindings),
    )
    for name in then_bindings | else_bindings:
        bindings[name] = (
            then_bindings[name]
            if then_bindings.get(name) is else_bindings.get(name)
            else Name(name)
        )
    return (branch,)


def fold_constants(body: Body, bindings: dict[str, Expression]) -> Body:
    """Evaluate constant expressions in `body`, eliminate dead branches and merge adjacent constant outputs.

    `bindings` maps each name in scope to a `Constant`, or to a `Name` if its value is only known at render time.
    Assignments in `body` update it in place.
    """
    folded: list[Statement] = []
    for node in (
        result for statement in body for result in _fold_statement(statement, bindings)
    ):
        match folded, node:
            case _, Output(Constant(None | "")):
                pass
            case [*_, Output(Constant(previous))], Output(Constant(value)):
                folded[-1] = Output(Constant(_to_string(previous) + _to_string(value)))
            case _:
                folded.append(node)
    return tuple(folded)


@dataclass
class RenderResult:
    """Rendered text and the code point spans produced by its `generation` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Scope = dict[str, Any]
Renderer = Callable[[Scope, RenderResult], None]


def _compile_expression(node: Expression) -> Callable[[Scope], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
    match node.operator, [_compile_expression(operand) for operand in node.operands]:
        case "and", (left, right):
            return lambda scope: left(scope) and right(scope)
        case "or", (left, right):
            return lambda scope: left(scope) or right(scope)
        case "if", (condition, then, otherwise):
            return lambda scope: then(scope) if condition(scope) else otherwise(scope)
        case name, operands:
            function = _FUNCTIONS[name]

    def evaluate(scope: Scope) -> Any:
        try:
            return function(*[operand(scope) for operand in operands])
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"cannot apply {name!r}: {error}") from error

    return evaluate


def _compile_statement(node: Statement) -> Renderer:
    match node:
        case Output(value):
            evaluate = _compile_expression(value)
            return lambda scope, out: out.write(_to_string(evaluate(scope)))
        case Assignment(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, out: operator.setitem(scope, name, evaluate(scope))
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition)
            if_true = _compile_body(then)
            if_false = _compile_body(otherwise)
            return lambda scope, out: (if_true if predicate(scope) else if_false)(
                scope, out
            )
        case Loop():
            raise TemplateError(
                "a template has one loop over the messages, outside all other statements"
            )
    render_body = _compile_body(node.body)

    def render_generation(scope: Scope, out: RenderResult) -> None:
        start = out.length
        num_prior_spans = len(out.generated)
        render_body(scope, out)
        out.generated[num_prior_spans:] = [(start, out.length)]

    return render_generation


def _compile_body(body: Body) -> Renderer:
    renderers = [_compile_statement(node) for node in body]

    def render(scope: Scope, out: RenderResult) -> None:
        for renderer in renderers:
            renderer(scope, out)

    return render


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderResult]:
    """Compile the template `source` to a function that renders messages (mappings with `role` and `content`).

    The template can reference the scalar values in `constants` and, inside its loop, `loop.index`, `index0`, `first`,
    `last` and `length`. Assignments do not carry over between iterations, so a conversation of `total` messages can be
    rendered in chunks, passing the index of each chunk's first message as `offset`. Concatenating the chunks gives the
    same text as rendering the full conversation.
    """
    constants = dict(constants or {})
    if not all(isinstance(value, str | int | None) for value in constants.values()):
        raise TemplateError(
            "a constant must be a string, an integer, a truth value or None"
        )
    body = fold_constants(
        parse(source), {name: Constant(value) for name, value in constants.items()}
    )
    loop_pos = next(
        (pos for pos, node in enumerate(body) if isinstance(node, Loop)), None
    )
    if loop_pos is None:
        raise TemplateError(
            "a template has one loop over the messages, outside all other statements"
        )
    prologue, loop_body, epilogue = map(
        _compile_body, (body[:loop_pos], body[loop_pos].body, body[loop_pos + 1 :])
    )
    loop_var = body[loop_pos].name

    def render(
        messages: Iterable[Mapping[str, str]], offset: int = 0, total: int | None = None
    ) -> RenderResult:
        messages = list(messages)
        total = offset + len(messages) if total is None else total
        scope, out = dict(constants), RenderResult()
        prologue(scope, RenderResult() if offset else out)
        for index, message in enumerate(messages, offset):
            loop = {"index0": index, "index": index + 1, "length": total}
            loop |= {"first": index == 0, "last": index + 1 == total}
            loop_body(scope | {loop_var: dict(message), "loop": loop}, out)
        if offset + len(messages) == total:
            epilogue(scope, out)
        return out

    return render
