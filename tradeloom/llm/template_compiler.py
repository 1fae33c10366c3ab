"""Compile chat templates by folding constants and converting the remaining AST into closures.

Templates can only access plain data and the registered functions, never object attributes.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from tradeloom.llm.template_syntax import (
    Assignment,
    Block,
    IfStatement,
    ConditionalExpression,
    Constant,
    Expression,
    GenerationBlock,
    MessageLoop,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

Scope = dict[str, object]
Functions = Mapping[str, Callable]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, str | tuple)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


FUNCTIONS: Functions = {
    "item": _get_item,
    "list": lambda *items: items,
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "%": lambda left, right: operator.index(left) % right,
    "+": operator.add,
    "-": operator.sub,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|trim": lambda value: _to_text(value).strip(),
}


@dataclass
class RenderBuffer:
    """Rendered text and the code point spans produced by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template with exactly one message loop, which must be at the top level.

    The loop body can access the current message and ``loop``, with ``index0``, ``index``, ``first``, ``last`` and
    ``length``. Assignments in the body are local to the iteration, so any slice of a conversation can be rendered
    independently.
    """

    def __init__(
        self,
        source: str,
        constants: Scope | None = None,
        filters: Functions | None = None,
    ) -> None:
        functions = {
            **FUNCTIONS,
            **{f"|{name}": function for name, function in (filters or {}).items()},
        }
        tree = fold(parse(source), constants or {}, functions)
        loop_indices = [
            i for i, statement in enumerate(tree) if isinstance(statement, MessageLoop)
        ]
        if not loop_indices:
            raise TemplateError(
                "A template needs a loop over messages, outside of any other statement."
            )
        loop_index, bound_names = loop_indices[0], set()
        self._name = tree[loop_index].name
        self._opening = _block(tree[:loop_index], functions, bound_names)
        self._turn = _block(
            tree[loop_index].body, functions, bound_names | {self._name, "loop"}
        )
        self._closing = _block(tree[loop_index + 1 :], functions, bound_names)

    def render(
        self, messages: Sequence[dict], first: int = 0, total: int | None = None
    ) -> tuple[str, list]:
        """Return the text and generation spans for ``messages``, a slice starting at turn ``first`` of ``total``."""
        total = len(messages) if total is None else total
        scope, buffer = {}, RenderBuffer()
        self._opening(scope, buffer if first == 0 else RenderBuffer())
        for i, message in enumerate(messages, first):
            loop = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i + 1 == total,
                "length": total,
            }
            self._turn(scope | {self._name: message, "loop": loop}, buffer)
        if first + len(messages) == total:
            self._closing(scope, buffer)
        return "".join(buffer.pieces), buffer.spans


def fold(block: Block, constants: Scope, functions: Functions = FUNCTIONS) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant outputs."""
    folded: list[Statement] = []
    for statement in block:
        for result in _fold_statement(statement, constants, functions):
            match folded[-1:], result:
                case _, Output(Constant("" | None)):
                    continue
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(
                        Constant(_to_text(previous) + _to_text(current))
                    )
                case _:
                    folded.append(result)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: Scope, functions: Functions
) -> Block:
    match statement:
        case Assignment(name) | MessageLoop(name) if name in constants:
            raise TemplateError(f"{name} is a constant.")
        case Output(value):
            return (Output(_fold_expression(value, constants, functions)),)
        case Assignment(name, value):
            return (Assignment(name, _fold_expression(value, constants, functions)),)
        case MessageLoop(name, body):
            return (MessageLoop(name, fold(body, constants, functions)),)
        case GenerationBlock(body):
            return (GenerationBlock(fold(body, constants, functions)),)
    test = _fold_expression(statement.test, constants, functions)
    if isinstance(test, Constant):
        return fold(
            statement.then if test.value else statement.otherwise, constants, functions
        )
    return (
        IfStatement(
            test,
            fold(statement.then, constants, functions),
            fold(statement.otherwise, constants, functions),
        ),
    )


def _fold_expression(
    expression: Expression, constants: Scope, functions: Functions
) -> Expression:
    def fold_child(child: Expression) -> Expression:
        return _fold_expression(child, constants, functions)

    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case ConditionalExpression(test, then, otherwise):
            if isinstance(test := fold_child(test), Constant):
                return fold_child(then if test.value else otherwise)
            return ConditionalExpression(test, fold_child(then), fold_child(otherwise))
        case Operation(name) if name not in functions:
            raise TemplateError(f"There is no filter {name}.")
        case Operation(name, operands):
            operands = tuple(map(fold_child, operands))
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    functions[name](*(operand.value for operand in operands))
                )
            return Operation(name, operands)
    return expression


def _block(block: Block, functions: Functions, bound_names: set[str]) -> Renderer:
    """Compile a block that may reference ``bound_names``, adding any variables it assigns to that set in place."""
    renderers = [
        _compile_statement(statement, functions, bound_names) for statement in block
    ]

    def render(scope: Scope, buffer: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return render


def _compile_statement(
    statement: Statement, functions: Functions, bound_names: set[str]
) -> Renderer:
    match statement:
        case Output(value):
            return _make_output_renderer(_expression(value, functions, bound_names))
        case GenerationBlock(body):
            return _make_generation_renderer(_block(body, functions, bound_names))
        case Assignment(name, value):
            evaluate = _expression(value, functions, bound_names)
            bound_names.add(name)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case IfStatement(test, then, otherwise):
            test_fn = _expression(test, functions, bound_names)
            then_fn = _block(then, functions, bound_names)
            else_fn = _block(otherwise, functions, bound_names)
            return lambda scope, buffer: (then_fn if test_fn(scope) else else_fn)(
                scope, buffer
            )
    raise TemplateError("A template has only one loop over messages.")


def _make_output_renderer(evaluate: Callable[[Scope], object]) -> Renderer:
    def render(scope: Scope, buffer: RenderBuffer) -> None:
        buffer.pieces.append(_to_text(evaluate(scope)))
        buffer.length += len(buffer.pieces[-1])

    return render


def _make_generation_renderer(render_body: Renderer) -> Renderer:
    def render(scope: Scope, buffer: RenderBuffer) -> None:
        start = buffer.length
        n_prior_spans = len(buffer.spans)
        render_body(scope, buffer)
        buffer.spans[n_prior_spans:] = [(start, buffer.length)]

    return render


def _expression(
    expression: Expression, functions: Functions, bound_names: set[str]
) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name) if name in bound_names:
            return lambda scope: scope.get(name)
        case ConditionalExpression(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                _expression(child, functions, bound_names)
                for child in (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case Operation(name, operands):
            function = functions[name]
            arg_fns = [
                _expression(operand, functions, bound_names) for operand in operands
            ]
            return lambda scope: function(*[arg_fn(scope) for arg_fn in arg_fns])
    raise TemplateError(f"{expression.name} is not defined.")
