"""Parser and AST for the chat template language, a small subset of Jinja.

Statements are ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``, ``{% set name = value %}``,
``{% for name in messages %}``, ``{% generation %}`` around the text to train on, and ``{# comments #}``. A ``-``
inside a delimiter strips adjacent whitespace. Expressions support strings, integers, ``true``, ``false``, ``none``,
lists, variables, ``.member`` and ``[item]``, ``| filters``, ``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or``
and ``a if test else b``. Calls, imports and includes are not supported.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template cannot be compiled."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to eagerly evaluated operands."""

    name: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class ConditionalExpression:
    """A conditional that evaluates only the selected branch. Also implements short-circuit ``and`` and ``or``."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assignment:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class IfStatement:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Block"


@dataclass(frozen=True)
class GenerationBlock:
    body: "Block"


Expression = Constant | Variable | Operation | ConditionalExpression
Statement = Output | Assignment | IfStatement | MessageLoop | GenerationBlock
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_OPENER = r"(?:\s*\{([{%])-|\{([{%]))"
_CLOSER = r"(?:-([}%])\}\s*|([}%])\})"
_TAG = re.compile(rf"""{_OPENER}((?:{_STRING}|[^'"])*?){_CLOSER}|\{{#.*?#\}}""", re.S)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.S)

_LITERALS = {"true": True, "false": False, "none": None}
_NOT_PRECEDENCE = 4
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    "+": 6,
    "-": 6,
    "~": 7,
    "%": 8,
    "|": 9,
    ".": 10,
    "[": 10,
}
_PRECEDENCE |= dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in", "not"], 5)


def parse(source: str) -> Block:
    """Parse template source into an AST."""
    return _block(_iter_tags(source), ())[0]


class _Tag:
    """Token stream and expression parser for a single tag. Tokens are consumed left to right."""

    def __init__(self, *tokens: str) -> None:
        self._words = deque(tokens)

    def take(self, *expected: str) -> str:
        if not self._words or expected and self._words[0] not in expected:
            raise TemplateError(
                f"Expected {' or '.join(expected) or 'more'}, not {self._next() or 'the end'}."
            )
        return self._words.popleft()

    def name(self) -> str:
        if not (token := self.take()).isidentifier():
            raise TemplateError(f"Expected a name, not {token}.")
        return token

    def end(self) -> None:
        if self._words:
            raise TemplateError(f"Unexpected {self._next()}.")

    def last_expression(self) -> Expression:
        value = self._expression(0)
        self.end()
        return value

    def _next(self) -> str:
        return self._words[0] if self._words else ""

    def _expression(self, parent_precedence: int) -> Expression:
        value = self._operand()
        while _PRECEDENCE.get(self._next(), 0) > parent_precedence:
            value = self._continuation(value, self.take())
        return value

    def _operand(self) -> Expression:
        token = self.take()
        if token == "not":
            return Operation("not", (self._expression(_NOT_PRECEDENCE),))
        if token == "(":
            return self._enclosed(")")
        if token == "[":
            items = []
            while self._next() != "]":
                items.append(self._expression(0))
                if self._next() != "]":
                    self.take(",")
            self.take()
            return Operation("list", tuple(items))
        if token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", r"\n")))
        if token.isdecimal():
            return Constant(int(token))
        if token.isidentifier():
            return Constant(_LITERALS[token]) if token in _LITERALS else Variable(token)
        raise TemplateError(f"Unexpected {token}.")

    def _continuation(self, left: Expression, operator: str) -> Expression:
        match operator:
            case ".":
                return Operation("item", (left, Constant(self.name())))
            case "[":
                return Operation("item", (left, self._enclosed("]")))
            case "|":
                return Operation(f"|{self.name()}", (left,))
            case "if":
                return ConditionalExpression(
                    self._enclosed("else"), left, self._expression(0)
                )
            case "not":
                return Operation("not", (self._continuation(left, self.take("in")),))
        right = self._expression(_PRECEDENCE[operator])
        if operator in ("and", "or"):
            return (
                ConditionalExpression(left, right, left)
                if operator == "and"
                else ConditionalExpression(left, left, right)
            )
        return Operation(operator, (left, right))

    def _enclosed(self, end_token: str) -> Expression:
        value = self._expression(0)
        self.take(end_token)
        return value


def _iter_tags(source: str) -> Iterator[_Tag]:
    """Yield the template's tags, representing plain text as an output tag with a string literal."""
    position = 0
    for tag_match in _TAG.finditer(source):
        yield _make_text_tag(source[position : tag_match.start()])
        position = tag_match.end()
        open_delimiter = tag_match[1] or tag_match[2]
        close_delimiter = tag_match[4] or tag_match[5]
        if (open_delimiter == "%") != (close_delimiter == "%"):
            raise TemplateError(
                f"The delimiters of {tag_match[0].strip()} do not match."
            )
        if open_delimiter:
            yield _Tag(
                *(["{{"] if open_delimiter == "{" else []),
                *_TOKEN.findall(tag_match[3]),
            )
    yield _make_text_tag(source[position:])


def _make_text_tag(text: str) -> _Tag:
    if unclosed_tag := re.search(r"\{[{%#]", text):
        raise TemplateError(f"{unclosed_tag[0]} is not closed.")
    return _Tag("{{", repr(text))


def _block(
    tags: Iterator[_Tag], end_tokens: tuple[str, ...]
) -> tuple[Block, str, _Tag]:
    """Parse up to one of ``end_tokens`` and return the statements, the matched token and the remainder of its tag."""
    statements = []
    for tag in tags:
        keyword = tag.take()
        if keyword in end_tokens:
            return tuple(statements), keyword, tag
        statements.append(_parse_statement(keyword, tag, tags))
    if end_tokens:
        raise TemplateError(f"{end_tokens[-1]} is missing.")
    return tuple(statements), "", _Tag()


def _parse_statement(keyword: str, tag: _Tag, tags: Iterator[_Tag]) -> Statement:
    match keyword:
        case "{{":
            return Output(tag.last_expression())
        case "set":
            name, _ = tag.name(), tag.take("=")
            return Assignment(name, tag.last_expression())
        case "for":
            name = tag.name()
            _ = tag.take("in")
            _ = tag.take("messages")
            return MessageLoop(name, _parse_block(tag, tags, "endfor"))
        case "generation":
            return GenerationBlock(_parse_block(tag, tags, "endgeneration"))
        case "if":
            test = tag.last_expression()
            then, end_token, end_tag = _block(tags, ("elif", "else", "endif"))
            if end_token == "elif":
                return IfStatement(test, then, (_parse_statement("if", end_tag, tags),))
            end_tag.end()
            return IfStatement(
                test,
                then,
                _parse_block(end_tag, tags, "endif") if end_token == "else" else (),
            )
    raise TemplateError(f"Unexpected {keyword}.")


def _parse_block(start_tag: _Tag, tags: Iterator[_Tag], end_token: str) -> Block:
    start_tag.end()
    body, _, end_tag = _block(tags, (end_token,))
    end_tag.end()
    return body
