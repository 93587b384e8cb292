"""The chat template language: its syntax tree, its parser, and the allowlist of operations a template can use.

    {{ value }}   {# comment #}   {% set name = value %}   {% generation %} ... {% endgeneration %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}   {% for message in messages %} ... {% endfor %}

A dash inside a tag delimiter strips whitespace on that side. A ``set`` variable is scoped to the rest of its block.
Values are strings, integers, ``true``, ``false``, ``none`` and lists, with ``.field``, ``[index]``, ``| filter``,
``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. Calls are not supported and field
access is limited to plain data, so a template cannot access arbitrary Python objects.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts an invalid operation."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    ============ ============== =======================================
    kind         value          children
    ============ ============== =======================================
    constant     the value
    variable     its name
    apply        an operation   the operands
    and, or                     left, right
    if                          condition, then, else (values or blocks)
    output                      the value to write
    block                       the statements
    set          the name       the value, the block it is scoped to
    for          the name       the body
    generation                  the body
    ============ ============== =======================================
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def as_text(value: object) -> str:
    """Convert a value to output text; ``none`` becomes an empty string."""
    return "" if value is None else str(value)


def _look_up(container: object, key: object) -> object:
    if not isinstance(container, dict | tuple | str):
        raise TypeError(f"{container!r} has no fields")
    return container[key]


FILTERS: dict[str, Callable] = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}

OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: as_text(left) + as_text(right),
    "list": lambda *items: items,
    "item": _look_up,
    **FILTERS,
}

_STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_RE = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}})",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

# Binary operators, from lowest to highest precedence. Unary ``not`` ranks just below comparisons.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-", "~"),
    ("%",),
)
_COMPARISON_LEVEL = 2


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(deque(_tokenize(source)), ())


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, tokens: list[str]) -> None:
        self.tokens = deque(tokens)

    def peek(self) -> str:
        return self.tokens[0] if self.tokens else ""

    def accept(self, *options: str) -> str:
        return self.tokens.popleft() if self.peek() in options else ""

    def expect(self, *sequence: str) -> None:
        for token in sequence:
            if not self.accept(token):
                raise TemplateError(f"expected {token!r} but found {self.peek()!r}")

    def close(self) -> None:
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()!r}")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise TemplateError(f"expected a name or a value but found {self.peek()!r}")
        return self.tokens.popleft()

    def last_value(self) -> Node:
        value = self.value()
        self.close()
        return value

    def value(self) -> Node:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        condition = self._binary(0)
        self.expect("else")
        return Node("if", None, (condition, value, self.value()))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfixed()
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return _make_apply_node("not", self._binary(level))
        left = self._binary(level + 1)
        while op := self.accept(*_PRECEDENCE_LEVELS[level]):
            if op == "not":
                self.expect("in")
                left = _make_apply_node(
                    "not", _make_apply_node("in", left, self._binary(level + 1))
                )
            elif op in OPERATIONS:
                left = _make_apply_node(op, left, self._binary(level + 1))
            else:
                left = Node(op, None, (left, self._binary(level + 1)))
        return left

    def _postfixed(self) -> Node:
        value = self._atom()
        while op := self.accept(".", "[", "|"):
            if op == ".":
                value = _make_apply_node("item", value, Node("constant", self.name()))
            elif op == "[":
                value = _make_apply_node("item", value, self.value())
                self.expect("]")
            elif (name := self.name()) in FILTERS:
                value = _make_apply_node(name, value)
            else:
                raise TemplateError(f"there is no filter {name!r}")
        return value

    def _atom(self) -> Node:
        if self.accept("("):
            value = self.value()
            self.expect(")")
            return value
        if self.accept("["):
            items = [self.value()]
            while self.accept(","):
                items.append(self.value())
            self.expect("]")
            return _make_apply_node("list", *items)
        if self.peek().isdecimal():
            return Node("constant", int(self.tokens.popleft()))
        if self.peek().startswith(("'", '"')):
            content = self.tokens.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"(?s)\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), content
                ),
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name])
            if name in _LITERALS
            else Node("variable", name)
        )


def _make_apply_node(operation: str, *operands: Node) -> Node:
    return Node("apply", operation, operands)


def _tokenize(source: str) -> Iterator[Node | _TagParser]:
    """Yield output nodes for plain text and ``{{ }}`` tags, and a parser for each ``{% %}`` tag."""
    parts = _TAG_RE.split(source)
    tags = ["", *parts[1::2], ""]
    for prev_tag, text, tag in zip(tags, parts[0::2], tags[1:]):
        if unclosed := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"a tag isn't closed: {unclosed[0]!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        yield Node("output", None, (Node("constant", text),))
        parser = _TagParser(
            _TOKEN_RE.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
        )
        if tag.startswith("{{"):
            yield Node("output", None, (parser.last_value(),))
        elif tag.startswith("{%"):
            yield parser


def _parse_block(parts: deque[Node | _TagParser], end_tags: tuple[str, ...]) -> Node:
    """Parse statements up to a tag that starts with one of ``end_tags``, without consuming that tag."""
    statements = []
    while parts and not (
        isinstance(parts[0], _TagParser) and parts[0].peek() in end_tags
    ):
        part = parts.popleft()
        statements.append(
            _parse_statement(part, parts, end_tags)
            if isinstance(part, _TagParser)
            else part
        )
    if end_tags and not parts:
        raise TemplateError(f"{end_tags[-1]!r} is missing")
    return Node("block", None, tuple(statements))


def _parse_closed_block(parts: deque[Node | _TagParser], end_tag: str) -> Node:
    block = _parse_block(parts, (end_tag,))
    end_parser = parts.popleft()
    end_parser.expect(end_tag)
    end_parser.close()
    return block


def _parse_statement(
    tag: _TagParser, parts: deque[Node | _TagParser], end_tags: tuple[str, ...]
) -> Node:
    match keyword := tag.name():
        case "if":
            return _parse_branches(tag.last_value(), parts)
        case "set":
            name = tag.name()
            tag.expect("=")
            return Node("set", name, (tag.last_value(), _parse_block(parts, end_tags)))
        case "for":
            name = tag.name()
            tag.expect("in", "messages")
            tag.close()
            return Node("for", name, (_parse_closed_block(parts, "endfor"),))
        case "generation":
            tag.close()
            return Node(
                "generation", None, (_parse_closed_block(parts, "endgeneration"),)
            )
    raise TemplateError(f"unexpected {keyword!r}")


def _parse_branches(condition: Node, parts: deque[Node | _TagParser]) -> Node:
    body = _parse_block(parts, ("elif", "else", "endif"))
    tag = parts.popleft()
    keyword = tag.name()
    if keyword == "elif":
        return Node(
            "if", None, (condition, body, _parse_branches(tag.last_value(), parts))
        )
    tag.close()
    return Node(
        "if",
        None,
        (
            condition,
            body,
            _parse_closed_block(parts, "endif") if keyword == "else" else Node("block"),
        ),
    )
