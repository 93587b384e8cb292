"""Chat template compiler: applies constant folding, then compiles the syntax tree to closures."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from loanloom.llm.template_syntax import OPERATIONS, Node, TemplateError, as_text, parse


@dataclass
class RenderContext:
    """A contiguous chunk of a conversation and the text rendered for it.

    Attributes:
        messages: The chunk's messages, each with a ``role`` and ``content``.
        n_before, n_after: Number of messages in the conversation before and after this chunk.
        loss_spans: Half-open character ranges of the text rendered inside ``generation`` blocks.
    """

    messages: Sequence[dict[str, str]]
    n_before: int = 0
    n_after: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    is_muted: bool = False

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        if not self.is_muted:
            self.pieces.append(text)
            self.length += len(text)


_Closure = Callable[[dict[str, object], RenderContext], object]


class Template:
    """A compiled template. In its single loop, ``loop`` has ``index``, ``index0``, ``length``, ``first`` and ``last``.

    Raises:
        TemplateError: If the source is malformed, has more than one loop, or references an undefined name.
    """

    def __init__(
        self, source: str, constants: Mapping[str, object] | None = None
    ) -> None:
        scope = {
            name: Node("constant", value) for name, value in (constants or {}).items()
        }
        with _as_template_error():
            self.tree = fold_constants(parse(source), scope)
        if _count_loops(self.tree) > 1:
            raise TemplateError("a template may pass over the messages only once")
        self._run = _compile_node(self.tree)

    def render(
        self, messages: Sequence[dict[str, str]], n_before: int = 0, n_after: int = 0
    ) -> RenderContext:
        """Render a conversation, or one chunk of it. Concatenating the rendered chunks gives the full text.

        This works because no state is carried between messages. Text before the loop is emitted only by the
        first chunk, and text after it only by the last.
        """
        ctx = RenderContext(messages, n_before, n_after, is_muted=n_before > 0)
        with _as_template_error():
            self._run({}, ctx)
        return ctx


def fold_constants(node: Node, scope: Mapping[str, Node]) -> Node:
    """Evaluate expressions that don't depend on the messages, drop dead branches, and merge adjacent text.

    ``scope`` maps each visible name to a constant node if its value is fixed, or to a variable node otherwise.
    """
    match node:
        case Node("variable", name):
            if name not in scope:
                raise TemplateError(f"the name {name!r} isn't defined here")
            return scope[name]
        case Node("set", name, (value, body)):
            value = fold_constants(value, scope)
            if value.kind == "constant":
                return fold_constants(body, {**scope, name: value})
            return replace(
                node,
                children=(
                    value,
                    fold_constants(body, {**scope, name: Node("variable", name)}),
                ),
            )
        case Node("for", name, (body,)):
            loop_scope = {
                **scope,
                **{var: Node("variable", var) for var in ("loop", name)},
            }
            return replace(node, children=(fold_constants(body, loop_scope),))
        case Node("if" | "and" | "or" as kind, _, (condition, *branches)):
            condition = fold_constants(condition, scope)
            if condition.kind != "constant":
                return replace(
                    node,
                    children=(
                        condition,
                        *(fold_constants(branch, scope) for branch in branches),
                    ),
                )
            if_true, if_false = {
                "if": branches,
                "and": (*branches, condition),
                "or": (condition, *branches),
            }[kind]
            return fold_constants(if_true if condition.value else if_false, scope)

    children = tuple(fold_constants(child, scope) for child in node.children)
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node(
            "constant", OPERATIONS[node.value](*(child.value for child in children))
        )
    return replace(
        node,
        children=(
            tuple(_merge_constant_output(children))
            if node.kind == "block"
            else children
        ),
    )


def _merge_constant_output(statements: Sequence[Node]) -> Iterator[Node]:
    """Flatten nested blocks in already folded statements and merge consecutive constant outputs."""
    text = ""
    for statement in (
        child
        for node in statements
        for child in (node.children if node.kind == "block" else [node])
    ):
        if statement.kind == "output" and statement.children[0].kind == "constant":
            text += as_text(statement.children[0].value)
            continue
        yield from _constant_output(text)
        yield statement
        text = ""
    yield from _constant_output(text)


def _constant_output(text: str) -> list[Node]:
    return [Node("output", None, (Node("constant", text),))] if text else []


def _count_loops(node: Node) -> int:
    return (node.kind == "for") + sum(map(_count_loops, node.children))


def _compile_node(node: Node) -> _Closure:
    """Compile an expression or statement to a closure, so rendering doesn't need to traverse the tree."""
    match node.kind, node.value, [_compile_node(child) for child in node.children]:
        case "constant", value, _:
            return lambda scope, ctx: value
        case "variable", name, _:
            return lambda scope, ctx: scope[name]
        case "apply", name, operands:
            operation = OPERATIONS[name]
            return lambda scope, ctx: operation(
                *[operand(scope, ctx) for operand in operands]
            )
        case "and", _, [left, right]:
            return lambda scope, ctx: left(scope, ctx) and right(scope, ctx)
        case "or", _, [left, right]:
            return lambda scope, ctx: left(scope, ctx) or right(scope, ctx)
        case "if", _, [condition, if_true, if_false]:
            return lambda scope, ctx: (if_true if condition(scope, ctx) else if_false)(
                scope, ctx
            )
        case "output", _, [value]:
            return lambda scope, ctx: ctx.write(as_text(value(scope, ctx)))
        case "block", _, statements:
            return lambda scope, ctx: [
                statement(scope, ctx) for statement in statements
            ]
        case "set", name, [value, body]:
            return lambda scope, ctx: body({**scope, name: value(scope, ctx)}, ctx)
        case "for", name, [body]:
            return _compile_loop(name, body)
        case "generation", _, [body]:
            return _compile_generation_block(body)
    raise TemplateError(f"cannot compile {node.kind!r}")


def _compile_loop(name: str, body: _Closure) -> _Closure:
    def render_loop(scope: dict[str, object], ctx: RenderContext) -> None:
        total = ctx.n_before + len(ctx.messages) + ctx.n_after
        ctx.is_muted = False
        for index, message in enumerate(ctx.messages, ctx.n_before + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "length": total,
                "first": index == 1,
                "last": index == total,
            }
            body({**scope, "loop": loop, name: message}, ctx)
        ctx.is_muted = ctx.n_after > 0

    return render_loop


def _compile_generation_block(body: _Closure) -> _Closure:
    def render_generation_block(scope: dict[str, object], ctx: RenderContext) -> None:
        start = ctx.length
        n_prior_spans = len(ctx.loss_spans)
        body(scope, ctx)
        ctx.loss_spans[n_prior_spans:] = (
            [(start, ctx.length)] if ctx.length > start else []
        )

    return render_generation_block


@contextmanager
def _as_template_error() -> Iterator[None]:
    try:
        yield
    except (TypeError, LookupError, ArithmeticError, RecursionError) as error:
        raise TemplateError(f"the template cannot be evaluated: {error!r}") from error
