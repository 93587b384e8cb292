"""Formatting conversations for training: one text with marked turns, and the spans on which the loss is taken."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from loanloom.functions import exprs
from loanloom.llm.templates import Template
from loanloom.operators.measures import RowNumber
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.skew import find_hot_keys

# The word joiner, which is invisible and rare, so that texts without control strings are hardly ever changed.
ESCAPE = "\u2060"

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_AUDIT_FIELDS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A way to write conversations, and to read them back.

    Attributes:
        template: Its source, in the language of ``template_syntax``.
        control_strings: What only the template may write. Inside roles and texts they are escaped.
        turn_pattern: Matches one formatted turn. The text is in the last group that matches: one named after the
            turn's role, or one named ``content`` after one named ``role``.
        constants: Values that the template may use by name.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters or more, and not the escape character"
            )

    def escape(self, text: str) -> str:
        """Break every control string after its first character, and also one that the end of the text cuts short."""
        return self._needs_escape.sub(rf"\g<0>{ESCAPE}", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(f"{ESCAPE}({ESCAPE}?)", r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The role and text of each turn of a formatted conversation."""
        for turn in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = (
                self.unescape(turn["role"])
                if turn.lastgroup == "content"
                else turn.lastgroup
            )
            yield role, self.unescape(turn[turn.lastgroup])

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        def opening(control: str) -> str:
            cut_short = (
                re.escape(control[1:stop]) + r"\Z" for stop in range(1, len(control))
            )
            return f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *cut_short])})"

        return re.compile("|".join([ESCAPE, *map(opening, self.control_strings)]))


INSTRUCT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    turn_pattern=(
        r"\[INST\](?P<user>.*?)\[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>"
        r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<content>.*?)\[/TEXT\]"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    add_generation_prompt: bool = False,
    part_turns: int = 1024,
) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Every row is a turn, even a repeated one. Rows are ordered by ``turn``, null first, and ties by role and text. A
    null role or text is empty, and the rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    The template is checked before any job starts.

    A conversation of more than ``part_turns`` turns comes in several parts, which are numbered and rendered by
    different tasks, so none has to fit in memory.

    Returns:
        Per ``conv_id`` and ``part`` (from 0): the formatted ``text``, and its ``loss_spans`` of characters.
    """
    template = Template(
        chat_format.template,
        {**chat_format.constants, "add_generation_prompt": add_generation_prompt},
    )

    def render(parts: pa.Array, n_before: pa.Array, n_after: pa.Array) -> pa.Array:
        def one(
            part: pa.ListScalar, before: int, after: int
        ) -> tuple[str, list[tuple[int, int]]]:
            messages = [
                {name: chat_format.escape(turn[name]) for name in ("role", "content")}
                for turn in part.as_py()
            ]
            rendering = template.render(messages, before, after)
            return rendering.text, rendering.loss_spans

        return pa.array(
            map(one, parts, n_before.to_pylist(), n_after.to_pylist()), _RENDERED_TYPE
        )

    def number(rows: DataFrame, lane: SkewBranch) -> DataFrame:
        counted = lane.scan(rows, ["turn", "role", "content"], place=RowNumber())
        return lane.scan(
            counted, ["place"], descending=True, place_from_end=RowNumber()
        )

    texts = (
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS content",
    )
    turns = turns.selectExpr("conv_id", "turn", *texts)
    numbered = apply_with_skew_split(
        turns, ["conv_id"], find_hot_keys(turns, ["conv_id"]), number
    )
    parts = numbered.groupBy(
        *exprs("conv_id", f"(place - 1) DIV {part_turns} AS part")
    ).agg(
        sort_array(collect_list(struct("place", "role", "content"))).alias("messages"),
        *exprs("min(place) - 1 AS n_before", "min(place_from_end) - 1 AS n_after"),
    )
    rendered = arrow_udf(
        render, "text string, loss_spans array<struct<start: long, end: long>>"
    )
    formatted = parts.select(
        "conv_id", "part", rendered("messages", "n_before", "n_after").alias("rendered")
    )
    return formatted.select("conv_id", "part", "rendered.*")


def audit_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Read formatted conversations back, to show that no turn was lost or forged and that the mask is right.

    A digest has to see its input in order, so a conversation's parts stream through one task, one at a time.

    Returns:
        Per ``conv_id``: ``n_turns`` and ``turns_sha256``, of each role and text with a line break after it;
        ``loss_chars`` and ``loss_sha256``, of the unescaped text under the mask; and ``formatted_chars``.
    """
    fields = {"conv_id": dict(formatted.dtypes)["conv_id"], **_AUDIT_FIELDS}
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return ordered.mapInArrow(partial(_audit_batches, chat_format=chat_format), schema)


def _audit_batches(
    batches: Iterator[pa.RecordBatch], chat_format: ChatFormat
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["conv_id"], batch["text"], batch["loss_spans"])
    )
    audits = (
        (conv_id, *_audit_conversation(parts, chat_format))
        for conv_id, parts in groupby(rows, itemgetter(0))
    )
    for some in batched(audits, _AUDITS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*some)], ["conv_id", *_AUDIT_FIELDS]
        )


def _audit_conversation(
    parts: Iterable[tuple[pa.Scalar, ...]], chat_format: ChatFormat
) -> tuple[int, str, int, str, int]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in parts:
        text = formatted.as_py()
        formatted_chars += len(text)
        for role, content in chat_format.read_turns(text):
            n_turns += 1
            turns.update(f"{role}\n{content}\n".encode())
        for span in spans.as_py():
            masked = chat_format.unescape(text[span["start"] : span["end"]])
            loss_chars += len(masked)
            loss.update(masked.encode())
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
