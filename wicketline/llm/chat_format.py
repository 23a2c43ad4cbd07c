"""Formats conversations for training, with any template, and locates every turn in the result.

The template is a function that renders a list of turns as one text; nothing else is known of it. Turns are
added one at a time, and the texts before and after are compared: what was added is the new turn's span.
Two more renderings with one-letter texts show where in the span the turn's own text stands, which gives the
loss mask over assistant texts. If a rendering does not begin with the one before, the template has
rewritten history (some drop earlier reasoning, for example), and positions found so far no longer hold.

``render`` is the library's own template. Its marks cannot occur inside texts, because those get a backslash
there, which ``plain`` takes out again; ``read`` splits a formatted text into its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)

Turn = tuple[str, str]
#: Turn numbers that are formatted together; a longer conversation gives several texts.
TURNS = 64
FORMATTED = (
    "conv_id bigint, part bigint, piece int, formatted string, starts array<int>, ends array<int>, "
    "loss_starts array<int>, loss_ends array<int>, rewritten int"
)
READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

MARK = r"/?(?:s>|INST\]|ROLE\]|TEXT\])"
ESCAPE, UNESCAPE = re.compile(rf"([<\[]\\*)(?={MARK})"), re.compile(rf"([<\[]\\*)\\(?={MARK})")
TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[/ROLE\]\[TEXT\](.*?)\[/TEXT\]", re.DOTALL)


def escaped(text: str) -> str:
    """The text with a backslash inside everything that looks like a mark."""
    return ESCAPE.sub(r"\1\\", text)


def plain(text: str) -> str:
    """Undoes ``escaped``."""
    return UNESCAPE.sub(r"\1", text)


def render(turns: list[Turn]) -> str:
    """All turns as one text, in which marks show each turn's role."""
    parts = []
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escaped(text)} [/INST]")
        elif role == "assistant":
            parts.append(f"<s>{escaped(text)}</s>")
        else:
            parts.append(f"[ROLE]{escaped(role)}[/ROLE][TEXT]{escaped(text)}[/TEXT]")
    return "".join(parts)


def read(formatted: str) -> list[Turn]:
    """The turns of a text that ``render`` gave."""
    turns = []
    for found in TURN.finditer(formatted):
        user, assistant, role, text = found.groups()
        if user is not None:
            turns.append(("user", plain(user)))
        elif assistant is not None:
            turns.append(("assistant", plain(assistant)))
        else:
            turns.append((plain(role), plain(text)))
    return turns


def text_span(turns: list[Turn], whole: str, template: Callable[[list[Turn]], str]) -> tuple[int, int]:
    """Where the last turn's own text stands in ``whole``, the rendering of all turns."""
    *earlier, (role, _) = turns
    one, other = template([*earlier, (role, "a")]), template([*earlier, (role, "b")])
    start = next((i for i, (x, y) in enumerate(zip(one, other)) if x != y), len(one))
    return start, max(start, len(whole) - (len(one) - start - 1))


def located(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list, list, int]:
    """The rendered turns, each turn's span, the spans to learn from and how often history was rewritten."""
    before, spans, learn, rewritten = "", [], [], 0
    for count, (role, _) in enumerate(turns, 1):
        after = template(turns[:count])
        rewritten += not after.startswith(before)
        spans.append((len(before), len(after)))
        if role == "assistant":
            learn.append(text_span(turns[:count], after, template))
        before = after
    return (before, [], [], rewritten) if rewritten else (before, spans, learn, 0)


def text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def formatted(conversations: DataFrame, template: Callable[[list[Turn]], str] = render) -> DataFrame:
    """Renders ``conversations(conv_id, turn, role, text)`` in order of ``turn``.

    Each conversation gives one text; one with turn numbers of ``TURNS`` or more gives a text for every
    ``TURNS`` of them, so that its work is bounded and spreads over tasks. They are ordered by ``part`` and
    ``piece`` (above 0 where turn numbers repeat so often that a part holds more rows). ``starts, ends``
    hold the turns' spans in ``formatted`` and ``loss_starts, loss_ends`` those of the assistant's texts, in code points.
    ``rewritten`` counts the turns at which the template changed what it had given before; if there are any,
    the spans are empty. Missing texts and roles count as empty, rows without a turn come first, and
    rows that share a turn are ordered by role and text. Rows without a ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(2**62))).cast("bigint").alias("part")
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), part, "turn", text("role"), text("text"))
    most = TURNS

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, piece, turns = None, 0, []

        def row() -> pa.RecordBatch:
            whole, spans, learn, rewritten = located(turns, template)
            values = [*key, piece, whole, [a for a, _ in spans], [b for _, b in spans], [a for a, _ in learn], [b for _, b in learn], rewritten]
            return pa.RecordBatch.from_pydict({name: [value] for name, value in zip(schema.names, values, strict=True)}, schema=schema)

        for batch in batches:
            for conv, own, role, said in zip(*(batch[name] for name in ("conv_id", "part", "role", "text")), strict=True):
                here = conv.as_py(), own.as_py()
                if turns and (here != key or len(turns) == most):
                    yield row()
                    piece, turns = piece + 1 if here == key else 0, []
                key = here
                turns.append((role.as_py(), said.as_py()))
        if turns:
            yield row()

    schema = corpus.arrow_schema(FORMATTED)
    ordered = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return ordered.select("conv_id", "part", "role", "text").mapInArrow(write, FORMATTED)


def read_back(texts: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned texts, read from what ``formatted`` returned.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, ``loss_sha256`` the texts under the loss
    mask. The parts of a conversation are read one after another, and none is held once it is read.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None

        def row() -> pa.RecordBatch:
            turns, everything, learned, loss, length = state
            values = [conv, turns, everything.hexdigest(), learned, loss.hexdigest(), length]
            return pa.RecordBatch.from_pydict({name: [value] for name, value in zip(schema.names, values, strict=True)}, schema=schema)

        for batch in batches:
            for own, whole, starts, ends in zip(*(batch[name] for name in ("conv_id", "formatted", "loss_starts", "loss_ends")), strict=True):
                if state is None or own.as_py() != conv:
                    if state is not None:
                        yield row()
                    conv, state = own.as_py(), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                whole = whole.as_py()
                for role, said in read(whole):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for start, end in zip(starts.as_py(), ends.as_py(), strict=True):
                    said = plain(whole[start:end])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(whole)
        if state is not None:
            yield row()

    schema = corpus.arrow_schema(READ)
    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return ordered.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(digest, READ)
