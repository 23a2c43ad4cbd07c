"""Text of selected elements in captured score pages, as one vectorised UDF.

Pages are untidy HTML: unclosed cells, markup inside scripts, comments and entities.
Spark has no tolerant HTML reader, so this module tokenizes pages with one compiled
regular expression inside an Arrow UDF, once per page for all selectors.
It keeps a stack of open elements and closes a table cell left open where the next cell,
row or table ends, as HTML parsing does; entities are decoded with the standard library. Everything after the texts (stripping,
positions, counts) is done with built-in Spark functions.

A selector is ``(tag, cls, mode)``. With mode ``token`` an element matches when its
class attribute has ``cls`` as one whitespace-separated token or equals it whole; with
mode ``whole`` the attribute must equal ``cls`` exactly (tokens in the same order).
Element text joins all descendant text without separator; script and style content and
comments are not text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .shipping import by_value

# One token of a page: a comment, a script or style element with its raw content, an end
# tag, a start tag with its attributes, a declaration or processing instruction, a run of
# text, or a stray "<" (which is text).
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|</([a-zA-Z][^\s/>]*)[^>]*>"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<![^>]*>|<\?[^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELL = frozenset(("td", "th"))
#: Pages whose texts a task holds as Python objects at a time.
PORTION = 500
_GROUPS = ("tbody", "thead", "tfoot")


def _pop_to(stack, names) -> None:
    """Closes the innermost open element named in ``names``, within the current table."""
    for depth in range(len(stack) - 1, -1, -1):
        tag = stack[depth][0]
        if tag in names:
            del stack[depth:]
            return
        if tag == "table":
            return


def _hits(tag, attrs, selectors, found) -> list:
    m = _CLASS.search(attrs or "")
    if m is None:
        return []
    tokens = html.unescape(next(g for g in m.groups() if g is not None)).split()
    joined = " ".join(tokens)
    hits = []
    for i, (s_tag, s_cls, mode) in enumerate(selectors):
        if s_tag == tag and (joined == s_cls if mode == "whole" else (s_cls in tokens or joined == s_cls)):
            found[i].append([])
            hits.append((i, len(found[i]) - 1))
    return hits


def select_texts_py(body: str | None, selectors) -> list[list[str]] | None:
    """Texts of every element matching each selector, in document order."""
    if body is None:
        return None
    found = [[] for _ in selectors]
    stack = []  # open elements: (tag, [(selector, slot), ...])
    for m in _TOKEN.finditer(body):
        token = m.group(0)
        if token[0] != "<" or token == "<":
            if stack:
                text = html.unescape(token)
                for _, hits in stack:
                    for i, slot in hits:
                        found[i][slot].append(text)
        elif m.group(2):
            tag = m.group(2).lower()
            if tag == "tr":
                _pop_to(stack, ("tr",))
            else:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
        elif m.group(3):
            tag = m.group(3).lower()
            if tag in _CELL:
                _pop_to(stack, _CELL)
            elif tag == "tr":
                _pop_to(stack, ("tr",))
            elif tag in _GROUPS:
                _pop_to(stack, _GROUPS)
            hits = _hits(tag, m.group(4), selectors, found)
            if tag not in _VOID:
                stack.append((tag, hits))
    return [["".join(parts) for parts in sel] for sel in found]


def select_texts(body, selectors: dict[str, tuple[str, str, str]]) -> Column:
    """Struct Column with one ``array<string>`` of unstripped texts per named selector.

    A null body gives null arrays; a page without matches gives empty arrays.
    """
    by_value(__name__)
    names = list(selectors)
    specs = tuple(tuple(selectors[n]) for n in names)
    schema = StructType([StructField(n, ArrayType(StringType())) for n in names])

    texts = to_arrow_type(schema[0].dataType)

    def select(bodies: pa.Array) -> pa.Array:
        found = [select_texts_py(body.as_py(), specs) or [None] * len(specs) for body in bodies]
        return pa.StructArray.from_arrays([pa.array([page[j] for page in found], texts) for j in range(len(specs))], names)

    @F.arrow_udf(schema)
    def _select(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays([select(bodies.slice(i, PORTION)) for i in range(0, max(len(bodies), 1), PORTION)])

    body = F.col(body) if isinstance(body, str) else body
    # Spark would otherwise repeat the parse wherever the result is used or filtered on.
    return _select.asNondeterministic()(body)
