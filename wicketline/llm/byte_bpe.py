"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

In a BPE encoding every pair of neighbouring tokens is one that the merges leave alone, and for
each byte prefix of a text exactly one token can stand last. ``Prefixes`` stores that token per
prefix. The encoding is read off backwards; appending bytes adds entries without touching the
earlier ones, and after an edit only the entries near it are computed again.

Texts are first split by a pattern into pieces that are encoded separately.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)
by_value(corpus.__name__)

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: What the vocabulary was made for: contractions, then letters, numbers or signs with a space before, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose encoding a task remembers, about 250 bytes each.
REMEMBERED = 1_000_000
#: Characters of text that are split at once.
PORTION = 4_000_000


class Vocabulary:
    """Tokens by bytes and by rank, and which tokens may stand side by side."""

    def __init__(self, ranks: bytes):
        self.rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.token = {i: t for t, i in self.rank.items()}
        self.longest = max(map(len, self.rank))
        self.stays: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, bool], list[bytes]] = {}

    def edge(self, token: int, right: bool) -> list[bytes]:
        """What stands at one end of a token while it is merged: a byte, then ever longer parts."""
        if (known := self.edges.get((token, right))) is None:
            text = self.token[token]
            parts, known = [text[i : i + 1] for i in range(len(text))], []
            while True:
                if not known or known[-1] != parts[-right]:
                    known.append(parts[-right])
                if len(parts) == 1:
                    break
                ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token, right] = known
        return known

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` followed by ``right`` as they are.

        Merges happen in the order of rank. At any time one part ends the left token and one
        begins the right; if the two merge before either goes into its own token, both are lost.
        """
        if (known := self.stays.get((left, right))) is None:
            never, known = len(self.rank), True
            ends, starts = iter(self.edge(left, True)), iter(self.edge(right, False))
            end, start = next(ends), next(starts)
            next_end, next_start = next(ends, None), next(starts, None)
            while known:
                ends_at = never if next_end is None else self.rank[next_end]
                starts_at = never if next_start is None else self.rank[next_start]
                across = self.rank.get(end + start, never)
                known = across >= ends_at or across > starts_at
                if ends_at == starts_at == never:
                    known = across == never
                    break
                if ends_at <= starts_at:
                    end, next_end = next_end, next(ends, None)
                else:
                    start, next_start = next_start, next(starts, None)
            self.stays[left, right] = known
        return known


class Prefixes:
    """One piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", [-1]
        self.append(text)

    def _token_at(self, end: int) -> int:
        """The only token that can end the prefix of length ``end``."""
        rank, last, text, vocabulary = self.vocabulary.rank, self.last, self.text, self.vocabulary
        known = vocabulary.stays
        for start in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
            token = rank.get(text[start:end])
            if token is not None:
                if not start:
                    return token
                stays = known.get((last[start], token))
                if stays or stays is None and vocabulary.neighbours(last[start], token):
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def append(self, more: bytes) -> None:
        self.text += more
        for end in range(len(self.last), len(self.text) + 1):
            self.last.append(self._token_at(end))

    def keep(self, length: int) -> None:
        """Drops all but the first ``length`` bytes."""
        self.text = self.text[:length]
        del self.last[length + 1 :]

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Puts ``new`` in place of the bytes from ``start`` to ``stop``.

        Entries behind the edit are kept from where as many in a row as the longest token has
        bytes come out as before: all later ones depend on no others.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        self.last = old[: start + 1]
        same = 0
        for end in range(start + 1, len(self.text) + 1):
            token = self._token_at(end)
            self.last.append(token)
            same = same + 1 if end - shift > stop and old[end - shift] == token else 0
            if same > self.vocabulary.longest:
                self.last += old[end - shift + 1 :]
                break

    def tokens(self) -> list[int]:
        end, found = len(self.text), []
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.token[self.last[end]])
        return found[::-1]


class Encoder:
    """Encodes whole texts, remembering pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[str, bytes]] = {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Encodes pieces in order of their bytes, so that each only adds to what it shares with the last."""
        prefixes = Prefixes(self.vocabulary)
        for text in sorted(map(str.encode, pieces)):
            same, most = 0, min(len(text), len(prefixes.text))
            while same < most and text[same] == prefixes.text[same]:
                same += 1
            prefixes.keep(same)
            prefixes.append(text[same:])
            tokens = prefixes.tokens()
            self.known[text.decode()] = " ".join(map(str, tokens)), self.decode(tokens)

    def encode(self, text: str) -> list[int]:
        return [t for piece in self.split(text) for t in Prefixes(self.vocabulary, piece.encode()).tokens()]

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, tokens))

    def round_trips(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """For each text its ids, joined by spaces, and the bytes that they decode to."""
        pieces = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*pieces).difference(self.known))
        for own in pieces:
            found = [self.known[piece] for piece in own]
            yield " ".join([x[0] for x in found]), b"".join([x[1] for x in found])


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes and decodes every text: token count and digests of the ids and of the decoded bytes.

    ``ranks_path`` names a file of base64 tokens with their ranks, read once by the driver (under
    a few MB for any vocabulary). A null text counts as empty and has no tokens; repeated rows are
    encoded each for itself.
    """
    with open(ranks_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))
    encoders: list[Encoder] = []

    def convert(batch: pa.RecordBatch) -> dict[str, list]:
        if not encoders:
            encoders.append(Encoder(vocabulary.value))
        counts, ids, decoded = [], [], []
        for texts in corpus.portions(batch["text"], PORTION):
            for tokens, raw in encoders[0].round_trips(texts):
                counts.append(tokens.count(" ") + 1 if tokens else 0)
                ids.append(hashlib.sha256(tokens.encode()).hexdigest())
                decoded.append(hashlib.sha256(raw).hexdigest())
        return {"doc_id": batch["doc_id"], "n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded}

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return corpus.map_batches(docs.select("doc_id", corpus.text_or_empty().alias("text")), convert, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_digests(corpus.table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
