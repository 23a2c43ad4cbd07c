"""Packing documents into training sequences by lexical retrieval.

Documents are tokenized and cut where they exceed a window. The pieces are sorted by their most
telling tokens, those that are rare in the corpus and come again in the piece, and the sorted row
is divided into shards of bounded size. So pieces that share such tokens meet in one shard, however
large the corpus is, and a token with very many pieces is divided by the next ones. A seed piece
opens a window; the unused pieces of its shard that score highest for all its tokens by BM25, with
the frequencies of the whole corpus, fill it. The last one is cut to fit, and its rest opens the next window. What is left at a shard's end is cut into sequences whose
lengths are powers of two, so that nothing needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)
by_value(corpus.__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_OF_DOCUMENT = 2
#: A shard holds about so many tokens and pieces, and at most twice as many.
SHARD_TOKENS, SHARD_PIECES = 2_000_000, 4_000
#: BM25's saturation and length weight.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: By how many of their most telling tokens pieces are sorted.
TOPIC_TOKENS = 6
#: Words whose ids a task remembers, about 150 bytes each.
REMEMBERED = 600_000
PORTION = 1_000_000
#: Characters that Python splits at but the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words of letters and signs that stand alone, which normalization leaves as they are.
SIMPLE = re.compile("[\x21-\x7e\xa1-\u02ff]+").fullmatch


class WordEncoder:
    """Encodes texts word by word, remembering words.

    The tokenizer never joins characters across white space, so the ids of a text are those of
    its words in a row. Words whose letters need no Unicode normalization are lower-cased and cut
    into parts here, by the tokenizer's own pattern, and each different part is encoded once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, self.parts = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = self.parts.encode_special_tokens = True
        self.parts.normalizer = normalizers.Sequence([])
        self.parts.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        settings = json.loads(tokenizer)
        self.cut = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary, suffix = self.tokenizer.get_vocab(), settings["model"]["end_of_word_suffix"]
        #: Which ids end a part.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn_simple(self, words: list[str]) -> None:
        cut = [[low] if (low := word.lower()).isalpha() else self.cut(low) for word in words]
        parts = list(set().union(*cut))
        ids = np.array(self.parts.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        stops = (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize
        raw, found, start = ids.tobytes(), {}, 0
        for part, stop in zip(parts, stops.tolist(), strict=True):
            found[part], start = raw[start:stop], stop
        for word, own in zip(words, cut):
            self.known[word] = b"".join([found[part] for part in own])

    def _learn(self, words: set[str]) -> None:
        for word in words.intersection(self.older):
            self.known[word] = self.older[word]
        simple, others = [], []
        for word in words.difference(self.older):
            (simple if word.isascii() or SIMPLE(word) else others).append(word)
        self._learn_simple(simple)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words = [[text] if any(s in text for s in SEPARATORS) else text.split() for text in texts]
        if len(self.known) > REMEMBERED // 2:
            # Words that come again are taken over from the older half; the others go with it.
            self.older, self.known = self.known, {}
        self._learn(set().union(*words).difference(self.known))
        for own in words:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4")


def rarity(holders: np.ndarray, pieces: int) -> np.ndarray:
    """BM25's weight of each token, from how many of all pieces hold it."""
    return np.log(1 + (pieces - holders + 0.5) / (holders + 0.5)).astype(np.float32)


def topic(ids: np.ndarray, weights: np.ndarray) -> bytes:
    """The most telling tokens of a piece, in an order that is the same for all pieces that repeat them."""
    terms, counts = np.unique(ids, return_counts=True)
    best = np.argsort(-weights[terms] * np.minimum(counts, 3), kind="stable")[:TOPIC_TOKENS]
    return terms[best].astype(">u4").tobytes()


class Index:
    """BM25 weights of every token in every piece of a shard.

    ``idf`` holds the ``rarity`` of each token id and ``mean`` the mean length of a piece, both in the
    whole corpus; without them the given pieces are the corpus.
    """

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray | None = None, mean: float | None = None):
        found = [np.unique(p, return_counts=True) for p in pieces]
        counts, lengths = [len(terms) for terms, _ in found], np.array([len(p) for p in pieces], np.float32)
        self.terms, tf = np.concatenate([t for t, _ in found]), np.concatenate([c for _, c in found]).astype(np.float32)
        if idf is None:
            idf, mean = rarity(np.bincount(self.terms), len(pieces)), lengths.mean()
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / np.float32(mean))
        self.weights = idf[self.terms] * tf * (SATURATION + 1) / (tf + np.repeat(norm, counts))
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.asked = np.zeros(len(idf), np.float32)

    def neighbours(self, seed: int) -> np.ndarray:
        """All pieces, those that score highest for the seed first; ties in their order."""
        own = self.terms[self.starts[seed] : self.starts[seed + 1]]
        self.asked[own] = 1
        scores = np.add.reduceat(self.weights * self.asked[self.terms], self.starts[:-1])
        self.asked[own] = 0
        return np.argsort(-scores, kind="stable")


def pack_shard(
    pieces: list[np.ndarray], window: int = WINDOW, idf: np.ndarray | None = None, mean: float | None = None
) -> Iterator[tuple[int, int, int, int, int]]:
    """``(piece, start in it, length, sequence, offset)`` of every part, sequences counted from 0."""
    index = Index(pieces, idf, mean)
    used = np.zeros(len(pieces), bool)
    sequence, parts, filled = 0, [], 0
    carried: tuple[int, int] | None = None
    following = 0
    while True:
        if carried is None:
            while following < len(pieces) and used[following]:
                following += 1
            if following == len(pieces):
                break
            carried = following, 0
            used[following] = True
        seed, start = carried
        carried = None
        parts, filled = [(seed, start, len(pieces[seed]) - start)], len(pieces[seed]) - start
        if filled < window:
            order = index.neighbours(seed)
            for piece in order[~used[order]]:
                length = min(len(pieces[piece]), window - filled)
                parts.append((int(piece), 0, length))
                used[piece] = True
                filled += length
                if length < len(pieces[piece]):
                    carried = int(piece), length
                if filled == window:
                    break
        offset, room = 0, window if filled == window else 1 << (filled.bit_length() - 1)
        for piece, start, length in parts:
            while length:
                fits = min(length, room - offset)
                yield piece, start, fits, sequence, offset
                start, length, offset, filled = start + fits, length - fits, offset + fits, filled - fits
                if offset == room:
                    sequence, offset, room = sequence + 1, 0, 1 << max(filled.bit_length() - 1, 0)


PIECE = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
PACKED = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Packs all documents; one row per piece of a document with its token ids and its place.

    ``ids`` are unsigned 32-bit little-endian numbers. Every document ends with the id
    ``END_OF_DOCUMENT``; an empty or null text has only that one. Repeated rows are packed each
    for itself. An empty table gives no rows. Sequences are ``window`` tokens long or, at the end
    of a shard, a power of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    encoders: list[WordEncoder] = []

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        if not encoders:
            encoders.append(WordEncoder(tokenizer.value))
        rows = []
        names = iter(batch["doc_id"].to_pylist())
        for texts in corpus.portions(batch["text"], PORTION):
            for found in encoders[0].encode(texts):
                ids, name = np.append(found, np.uint32(END_OF_DOCUMENT)), next(names)
                for start in range(0, len(ids), window):
                    rows.append((name, start, len(ids), ids[start : start + window].tobytes()))
        return dict(zip(("doc_id", "start", "doc_tokens", "ids"), map(list, zip(*rows)), strict=True))

    def holders(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        own = np.concatenate([np.unique(np.frombuffer(ids.as_buffer(), "<u4")) for ids in batch["ids"]])
        counts = np.bincount(own)
        return {"token": np.flatnonzero(counts), "pieces": counts[counts > 0]}

    pieces = corpus.saved(corpus.map_batches(docs, cut, PIECE), "packing")
    total = pieces.agg(
        F.count(F.lit(1)).alias("pieces"), F.sum(F.least(F.lit(window), F.col("doc_tokens") - F.col("start"))).alias("tokens")
    ).first()
    if not total["pieces"]:
        return docs.sparkSession.createDataFrame([], PACKED)
    found = corpus.map_batches(pieces.select("ids"), holders, "token bigint, pieces bigint").groupBy("token").agg(F.sum("pieces")).collect()
    counts = np.zeros(max(token for token, _ in found) + 1, np.int64)
    for token, held in found:
        counts[token] = held
    idf, mean = rarity(counts, total["pieces"]), total["tokens"] / total["pieces"]
    # A token that only one piece holds leads to no other.
    shared = docs.sparkSession.sparkContext.broadcast((idf, np.where(counts > 1, idf, 0)))

    def describe(batch: pa.RecordBatch) -> dict[str, list]:
        topics = [topic(np.frombuffer(ids.as_buffer(), "<u4"), shared.value[1]) for ids in batch["ids"]]
        return {name: batch[name] for name in batch.schema.names} | {"topic": topics}

    def place(shard: list[tuple], first: int) -> pa.RecordBatch:
        own = [np.frombuffer(ids, "<u4") for _, _, _, ids in shard]
        rows = [
            (shard[p][0], shard[p][1] + start, length, own[p][start : start + length].tobytes(), shard[p][2], first + seq, at)
            for p, start, length, seq, at in pack_shard(own, window, shared.value[0], mean)
        ]
        return pa.RecordBatch.from_pydict(dict(zip(packed.names, map(list, zip(*rows)), strict=True)), schema=packed)

    def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens, following = [], 0, None
        for batch in batches:
            if following is None and batch.num_rows:
                following = batch["part"][0].as_py() << 32
            for row in zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "doc_tokens", "ids")), strict=True):
                if len(shard) == 2 * SHARD_PIECES or tokens + len(row[3]) // 4 > 2 * SHARD_TOKENS:
                    done = place(shard, following)
                    following = done["sequence_id"][-1].as_py() + 1
                    yield done
                    shard, tokens = [], 0
                shard.append(row)
                tokens += len(row[3]) // 4
        if shard:
            yield place(shard, following)

    packed = corpus.arrow_schema(PACKED)
    parts = 1 + total["pieces"] // SHARD_PIECES + total["tokens"] // SHARD_TOKENS
    # In a full order, so that a repeated task packs the same way.
    order = ["topic", "doc_id", "start", "ids"]
    dealt = corpus.map_batches(pieces, describe, f"{PIECE}, topic binary").repartitionByRange(parts, *order[:3]).sortWithinPartitions(*order)
    return dealt.select("doc_id", "start", "doc_tokens", "ids", F.spark_partition_id().alias("part")).mapInArrow(place_all, PACKED)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(corpus.table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
