"""Removing passages that stand more than once in a corpus, byte by byte.

Every byte inside a string of ``length`` bytes that also starts anywhere else goes. Sorting all
suffixes of a large corpus is out of reach, so places are chosen by content: in every window of
``length`` bytes, the start of the 32-byte string with the least hash. Equal windows choose equal
places, and about one byte in 180 is chosen.

* Places whose whole surroundings stand elsewhere too are settled by counting hashes.
* Others share at least a part of fixed size around the place with another one. Those that have the
  same part form a group; what precedes and follows it is sorted as suffixes to find how far the
  matches reach.
* A group too large for one task is divided: a window lies either more before or more after the
  common part, and in each case the common part is longer. With the whole window in common, counting
  is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus, suffixes

by_value(__name__)
by_value(corpus.__name__)

LENGTH = 400
GRAM = 32
#: Rows of a group that one task sorts.
GROUP = 2_000


def places(text: np.ndarray, length: int) -> np.ndarray:
    """The chosen places of a text given as bytes."""
    if len(text) < length:
        return np.empty(0, np.int64)
    hashes, factor = text.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2, 4, 8, 16):
        hashes = hashes[:-step] * factor + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
    # The position in the low bits makes the first of equal hashes the least.
    keys = (hashes >> np.uint64(31) << np.uint64(31)) | np.arange(len(hashes), dtype=np.uint64)
    width = length - GRAM + 1
    blocks = np.pad(keys, (0, -len(keys) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(text) - length + 1
    least = np.minimum(to_right[:starts], from_left[width - 1 : width - 1 + starts])
    return np.unique(least & np.uint64(2**31 - 1)).astype(np.int64)


def union(spans: np.ndarray) -> np.ndarray:
    """Spans ``(start, stop)`` merged where they overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack([spans[first, 0], reach[np.append(first[1:] - 1, len(spans) - 1)]])


def reach(group: pa.Table, length: int) -> Iterator[tuple[int, int, int]]:
    """``doc, start, stop`` of what is repeated around the common part of a group's rows."""
    docs, starts, stops, alone = (group[c].to_pylist() for c in ("doc", "start", "stop", "alone"))
    need = length - (stops[0] - starts[0])
    found: dict[int, set[tuple[int, int]]] = {}
    for x, y, before, after in suffixes.matches(group["back"].to_pylist(), group["forth"].to_pylist()):
        if before + after >= need:
            for row in (x, y):
                if alone[row]:
                    found.setdefault(row, set()).add((before, after))
    for row, sizes in found.items():
        spans = np.array([(starts[row] - before, stops[row] + after) for before, after in sizes])
        for start, stop in union(spans).tolist():
            yield docs[row], start, stop


PLACE = "doc bigint, place bigint, size bigint, whole binary, sides array<struct<key:bigint,start:bigint,stop:bigint>>"
ROW = "key bigint, doc bigint, start bigint, stop bigint, alone boolean, back binary, forth binary"
SPAN = "doc bigint, start bigint, stop bigint"


def repeated(texts: DataFrame, length: int) -> DataFrame:
    """``doc, start, stop`` of repeated bytes in ``texts(doc, text)``; spans may overlap."""
    part = (length + GRAM) // 2
    row_schema, span_schema = corpus.arrow_schema(ROW), corpus.arrow_schema(SPAN)

    def choose(batch: pa.RecordBatch) -> dict[str, list]:
        rows = []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
            raw = text.as_py().encode("utf-8", "replace")
            for at in places(np.frombuffer(raw, np.uint8), length).tolist():
                start, stop = max(0, at - length + GRAM), min(len(raw), at + length)
                whole = xxhash.xxh3_128_digest(raw[start:stop] + b"%d" % (at - start))
                # A window holds either so much before the chosen string or so much after it.
                sides = [(at + GRAM - part, at + GRAM), (at, at + part)]
                rows.append((doc, at, len(raw), whole, [
                    {"key": xxhash.xxh3_64_intdigest(raw[a:b], side) - 2**63, "start": a, "stop": b}
                    for side, (a, b) in enumerate(sides) if a >= 0 and b <= len(raw)
                ]))
        return dict(zip(("doc", "place", "size", "whole", "sides"), map(list, zip(*rows)) if rows else [[]] * 5, strict=True))

    chosen = corpus.saved(corpus.map_batches(texts, choose, PLACE), "substrings")
    kinds = corpus.saved(
        chosen.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("first")), "substrings"
    )
    settled = chosen.join(kinds.filter("n > 1").select("whole"), "whole").select(
        "doc", F.greatest(F.col("place") - length + GRAM, F.lit(0)).alias("start"),
        F.least(F.col("place") + length, F.col("size")).alias("stop"),
    )
    # Of equal surroundings, one stands for all.
    sides = chosen.join(kinds, "whole").filter(F.struct("doc", "place") == F.col("first")).select(
        "doc", (F.col("n") == 1).alias("alone"), F.inline("sides"))
    shared = corpus.saved(
        sides.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("alone").alias("open")).filter("n > 1 and open").select("key"),
        "substrings",
    )
    wanted = sides.join(shared, "key").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "stop", "alone")).alias("sides"))

    def surroundings(batch: pa.RecordBatch) -> dict[str, list]:
        rows: dict[str, list] = {name: [] for name in row_schema.names}
        for doc, text, sides in zip(batch["doc"].to_pylist(), batch["text"], batch["sides"], strict=True):
            raw = text.as_py().encode("utf-8", "replace")
            for side in sides.as_py():
                start, stop = side["start"], side["stop"]
                more = length - part
                back, forth = raw[max(0, start - more) : start][::-1], raw[stop : stop + more]
                for name, value in (*side.items(), ("doc", doc), ("back", back), ("forth", forth)):
                    rows[name].append(value)
        return rows

    rows = corpus.saved(corpus.map_batches(texts.join(wanted, "doc"), surroundings, ROW), "substrings")
    spans = settled

    def sort(group: pa.Table) -> pa.Table:
        found = list(reach(group, length))
        return pa.table([[row[i] for row in found] for i in range(3)], schema=span_schema)

    more = length - part
    while True:
        sizes = corpus.saved(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "substrings")
        if not more:
            # The common part is a whole window.
            return spans.unionByName(rows.join(sizes, "key").filter("alone").select("doc", "start", "stop"))
        small = rows.join(sizes.filter(F.col("n") <= GROUP).select("key"), "key")
        spans = spans.unionByName(corpus.saved(small.groupBy("key").applyInArrow(sort, SPAN), "substrings"))
        large = sizes.filter(F.col("n") > GROUP).select("key")
        if large.isEmpty():
            return spans
        half = (more + 1) // 2
        rest, large = more - half, rows.join(large, "key")
        # Rows with the same bytes all around settle each other, and one of them goes on for all.
        same = ["key", "back", "forth"]
        kinds = corpus.saved(large.groupBy(*same).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "stop", "alone")).alias("first")), "substrings")
        spans = spans.unionByName(corpus.saved(
            large.filter("alone").join(kinds.filter("n > 1").select(same), same).select(
                "doc", (F.col("start") - F.length("back")).alias("start"), (F.col("stop") + F.length("forth")).alias("stop")),
            "substrings",
        ))
        large = kinds.select(*same, "first.*", "n").withColumn("alone", F.col("alone") & (F.col("n") == 1))
        before, after = F.substring("back", 1, half), F.substring("forth", 1, half)
        rows = corpus.saved(
            large.filter(F.length("back") >= half).select(
                F.xxhash64("key", before, F.lit(0)).alias("key"), "doc", (F.col("start") - half).alias("start"), "stop", "alone",
                F.substring("back", half + 1, rest).alias("back"), F.substring("forth", 1, rest).alias("forth"),
            ).unionByName(large.filter(F.length("forth") >= half).select(
                F.xxhash64("key", after, F.lit(1)).alias("key"), "doc", "start", (F.col("stop") + half).alias("stop"), "alone",
                F.substring("back", 1, rest).alias("back"), F.substring("forth", half + 1, rest).alias("forth"),
            )),
            "substrings",
        )
        more = rest


KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that repeated strings of ``length`` bytes cover.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and the remaining bytes as ``kept``, which may cut
    a character. Matches are judged on the input and never cross documents. A null text counts as
    empty; repeated rows are repeats of each other and lose all that is long enough.
    """
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated(texts.select("doc", "text"), length).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        sizes, removed, counts, kept = [], [], [], []
        for text, own in zip(batch["text"], batch["spans"], strict=True):
            raw, at, parts = text.as_py().encode("utf-8", "replace"), 0, []
            merged = union(np.array([(s["start"], s["stop"]) for s in own.as_py()])).tolist() if own.is_valid else []
            for start, stop in merged:
                parts.append(raw[at:start])
                at = stop
            kept.append(b"".join([*parts, raw[at:]]))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            counts.append(len(merged))
        return {"doc_id": batch["doc_id"], "n_bytes": sizes, "n_removed": removed, "n_spans": counts, "kept": kept}

    return corpus.map_batches(texts.join(spans, "doc", "left").select("doc_id", "text", "spans"), cut, KEPT)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of every document."""
    return remove_repeats(corpus.table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
