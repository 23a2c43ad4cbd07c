"""Personal data in texts: fixed patterns, and identifiers found by bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers are found by fixed patterns. They
are the seeds of a bootstrapping search for identifiers that no pattern describes, such as
account names and keys. What stands before and after a seed (a word or a ``name=``) is a lexical
context. Contexts and the identifier-like words they surround form a graph over the corpus, and
both are scored by each other in turns: a context is as good as the words it is seen with, and a
word as good as the contexts that it is seen in. Words in contexts of high confidence are then
personal data too, wherever they stand in such a context.

Everything is built-in column functions and joins; no text ever leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm import corpus

KINDS = ("email", "ip", "card", "phone")
#: Takes the place of single separators inside card numbers, so that a number is one run of characters.
#: It is no character of any text; should one hold it, it becomes a replacement character first.
JOINT = "\uffff"
#: Each starts only at the beginning of a run of its characters, or where the last match ended.
#: That finds what the plain pattern finds, without trying every place of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{JOINT}]+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A word that may identify somebody holds a digit or @ and has so many characters.
CANDIDATE, CANDIDATE_CHARS = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", (6, 200)
#: What a name before a value looks like inside a word, as in ``user=ab12``.
NAME = r"^([A-Za-z_]{2,40}[=:])"
#: Turns of scoring; how many different words a context needs; the least confidence of a context.
TURNS, SUPPORT, CONFIDENCE = 3, 5, 0.8

SPANS = "array<struct<kind:string,start:int,stop:int>>"
PLACED = "array<struct<after:int,start:int,stop:int,kind:string>>"
MATCHES = "array<struct<match:string,before:string,start:int,stop:int>>"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - place, F.lit(1))) - 48
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column, found: str, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` finds in an array of items, going through them with a place ``at`` in the text.

    ``step`` takes a state of ``at`` and ``found``, an array of type ``found``, and an item. The results come in blocks.
    Adding to an array copies it, so one array for a text with very many items would take time by their square.
    """
    empty = F.array().cast(found)

    def through(items: Column) -> Column:
        most = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(50))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found}>").alias("blocks"))
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), most), start,
            lambda done, first: F.aggregate(
                F.slice(items, first, most), F.struct(done["at"].alias("at"), empty.alias("found")), step,
                lambda block: F.struct(block["at"].alias("at"), F.concat(done["blocks"], F.array(block["found"])).alias("blocks"))),
            lambda done: done["blocks"])

    return bound(items, through)


def matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points and the last characters before each."""
    def with_gaps(found: Column) -> Column:
        # What lies between matches: one part more than there are matches, in the same order.
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        stop = begin + F.char_length(pair["match"])
        one = F.struct(pair["match"].alias("match"), F.right(pair["gap"], F.lit(60)).alias("before"),
                       begin.alias("start"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    return F.flatten(in_blocks(bound(found, with_gaps), MATCHES, step))


def base_spans(text: Column, kind: str) -> Column:
    """The valid matches of one fixed pattern; an empty array without any."""
    likely = text.rlike(r"[0-9][ -]?[0-9]" if kind == "card" else PATTERNS[kind])
    if kind == "card":
        text = F.regexp_replace(F.replace(text, F.lit(JOINT), F.lit("\ufffd")), "(?<=[0-9])[ -](?=[0-9])", JOINT)
    good = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["match"]))
    places = F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return F.when(likely, places).otherwise(F.array().cast(SPANS))


def joined(found: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def contexts(words: DataFrame) -> DataFrame:
    """Contexts of high confidence, from ``words(context, word, seed)``.

    Each turn gives a context the mean score of its different words and each word that is no seed
    the mean of its contexts.
    """
    edges = corpus.saved(words.groupBy("context", "word").agg(F.max("seed").alias("seed")), "private_data")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(TURNS):
        found = scored.groupBy("context").agg(F.avg("score").alias("confidence"), F.count(F.lit(1)).alias("words"))
        if turn < TURNS - 1:
            means = edges.join(found, "context").groupBy("word").agg(F.avg("confidence").alias("mean"))
            scored = edges.join(means, "word").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")))
    return found.filter((F.col("confidence") >= CONFIDENCE) & (F.col("words") >= SUPPORT)).select("context")


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans of the fixed patterns and the ``added`` ones of kind ``id``.

    A null text counts as empty and has no spans. Repeated rows are each searched for themselves;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.col("text")
    low, high = CANDIDATE_CHARS
    # The row number is fixed by writing it, so that the join below matches rows, not ids that may repeat.
    rows = corpus.saved(
        docs.select("doc_id", corpus.text_or_empty().alias("text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.concat(*[base_spans(text, kind) for kind in KINDS]).alias("base"),
            F.when(text.rlike("[0-9@]"), F.filter(
                matches(text, CANDIDATE), lambda m: F.char_length(m["match"]).between(low, high)
            )).alias("candidates"),
        ),
        "private_data",
    )
    candidates = rows.select("row", "base", F.explode("candidates").alias("c")).select(
        "row", "c.start", "c.stop", F.col("c.match").alias("word"),
        F.exists("base", lambda b: (b["start"] < F.col("c.stop")) & (b["stop"] > F.col("c.start"))).alias("seed"),
        F.explode(F.filter(F.array(
            F.concat(F.lit("after "), F.lower(F.regexp_extract("c.before", r"(\S+)\s*$", 1))),
            F.concat(F.lit("name "), F.lower(F.regexp_extract("c.match", NAME, 1))),
        ), lambda c: ~c.isin("after ", "name "))).alias("context"),
    )
    added = (
        candidates.filter("not seed").join(contexts(candidates), "context", "left_semi")
        .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "stop"))).alias("added"))
    )
    return rows.join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(SPANS)).alias("added")
    )


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        one = F.struct(state["at"].alias("after"), span["start"].alias("start"), span["stop"].alias("stop"), span["kind"].alias("kind"))
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["stop"].alias("at"), F.concat(state["found"], F.array(one)).alias("found")))

    def replaced(block: Column) -> Column:
        # Places are counted from the start of a text, so each block is cut out once and its spans within it.
        begin = F.element_at(block, 1)["after"]
        return bound(F.substr(text, begin + 1, F.element_at(block, -1)["stop"] - begin), lambda part: F.array_join(F.transform(
            block, lambda s: F.concat(F.substr(part, s["after"] - begin + 1, s["start"] - s["after"]), F.lit("<"), s["kind"], F.lit(">"))), ""))

    def whole(blocks: Column) -> Column:
        last = F.element_at(F.element_at(blocks, -1), -1)["stop"]
        return F.concat(F.array_join(F.transform(blocks, replaced), ""), F.substr(text, last + 1, F.length(text)))

    kept = F.filter(in_blocks(ordered, PLACED, step), lambda block: F.size(block) > 0)
    return F.when(F.size(found) > 0, bound(kept, whole)).otherwise(text)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    counts = [F.size(F.filter("base", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find(corpus.table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"),
    )
