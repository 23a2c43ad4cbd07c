import os

import numpy as np
from tokenizers import Tokenizer

from wicketline.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_every_id_lies_in_one_piece_without_gaps(spark):
    words = ["River", "bank,", "the", "and", "it's", "caf\u00e9", "\u4f60\u597d", "x1y2", "...", "na\u00efve."]
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(words, n)) for n in (5, 40, 400, 3000, 9000, 60, 7, 900)]
    texts += [None, "", " \n ", "a\x1cb \x1f", "tab\tand\u00a0space \u0130stanbul", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.pack(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    for doc, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.doc_tokens == len(ids) and r.length * 4 == len(r.ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own).bit_count() == 1 and sum(r.length for r in own) <= packing.WINDOW


def test_neighbours_share_rare_tokens():
    pieces = [np.array(p, np.uint32) for p in ([1, 2, 3, 50], [1, 2, 3, 60], [1, 3, 4, 50], [1, 2, 4, 70])]
    assert packing.Index(pieces).neighbours(0)[:2].tolist() == [0, 2]


def test_related_documents_meet_among_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 24)
    random = np.random.default_rng(5)
    vocabulary = sorted(Tokenizer.from_file(PATH).get_vocab())
    words = random.permutation([t[:-4] for t in vocabulary if t.endswith("</w>") and t[:-4].isalpha() and t.isascii()])
    topics, others = words[:400].reshape(40, 10), words[400:4400]
    texts = [" ".join(random.permutation([*random.choice(topics[i % 40], 40), *random.choice(others, 60)])) for i in range(480)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sequences = {}
    for row in packing.pack(docs, PATH, window=512).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.doc_id % 40))
    # Without regard to topics, one neighbour in forty would be of the same.
    pairs = [(a[1], b[1]) for own in map(sorted, sequences.values()) for a, b in zip(own, own[1:])]
    assert sum(a == b for a, b in pairs) > 0.5 * len(pairs)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), PATH).collect() == []
