import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wicketline.llm import chat_format

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PIECES = st.lists(st.sampled_from(["<", "\\", "s>", "/", "[", "INST]", "ROLE]", "TEXT]", " ", "\n", "a", "é", "</s>", "[INST] "]), max_size=9).map("".join)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=5))
def test_any_text_survives_and_is_located(turns):
    whole, spans, learn, rewritten = chat_format.located(turns, chat_format.render)
    assert chat_format.read(whole) == turns and rewritten == 0
    assert [chat_format.read(whole[a:b]) for a, b in spans] == [[turn] for turn in turns]
    assert [chat_format.plain(whole[a:b]) for a, b in learn] == [text for role, text in turns if role == "assistant"]


def expected(turns):
    """The digests of a conversation, from its turns alone."""
    said = "".join(text for role, text in turns if role == "assistant")
    everything = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(everything.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()


def test_conversations_read_back(spark):
    # Made-up turns: short and long conversations, missing values, texts made of marks and repeated rows.
    random = np.random.default_rng(1)
    rows = [(c, t, ["user", "assistant"][t % 2], f"turn {t} </s>" * int(random.integers(0, 4))) for c in range(30) for t in range(int(random.integers(1, 9)))]
    rows += [(100, t, "assistant", f"{t} [/INST]") for t in range(300)]
    rows += [(101, 5, "user", "same")] * 150
    rows += [(102, None, None, None), (102, 0, "tool", None), (102, 1, "assistant", None), (None, 0, "user", "nobody's")]
    shuffled = [rows[i] for i in random.permutation(len(rows))]
    table = spark.createDataFrame([(*row, 1) for row in shuffled], SCHEMA + ", part int").repartition(5)
    found = {row.conv_id: row for row in chat_format.read_back(chat_format.formatted(table)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv, row in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        assert tuple(row)[1:5] == expected([(role or "", text or "") for *_, role, text in own])
        assert row.formatted_chars > row.loss_chars


def test_templates_that_rewrite_history_are_noticed(spark):
    def forgetful(turns):
        return "".join(f"{role}: {text if i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))

    table = spark.createDataFrame([(1, 0, "user", "one"), (1, 1, "assistant", "two"), (1, 2, "user", "three"), (2, 0, "user", "x")], SCHEMA)
    found = {row.conv_id: row for row in chat_format.formatted(table, forgetful).collect()}
    assert (found[1].rewritten, found[1].starts, found[1].loss_starts) == (2, [], [])
    assert (found[2].rewritten, found[2].starts, found[2].ends) == (0, [0], [8])


def test_empty_table(spark):
    assert chat_format.read_back(chat_format.formatted(spark.createDataFrame([], SCHEMA))).collect() == []
