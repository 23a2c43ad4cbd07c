import numpy as np

from wicketline.llm import language

# Invented words of two made-up languages.
SYLLABLES = {"xa": ["ka", "ro", "mi", "ta"], "xb": ["üb", "sch", "ein", "ung"]}


def invented(random, lang, words):
    return " ".join("".join(random.choice(SYLLABLES[lang], random.integers(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_texts_without_letters(spark):
    random = np.random.default_rng(5)
    rows = [(i, invented(random, lang, int(random.integers(5, 80))), lang) for i, lang in enumerate(["xa", "xb"] * 120)]
    odd = [(1000, None, "xa"), (1001, "", "xa"), (1002, "123 ... 456", "xb"), (1003, invented(random, "xb", 20_000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    network = language.train(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, network).collect()}
    held = {r.doc_id for r in docs.filter(language.held_out(docs["doc_id"])).collect()}
    tested = [found[i][0] == lang for i, _, lang in rows if i in held]
    assert len(tested) > 20 and np.mean(tested) > 0.95
    assert [found[i][0] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xb"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_gradients_match_differences():
    random = np.random.default_rng(1)
    network = language.Network.new(["a", "b", "c"], units=3)
    for parameter in network.parameters():
        parameter += random.standard_normal(parameter.shape).astype(np.float32) * 0.1
    segments = random.integers(97, 101, (4, 6)).astype(np.uint8)
    segments[2, 4:] = 0
    labels = np.array([0, 1, 2, 1])

    def loss():
        found = network.probabilities(network.states(segments))
        own = np.log(found[:, np.arange(4), labels]) * (segments.T > 0)
        return -own.sum() / (segments > 0).sum()

    for parameter, slope in zip(network.parameters(), network.gradients(segments, labels), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = parameter[at]
        parameter[at] = kept + 1e-2
        above = loss()
        parameter[at] = kept - 1e-2
        below = loss()
        parameter[at] = kept
        assert abs((above - below) / 2e-2 - slope[at]) < 2e-3


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert language.train(docs) is None
    assert language.identify(docs, None).first().lang_pred == "und"
    assert language.identify(docs.limit(0), None).collect() == []
