import numpy as np

from wicketline.llm import url_filter


def judged(spark, urls, rules=url_filter.RULES):
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame(rules, "key string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(frame, listed).collect()}


def expected(url, rules=url_filter.RULES):
    """Tries every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for key, verdict in rules:
        name, slash, start = key.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append((len(key), key, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    urls = ["http://a.example.com/en/1?x", "https://WWW.Example.com/en/", "http://example.com/en", "http://example.com",
            "http://notexample.com/en/2", "http://x.net/es/#a", "http://x.net/de/", "http://org/es/", "no url", None, "",
            "a://b://c.net/fr/", "http://com/", "http:///en/", "http://net/fr/" + "x" * 5000, "http://m.\u00c9.com/en/"]
    assert judged(spark, urls * 2) == {i: expected(u) for i, u in enumerate(urls * 2)}
    assert judged(spark, []) == {}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).selectExpr("cast(id as string) key")
    listed = spark.range(0, 30_000, 7).selectExpr("cast(id as string) key").union(spark.sql("select 'elsewhere'"))
    cascade = url_filter.build(universe, listed)
    assert len(cascade.levels) > 1
    keys = universe.select("key", *url_filter.key_hashes(universe["key"])).toPandas()
    found = cascade.has(keys["first"].to_numpy(), keys["second"].to_numpy())
    assert np.array_equal(found, keys["key"].astype(int) % 7 == 0)


def test_without_rules(spark):
    assert judged(spark, ["http://a.com/"], rules=[]) == {0: ("a.com", "/", None, "allow")}
