"""Chat snapshots, URL rules and source mixes next to plain versions that try everything. All rows are made up for these tests."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tripmill.llm import byte_bpe, chat, mixing, url_rules, vector_search


def test_snapshots_equal_a_comparison_of_all_conversations(spark):
    rng = random.Random(8)
    said = [("user", "hi"), ("assistant", "hi"), ("user", None), (None, "more"), ("user", "x" * 50_000)]
    logs = {}
    for i in range(400):
        # Most logs go on from an earlier one or repeat its beginning.
        earlier = logs[rng.randrange(i)] if i and rng.random() < 0.8 else []
        logs[i] = earlier[: rng.randint(1, 6)] + [rng.choice(said) for _ in range(rng.randint(0 if earlier else 1, 2))]
    rows = [(i, 2 * n, *turn) for i, turns in logs.items() for n, turn in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:90], "conv_id long, turn int, role string, text string").withColumn("turns", F.lit("old")).repartition(5)
    got = {r.conv_id: (r.snapshots, tuple((t.role, t.text) for t in r.turns)) for r in chat.maximal_conversations(table).collect()}

    whole = {i: tuple((role or "user", text or "") for role, text in turns) for i, turns in logs.items()}
    texts = set(whole.values())
    want = {}
    for i, turns in whole.items():
        longer = any(len(other) > len(turns) and other[: len(turns)] == turns for other in texts)
        if not longer and all(whole[j] != turns for j in range(i)):
            want[i] = (sum(other == turns for other in whole.values()), turns)
    assert got == want


def test_rules_found_by_tokens_are_those_found_by_trying_all(spark):
    sites = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/ca", "block")]
    rules = [*(url_rules.site_rule(*site) for site in sites), *url_rules.JUNK_PATTERNS]
    hosts = "example.com www.example.com a.WWW.example.com notexample.com example.com.org x.net net x-net casino.org my-bets.io adult-education.org adult-x.org link-farm.de pills.net a.b.ads.example.org".split()
    paths = ["", "/", "/en/", "/en", "/EN/x", "/es/", "/es/casino", "/fr/cats", "/fr/", "/login", "/a/login.php", "/shop/cart/", "/a//b.com/en/", "/" + "long-" * 9000 + "xxx"]
    urls = [f"https://{host}{path}{rest}" for host, path, rest in product(hosts, paths, ("", "?q=/en/casino"))] + ["", "no url", "://", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string").repartition(4)
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        assert (r.host, r.path) == (host, path)
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in sites if f".{host}".endswith(f".{h}") and path.startswith(p)]
        if fits:
            assert (r.by_site, r.rule, r.verdict) == (True, *max(fits)[1:])
        else:
            junk = [(len(rule.name), rule.name) for rule in url_rules.JUNK_PATTERNS if re.search(rule.pattern, host + path)]
            assert (r.by_site, r.rule, r.verdict) == ((False, max(junk)[1], "block") if junk else (False, None, "allow"))


def test_mix_equals_one_sorted_list_for_each_source(spark):
    docs = spark.range(5000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then 'rare' when id % 7 = 2 then null else concat('s', id % 4) end source",
        "if(id % 11 = 0, null, concat(repeat('w ', int(id * 7 % 60)), repeat('# ', int(id % 9)))) text",
    )
    seed = 3
    got = {r.doc_id: r for r in mixing.with_mix(docs, mixing.word_count(), mixing.text_quality(), keep=["doc_id", "source"], seed=seed).collect()}
    assert len(got) == 5000

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 1) / float(1 << 53)
    keyed = docs.select("doc_id", "source", mixing.word_count().alias("size"), (-F.log(draw) / mixing.text_quality()).alias("key")).collect()
    sizes = {}
    for r in keyed:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets, rest, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        for s in full or free:
            targets[s] = 3 * sizes[s] if full else share[s]
            rest -= targets[s]
        free = free - full if full else set()
    for name in names:
        epochs, used = int(targets[name] / sizes[name] + 1e-9), 0
        for r in sorted((r for r in keyed if r.source == name), key=lambda r: r.key):
            used += r.size
            more = used - r.size / 2 <= targets[name] - epochs * sizes[name]
            assert got[r.doc_id].target == pytest.approx(targets[name])
            assert got[r.doc_id].taken == (epochs + more) * r.size, (name, r)


def test_a_mix_leaves_texts_where_they_are(spark, capsys):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "word " * i) for i in range(90)], "doc_id long, source string, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixing.with_mix(docs, mixing.word_count(), mixing.text_quality(), keep=["doc_id", "text"]).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    nodes = capsys.readouterr().out.split("\n\n")
    # Only the texts among which a source's budget ends are put in order.
    assert sum(") Exchange\n" in node and "text#" in node for node in nodes) == 1


def test_columns_with_the_names_of_results(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7), (2, None, "y", 8)], "doc_id long, text string, Token_IDs string, decoded int")
    rows = {r.doc_id: r for r in byte_bpe.with_byte_bpe(docs).collect()}
    assert bytes(rows[1].decoded) == b"a b" and len(rows[1]) == 4 and bytes(rows[2].decoded) == b""

    vectors = [(1, [1, 2], 9), (2, [3, 1], 9), (2, [3, 1], 9), (3, [0, 1], 9)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>, score long").withColumns({"rank": F.lit(5), "query_id": F.lit(5)})
    found = vector_search.top_k(table, table.where("vec_id = 1"), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 5), (1, 2, 2, 5), (1, 3, 3, 2)]
