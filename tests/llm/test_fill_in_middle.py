"""Fill-in-the-middle against a version that splits each text with a regular expression. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tripmill.llm.fill_in_middle import restored, with_fill_in_middle


def by_hand(doc_id, text, fim_percent, spm_percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= fim_percent:
        return len(units), "plain", None, None, text, text
    spm = h4 % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_all_forms_equal_a_plain_version(spark):
    rng = random.Random(4)
    parts = ["a", "word ", "\n", "\n\n", "é", "日本", "😀", "<", "P>", "<S", "\x8a", "\r", " ", "<M>"]
    texts = ["".join(rng.choices(parts, [6, 6, 6, 2, 3, 3, 3, 1, 0.3, 0.3, 1, 1, 1, 0.1], k=rng.randrange(60))) for _ in range(1500)]
    texts += [None, "", "\n", "no end", "one line\n", "<P>", "x" * 30_000 + "\n" + "日\n" * 9000, "<\n" * 40]
    rows = [(i if i % 50 else None, t, "old", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, form string, output int")
    for fim, spm in ((100, 50), (60, 0)):
        made = with_fill_in_middle(docs, fim_percent=fim, spm_percent=spm)
        assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
        got = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
        assert len(got) == len(rows) + 1
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == by_hand(r.doc_id, r.text, fim, spm)


def test_no_texts_at_all(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert [(r.n, r.form, r.output) for r in with_fill_in_middle(docs).collect()] == [(0, "plain", "")] * 2
    assert with_fill_in_middle(docs.where("false")).count() == 0
