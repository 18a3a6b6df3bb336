"""Fill-in-middle examples, fingerprints and the comparison of sources."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from receivables.llm import divergence, jobs
from receivables.llm.fill_middle import fill_in_middle, restored
from receivables.llm.fingerprints import fingerprint, likeness

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Texts made up for the tests, with blanks at odd places, letters of several bytes and markers.
ODD_TEXTS = [None, "", " ", "\n\n", "one", " one", "one ", "a b", "é ü ñ  ", "日本 語\t語 ", " x y z", "has <S> in it", "ends with <",
             "<P", "x " * 5000, "long" * 3000, "a\x00b c", "same words", "same words"]


def made_up_texts(count: int) -> list[str]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnop é日\n", k=draw.randint(1, 9))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(0, 400))) for _ in range(count)]


def cut_by_hand(doc_id: int, text: str) -> tuple:
    """The expected row, worked out unit by unit."""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_cut_like_by_hand_and_restored(frame):
    texts = ODD_TEXTS * 3 + made_up_texts(60)
    docs = frame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, form int")
    out = fill_in_middle(docs)
    rows = out.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(cut_by_hand(i, t or "") for i, t in enumerate(texts))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.restored == (texts[r.doc_id] or "") for r in rows)


def test_middles_of_an_empty_table_and_without_doc_id(frame):
    assert fill_in_middle(frame([], "doc_id long, text string")).collect() == []
    out = fill_in_middle(frame([(None, "one two three")] * 2, "doc_id long, text string")).distinct().collect()
    assert len(out) == 1 and out[0].doc_id is None and out[0].n_units == 3


def test_equal_texts_have_equal_fingerprints_and_others_do_not(frame):
    texts = ODD_TEXTS + ODD_TEXTS[::-1] + made_up_texts(80)
    rows = frame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("f")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text or "", r.f) == r.f
    assert len(set(by_text.values())) == len(by_text)


def test_likeness_follows_edits(frame):
    texts = [t for t in made_up_texts(60) if len(t) > 300]
    rows = []
    for text, other in zip(texts, texts[1:]):
        quarter = len(text) // 4
        rows += [("same", text, text), ("other", text, other), ("end replaced", text, text[:-quarter] + other[:quarter]),
                 ("begins later", text, "some new words " + text)]
    got = (frame(rows, "kind string, a string, b string")
           .select("kind", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x"))
           .groupBy("kind").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.avg("x").alias("mean")).collect())
    found = {r.kind: r for r in got}
    assert found["same"].low == 1.0 and found["other"].high < 0.2
    assert 0.5 < found["end replaced"].low and found["end replaced"].high < 0.85
    assert found["begins later"].mean > 0.8


def test_likeness_of_missing_and_empty_fingerprints(frame):
    rows = frame([(None, "a"), ("", ""), ("", "a")], "a string, b string")
    got = rows.select("a", "b", likeness(F.when(F.col("a").isNotNull(), fingerprint(F.col("a"))), fingerprint(F.col("b"))).alias("x"))
    assert {(r.a, r.b): r.x for r in got.collect()} == {(None, "a"): None, ("", ""): 1.0, ("", "a"): 0.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_divergence_matches_its_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{folder}/documents.parquet')")
    want = duck_rows(con, Path(divergence.__file__).with_name("source_divergence.sql").read_text())
    got = spark_rows(jobs.divergent_sources(spark, f"{data_dir}/{folder}"))
    assert got == want, diff(got, want)


def test_source_divergence_of_few_or_no_documents(frame):
    schema = "doc_id long, text string, lang string, source string, term int"
    assert divergence.source_divergence(frame([], schema)).collect() == []
    # No term is in enough documents: sources are still compared, all alike.
    rows = frame([(1, "a b", "en", "s1", 0), (2, None, "en", None, 0), (3, "x", None, "s1", 0)], schema)
    assert spark_rows(divergence.source_divergence(rows)) == Counter({("en", "s1", "pair", "", 0, 1): 1, ("en", "", "pair", "s1", 0, 1): 1})
    # Two documents are enough here; equal values are ranked by their terms.
    rows = frame([(1, "b a x", "en", "s1", 0), (2, "A B. x", "en", "s1", 0), (3, "x x x x", "en", "s2", 0)], schema)
    got = divergence.source_divergence(rows, least_documents=2).where("part = 'term' AND source = 's1'").orderBy("rank")
    assert [r.item for r in got.collect()] == ["a", "b"]
