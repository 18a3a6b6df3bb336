"""Operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from receivables.llm import archives, components, decontamination, language, near_duplicates, packing, quality, repair, token_files, toxicity, url_filter
from receivables.llm.chat import speaker_views
from receivables.llm.tokens import tokenizer_file
from receivables.llm.words import slices

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r st lm p x tion é ß ñ".split()]
DOCS = "doc_id long, text string, block int, n int, quality int"


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents():
    """Prose, near and exact copies, repeated rows, nulls, blanks, odd marks and one very long text."""
    rng = random.Random(3)
    base = [text(rng, 60) for _ in range(12)]
    out = list(base) + base[:3] + [None, "", " \n\t ", "One", "ONE", "<|endoftext|> it's 12,5 ... naïve Ünï\x00\x1f日本語!", "x" * 5000, text(rng, 30_000)]
    for b in base[:6]:
        for changes in (1, 3, 6, 9):
            words = b.split()
            for k in rng.sample(range(60), changes):
                words[k] = rng.choice(WORDS)
            out.append(" ".join(words))
    rows = [(i * 7 % 101, t, 1, 2, 3) for i, t in enumerate(out)]
    return rows + [rows[0], rows[0], (None, base[0], 1, 2, 3), (None, text(rng, 40), 1, 2, 3)]


def lower(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(frame, size):
    rows = [r for r in documents() if r[0] is not None]
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(frame(rows, DOCS), size).collect()
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id) for r in found)


def test_one_document_of_each_group_stays(frame):
    rows = documents()
    kept = near_duplicates.without_near_duplicates(frame(rows, DOCS), 2).collect()
    assert kept[0].__fields__ == ["doc_id", "text", "block", "n", "quality"]
    assert len(kept) == len({(r.doc_id, r.text) for r in kept}) < len(rows)
    assert sum(r.doc_id is None for r in kept) == 1  # the copy goes, the text of its own stays
    assert near_duplicates.without_near_duplicates(frame([], DOCS)).count() == 0
    renamed = near_duplicates.without_near_duplicates(frame(rows, DOCS).withColumnsRenamed({"block": "Kept_Text", "n": "kept_id"}), 2)
    assert {tuple(r)[2:4] for r in renamed.collect()} == {(1, 2)}


def plans_stored(monkeypatch, module):
    """The plans of all tables that the module writes from now on."""
    plans, write = [], module.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(module, "stored", noted)
    return plans


def test_near_duplicates_broadcast_no_side_that_grows(frame, monkeypatch):
    plans = plans_stored(monkeypatch, near_duplicates)
    near_duplicates.near_duplicates(frame(documents(), DOCS), 2).count()
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_large_clusters_are_compared_in_blocks(frame, monkeypatch):
    rng = random.Random(5)
    words, rows = text(rng, 80).split(), []
    for i in range(60):
        words[rng.randrange(80)] = rng.choice(WORDS)
        rows.append((i, " ".join(words), 0, 0, 0))
    whole = near_duplicates.near_duplicates(frame(rows, DOCS), 2).select("doc_id", "component_id").collect()
    for limit, value in (("BLOCK_CLASSES", 7), ("BLOCK_BYTES", 4000)):
        with monkeypatch.context() as changed:
            changed.setattr(near_duplicates, limit, value)
            assert sorted(near_duplicates.near_duplicates(frame(rows, DOCS), 2).select("doc_id", "component_id").collect()) == sorted(whole)


def test_clusters_of_long_texts_are_compared_in_small_blocks(frame):
    size = 4 << 20
    clusters = frame([(i, 0, size) for i in range(40)] + [(100 + i, 100 + i // 2, size) for i in range(40)], "class long, component long, n_bytes long")
    blocks = {}
    for r in near_duplicates._in_blocks(clusters).collect():
        blocks.setdefault(r[1:], set()).add(r[0])
    assert max(map(len, blocks.values())) * size <= 4 * near_duplicates.BLOCK_BYTES
    met = {(a, b) for held in blocks.values() for a in held for b in held}
    assert all((a, b) in met for a in range(40) for b in range(40)) and all((100 + i, 101 + i) in met for i in range(0, 40, 2))


def test_components_of_a_long_path(frame):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(frame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_components_broadcast_no_edges(frame, monkeypatch):
    plans = plans_stored(monkeypatch, components)
    components.connected_components(frame([(i, i + 1) for i in range(9)], "a long, b long"))
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_benchmark_words_equal_a_plain_search(frame, spark):
    rng = random.Random(9)
    items = [("a", text(rng, 25)), ("b", text(rng, 12)), ("c", "zwei Wörter"), ("d", None), ("e", " .. ")]
    docs = documents() + [(200, f"{text(rng, 9)} {items[0][1].upper()}, {text(rng, 5)}", 0, 0, 0), (201, "x-zwei... wörter y", 0, 0, 0),
                          (202, " ".join(items[0][1].split()[3:14] + items[1][1].split()[:10]), 0, 0, 0), (203, " ".join(items[1][1].split()[:9]), 0, 0, 0)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    def plain(t):
        words, hit, found = split(t), set(), set()
        for name, item in items:
            w = split(item)
            for k in range(max(1, len(w) - 9) if w else 0):
                for p in range(len(words)):
                    if words[p:p + len(w[k:k + 10])] == w[k:k + 10]:
                        hit |= set(range(p, p + len(w[k:k + 10])))
                        found.add(name)
        return len(words), len(hit), sorted(found)

    short = [d for d in docs if len(d[1] or "") < 50_000]
    bench = frame([(i, t, 1) for i, t in items], "item_id string, text string, start int")
    found = decontamination.contamination(frame(short, DOCS), bench).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r.item_ids) for r in found) == sorted((d[0] or -1, *plain(d[1])) for d in short)
    clean = decontamination.without_benchmark(frame(docs, DOCS), bench)
    assert clean.count() == len(docs) - sum(r.n_hit > 0 for r in found) < len(docs) and clean.columns == ["doc_id", "text", "block", "n", "quality"]
    assert decontamination.contamination(frame(short, DOCS), bench.limit(0)).where("n_hit > 0").count() == 0


def test_scattered_terms_match_in_proximity(frame, spark, tmp_path):
    docs = [(1, "red stone and a blue river under green hills", 0, 0, 0), (2, "red " + "far " * 50 + "river", 0, 0, 0)]
    decontamination.write_index(frame(docs, DOCS), str(tmp_path / "index"))
    found = decontamination.search_index(spark, str(tmp_path / "index"), frame([(1, "river red")], "item_id int, text string"), within=6).collect()
    assert [r.exact for r in found] == [False]


def test_near_terms_equal_a_plain_search_and_stay_in_one_text(frame):
    rng = random.Random(12)
    some = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    docs = [(i, some(rng.choice([0, 1, 2, 5, 9, 30])), 0, 0, 0) for i in range(120)] + [(200, "x b", 0, 0, 0), (201, "y", 0, 0, 0), (202, None, 0, 0, 0)]
    items = {"xy": "x y", "bx": "b x", **{f"i{k}": " ".join(rng.sample("abcdefgh", 3)) for k in range(12)}}
    got = decontamination.contamination(frame(docs, DOCS).coalesce(1), frame(list(items.items()), "item_id string, text string"), within=2).collect()
    count = {w: sum((d[1] or "").split().count(w) for d in docs) for w in "abcdefghxy"}

    def expected(t):
        words, exact, near = (t or "").split(), [], []
        for name, item in items.items():
            w = item.split()
            rare = min(w, key=lambda x: (count[x], w.index(x)))
            hit = any(words[p:p + len(w)] == w for p in range(len(words)))
            close = any(words[p] == rare and all(x in words[max(0, p - 2):p + 3] for x in w) for p in range(len(words)))
            exact, near = exact + [name] * hit, near + [name] * (close and not hit)
        return sorted(exact), sorted(near)

    assert {r.doc_id: (r.item_ids, r.near_ids) for r in got} == {d[0]: expected(d[1]) for d in docs}
    assert sum(len(r.near_ids) for r in got) > 50


def test_token_files_and_pieces_hold_the_tokenizers_ids(frame, spark, tmp_path):
    rows = documents()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    token_files.write_token_files(frame(rows, DOCS), str(tmp_path / "tokens"), tokenizer_file())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in found) == sorted((i or -1, len(ids(t)), crc(ids(t))) for i, t, *_ in rows)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found if r.doc_id is not None] == sorted(r[0] for r in rows if r[0] is not None)

    chosen = {r[0]: r[1] for r in rows if r[0] in (rows[3][0], rows[15][0])}
    read = token_files.read_token_ids(spark, str(tmp_path / "tokens"), [*chosen, 9999]).collect()
    assert {r.doc_id: r.ids for r in read} == {i: ids(t) for i, t in chosen.items()}
    assert token_files.read_token_ids(spark, str(tmp_path / "tokens"), []).collect() == []

    pieces = packing.packed_documents(frame(rows, DOCS), tokenizer_file()).collect()
    assert sorted((p.doc_id or -1, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(
        (i or -1, a, len(x[a:a + 4096]), crc(x[a:a + 4096])) for i, t, *_ in rows for x in [ids(t)] for a in range(0, len(x), 4096))
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in by_sequence.values():
        held.sort()
        assert [a for a, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist() and sum(n for _, n in held) <= 4096
    assert len(by_sequence) == -(-sum(p.length for p in pieces) // 4096)


def test_packing_exchanges_until_bins_are_full():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 4097, 3000), np.full(50, 2049), np.ones(9000, int), np.zeros(0, int), rng.integers(1000, 1700, 2000)):
        used = packing.pack_lengths(lengths)
        assert len(used) == len(lengths)
        if len(used):
            filled = np.bincount(used, lengths)
            assert filled.max() <= 4096 and filled.min() > 0
            # No two sequences could be joined.
            assert len(filled) == 1 or np.sort(filled)[:2].sum() > 4096


def test_many_equal_pieces_are_dealt_to_bounded_groups(frame):
    pieces = frame([(1, 700)] * 5000, "doc_id long, length long")
    packed = packing.pack(pieces, group_pieces=500).collect()
    groups = {}
    for r in packed:
        groups.setdefault(r.sequence_id >> 32, []).append(r)
    assert len(packed) == 5000 and max(map(len, groups.values())) < 700


def test_the_search_goes_on_past_many_sequences_that_stay():
    # Over 64 sequences can't be emptied here; later ones still can.
    lengths = np.repeat([1402, 4096, 969, 1713], [78, 57, 87, 66])
    assert len(np.unique(packing.pack_lengths(lengths))) <= 134


def test_grammar_gives_back_any_range():
    rng = np.random.default_rng(2)
    for ids in (rng.integers(2, 9, 5000), np.full(999, 5), np.array([7]), np.zeros(0, int), np.tile([3, 4, 5, 1], 500)):
        grammar = repair.compress(ids, barrier=1)
        assert np.array_equal(repair.decode(grammar), ids)
        for a, b in rng.integers(0, len(ids) + 1, (20, 2)).tolist():
            assert np.array_equal(repair.decode(grammar, min(a, b), max(a, b)), ids[min(a, b):max(a, b)])
    assert len(repair.compress(np.tile([3, 4, 5, 6], 2000), barrier=1).symbols) < 20
    # Rare pairs of a long block are replaced as well.
    grammar = repair.compress(np.concatenate((np.arange(2, 60_000), np.tile([70, 90], 10), np.arange(100, 60_000))), barrier=1)
    assert (70, 90) in map(tuple, grammar.rules.tolist())


def test_records_are_read_back_from_archives(frame, spark, tmp_path):
    long = "é" * 60
    rows = [(5, "http://a.example/1", long), (3, "http://a.example/2%0A\n", long), (9, None, long), (3, "http://a.example/2%0A\n", long), (4, "u", "short"),
            (2, "u", "short"), (1, "v", None), (8, "w", ""), (None, "n", long), (None, "m", "\r\n\r\n" * 40)]
    archived = archives.write_archives(frame([(*r, 1) for r in rows], "page_id long, url string, html string, path int"), str(tmp_path))
    index = archives.read_index(archived)
    found = archives.read_records(index).collect()

    def expected(i, u, h):
        data = (h or "").encode()
        again = h == long and i != 3
        return (i or -1, u or "", "revisit" if again else "response", len(data), hashlib.sha256(data).hexdigest(), 3 if again and i else -1, b"" if again else data)

    want = sorted(expected(*r) for r in rows if r[0])
    assert sorted((r.page_id, r.url, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to or -1, bytes(r.payload or b"")) for r in found if r.page_id) == want
    assert sum(r.page_id is None for r in found) == 2
    assert [r.page_id for r in archives.read_records(index.where("page_id = 4")).collect()] == [4]


def test_zip64_directories_are_parsed(tmp_path):
    import zipfile
    from pyarrow import fs
    path = str(tmp_path / "x.zip")
    with zipfile.ZipFile(path, "w") as z:
        for k in range(70_000):  # more members than the plain end record can count
            z.writestr(f"{k}", b"" if k != 69_999 else b"last")
    with fs.LocalFileSystem().open_input_file(path) as file:
        found = archives.members(file)
        assert len(found) == 70_000 and file.read_at(4, found["69999"].start) == b"last" and found["69999"].stored


def test_archives_of_other_writers_are_read(spark, tmp_path):
    import gzip
    import json
    import zipfile

    def record(kind, body, *more):
        lines = ["WARC/1.0", f"content-length: {len(body)}", f"WARC-Type:{kind}", "WARC-Target-URI: http://a.example/", "WARC-Record-ID: <urn:uuid:1>", *more]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    page = record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\nX-Long: a\r\n b\r\nServer: x\r\n\r\nhello", "Content-Type: application/http; msgtype=response")
    other = record("resource", b"plain\r\n\r\ntext", "Content-Type: text/plain")
    entry = lambda name, at, data: "com,a)/ 20240101000000 " + json.dumps({"url": "http://a.example/", "filename": name, "offset": str(at), "length": str(len(data))})
    index = "\n".join(["!meta 0", entry("a.warc.gz", len(other), page), entry("b.warc.gz", 0, other), ""])
    for path, packing in (("good.wacz", zipfile.ZIP_STORED), ("packed.wacz", zipfile.ZIP_DEFLATED)):
        with zipfile.ZipFile(tmp_path / path, "w") as z:
            z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
            z.writestr("archive/a.warc.gz", other + page, packing)
            z.writestr("archive/b.warc.gz", other)
            z.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    paths = lambda name: spark.createDataFrame([(str(tmp_path / name),)], "path string")
    found = archives.read_records(archives.read_index(paths("good.wacz"))).collect()
    assert sorted((r.record_type, r.payload_bytes, bytes(r.payload), r.page_id) for r in found) == [
        ("resource", 13, b"plain\r\n\r\ntext", None), ("response", 5, b"hello", None)]
    with pytest.raises(Exception, match="compressed members"):
        archives.read_index(paths("packed.wacz")).collect()


def test_measures_equal_plain_python(frame):
    rng = random.Random(4)
    line = text(rng, 12)
    rows = documents() + [(300, f"{line}\n\n{line}\n {line} #$ | \x0b{line}", 0, 0, 0), (301, "a b c d e f g h " * 9, 0, 0, 0)]

    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs, hit = {}, set()
        for k in range(len(w) - 7):
            runs.setdefault(tuple(w[k:k + 8]), []).append(k)
        for places in runs.values():
            if len(places) > 1:
                hit |= {p + k for p in places for k in range(8)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(hit)

    found = quality.judged(frame([(i, t) for i, t, *_ in rows], "doc_id long, text string")).select("doc_id", "quality.*").collect()
    assert sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == sorted((i or -1, *plain(t)) for i, t, *_ in rows)
    assert all(not r.kept for r in found if r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert quality.good_documents(frame(rows, DOCS)).columns == ["doc_id", "text", "block", "n", "quality"]
    assert quality.good_documents(frame([], DOCS)).count() == 0
    assert quality.good_documents(frame(rows, DOCS).withColumnRenamed("quality", "Quality")).columns[-1] == "Quality"


def test_votes_find_the_unreliable_rule():
    # Two rules agree, the third is at odds with them at random.
    posterior = quality.fit_votes({"ggg": 400, "ggb": 400, "bbg": 100, "bbb": 100, "g--": 10})
    assert posterior["ggb"] > 0.9 and posterior["bbg"] < 0.1 and posterior["g--"] > 0.5


def test_url_decisions_reach_aliases(frame):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    link = lambda u: f'<html><link href="{u}" rel="canonical"></html>'
    rows = [(1, "http://Example.com/en/x?q", None), (2, "https://www.example.com/en/1#y", ""), (3, "http://a.org/z", link("http://b.net/es/1")),
            (4, "http://b.net/es/1", "x"), (5, "http://c.org/", link("https://a.org/z#top")), (6, "http://d.org", link("http://b.com/")), (7, None, None),
            (8, "no address", "x"), (9, "http://badexample.com/en/", ""), (10, "http://d.org", "x"), (11, "a://b://c.net/es/", "")]
    redirects = frame([("http://e.org/", "http://b.net/es/1"), ("http://e.org/", "http://d.org"), (None, "http://d.org")], "source string, target string")
    seen = lambda r: {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in url_filter.judge_urls(frame([(*x, 0) for x in rows], "page_id int, url string, html string, node int"), rules, r).collect()}
    found = seen(None)
    assert found[1] == ("example.com", "/en/x", "example.com/en/", "block") and found[2][2:] == ("www.example.com/en/", "allow")
    assert found[3] == ("a.org", "/z", None, "block") and found[5][3] == "block" and found[6][3] == "allow" and found[9][2] == "com/"
    assert found[7] == found[8] == ("", "", None, "allow") and found[11][:2] == ("b:", "//c.net/es/")
    assert seen(redirects)[3][3] == "allow"  # now an alias of b.com, which a rule allows


def test_relative_links_lead_to_aliases(frame):
    page = "https://a.org/x/y?q=1"
    links = {"//b.net/fr/1": "https://b.net/fr/1", "/z": "https://a.org/z", "n": "https://a.org/x/n", "../up?a=1&b=2#c": "https://a.org/up?a=1&b=2#c", "./": "https://a.org/x/",
             "../../..": "https://a.org/", "?p=2": "https://a.org/x/y?p=2", "HTTP://c.org": "HTTP://c.org", "mailto:x@a.org": None}
    rows = frame([(link, page) for link in links], "link string, page string")
    assert {r.link: r.url for r in rows.select("link", url_filter.resolved(F.col("link"), F.col("page")).alias("url")).collect()} == links
    tag = lambda u: f'<link rel="canonical" href="{u}">'
    pages = frame([(1, "http://a.org/1", tag("/2") + tag("//b.net/fr/1?a=1&amp;b=2")), (2, "http://a.org/2", ""), (3, "http://b.net/fr/1?a=1&b=2", None)], "page_id int, url string, html string")
    assert {r.verdict for r in url_filter.judge_urls(pages, [("block", "net", "/fr/")]).collect()} == {"block"}


def test_poor_documents_are_rejected_and_good_ones_kept(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.judged(docs.select("doc_id", "text"), "q").join(labels, "doc_id").where("NOT q.base_failed").groupBy("quality").agg(
        F.count("*").alias("n"), F.count_if("q.kept").alias("kept")).collect()
    kept = {r.quality: r.kept / r.n for r in found}
    assert kept[0] < 0.1 and kept[1] > 0.99


def test_votes_match_a_posterior_computed_by_enumeration():
    # Votes drawn from known rates; the estimated posterior is near the true one.
    rates = {"g": [(0.8, 0.05, 0.15), (0.7, 0.1, 0.2), (0.0, 0.02, 0.98)], "b": [(0.1, 0.7, 0.2), (0.2, 0.6, 0.2), (0.0, 0.6, 0.4)]}
    true, counts = {}, {}
    for votes in itertools.product("gb-", repeat=3):
        p = {y: share * np.prod([rates[y][r]["gb-".index(v)] for r, v in enumerate(votes)]) for y, share in (("g", 0.7), ("b", 0.3))}
        if sum(p.values()):
            true["".join(votes)], counts["".join(votes)] = p["g"] / sum(p.values()), round(sum(p.values()) * 1_000_000)
    posterior = quality.fit_votes(counts, rounds=400)
    assert max(abs(posterior[c] - true[c]) for c in counts) < 0.05


def test_segmentations_are_summed():
    pieces = [b"", b" a", b"b", b"ab", b" ab", b"a"]
    model = language.make_model(pieces, {"x": np.array([0, 4, 3, 2, 1, 5.0]), "y": np.array([0, 1, 1, 1, 9, 1.0])})
    p = {}
    for keys, rows in model.tables:
        p.update(zip(keys.tolist(), rows))
    at = lambda piece: p[language._hash(piece)]
    want = at(b" a") * at(b"b") + at(b" ab") + at(b" ") * (at(b"a") * at(b"b") + at(b"ab"))
    assert np.allclose(language.word_log_probabilities(pa.array(["ab", "", "ab"]), model)[[0, 2]], np.log(want))


def test_long_words_and_pieces_are_summed_whole():
    rng = random.Random(4)
    pieces = sorted({"".join(rng.choice("ab") for _ in range(n)).encode() for n in (2, 3, 5, 13, 20) for _ in range(3)} | {b" a", b" abab"})
    model = language.make_model(pieces, {x: np.array([rng.randrange(9) for _ in pieces], float) for x in "xy"})
    words = ["".join(rng.choice("ab") for _ in range(n)) for n in (1, 7, 30, 30, 600)] + [pieces[-1].decode() * 9, "c"]
    known = {h: p for keys, rows in model.tables for h, p in zip(keys.tolist(), rows)}
    for word, got in zip(words, language.word_log_probabilities(pa.array(words), model)):
        data, sums = b" " + word.encode(), [np.zeros(2)]  # log sums of the ways to reach each byte
        for e in range(1, len(data) + 1):
            ways = [sums[a] + np.log(known[h]) for a in range(max(0, e - 25), e) if (h := language._hash(data[a:e])) in known]
            sums.append(np.logaddexp.reduce(ways, axis=0))
        assert np.allclose(got, sums[-1])


def test_languages_of_held_out_documents(spark, data_dir, frame):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~test), language.piece_file())
    found = language.identify(docs.where(test), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language.identify(frame([(1, None), (2, ""), (3, "12 !? 3"), (None, "x" * 3000)], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in odd if r.doc_id} == {1: "und", 2: "und", 3: "und"} and all(0 <= r.score <= 1 for r in odd)


def test_clauses_not_words_are_scored():
    patterns = lambda t: toxicity.text_patterns(pa.array([t]), {0: ["idiot"], 4: ["vequ"]})[0]
    assert patterns("You are an idiot.") == {"aimed insult"}
    assert patterns("An IDIOT! You know.") == {"insult"}
    assert patterns("You are not an idiot.") == {"denied insult"}
    assert patterns("The man said idiot") == {"reported insult"}
    assert patterns("I will kill you") == {"threat"} and patterns("kill the lights; you know") == set()
    assert patterns("la vequton de") == {"insult"} and patterns("") == set()


def test_toxic_documents_that_were_held_out(spark, data_dir, frame):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = toxicity.fit_grammar(docs, labels.where(~test))
    found = toxicity.toxicity(docs, grammar).join(labels.where(test), "doc_id").where("toxic IS NOT NULL").select((F.col("score") >= 0.5).cast("int").alias("p"), "toxic").toPandas()
    right = ((found.p == 1) & (found.toxic == 1)).sum()
    assert right >= 0.8 * found.toxic.sum() and right >= 0.95 * found.p.sum()
    rows = frame(documents(), DOCS)
    assert toxicity.toxicity(rows, grammar).where("score BETWEEN 0 AND 1").count() == len(documents())
    unlabelled = toxicity.fit_grammar(rows, labels.limit(0))
    assert toxicity.without_toxic(frame([(1, "you idiot", 0, 0, 0), (2, "a fine day", 0, 0, 0)], DOCS), unlabelled).select("doc_id").collect() == [(2,)]


def test_every_speaker_is_the_assistant_once(frame):
    # Dialogue made up for the test.
    rows = [(1, 2, "ann", "hi 😀"), (1, 1, "system", "rules"), (1, 3, "bob", None), (1, 300, "ann", "bye"), (1, 300, "ann", "bye"), (None, None, None, "x"), (2, 1, "system", "s")]
    found = speaker_views(frame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, speaker int")).collect()
    assert sorted((r.conv_id or -1, r.speaker, r.part, r.n_turns) for r in found) == [(-1, "unknown", -1, 1), (1, "ann", 0, 3), (1, "ann", 1, 2), (1, "bob", 0, 3), (1, "bob", 1, 2)]
    view = next(r for r in found if r.speaker == "ann" and r.part == 0)
    assert view.text == "<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi 😀<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    assert [view.text[a:b] for a, b in view.spans] == ["hi 😀<|im_end|>"]


def test_many_rows_of_one_turn_come_in_pieces(frame):
    # Turns made up for the test: without a conv_id, many with one number, and many equal ones.
    rows = [(None, k % 3, "ann", f"line {k}") for k in range(40)] + [(None, 1, "bob", "again")] * 30 + [(7, 0, "bob", "x"), (7, 9, "ann", "y")]
    found = speaker_views(frame(rows, "conv_id long, turn long, role string, text string"), part_turns=8).collect()
    assert max(r.n_turns for r in found) == 8
    for speaker in ("ann", "bob"):
        views = sorted((r.part, r.piece, r.text) for r in found if r.conv_id is None and r.speaker == speaker)
        assert [v[:2] for v in views] == [(0, k) for k in range(9)]
        said = re.findall(r"\n(.+)<\|im_end", "".join(v[2] for v in views))
        assert said == [t for _, _, _, t in sorted(rows[:70], key=lambda r: r[1:])]
    assert sorted((r.speaker, r.part, r.piece, r.n_turns) for r in found if r.conv_id) == [("ann", 0, 0, 1), ("ann", 1, 0, 1), ("bob", 0, 0, 1), ("bob", 1, 0, 1)]


def test_operators_take_empty_tables(frame, spark, tmp_path):
    docs = frame([], DOCS)
    assert packing.packed_documents(docs, tokenizer_file()).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).count() == 0
    pages = frame([], "page_id long, url string, html string")
    assert archives.read_records(archives.read_index(archives.write_archives(pages, str(tmp_path / "archives")))).count() == 0
    assert url_filter.judge_urls(pages, [("block", "net", "/")]).count() == 0
    model = language.fit_languages(frame([], "text string, lang string"), language.piece_file())
    assert language.identify(docs, model).count() == 0
    assert toxicity.toxicity(docs, toxicity.fit_grammar(docs, frame([], "doc_id long, toxic int"))).count() == 0
    assert speaker_views(frame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_slices_cover_every_row():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(["a" * n for n in (5, 50, 1, 0, 9)] + [None])})
    assert sum((p.column("text").to_pylist() for p in slices(batch, "text", 10)), []) == batch.column("text").to_pylist()
