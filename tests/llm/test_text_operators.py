"""The text operators on small made-up rows, against plain versions of what they compute."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridseries.llm import (encoding, exact_dedup, html_text, mixing, near_dedup, packing, quality_model, rules,
                            spans, token_files, warc)
from gridseries.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like ones that the operators use inside.
CLASHING = SCHEMA + ", id long, doc string, size long, steps string, u double, n long, slot int, marked long"


def sentence(rng, n):
    return " ".join("".join(rng.choice(("ta", "ro", "mi", "ken", "sol")) for _ in range(rng.randint(1, 4)))
                    for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, copies, near copies, and odd ones."""
    rng = random.Random(5)
    base = [" ".join(sentence(rng, rng.randint(3, 14)) for _ in range(12)) for _ in range(25)]
    near = []
    for text in base[:8]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    odd = [None, "", " \n\t", "one", "One", "one two", "a b c d", "A  B\nc d", "x" * 70_000, "word " * 9_000,
           "é" * 40, "trail  \n ", " ", base[3], base[3].replace(" ", "\n"), base[3].upper()]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_compares_a_large_family_in_blocks(docs, monkeypatch):
    want = sorted(near_dedup.near_duplicates(docs, shingle_words=4).collect())
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    assert sorted(near_dedup.near_duplicates(docs, shingle_words=4).collect()) == want


def test_near_duplicates_keeps_links_of_strays_in_a_large_family(spark, monkeypatch):
    """Chains, where each text is close to its neighbours only, and a dense group that one joins."""
    rng = random.Random(8)
    invented = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
    chain = [" ".join(invented[6 * i:6 * i + 100]) for i in range(40)]
    dense = [" ".join(invented[:100] + [f"end{i}"]) for i in range(40)]
    rows = list(enumerate(chain + dense))
    rng.shuffle(rows)
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert {r.component_id for r in got.collect()} == {0}


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    root = {x: x for link in links for x in link}
    for _ in range(len(links)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    alone = {x for x in root if all(a == b for a, b in links if x in (a, b))}
    assert {r.id: r.component for r in got.collect()} == {x: r for x, r in root.items() if x not in alone}


def test_connected_components_joins_groups_around_their_smallest_id_in_one_round(spark):
    links = spark.range(1, 1001).selectExpr("id as a", "id % 10 as b").filter("a >= 10")
    spark.sparkContext.setJobGroup("groups around an id", "counts the jobs of a round")
    try:
        got = connected_components(links).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.id, r.component) for r in got} == {(i, i % 10) for i in range(1001)}
    assert len(got) == 1001
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("groups around an id")) < 25


def test_rule_ledger(docs, texts, empty):
    got = {r.doc_id: r for r in rules.rule_ledger(docs).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        triples = list(zip(w, w[1:], w[2:]))
        seen = Counter(triples)
        again = {k + step for k, triple in enumerate(triples) if seen[triple] > 1 for step in range(3)}
        lines = [line for line in (t or "").split("\n") if words(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines)))
        assert bool(got[i].failures & 1) == (len(w) < 50)
    assert rules.rule_ledger(empty).count() == 0


def test_ablations_agree_with_the_ledger(docs):
    ledger = rules.rule_ledger(docs)
    mask, names = rules.policy_mask(2), list(rules.RULES)
    failed = [r.failures & mask for r in ledger.collect()]
    for r in rules.ablations(ledger, 2).collect():
        bit = 1 << names.index(r.rule)
        assert (r.n_failed, r.n_failed_alone) == (sum(bool(f & bit) for f in failed), failed.count(bit))


def test_encoder_remembers_recent_words_when_it_forgets_others(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 4)
    monkeypatch.setattr(encoding, "CACHED_PIECES", 4)
    ours, encoded = encoding.Encoder(tokenizer), []
    tokenize = ours._tokenize
    monkeypatch.setattr(ours, "_tokenize", lambda piece: encoded.append(piece) or tokenize(piece))
    first = ours.encode("north south east west")
    assert len(encoded) == 4
    assert ours.encode("north south east west") == first
    assert len(encoded) == 4


def test_encoder_gives_the_ids_of_the_whole_text(texts):
    rng = random.Random(1)
    parts = [" ", " ", "\n", "\t", "a", "Bc", "'s", "!", "é", "é", " ", "5", "\x0b", "\x1f", "İ", "\0", "<|endoftext|>"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain, ours = Tokenizer.from_file(path), encoding.Encoder(path)
        for text in [t or "" for t in texts] + mixed:
            ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert ours.encode(text) == ids, text


def test_token_files(spark, docs, texts, empty, tokenizer, scratch):
    token_files.write_token_files(docs, f"{scratch}/a", tokenizer, 2)
    stored = token_files.read_token_files(spark, f"{scratch}/a")
    plain, start, want = Tokenizer.from_file(tokenizer), 0, {}
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.with_checksums(stored).collect()} == want
    token_files.write_token_files(empty, f"{scratch}/b", tokenizer, 2)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_packing(docs, texts, empty, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 16)  # several groups and rounds
    plain = Tokenizer.from_file(tokenizer)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    sizes = {i: len(x) for i, x in ids.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, 256, tokenizer, 2).collect():
        assert r.token_ids == ids[r.doc_id][r.start:r.start + r.length]
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, size in sizes.items():
        place = 0
        for number, (piece, start, length) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (number, place) and (length == 256 or number == 0 and length <= 256)
            place += length
        assert place == size
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 256
    assert len(sequences) <= 1.05 * sum(sizes.values()) / 256 + 2
    assert packing.pack_documents(empty, 256, tokenizer, 2).count() == 0


def test_packing_keeps_the_better_of_two_rounds(spark, monkeypatch):
    """A second round that gives each piece a sequence of its own is not used."""
    pack = packing._pack_round

    rounds = []

    def pack_worse(pieces, n, capacity, round_no):
        rounds.append(round_no)
        if round_no == 0:
            return pack(pieces, n, capacity, round_no)
        return pieces.selectExpr("*", "(1L << 60) + id as sequence_id", "0L as offset", f"{capacity} - length as gap")

    monkeypatch.setattr(packing, "GROUP", 16)
    monkeypatch.setattr(packing, "_pack_round", pack_worse)
    placed = packing.pack_pieces(spark.range(60).selectExpr("id", "id % 3 + 3 as length"), 10).collect()
    assert sorted(r.id for r in placed) == list(range(60))
    assert rounds == [0, 1] and len({r.sequence_id for r in placed}) <= 40


def test_fewest_sequences_is_a_lower_bound():
    lengths = np.array([6, 6, 6, 5, 4, 3, 1])
    assert packing.fewest_sequences(np.bincount(lengths, minlength=11)) == 4  # 31 tokens alone need 4
    assert packing.fewest_sequences(np.bincount([6] * 5, minlength=11)) == 5  # no two fit together


def test_archive_round_trip(spark, scratch):
    html = ["<p>" + "x" * 120, None, "", "short", "short", "<p>" + "x" * 120, "é" * 60, "<p>" + "x" * 120]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    records = warc.pages_to_records(pages)
    warc.write_archive(records, f"{scratch}/w")
    whole = lambda rows: sorted((r[0], bytes(r[1])) for r in rows.select("record_id", warc.record_bytes()).collect())
    stored = warc.read_archive(spark, f"{scratch}/w")
    assert whole(stored) == whole(records)
    assert spark.read.parquet(f"{scratch}/w/payloads").count() == len({h or "" for h in html})
    got = {r[0]: tuple(r[1:]) for r in stored.select(
        "record_id", warc.header_field("WARC-Type"), warc.header_field("WARC-Refers-To"), "digest").collect()}
    for i, h in enumerate(html):
        kind = ("revisit", "<urn:page:0>") if i in (5, 7) else ("response", None)
        assert got[i] == (*kind, hashlib.sha256((h or "").encode()).hexdigest())


def test_archived_records_have_all_required_fields(spark):
    html = "x" * 200
    pages = spark.createDataFrame([(1, None, html), (2, "http://a.example/", html)], "page_id long, url string, html string")
    at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    records = {r.record_id: bytes(r.headers).decode() for r in warc.pages_to_records(pages, archived_at=at).collect()}
    for headers in records.values():
        assert headers.startswith("WARC/1.1\r\n") and headers.endswith("\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in headers.strip().split("\r\n")[1:])
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z" and fields["Content-Length"] == "200"
        assert {"WARC-Type", "WARC-Record-ID"} < fields.keys()
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    assert "WARC-Type: revisit" in records[2]
    assert warc.pages_to_records(pages.limit(0)).count() == 0


def test_packing_deals_few_pieces_anew(spark, monkeypatch):
    pack, rounds = packing._pack_round, []
    monkeypatch.setattr(packing, "_pack_round", lambda *a: rounds.append(a[-1]) or pack(*a))
    # 20 tokens could fill two sequences, but no two of these pieces fill one.
    placed = packing.pack_pieces(spark.createDataFrame([(i, n) for i, n in enumerate([4, 4, 4, 4, 4])], "id int, length int"), 10)
    assert len({r.sequence_id for r in placed.collect()}) == 3 and rounds == [0, 1]


def test_mixing_reaches_target_weights(spark, empty):
    docs = spark.range(12_000).selectExpr("id as doc_id", "repeat('x', 10) as text", "'en' as lang",
                                          "if(id % 4 = 0, 'small', if(id % 4 = 1, null, 'big')) as source", "10L as n_chars")
    weights = spark.createDataFrame([("small", 3.0), ("big", 1.0), (None, 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, copy_col="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "big"}
    assert abs(counts["small"] - 9_000) < 400 and abs(counts["big"] - 3_000) < 250
    # With a mean of 3, a share of exp(-3) is never drawn.
    drawn = mixed.filter("source = 'small' and copy = 0").count()
    assert abs(drawn - 3_000 * (1 - np.exp(-3))) < 40
    assert mixing.mix_sources(empty).count() == 0


def test_poisson_steps_of_high_rates(spark):
    steps = mixing.poisson_steps(spark.createDataFrame([("a", 900.0)], "source string, rate double")).first().steps
    assert abs(sum(1 - s for s in steps) - 900) < 1e-6


def test_poisson_steps_are_the_distribution_function(spark):
    rates = {"a": 0.3, None: 4.0, "b": 0.0, "c": 100_000.0}
    got = {r.source: r.steps for r in mixing.poisson_steps(
        spark.createDataFrame(list(rates.items()), "source string, rate double")).collect()}
    assert got.keys() == rates.keys() and got["b"] == []
    for source in ("a", None):
        rate = rates[source]
        exact = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(len(got[source]))])
        assert np.allclose(got[source], exact, atol=1e-12) and exact[-1] > 1 - 1e-9
    assert abs(sum(1 - s for s in got["c"]) - 100_000) < 1e-2


def test_repeated_passages(spark, empty):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, n) for n in (12, 20, 9, 14))
    own = [" ".join(sentence(rng, 9) for _ in range(8)) for _ in range(5)]
    rows = [own[0] + " " + passage + " " + own[1], own[2] + "\n" + passage, passage.replace(" ", "  "), own[3], None, "", own[4] + " Short phrase. " + own[3][:20]]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in spans.drop_repeated_passages(docs).collect()}
    assert got[1].text == own[2] + "\n" and got[1].removed == [passage]
    assert got[2].text == "" and got[2].removed == [rows[2]]
    for i in (0, 3, 4, 5, 6):
        assert got[i].text == (rows[i] or "") and got[i].removed == []
    assert spans.drop_repeated_passages(empty).count() == 0


def test_repeated_passages_within_sentences(spark):
    """Any 51 words that stand in an earlier text are cut, wherever their sentences begin."""
    rng = random.Random(4)
    invent = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    rows, passages = [], []
    for i in range(60):
        passage = invent(51)
        for at in range(rng.randrange(9, 30), 51, 25) if i % 2 else ():
            passage[at] += "."
        passages.append(" ".join(passage))
        rows += [" ".join(invent(rng.randrange(40)) + passage + invent(rng.randrange(40))) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in spans.drop_repeated_passages(docs).collect()}
    for i, passage in enumerate(passages):
        assert got[2 * i].text == rows[2 * i]
        removed = got[2 * i + 1].removed
        assert len(removed) == 1 and removed[0].strip() in passage and len(removed[0].split()) >= 30


def test_short_repeated_sentences_are_removed(spark):
    same = "One more thing. It is short. Read it once."
    docs = spark.createDataFrame([(1, "First text. " + same), (2, "Other text. " + same + " And more.")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in spans.drop_repeated_passages(docs).collect()}
    assert got == {1: "First text. " + same, 2: "Other text. And more."}


def test_visible_text():
    page = """<head><title>t</title><body><h1>Top  line</h1><p>One <b>bold<br>two<p>Three<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>Qty<tr><td>Apple<td>3</table><pre> a
   b</pre><div hidden>no</div><span style="display: none">no</span>tail<script>x<y</script><!-- c --> end"""
    assert html_text.visible_text(page) == (
        "Top line\n\nOne bold\ntwo\n\nThree\n\n- a\n- b\n  1. x\n  2. y\n\nName   Qty\nApple  3\n\n a\n   b\n\ntail end")
    assert html_text.visible_text(None) == ""
    assert html_text.visible_text("<div>" * 20_000 + "deep") == "deep"
    for broken in ("<", "<a", "<![if x]>y", "&#xFFFFFFF;", "<tr><td>a</table></b>"):
        html_text.visible_text(broken)


def test_visible_text_of_lists():
    assert html_text.visible_text("<ol start=5><li>a<li value=9>b<li>c<ul><li>x<br>y</ul></ol>") == (
        "5. a\n9. b\n10. c\n    - x\n      y")
    deep = html_text.visible_text("<ul><li>a" * 20_000).split("\n")
    assert len(deep) == 20_000 and deep[2] == "    - a" and max(map(len, deep)) <= html_text.MAX_INDENT + 3


def test_visible_text_of_wide_and_high_cells():
    table = """<table><tr><th>Region<th colspan=2>Sales<th>Note<tr><td rowspan=2>North<td>10<td>2000<td>ok
      <tr><td>111<td>4<td>x<tr><td><td>1<td>2</table>"""
    assert html_text.visible_text(table) == (
        "Region  Sales      Note\nNorth   10   2000  ok\n        111  4     x\n        1    2")


def test_visible_text_of_choices_and_hidden_parents():
    assert html_text.visible_text("<select><option>A<option>B</select>") == "A B"
    assert html_text.visible_text('<p style="visibility:hidden">no<b style="visibility: visible">yes</b>no') == "yes"
    assert html_text.visible_text('<p style="display:none">no<b style="visibility: visible">no</b>') == ""


def test_text_of_a_table_of_pages(spark):
    schema = "page_id long, html string, text string"
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None), (3, "", ""), (None, "b", "")]
    got = html_text.extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "a"), (1, "a"), (2, ""), (3, ""), (None, "b")], key=str)
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0


def test_quality_of_held_out_documents(spark, medium):
    """Train on half of the labelled documents and judge the other half."""
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    trusted = labels.selectExpr("doc_id", "quality = 1 and toxic = 0 and doc_id % 2 = 0 as trusted")
    judged = quality_model.judge_quality(docs, trusted).join(labels, "doc_id").filter("doc_id % 2 = 1")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.15 * counts[0, False]


def test_quality_of_languages_with_few_or_no_trusted_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet").join(docs.select("doc_id", "lang"), "doc_id")
    one = labels.filter("lang = 'fr' and quality = 1 and toxic = 0").agg({"doc_id": "min"}).first()[0]
    trusted = labels.selectExpr(
        "doc_id", f"quality = 1 and toxic = 0 and lang <> 'es' and (lang <> 'fr' or doc_id = {one}) as trusted")
    judged = quality_model.judge_quality(docs, trusted).drop("lang").join(labels, "doc_id", "left")
    languages = docs.select("doc_id", F.col("lang").alias("of"))
    counts = {tuple(r)[:3]: r["count"] for r in judged.join(languages, "doc_id").groupBy("of", "quality", "kept").count().collect()}
    assert not any(of == "es" and not kept for of, _, kept in counts)
    assert counts.get(("fr", 1, False), 0) <= 0.03 * counts["fr", 1, True]
    assert counts["fr", 0, False] > counts.get(("fr", 0, True), 0)


def test_quality_without_trusted_documents(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, trusted boolean")
    assert quality_model.judge_quality(docs, labels).filter("kept").count() == docs.count()
    assert quality_model.judge_quality(empty, labels).count() == 0


def test_other_columns_nulls_and_repeated_rows(spark):
    """Stages return the columns they got, whatever their names."""
    row = (1, "some text here", None, None, None, 5, "d", 6, "s", 0.5, 7, 8, 9)
    docs = spark.createDataFrame([row, row, (None, *row[1:]), (2, *row[1:]), (3, None, *row[2:])], CLASHING)
    labels = spark.createDataFrame([(1, True)], "doc_id long, trusted boolean")
    for stage in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates,
                  lambda d: quality_model.drop_unusual(d, labels), mixing.mix_sources):
        out = stage(docs)
        assert out.columns == docs.columns
        assert set(out.collect()) <= set(docs.collect())


def test_every_row_is_judged_whatever_the_number_of_shards(spark, docs, monkeypatch):
    """Repeated rows and null ids stay rows of their own."""
    again = docs.union(docs.limit(5)).union(docs.limit(4).withColumn("doc_id", F.lit(None).cast("long")))
    labels = spark.createDataFrame([(i, True) for i in range(12)], "doc_id long, trusted boolean")

    def judged():
        return sorted((r.doc_id or -1, round(r.perplexity, 6), r.kept) for r in quality_model.judge_quality(again, labels).collect())

    whole = judged()
    assert len(whole) == again.count()
    monkeypatch.setattr(quality_model, "SHARD_GRAMS", 5_000)
    assert judged() == whole


def test_marks_leave_out_no_repeated_run(spark, docs):
    runs = spans.run_occurrences(docs, "doc_id", "text")
    repeated = runs.groupBy("run").count().filter("count > 1").select("run")
    marked = spans.run_occurrences(docs, "doc_id", "text", spans.mark_runs(repeated))
    want = sorted(map(tuple, runs.join(repeated, "run").collect()))
    assert want and sorted(map(tuple, marked.join(repeated, "run").collect())) == want
    assert marked.count() < 1.01 * len(want) + 5 < runs.count()


def plain_model(trusted, texts, order=5):
    """Bits of each text by interpolated modified Kneser-Ney smoothing over bytes, from plain counters."""
    def grams(text):
        words = text.split(" ")
        marked = [w if i == 0 or w != words[i - 1] else "\1" for i, w in enumerate(words)]
        data = b"\0" * (order - 1) + " ".join(marked).encode()
        return [data[i:i + order] for i in range(len(data) - order + 1)]

    counts = {order: Counter(g for text in trusted for g in grams(text) if b"\1" not in g)}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    spare, total, discount = defaultdict(float), Counter(), {}
    for k, seen in counts.items():
        n = Counter(seen.values())
        discount[k] = [0, 0.5, 0.75, 0.9]  # where some count of 1 to 4 is missing
        if all(n[i] for i in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discount[k] = [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3)]
        for gram, count in seen.items():
            total[gram[:-1]] += count
            spare[gram[:-1]] += discount[k][min(count, 3)]

    def probability(gram):
        if not gram:
            return 1 / 256
        shorter, context = probability(gram[1:]), gram[:-1]
        if not total[context]:
            return shorter
        count = counts[len(gram)][gram]
        return (max(count - discount[len(gram)][min(count, 3)], 0) + spare[context] * shorter) / total[context]

    return [-sum(math.log2(probability(g)) for g in grams(text)) for text in texts]


@pytest.mark.parametrize("shard", [4_000_000, 700])
def test_language_model_equals_a_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(quality_model, "SHARD_GRAMS", shard)
    rng = random.Random(8)
    # Invented words of letters with very unequal frequencies, so that counts of 1 to 4 occur.
    letters = "".join(chr(97 + i) * (1 + 60 // (i + 1) ** 2) for i in range(26)) + "éß0123456789ABCDEFGHIJ"
    texts = [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 60)))
             for _ in range(60)] + ["tara tara tara mi", "a"]
    rows = [(i, text, "en", i < 30) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean")
    got = {r.doc_id: r.bits for r in quality_model.score_documents(docs, "trusted").collect()}
    assert np.allclose([got[i] for i in range(len(texts))], plain_model(texts[:30], texts), rtol=1e-5)
