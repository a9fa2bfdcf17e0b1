"""Corpus operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import random
import re
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import fingerprints, jobs
from marketlake.llm.components import connected_components
from marketlake.llm.decontamination import leaked_items
from marketlake.llm.line_dedup import drop_repeated_lines, repeated_lines
from marketlake.llm.main_text import extract_main_text, main_text
from marketlake.llm.mixing import mix_sources, repetition_rates, tempered_weights
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.personal_data import KINDS, Span, certain_spans, find_personal_data, fit_potentials, label_spans
from marketlake.llm.quality import fit_quality, score_quality
from marketlake.llm.superminhash import signatures
from marketlake.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from marketlake.llm.warc import read_warc, write_warc

from ..conftest import data_dir

DOCS = "doc_id long, text string, source string, component double, row string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, f"s{k or 0}"[:2], 0.5, "x") for k, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "é"), (None, "a text without an id"), (None, None), (7, "word " * 30_000), (8, "same row"), (8, "same row")]


def words_of(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = words_of(rng, rng.randrange(1, 60))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append((len(texts), " ".join(copy).upper() if rng.random() < 0.2 else "\t".join(copy)))
    texts += [(900, None), (901, ""), (902, " "), (903, "")]
    sets = {}
    for k, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[k] = {tuple(w[i : i + 2]) for i in range(len(w) - 1)} if len(w) >= 2 else {tuple(w)} - {()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs(spark, texts), "doc_id", "text", words=2).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 800, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
    values = np.concatenate([shared, own[:100], shared, own[100:], shared[:3]])
    a, b, small = signatures(values, np.array([0, 900, 1800, 1803]), 96)
    assert abs((a == b).mean() - 0.8) < 0.15
    assert len(set(small.tolist())) == 96 and small.max() < np.iinfo(np.uint64).max


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(70, 60), (60, 70), (5, 5), (None, 1)], "a long, b long")
    got = {r[0]: r[1] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 60: 60, 70: 60}
    assert connected_components(links.limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    texts = [(k, "\n".join(" ".join(rng.choice("abc") for _ in range(rng.randint(3, 8))) for _ in range(rng.randint(0, 6)))) for k in range(50)]
    lines = [((k, n), line.split(" ")) for k, t in texts for n, line in enumerate(t.split("\n")) if line]

    def near(a, b):
        if min(len(a), len(b)) < 5:
            return a == b
        a, b = sorted((a, b), key=len, reverse=True)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))

    stay, want = [], set()
    for place, line in lines:
        if any(near(other, line) for other in stay):
            want.add(place)
        else:
            stay.append(line)
    assert {(r.at, r.line_no) for r in repeated_lines(docs(spark, texts), "doc_id", "text").collect()} == want
    cleaned = {r.doc_id: r for r in drop_repeated_lines(docs(spark, texts), "doc_id", "text").collect()}
    for k, t in texts:
        assert cleaned[k].text == "\n".join(x for n, x in enumerate(t.split("\n")) if (k, n) not in want)


def test_short_and_unspaced_lines_repeat_exactly(spark):
    lines = ["All rights reserved.", "同じ段落がここにもう一度あります。", "a\tb\tc\td\te\tf"]
    texts = [(1, "\n".join([*lines, "", "All rights"])), (2, "\n".join(["new", *lines, "", " ", "All rights waived."]))]
    cleaned = {r.doc_id: r.text for r in drop_repeated_lines(docs(spark, texts), "doc_id", "text").collect()}
    assert cleaned == {1: texts[0][1], 2: "new\n\n \nAll rights waived."}


def test_only_a_line_that_stays_removes_another(spark):
    lines = ["the red fox saw one hen", "the blue fox saw one hen", "the blue fox saw two hen", "the blue cat saw two hen", "a blue cat saw two hen"]
    table = docs(spark, [(1, "\n".join(lines))]).withColumn("n_lines", F.lit("theirs"))
    cleaned = drop_repeated_lines(table, "doc_id", "text")
    assert [(r.text.split("\n"), r.n_lines, r.n_removed) for r in cleaned.collect()] == [(lines[::2], 5, 2)]


def test_repeated_lines_of_texts_that_share_an_id(spark):
    lines = ["one two three four five", "six seven eight nine ten", "red green blue white black", "north south east west up"]
    texts = [(1, lines[0]), (5, lines[0]), (5, lines[1]), (5, lines[1]), (None, lines[0] + "\n" + lines[2]), (None, lines[3] + "\n" + lines[1])]
    cleaned = drop_repeated_lines(docs(spark, texts), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text) for r in cleaned) == sorted([(1, lines[0]), (5, ""), (5, lines[1]), (5, lines[1]), (0, lines[2]), (0, lines[3])])


def test_leaks_need_consistent_values(spark):
    items = spark.createDataFrame(
        [(1, "A farmer named Anna has 12 apples and gives 5 apples to her friend Bob, how many of the 12 apples are left?"), (2, None), (3, "too short")],
        "item_id long, text string",
    )
    again = "So: A farmer named Carla has 34 apples and gives 8 apples to her friend Emil, how many of the {} apples are left? Well"
    found = leaked_items(docs(spark, [(1, again.format(34)), (2, again.format(77)), (3, "a farmer has 12 apples"), *ODD[:7]]), items, "doc_id", "text", "item_id", "text")
    leaks = {r.id: (r.item_id, r.similarity) for r in found.collect()}
    assert leaks.get(1) == (1, 1.0) and 3 not in leaks and 2 not in leaks


TRAIN = "A train leaves the old station at 60 km per 2 hours 30 minutes before it stops"
SEQUENCE = "what is the next number in the sequence 2, 4, 8, 16, 32, 64"


def leaks_of(spark, items, texts):
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.id, r.item_id): r.n_words for r in leaked_items(docs(spark, list(enumerate(texts))), asked, "doc_id", "text", "item_id", "text").collect()}


def test_leaks_with_many_numbers_and_stray_windows(spark):
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)]
    other = " ".join(["filler"] * 90)
    partial = " ".join([*words[10:35], other, *words[55:]])
    scattered = f" {other} ".join(" ".join(words[k : k + 6]) for k in range(0, 60, 6))
    found = leaks_of(spark, [TRAIN, SEQUENCE, " ".join(words)], [f"{TRAIN}.", f"{SEQUENCE} then", partial, scattered])
    assert found == {(0, 0): 17, (1, 1): 14, (2, 2): 25}


def test_leaks_are_found_wherever_they_stand(spark):
    item = "we sell red apples for 3 dollars 20 cents and green pears too"
    texts = [" ".join(["filler"] * k + [item]) for k in range(12)]
    assert set(leaks_of(spark, [item], texts)) == {(k, 0) for k in range(12)}


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    item = "At the market {0} buys 5 apples. {0} gives 2 to a friend. {0} eats 1 on the way home. {0} sells what is left. How many are sold?"
    lower = "Farmers sell apples in towns"
    assert set(leaks_of(spark, [item.format("Tom"), lower], [item.format("Ann"), lower.lower()])) == {(0, 0), (1, 1)}


def test_mixing_reaches_the_target_shares(spark):
    texts = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source", "1 AS copy")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 9.0)], "source string, weight double")
    weights = weights.where("source <> 'c'")
    mixed = mix_sources(texts, "doc_id", "source", weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(15_000, rel=0.03) and counts["b"] == pytest.approx(5_000, rel=0.05)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(texts, "doc_id", "source", weights).collect()))
    rate = repetition_rates(texts, "source", weights).where("source = 'a'").first()
    assert rate.rate == pytest.approx(3.0) and rate.chances[0] == pytest.approx(np.exp(-3)) and rate.chances[-1] == pytest.approx(1)


def test_certain_spans_match_the_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        luhn = sum(int(c) if k % 2 == 0 else sum(divmod(int(c) * 2, 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(2)
    parts = ["1", "2", "25", "0", ".", "@", "a", "-", " ", "+", "(", ")", "b.c", "é", "49927398716", "x%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 30)))
        want = [Span(*m.span(), k) for k, p in zip(KINDS, patterns, strict=True) for m in re.finditer(p, text) if passes(k, m[0])]
        assert certain_spans(text) == sorted(want, key=lambda s: (s.start, KINDS.index(s.kind)))


def test_field_labels_what_resembles_a_certain_span(spark):
    # Made-up numbers and addresses.
    text = "Call +1 (974) 555-3436, later (974) 555-3436; order 123456789; mail bob.a@mail.example.com or bob.a (at) mail (dot) example (dot) com"
    learnt = fit_potentials(docs(spark, [(k, text) for k in range(20)]), "doc_id", "text")
    certain, added = label_spans(text, learnt)
    assert [s.kind for s in certain] == ["phone", "email"]
    assert [(s.kind, text[s.start : s.end]) for s in added] == [("phone", "(974) 555-3436"), ("email", "bob.a (at) mail (dot) example (dot) com")]


def test_field_learns_from_all_documents(spark):
    # A made-up number, twice in each document.
    n = 30_000
    table = spark.range(n).selectExpr("id AS doc_id", "'+1 974 555 3436, +1 974 555 3436' AS text")
    learnt = fit_potentials(table, "doc_id", "text")
    assert np.exp(learnt.skip[0, 0]) == pytest.approx((n + 49) / (n + 50), abs=1e-9)


@pytest.mark.parametrize("agreeing", [0, 1000, 20_000])
def test_field_labels_every_repeat_of_a_certain_span(spark, agreeing):
    # Made-up numbers.
    learnt = fit_potentials(docs(spark, [(1, "+1 974 555 3436")]), "doc_id", "text")
    table = np.full((5, 5), 1 / (agreeing + 50) / 4)
    np.fill_diagonal(table, (agreeing + 49) / (agreeing + 50))
    for n in range(1, 11):
        for text in ("+1 974 555 3436" + " and then we called 974 555 3436" * n, "974 555 3436 or " * n + "+1 974 555 3436"):
            assert [s.kind for s in label_spans(text, learnt._replace(skip=np.log(table)))[1]] == ["phone"] * n


def test_maximal_segments_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, 2.5, 1.5]) for _ in range(rng.randint(1, 14))]

        def split(low, high):
            """The best segment, then the best ones on either side of it."""
            best = max(((sum(scores[a : b + 1]), a - b, -a, b) for a in range(low, high) for b in range(a, high)), default=(0,))
            if best[0] <= 0:
                return []
            a, b = -best[2], best[3]
            return [*split(low, a), (a, b, best[0]), *split(b + 1, high)]

        at = np.flatnonzero(np.array(scores) > 0)
        got = maximal_segments(at, np.array(scores)[at], 1.0)
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in split(0, len(scores))))


@pytest.mark.parametrize("job, label, threshold", [("toxicity_scores", "toxic", 0.9), ("quality_scores", "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, job, label, threshold):
    folder = data_dir("sf0.1")
    scored = getattr(jobs, job)(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    assert scored.agg(right).first()[0] > threshold


def test_words_that_share_two_letters_are_no_family(spark):
    # Made-up documents: only the first word of the toxic ones is an insult.
    rows = [(k, " ".join([f"{k}a", f"{k}b", "дурак" if k % 2 else "мир", *(f"{k}{c}" for c in "cdefgh")])) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, label int")
    lexicon = fit_toxicity(docs(spark, rows), labels, "doc_id", "text", "label")
    scored = score_toxicity(docs(spark, [(1, "дубы, душа и дуэт"), (2, "ты дурак и дураки вы все")]), "doc_id", "text", lexicon)
    assert {r.doc_id: r.score > 0.5 for r in scored.collect()} == {1: False, 2: True}


def test_fingerprints_of_edits_and_merges(spark):
    rng = random.Random(6)
    texts = [(k, " ".join(words_of(rng, rng.choice([3, 40, 900])))) for k in range(40)] + [(50, None), (51, "é" * 7), (52, "é" * 7)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs(spark, texts), "doc_id", "text").collect()}
    ordered = sorted(((k, t or "") for k, t in texts), reverse=True)
    grams = lambda text: {text.encode()[k : k + 12] for k in range(max(1, len(text.encode()) - 11))}
    misses = []
    for k, (doc, text) in enumerate(ordered):
        third = len(text) // 3
        edited = text[: len(text) - third] + ordered[(k + 1) % len(ordered)][1][:third]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = grams(text), grams(edited)
        misses.append(abs(got[doc].near_edited - len(a & b) / min(len(a), len(b))))
    assert got[51].fingerprint == got[52].fingerprint and got[52].near_next == 1.0
    assert np.mean(misses) < 0.1
    one, two = "".join(chr(97 + rng.randrange(26)) for _ in range(9000)), "".join(chr(97 + rng.randrange(26)) for _ in range(500))
    a, b = fingerprints.Sketcher().sketches(pa.array([one, two]))
    assert fingerprints.containment(fingerprints.merge(a, b), a) == 1.0
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()


def test_main_text_leaves_out_what_stands_beside():
    page = """<html><head><title>x</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
    <div class="content"><article><header><h1>Head &amp; line</h1></header><p>One <b>two</b>
 three<br>four<p>Five &lt;tag&gt; <a href=x>link</a></p><aside>related</aside><form><label>Name</label></form><ul><li>i1<li>i2</ul>
    <div class="ad">Buy</div><p>Short.</p><section class="comments"><p>Nice article.</p></section></article></div><footer>f</footer><script>"</p>"</script></body></html>"""
    assert main_text(page) == "Head & line\nOne two three four\nFive <tag> link\ni1\ni2\nShort."
    assert main_text("") == "" and main_text("just text < 5 & more") == "just text < 5 & more"


def test_main_text_inside_a_marked_wrapper():
    text = "The river rose by two metres overnight and the old bridge was closed to all traffic. " * 4
    menu, related = "<nav><a href=x>Home</a></nav>", "<div class='related'><article><p>Another story</p></article></div>"
    for page in (
        f"<body class='has-sidebar'>{menu}<article><h1>Flood</h1><p>{text}</p></article>{related}</body>",
        f"<body>{menu}<div class='custom-header'><main><h1>Flood</h1><p>{text}</p></main></div>{related}</body>",
        f"<body><form action='page.aspx'>{menu}<div><h1>Flood</h1><p>{text}</p></div>{related}</form></body>",
    ):
        assert main_text(page) == f"Flood\n{text.strip()}"


def test_warc_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\n%0A", "same\r\n\r\nWARC/1.1"), (2, None, "same\r\n\r\nWARC/1.1"), (3, "b", None), (4, "c", ""), (None, "d", "é"), (6, "e", "x" * 3_000_000)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), "page_id", "url", "html")
    got = {r.record_id: r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None), "": ("response", None), "6": ("response", None),
    }
    assert got["1"].url == rows[0][1] and got["2"].payload == rows[1][2] and got["6"].payload == rows[5][2] and got["1"].payload_bytes == 16
    only = read_warc(spark, str(tmp_path / "w"), payload=False).where("record_type = 'revisit' and record_id in ('1', '2')")
    assert [r.record_id for r in only.collect()] == ["1"]


def test_warc_dates_are_in_utc(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_warc(spark.createDataFrame([(1, "a", "b")], "page_id long, url string, html string"), str(tmp_path / "w"), "page_id", "url", "html")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = spark.read.text(str(tmp_path / "w")).where("value like 'WARC-Date: %'").first().value
    written = datetime.strptime(lines.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    assert abs((datetime.now(UTC) - written).total_seconds()) < 600


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, None), (7, 1), (None, 1), (8, 0), (8, 1)], "doc_id long, label int")
    for given in (ODD, []):
        table, n = docs(spark, given), len(given)
        assert near_duplicates(table, "doc_id", "text").where("kept").count() == n
        assert drop_repeated_lines(table, "doc_id", "text").columns == [*table.columns, "n_lines", "n_removed"]
        assert drop_repeated_lines(table, "doc_id", "text").count() == n
        assert score_quality(table, "doc_id", "text", fit_quality(table, labels, "doc_id", "text", "label")).where("score between 0 and 1").count() == n
        assert score_toxicity(table, "doc_id", "text", fit_toxicity(table, labels, "doc_id", "text", "label")).where("score between 0 and 1").count() == n
        assert find_personal_data(table, "doc_id", "text", fit_potentials(table, "doc_id", "text")).count() == n
        assert fingerprints.compare_with_edits(table, "doc_id", "text").count() == n
        assert fingerprints.fingerprint(table, "doc_id", "text").count() == n
        assert extract_main_text(table, "doc_id", "source", "text").count() == n
        mixed = mix_sources(table, "doc_id", "source", tempered_weights(table, "source"))
        assert mixed.columns == [*table.columns, "copy"] and mixed.count() >= 0
        assert leaked_items(table, table.limit(0), "doc_id", "text", "doc_id", "text").count() == 0
