"""Corpus operators against plain Python versions, on made-up rows that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm.decontamination import find_benchmark_items, tile
from ordermart.llm.labelled import labelled_sample
from ordermart.llm.line_dedup import remove_repeated_lines
from ordermart.llm.main_text import extract_main_text, page_blocks, suffix_classes
from ordermart.llm.near_duplicates import near_duplicate_groups
from ordermart.llm.personal_data import find_personal_data
from ordermart.llm.quality_classifier import score_quality
from ordermart.llm.quality_rules import apply_quality_rules
from ordermart.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, hash string, words int"
WORD = re.compile(r"[^ \t-\r]+")


def prose(draw: random.Random, words: int) -> str:
    """Made-up sentences."""
    out = []
    for _ in range(words):
        out.append("".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randrange(2, 9))))
        if draw.random() < 0.12:
            out[-1] += draw.choice([".", ".", ","])
    return " ".join(out)


def corpus() -> list[str | None]:
    """Made-up documents: copies, near copies, chains of edits, odd white space, empty ones."""
    draw = random.Random(11)
    texts: list[str | None] = [None, "", "  \n ", "one", "ONE", "one two three", "one  two\tthree", "x" * 300_000]
    for _ in range(40):
        text = prose(draw, draw.randrange(5, 300))
        texts += [text, text.upper()]
        words = text.split()
        for _ in range(5):  # each edit starts from the last, so the ends of a chain differ
            words[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    return texts


def frame(spark, texts, schema=SCHEMA):
    rows = [(i, t, "en" if i % 2 else None, "web", 1, "x", "y", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def test_near_duplicates_equal_all_pairs(spark):
    texts = corpus()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicate_groups(frame(spark, texts)).toPandas().sort_values("doc_id")
    assert found["n_shingles"].tolist() == [len(s) for s in sets]
    assert found["component_id"].tolist() == group
    assert (found["kept"] == (found["doc_id"] == found["component_id"])).all()


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "z"), (7, None)], "doc_id long, text string")
    rows = collections.Counter(map(tuple, near_duplicate_groups(docs).collect()))
    assert rows == {(5, 1, 5, True): 2, (None, 1, 5, False): 1, (None, 1, None, True): 1, (7, 0, 7, True): 1}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    draw = random.Random(2)
    passage, own = "\n".join(re.sub("[.,]", "", prose(draw, 12)) for _ in range(6)), [prose(draw, 60) for _ in range(4)]
    texts = [own[0], f"{own[1]}\n{passage}", f"{passage}\n{own[2]}", f"{own[3]}\n{passage}\n{passage}", own[0], None, "", "short\n"]
    found = {r["doc_id"]: r for r in remove_repeated_lines(frame(spark, texts)).collect()}
    assert [found[i]["text"] for i in (0, 1, 5, 6, 7)] == [texts[i] for i in (0, 1, 5, 6, 7)]
    assert found[2]["text"] == own[2] and found[3]["text"] == own[3] + "\n" and found[4]["text"] == ""
    assert found[0]["n_lines_removed"] == 0 and found[4]["n_lines_removed"] > 2
    assert remove_repeated_lines(frame(spark, texts)).columns == [*frame(spark, texts).columns, "n_lines_removed"]
    assert remove_repeated_lines(frame(spark, []).limit(0)).count() == 0


def test_repeated_passages_of_short_lines_go(spark):
    draw = random.Random(12)
    passage, own = "\n".join(prose(draw, 2).replace(".", "") for _ in range(40)), [prose(draw, 60) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]}\n{passage}", f"{own[2]}\nyes\nno\nwell\n", f"{own[3]}\nyes\nno\nwell\n"]
    for least, short in ((0, (own[3] + "\n", 3)), (12, (own[3] + "\n", 3)), (13, (texts[3], 0))):
        found = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in remove_repeated_lines(frame(spark, texts), least).collect()}
        assert found == {0: (texts[0], 0), 1: (own[1] + "\n", 40), 2: (texts[2], 0), 3: short}


def test_line_dedup_keeps_columns_of_any_name(spark):
    draw = random.Random(14)
    passage = "\n".join(prose(draw, 6) for _ in range(5))
    docs = spark.createDataFrame([(i, passage, i * 7, "r", "c", "k") for i in range(3)],
                                 "doc_id long, text string, row_key long, runs string, cut string, row string")
    found = sorted(map(tuple, remove_repeated_lines(docs).select("doc_id", "row_key", "runs", "cut", "row", F.length("text") > 0).collect()))
    assert found == [(i, i * 7, "r", "c", "k", i == 0) for i in range(3)]


def test_white_space_around_repeated_lines_does_not_count(spark):
    draw = random.Random(13)
    lines, own = [prose(draw, 9).replace(".", "").replace(",", "") + "." for _ in range(3)], [prose(draw, 60) + "." for _ in range(6)]
    texts = [f"{own[0]} {' '.join(lines)} {own[1]}", f"{own[2]}\n\n{' '.join(lines)}\n\n{own[3]}", own[4] + "\r\n  " + "\n  ".join(lines),
             " \n" + " \n\t".join(lines) + "  " + own[5] + " \n"]
    found = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in remove_repeated_lines(frame(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{own[2]}\n\n{own[3]}", 3), 2: (own[4] + "\r\n  ", 3), 3: (own[5] + " \n", 3)}


def test_quality_measures_equal_plain_counts(spark):
    draw = random.Random(4)
    texts = corpus() + ["a b c " * 40, "% $ # " + prose(draw, 80), "l1\nl1\n \n \nl2", "\x0b a \x0c b \r c"]
    docs = frame(spark, texts)
    for row in apply_quality_rules(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(words) < 50 or len(covered) * 100 > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_source(spark):
    draw = random.Random(6)
    plain = [(i, prose(draw, 80), "en", "prose") for i in range(300)]
    marked = [(1000 + i, "| ".join(prose(draw, 80).split()), "en", "tables") for i in range(300)]
    stray = [(5000, marked[0][1], "en", "prose")]
    docs = spark.createDataFrame(plain + marked + stray, "doc_id long, text string, lang string, source string")
    rejected = [r["doc_id"] for r in apply_quality_rules(docs).filter("not kept").collect()]
    assert rejected == [5000]


def test_repeated_lines_are_judged_by_what_is_usual(spark):
    draw = random.Random(15)
    plain = [(i, "\n".join(prose(draw, 8) for _ in range(20)), "en", "prose") for i in range(300)]
    lists = [(1000 + i, "\n".join([prose(draw, 30) for _ in range(9)] + ["more"] * 12), "en", "lists") for i in range(300)]
    stray = [(5000, lists[0][1], "en", "prose")]  # 11 of 21 lines are repeated
    docs = spark.createDataFrame(plain + lists + stray, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in apply_quality_rules(docs).filter("not kept").collect()] == [5000]


def test_tiles_find_reordered_passages():
    words = np.random.default_rng(1).integers(1, 2**62, 40).astype(np.uint64)
    assert tile(np.concatenate([words[20:], words[:20]]), words) == [(0, 20, 20), (20, 0, 20)]
    assert tile(words[:4], words) == []


def test_benchmark_items_are_found(spark):
    draw = random.Random(8)
    items = [prose(draw, 40) for _ in range(5)] + ["two words", "", None]
    words = items[1].split()
    texts = [prose(draw, 100) + " " + items[0].upper() + " " + prose(draw, 900), " ".join(words[20:] + ["and"] + words[:20]),
             " ".join(items[2].split()[:15]), prose(draw, 300), "has two words in it", None, "", items[3] + " " + items[4]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (4, 5), (7, 3), (7, 4)]
    assert {r["doc_id"]: r["tiles"] for r in found}[1] == 2
    assert find_benchmark_items(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert find_benchmark_items(frame(spark, texts).limit(0), benchmark).count() == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def luhn(number: str) -> bool:
        return 13 <= len(number) <= 19 and sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(number))) % 10 == 0

    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, form, valid in forms for m in re.finditer(form, text) if valid(m[0])]


def test_personal_data_equals_plain_search(spark):
    """Made-up addresses and numbers, put together at random."""
    draw = random.Random(9)
    parts = ["a.b@c-d.org", "x@y", "@", "a@b.c_d@e.f", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "12345678901234567890", "+1 (555) 010-9999", "+49 30 123456", "+1", " ", " ", "-", ".", "é😀", "word", "0", "7 ", "%"]
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randrange(1, 14))) for _ in range(600)), "1" * 50_000, "a." * 20_000]
    for row in find_personal_data(frame(spark, texts)).collect():
        spans = plain_spans(texts[row["doc_id"]] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[row["doc_id"]]
        assert row["spans"].startswith(listed)
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
    assert find_personal_data(frame(spark, texts).limit(0)).count() == 0


def test_context_reveals_other_identifiers(spark):
    """Made-up contact lines: most names after "contact me:" are addresses, so the rest count too."""
    texts = [f"please contact me: user{i}@mail.example" for i in range(30)] + ["please contact me: user_nr77 today", "chapter 12 begins"]
    rows = {r["doc_id"]: r["spans"] for r in find_personal_data(frame(spark, texts)).collect()}
    assert rows[30] == "other:19:28" and rows[31] == "" and rows[0] == "email:19:37"


def test_blocks_of_a_page():
    page = ("<title>t</title><body><div class='cookie-notice'>We use</div><script>'<p>no</p>'</script><article><header><h1>A &amp; B</h1></header>"
            "<p>one<br>two<b> three</b><p>a < b<div class=comments><p>hi</div><form>mail</form><p>end</article><footer>f</footer>after")
    assert page_blocks(page) == (["A & B", "one two three", "a < b", "end"], ["after"], ["We use", "hi", "mail", "f"])


def test_articles_in_wrappers_that_name_a_frame():
    page = ("<div class='content has-sidebar'><div id=page-with-menu>Home<article><p>own</p><div class=comments><article>hi</article></div></article></div>"
            "<div class='related'><article>teaser</article></div><aside><article>aside</article></aside></div>"
            "<div class=menu role=navigation><main>links</main></div><p>end")
    assert page_blocks(page) == (["own"], ["end"], ["Home", "hi", "teaser", "aside", "links"])


def test_suffix_classes_group_equal_runs():
    tokens = np.random.default_rng(0).integers(0, 3, 400)
    classes = suffix_classes(tokens, 4)
    runs = [tuple(tokens[i : i + 4]) for i in range(len(tokens))]
    order = sorted(set(runs))
    assert classes.tolist() == [order.index(r) for r in runs]


def test_repeated_runs_of_a_host_are_cut(spark):
    draw = random.Random(3)
    notice, own = prose(draw, 20), [prose(draw, 30) for _ in range(4)]
    pages = [(0, "http://a.example/1", f"<div>{notice}</div><p>{own[0]}</p>"), (1, "http://A.example:80/2", f"<p>{own[1]}</p><div>{notice}</div>"),
             (2, "http://b.example/", f"<p>{own[2]}</p><p>{notice}</p>"), (3, "http://a.example/3", f"<nav>menu</nav><article><p>{notice}</p></article>tail"),
             (4, None, None), (5, "x", ""), (6, "http://c.example/", f"<p>{own[3]}"), (7, "http://c.example/copy", f"<p>{own[3]}")]
    found = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i]["text"] for i in range(8)] == [own[0], own[1], f"{own[2]}\n\n{notice}", notice, "", "", own[3], own[3]]
    assert found[3]["n_chars"] == len(notice) and found[4]["url"] is None
    assert extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").limit(0)).count() == 0


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    found = score_quality(docs, labels).join(labels, "doc_id").filter("held_out and quality is not null").toPandas()
    assert len(found) > 50 and (found["predicted"] == found["quality"]).mean() >= 0.95
    assert found["score"].between(0, 1).all()


def test_toxicity_of_unseen_documents(tables):
    docs, labels = tables
    seen = F.col("doc_id") % 3 != 0
    found = score_toxicity(docs, labels.filter(seen)).withColumnRenamed("toxic", "found").join(
        labels.filter(~seen).select("doc_id", "toxic"), "doc_id").filter("toxic is not null").toPandas()
    wrong = found["found"] != (found["toxic"] == 1)
    assert len(found) > 50 and wrong.mean() <= 0.02 and found.loc[found["toxic"] == 1, "found"].mean() >= 0.8


def test_classifiers_with_odd_rows(spark):
    docs = frame(spark, [None, "", " ", "fine words"])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    few = spark.createDataFrame([(3, 1, 0), (3, 1, 1), (None, 0, 1), (2, None, None)], none.schema)
    for labels in (none, few):
        quality, toxicity = score_quality(docs, labels).toPandas(), score_toxicity(docs, labels).toPandas()
        assert sorted(quality["doc_id"]) == sorted(toxicity["doc_id"]) == [0, 1, 2, 3]
        assert quality.loc[quality["doc_id"] < 3, "score"].eq(0).all()
    assert score_quality(docs.limit(0), few).count() == score_toxicity(docs.limit(0), few).count() == 0


def test_pipeline_drops_documents_of_similarity_above_80_percent(spark):
    words = [f"w{i}" for i in range(1004)]
    near = words[:900] + [f"v{i}" for i in range(104)]  # 896 of 1,104 shingles are shared: 0.81
    docs = frame(spark, [" ".join(words), " ".join(near), " ".join(near[500:] + words[:300])])
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_rows_without_own_ids_are_judged_each(spark, tmp_path):
    draw = random.Random(14)
    item, good = prose(draw, 40), [prose(draw, 80) for _ in range(4)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, *rows):
        docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    for i in (None, 7):
        assert left(corpus_pipeline.good_documents, (i, good[0]), (i, "too short")) == [(i, good[0])]
        assert left(corpus_pipeline.without_benchmark_items, (i, good[0]), (i, f"{good[1]} {item}")) == [(i, good[0])]
        assert left(corpus_pipeline.one_of_each_group, (i, good[0]), (i, good[0]), (i, good[1])) == sorted([(i, good[0]), (i, good[1])], key=str)
        passage, own = "\n".join(re.sub("[.,]", "", prose(draw, 12)) for _ in range(6)), [re.sub("[.,]", "", prose(draw, 12)) for _ in range(12)]
        cut = left(corpus_pipeline.without_repeated_lines, (i, "\n".join(own)), (i, f"{passage}\n{good[2]}\n{passage}"), (1, passage))
        assert cut == sorted([(1, passage), (i, "\n".join(own)), (i, good[2] + "\n")], key=str)


def test_pipeline_stages(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("hash", F.lit("extra"))
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality_rules", "line_dedup", "near_duplicates", "decontamination", "packing"]
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, mid_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_near_copies_of_texts_that_share_an_id(spark):
    draw = random.Random(21)
    one, other = prose(draw, 200), prose(draw, 200)
    docs = [(5, one), (5, other), (9, other + " more"), (2**60 + 1, one + " more"), (None, other + " end")]
    rows = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r["component_id"] for r in rows] == [5] * 5
    named = near_duplicate_groups(spark.createDataFrame([("b", one), ("a", one + " more"), ("c", other)], "doc_id string, text string"))
    assert {r["doc_id"]: r["component_id"] for r in named.collect()} == {"a": "a", "b": "a", "c": "c"}


def test_labelled_sample_is_bounded_where_ids_repeat(spark):
    docs = spark.range(3000).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, 1), (2, None)], "doc_id long, toxic int")
    assert sorted(r["doc_id"] for r in labelled_sample(docs, labels, "toxic", 10).collect()) == [0, 1]


def test_keys_are_found_by_their_context(spark):
    """Made-up keys in lines of settings."""
    texts = [f'the token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(20)] + ['his token = "abc123-x"', 'volume = "7b"', "0123456789abcdef" * 3]
    rows = {r["doc_id"]: r["spans"] for r in find_personal_data(frame(spark, texts)).collect()}
    assert rows[0] == "other:13:53" and rows[20] == "other:13:21" and rows[21] == rows[22] == ""
