"""Collocations, spelling variants and phrase fingerprints against plain Python versions, on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np

from ordermart.llm.collocations import SLICE_BYTES, mine_collocations, phrase_places
from ordermart.llm.phrase_fingerprints import add_phrases, fingerprint_documents
from ordermart.llm.spelling_variants import count_words, group_spellings, near_pairs


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(count: int = 400) -> list[str | None]:
    """Made-up texts of few words, so that phrases and near words repeat, with odd ones among them."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(5, 10))) for _ in range(60)]
    out: list[str | None] = [None, "", " \n\t ", "., ;", "y" * 50_000, "y" * 50_000, "the the the the " * 500]
    for _ in range(count):
        chosen = draw.choices(words, range(1, 61), k=draw.randrange(1, 40))
        out.append("".join(w.title() + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for w in chosen))
    return out


def plain_collocations(rows, least, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[k:] for k in range(size)]))
    out = []
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            around = [n for p, n in count.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:]) and n >= least]
            if len(phrase) > 1 and a >= least and not any(100 * n >= 50 * a for n in around):
                score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    rows = [(("en", "fr", None)[i % 3], t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count long, phrase string")
    for least, top in ((10, 50), (3, 2000)):
        found = sorted(map(tuple, mine_collocations(docs.repartition(5), least, top).collect()))
        assert found == plain_collocations(rows, least, top)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_phrases_of_a_slice_need_little_memory():
    line = b" ".join(b"word%d" % (i % 977) for i in range(2_000)) + b"\n"
    text = line * (SLICE_BYTES // len(line))
    places = phrase_places("en", text[: len(line)])  # tables that all slices share are made here
    assert [len(found[0]) for found in places] == [2_000, 1_999, 1_998]
    tracemalloc.start()
    for _ in phrase_places("en", text):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * len(text)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_composed_acceptor_finds_all_pairs_one_edit_apart():
    draw = random.Random(3)
    for _ in range(60):
        words = [(g, w) for g in range(3) for w in sorted({"".join(draw.choices("abc", k=draw.randrange(6))) for _ in range(20)})]
        found = near_pairs(np.array([g for g, _ in words]), [w for _, w in words], np.full(3, True))
        assert sorted(tuple(sorted(p)) for p in found.tolist()) == [
            (i, j) for i, (g, a) in enumerate(words) for j, (h, b) in enumerate(words) if i < j and g == h and one_edit(a, b)]


def test_spellings_equal_all_pairs(spark):
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts())]
    count = collections.Counter()
    for doc_id, text in rows:
        for run in re.findall("[a-zÀ-ÿ]+", lowered(text)):
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            count[run if check % 31 else run[: check % len(run)] + run[check % len(run) + 1 :]] += 1
    words = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] for w in words if near[w] and words[near[w][0]] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = sorted((w, form.get(w) or "", root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())
    assert form
    counted = count_words(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")).filter("n >= 2")
    for task_rows in (200_000, 5):  # the second one deals crowded parts out again
        found = group_spellings(counted, task_rows).fillna({"form": "", "form_n": 0})
        assert sorted(map(tuple, found.collect())) == expected
    assert group_spellings(counted.limit(0)).count() == 0


def plain_phrases(text: str) -> set[str]:
    known, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.add(text[start:end])
            start = end
    return known


def test_phrases_and_likeness(spark):
    rows = list(enumerate(texts(150)))
    for _, text in rows[:60]:
        _, ends, _ = add_phrases(root := {}, root, text or "")
        assert {(text or "")[a:b] for a, b in zip([0, *ends], ends)} == plain_phrases(text or "")
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, part string").repartition(7)
    found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(found) == len(rows)
    for (i, text), (j, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, value in ((edited, found[i].near_edited), (following, found[i].near_next)):
            a, b = plain_phrases(text), plain_phrases(other)
            assert abs(value - (len(a & b) / len(a | b) if a | b else 1)) < 0.3
        assert (found[i].fingerprint == found[j].fingerprint) == (plain_phrases(text) == plain_phrases(following))


def test_fingerprints_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "abcdefgh"), (5, "abcdefgh"), (None, "x"), (None, None)], "doc_id long, text string")
    found = fingerprint_documents(docs).collect()
    assert sorted(r.n_chars for r in found) == [0, 1, 8, 8]
    assert len({r.fingerprint for r in found if r.doc_id == 5}) == 1
    alone = fingerprint_documents(docs.limit(1)).collect()
    assert len(alone) == 1 and alone[0].near_next == 1
    assert fingerprint_documents(docs.limit(0)).count() == 0
