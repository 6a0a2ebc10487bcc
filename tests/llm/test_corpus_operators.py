"""Corpus operators against plain Python on small odd tables.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from vellum.llm import (bpe, decontamination, html, languages, licences, repetition, resampling,
                        sanitisation, simhash, substrings)
from vellum.llm.components import connected_components

random.seed(7)
VOCABULARY = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(400)]


def prose(words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


COPY = prose(120, 1)
TEXTS = [
    (1, COPY), (2, COPY), (3, COPY.replace(" ", "\n", 3)), (4, None), (5, ""), (6, " \n\t "), (7, "One"),
    (8, prose(60, 2) + " " + prose(60, 3) + " " + prose(60, 2)), (9, "ab " * 4000), (10, prose(30_000, 4)),
    (11, "x" * 30_000), (12, "Ünï çödé 日本語 🎉 \x00 \x1c end"), (13, prose(80, 5)), (13, prose(80, 6)), (14, COPY),
    (14, COPY), (15, "same line\nsame line\n\n\nother line\nsame line"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeated ids and rows, blank and very long texts, and clashing column names."""
    rows = [(i, text, "en", None, 0, "own", 1.5) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "key string, fingerprint double").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = [(i, 100) for i in range(101, 161)] + [(i, 7) for i in range(8, 40)] + [(2, 1), (3, 1)]
    assert rows_of(found, "node", "low") == sorted(expected, key=repr)


def test_bit_planes_find_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(0, 300, 3):
        prints[i + 1] = prints[i] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, i % 7, dtype=np.uint64),
                                                         initial=np.uint64(0))
    ends = np.where(np.arange(300) < 130, 130, 300)
    for bits in (1, 3, 5):
        got = {(int(a), int(b)) for x, y in simhash.close_rows(prints, ends, bits) for a, b in zip(x, y)}
        assert got == {(a, b) for a in range(300) for b in range(a + 1, ends[a])
                       if int(prints[a] ^ prints[b]).bit_count() <= bits}


def test_near_duplicates(docs, nothing):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, plain(t)) for i, t in TEXTS]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = [(i, p, min(prints[k][0] for k in range(len(prints)) if group[k] == group[n]))
                for n, (i, p) in enumerate(prints)]
    got = [(i, p & (1 << 64) - 1, c) for i, p, c in rows_of(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id")]
    assert sorted(got) == sorted(expected)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(
        min(prints[k][0] for k in range(len(prints)) if group[k] == g) for g in set(group))
    assert simhash.near_duplicates(nothing).count() == 0


def test_only_the_copy_goes_where_rows_share_an_id(spark):
    rows = [(1, COPY), (2, COPY), (2, prose(90, 40)), (2, prose(90, 41)), (None, COPY), (None, prose(90, 42)), (3, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, root int").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert rows_of(kept, "doc_id", "text") == sorted([rows[0], *rows[2:4], *rows[5:]], key=repr)


def test_more_prints_of_one_key_than_a_chunk_holds(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    prints = spark.createDataFrame([((1 << 40) + i,) for i in range(200)], "fingerprint long")
    cells = simhash._cells(prints, 3).repartition("cell").sortWithinPartitions("cell")
    links = cells.mapInArrow(lambda b: simhash._local_links(b, 3), "a long, b long")
    assert connected_components(links).select("low").distinct().count() == 1


def test_repetition_counts(docs, nothing):
    expected = []
    for i, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k for p in range(len(words) - 2) if windows[tuple(words[p:p + 3])] > 1 for k in range(p, p + 3)}
        expected.append((i, len(words), sum(map(len, words)), len(again)))
    got = repetition.repetition_rules(docs)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_repeat_words") == sorted(expected, key=repr)
    by_id = {r["doc_id"]: r for r in got.collect()}
    assert by_id[8]["longest_repeat"] == 60 and by_id[8]["kept"] is False and by_id[1]["kept"] is True
    assert by_id[15]["n_dup_lines"] == 2 and by_id[9]["longest_repeat"] == 3999
    assert repetition.repetition_rules(nothing).count() == 0


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        first = np.concatenate(([0], np.sort(rng.integers(0, 60, 3)), [60]))
        words = rng.integers(0, 3, 60)
        expected = []
        for lo, hi in zip(first, first[1:]):
            own = words[lo:hi].tolist()
            expected += [max((next((k for k in range(len(own)) if max(a, b) + k >= len(own) or own[a + k] != own[b + k]), 0)
                              for b in range(len(own)) if b != a), default=0) for a in range(len(own))]
        assert repetition.longest_repeats(words, first).tolist() == expected


def test_resampling_keeps_good_documents(spark, nothing):
    rows = [(i, prose(80, i) + (" vile foul" * 2 if i % 5 == 0 else ""), i % 3 != 0) for i in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i, _, known in rows if known] + [(None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = resampling.resampled(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids == {r["doc_id"] for r in resampling.sample_weights(docs, labels).collect()}
    assert sum(i % 5 == 0 for i in ids) <= 15 and sum(i % 5 != 0 for i in ids) >= 1170
    assert resampling.resampled(docs, labels.limit(0)).count() == len(rows)
    assert resampling.resampled(nothing, labels).count() == 0


def test_resampling_learns_from_a_few_hundred_labels(spark):
    rows = [(i, prose(80, i) + (" vile" if i % 25 == 0 else "")) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 25 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    ids = {r["doc_id"] for r in resampling.resampled(docs, labels).collect()}
    assert sum(i % 25 == 0 for i in ids) <= 10 and sum(i % 25 != 0 for i in ids) >= 900


def test_personal_data_is_found_and_hidden(spark, docs, nothing):
    text = ("é mail a.b@x.example.org, at 10.0.255.1 not 10.0.256.1; card 4111 1111-1111 1111 not 4111111111111112; "
            "call +1 (555) 010-9999 or +1 23. x@y z@w.example")
    rows = spark.createDataFrame([(1, text, "k"), (2, None, "k"), (3, "@" * 20_000 + "1." * 20_000, "k"), (3, text, "k")],
                                 "doc_id long, text string, key string")
    found = {(r["doc_id"], tuple((s["kind"], (text[s["start"]:s["end"]])) for s in r["spans"]))
             for r in sanitisation.find_personal_data(rows).where("doc_id != 3").collect()}
    expected = (("email", "a.b@x.example.org"), ("ip", "10.0.255.1"), ("card", "4111 1111-1111 1111"),
                ("phone", "+1 (555) 010-9999"), ("email", "z@w.example"))
    assert found == {(1, expected), (2, ())}
    clean = sanitisation.sanitised(rows)
    assert clean.columns == rows.columns and clean.count() == 4
    assert clean.where("doc_id = 1").first()["text"] == (
        "é mail [EMAIL], at [IP] not 10.0.256.1; card [CARD] not 4111111111111112; call [PHONE] or +1 23. x@y [EMAIL]")
    assert sanitisation.find_personal_data(nothing).count() == 0
    assert rows_of(sanitisation.sanitised(docs), "doc_id", "text") == rows_of(docs, "doc_id", "text")


def test_words_that_disclose_a_person_are_hidden(spark):
    rows = [(i, f"{prose(8, i)} Zorblax wrote from zb@mail.example {prose(8, 50 + i)}") for i in range(6)]
    rows += [(i, prose(40, i) + " wrote from") for i in range(6, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in sanitisation.sanitised(docs).collect()}
    assert all("Zorblax" not in texts[i] and "wrote" in texts[i] and "[EMAIL]" in texts[i] for i in range(6))
    assert all(texts[i] == text for i, text in rows[6:])
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in sanitisation.find_personal_data(docs).collect()}
    assert spans[0] == ["term", "email"] and spans[10] == []


def test_a_name_far_from_the_address_is_hidden(spark):
    rows = [(i, f"Zorblax {prose(120, i)} from zb@mail.example {prose(8, 50 + i)}") for i in range(6)]
    rows += [(i, prose(140, i) + " from") for i in range(6, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in sanitisation.sanitised(docs).collect()}
    assert all("Zorblax" not in texts[i] and "from [EMAIL]" in texts[i] for i in range(6))
    assert all(texts[i] == text for i, text in rows[6:])


def test_a_name_is_hidden_however_many_copies_its_letters_have(spark):
    letters = [f"Zorblax wrote from zb@mail.example {prose(12, 50 + i)}" for i in range(6)]
    rows = [(i, letters[i % 6]) for i in range(60)] + [(i, prose(40, i) + " wrote from") for i in range(60, 360)]
    texts = {r["doc_id"]: r["text"] for r in sanitisation.sanitised(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in texts[i] and "wrote from [EMAIL]" in texts[i] for i in range(60))
    assert all(texts[i] == text for i, text in rows[60:])


def test_languages_of_mixed_and_odd_texts(spark, nothing):
    def text(syllables, seed, n=60):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))

    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "eit"], "ru": ["да", "не", "ло", "ка"]}
    rows = [(i, text(s, i), name) for name, s in kinds.items() for i in range(30)] + [(99, None, "aa"), (98, "x", None)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(s, 1000 + i), name) for i, (name, s) in enumerate(kinds.items())]
    asked += [(10, None, "und"), (11, "", "und"), (12, "12 ?! 🎉", "und"),
              (13, text(kinds["aa"], 5, 40) + " " + text(kinds["bb"], 6, 20), "bb")]
    got = {r["doc_id"]: r for r in languages.identify(
        spark.createDataFrame([(i, t) for i, t, _ in asked], "doc_id long, text string"), model).collect()}
    assert {i: got[i]["lang_pred"] for i, _, _ in asked[:-1]} == {i: name for i, _, name in asked[:-1]}
    assert len(got[13]["spans"]) == 2 and 0.4 < got[13]["score"] < 0.7
    parts = [text(kinds["ru"], 5, 40), text(kinds["bb"], 6, 20)]
    mixed = spark.createDataFrame([(1, f" {parts[0]}  {parts[1]}\n")], "doc_id long, text string")
    end = 1 + len(parts[0])
    assert [tuple(s) for s in languages.identify(mixed, model).first()["spans"]] == [
        (1, end, "ru"), (end + 2, end + 2 + len(parts[1]), "bb")]
    empty = languages.learn(nothing)
    assert languages.identify(nothing, empty).count() == 0
    assert {r["lang_pred"] for r in languages.identify(spark.createDataFrame([(1, "a b")], "doc_id long, text string"),
                                                       empty).collect()} == {"und"}


def test_viterbi_equals_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(30):
        scores = rng.normal(size=(6, 3)) * 3
        paths = np.stack(np.meshgrid(*[range(3)] * 6, indexing="ij"), -1).reshape(-1, 6)
        value = scores[np.arange(6), paths].sum(1) - 2.0 * (np.diff(paths) != 0).sum(1)
        path = languages.viterbi(scores, 2.0)
        assert np.isclose(scores[np.arange(6), path].sum() - 2.0 * (np.diff(path) != 0).sum(), value.max())


@pytest.mark.parametrize("length", [20, 100])
def test_repeated_bytes_are_removed(docs, nothing, length):
    by_id: dict[int, list[bytes]] = {}
    for i, text in sorted(set(TEXTS), key=lambda x: (x[0], x[1] or "")):
        by_id.setdefault(i, []).append((text or "").encode())
    first: dict[bytes, tuple[int, int]] = {}
    for i, texts in by_id.items():
        for data in texts:
            for p in range(len(data) - length + 1):
                window = data[p:p + length]
                first[window] = min(first.get(window, (i, p)), (i, p))
    expected = []
    for i, text in TEXTS:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < (i, p):
                gone[p:p + length] = True
        expected.append((i, len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = [(i, n, r, bytes(k)) for i, n, r, k in
           rows_of(substrings.remove_repeats(docs, length), "doc_id", "n_bytes", "n_removed", "kept")]
    assert sorted(got) == sorted(expected)
    assert substrings.remove_repeats(nothing, length).count() == 0


def test_fragments_of_a_hot_anchor_are_dealt_out(spark, monkeypatch):
    footer = "the same short notice under every text"
    rows = [(i, prose(12, i) + footer + prose(12, i % 50)) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = rows_of(substrings.remove_repeats(texts, 60), "doc_id", "n_removed", "kept_sha256")
    compare, most = substrings._kept_windows, []

    def watched(parts, length):
        most.append(max((r["count"] for r in parts.groupBy("anchor").count().collect()), default=0))
        return compare(parts, length)

    monkeypatch.setattr(substrings, "_kept_windows", watched)
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 20 * 2 * 60)
    assert rows_of(substrings.remove_repeats(texts, 60), "doc_id", "n_removed", "kept_sha256") == expected
    assert most[0] <= 20 and any(n for _, n, _ in expected)


def test_byte_pairs_equal_the_reference_library(docs, nothing):
    path = bpe.rank_path()
    encoder = bpe.Encoder(bpe.read_ranks(path))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = [t or "" for _, t in TEXTS] + ["a  b ", " x\n y", "<|endoftext|>", "don't we'll", "é" * 999 + " 's", "  q "]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    encoded = bpe.encode_texts(docs, path)
    decoded = [(i, bytes(b)) for i, b in rows_of(bpe.decode_tokens(encoded, path), "doc_id", "decoded")]
    assert sorted(decoded) == sorted((i, (t or "").encode()) for i, t in TEXTS)
    digests = {r["decoded_sha256"] for r in bpe.token_digests(docs, path).collect()}
    assert digests == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in TEXTS}
    assert bpe.encode_texts(nothing, path).count() == 0


def test_masks_survive_any_two_substitutions():
    places = [{start + i for i in mask} for mask in decontamination.MASKS
              for start in range(decontamination.MIN_WORDS - mask[-1])]
    assert all(any(not {a, b} & place for place in places) for a in range(13) for b in range(a))


def test_masks_survive_a_fifth_of_the_words_replaced():
    def fewest(masks, n):
        """By length up to ``n``: how many words must be replaced until no mask fits."""
        states, out = {(): 0}, [0]
        for _ in range(n):
            longer = {}
            for last, cost in states.items():
                for equal in (False, True):
                    own = (*last, equal)[-11:]
                    if not any(len(own) > m[-1] and all(own[i - m[-1] - 1] for i in m) for m in masks):
                        longer[own] = min(longer.get(own, n), cost + (not equal))
            states = longer
            out.append(min(states.values()))
        return out

    # Longer stretches consist of such ones.
    long, short = fewest(decontamination.MASKS, 25), fewest(decontamination.SHORT_MASKS, 12)
    assert all(5 * long[n] > n for n in range(13, 26)) and all(5 * short[n] > n for n in range(5, 13))


def test_overlaps_with_words_replaced_at_every_place():
    for n in range(13, 21):
        item = prose(n, 300 + n).split()
        changed = [{a, b} for a in range(n) for b in range(a + 1)] + [set(range(4, n, 5))]
        texts = [" ".join(["before", *("new" if i in gone else w for i, w in enumerate(item)), "after"])
                 for gone in changed]
        passages = decontamination.Passages([1], [" ".join(item)])
        assert sorted(passages.search(pa.array(texts), 0.8)) == [
            (row, 0, 1, n, n - len(gone)) for row, gone in enumerate(changed)]


def test_benchmark_passages_are_found(spark, docs, nothing):
    item = prose(30, 77).split()
    changed = [*item]
    changed[4], changed[11], changed[20] = "new", "other", "third"
    rows = [(1, prose(50, 8) + " " + " ".join(item).upper() + "! " + prose(50, 9)), (2, "x, " + ", ".join(changed)),
            (3, " ".join(item[:10])), (4, None), (5, prose(500, 10)), (1, prose(20, 11))]
    texts = spark.createDataFrame([(i, t, "e") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, "six words make a short item")],
                                      "item_id long, text string")
    found = decontamination.find_contamination(texts, benchmark)
    assert rows_of(found, "doc_id", "item_id", "first_word", "n_words", "n_equal") == [(1, 7, 50, 30, 30), (2, 7, 1, 30, 27)]
    clean = decontamination.drop_contaminated(texts, benchmark)
    assert clean.columns == texts.columns and sorted(r["doc_id"] for r in clean.collect()) == [1, 3, 4, 5]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_items_of_every_length_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices("abc", k=rng.randrange(0, 30)))) for i in range(60)]
    items = [(i, " ".join(rng.choices("abc", k=1 + i % 8))) for i in range(40)] + [(40, "..."), (41, None)]

    def held(text, item):
        text, item = text.split(), (item or "...").replace(".", "").split()
        return any(5 * sum(a == b for a, b in zip(item, text[at:])) >= 4 * len(item)
                   for at in range(len(text) - len(item) + 1)) if item else False

    found = decontamination.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(found, "doc_id", "item_id") == sorted(
        ((i, n) for i, text in texts for n, item in items if held(text, item)), key=repr)


def test_page_layout():
    page = """<head><title>no</title></head><p>One <b>two<p>Three<br>four<ul><li>a<li>b<ol><li>c</ol></ul>
      <table><tr><th>Name<th>Age<tr><td>Bartholomew<td>41<tr><td>Ann<td>3</table><div hidden>no</div>
      <p style="display: none">no</p><script>if (a < b) "</p>"</script><pre>x  y</pre>3 &lt; 4"""
    assert html.visible_text(page) == (
        "One two\n\nThree\nfour\n\n- a\n- b\n  1. c\n\nName         Age\nBartholomew  41\nAnn          3\n\nx  y\n\n3 < 4")
    assert html.visible_text(None) == "" and html.visible_text("a < b<i>x") == "a < bx"


@pytest.mark.parametrize("page, text", [
    ('<div data-x="<b>hi</b>">ok</div>', "ok"), ("<p title = 'a > b'>x</p><a href=x?a=\"1>y</a>", "x\n\ny"),
    ('<img alt="a>b" src=x>shown', "shown"), ("<p class=it's>one</p><p class=it's>two", "one\n\ntwo"),
    ('<svg><title>no</title><defs/><text x="1">Axis</text><path d="M0"/></svg> end', "Axis end"),
    ("<math><mi>x</mi><mo>=</mo><annotation>tex</annotation></math>", "x="), ("1 <b", "1 <b"), ("a <i b", "a <i b"),
])
def test_quoted_attributes_and_drawings(page, text):
    assert html.visible_text(page) == text


def test_deep_nesting_and_broken_tags_take_linear_time():
    for page in ("<div>" * 100_000 + "x", "<ul><li>" * 50_000 + "x", "<a " * 100_000 + ">x", '<a b="' * 100_000 + ">x"):
        start = time.process_time()
        assert html.visible_text(page).strip("- ").endswith("x")
        assert time.process_time() - start < 10


def test_pages_with_nulls_and_repeats(spark):
    pages = spark.createDataFrame([(1, "<p>x", 0), (1, "<p>x", 0), (2, None, 0), (None, "", 0)],
                                  "page_id long, html string, text int")
    assert rows_of(html.extract_pages(pages), "page_id", "text") == [(1, "x"), (1, "x"), (2, ""), (None, "")]
    assert html.extract_pages(pages.limit(0)).count() == 0


def test_places_in_texts_of_many_words(spark):
    # 40,000 numbers take over three levels of sums; the addresses are made up.
    text = " ".join(f"{i} ü{i}@mail.example" if i % 1000 == 0 else str(i * 7) for i in range(40_000))
    found = sanitisation.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    expected = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s.start, s.end) for s in found.spans if s.kind == "email"] == expected


def test_licence_notices(spark, docs, nothing):
    rows = [(1, "Intro\nLicensed under the Apache License, Version 2.0.\nend"), (2, "All  rights, reserved. CC-BY"), (3, None),
            (4, "the apache said version"), (5, "general public\x00license"), (5, "rights all reserved")]
    got = rows_of(licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")),
                  "doc_id", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert got == [(1, 0, None, None, "", "apache-2.0", 1.0), (2, 2, 0, 3, "cc-by,reserved", "cc-by,reserved", 1.0),
                   (3, 0, None, None, "", "", 0.0), (4, 0, None, None, "", "", 0.0),
                   (5, 0, None, None, "", "", 0.0), (5, 1, 0, 0, "gpl", "gpl", 1.0)]
    assert licences.find_licences(docs).count() == len(TEXTS)
    assert licences.find_licences(nothing).count() == 0


def test_notices_that_wrap(spark):
    notices = {
        "mit": """
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction""",
        "bsd": """
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
        "mpl-2.0": """
// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this file""",
        "apache-2.0": "Licensed under the Apache\nLicense, Version 2.0",
        "cc-by-4.0,cc-by-sa-4.0": "Licensed under CC\nBY 4.0\n" + prose(30, 1) + "\nLicensed under\nCC BY-SA 4.0",
        "": "Permission is hereby granted, free of charge,\n" + prose(30, 2) + "\nto any person obtaining a copy",
    }
    rows = [(i, f"{prose(20, i)}\n{text}\n{prose(20, 50 + i)}") for i, text in enumerate(notices.values())]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r["doc_id"]: set(r["labels"].split(",")) - set(r["base_labels"].split(",")) for r in got}
    assert found == {i: set(labels.split(",")) - {""} for i, labels in enumerate(notices)}


def test_notices_equal_comparing_all_word_sets(spark):
    rng, sets = random.Random(5), {t: set(t.split()) for t in licences.TEMPLATES}
    vocabulary = sorted(set().union(*sets.values())) + VOCABULARY[:20]
    texts = [" ".join(rng.choices(vocabulary, k=25) + rng.sample(sorted(own), rng.randint(4, len(own))))
             for own in rng.choices(list(sets.values()), k=300)]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.6)
    labels = {r.doc_id: set(r.labels.split(",")) - {"", *licences.PHRASES.values()} for r in found.collect()}
    for i, text in enumerate(texts):
        words = set(text.split())
        share = {t: len(own & words) / len(own) for t, own in sets.items()}
        hits = [t for t, own in sets.items() if share[t] >= 0.6 and not {
            w for w in own - words if w.isdigit() or w in {"lesser", "affero", "sa", "nc"}}]
        assert labels[i] == {licences.TEMPLATES[t] for t in hits if not any(
            sets[t] < sets[o] and share[o] >= share[t] for o in hits)}


@pytest.mark.parametrize("wrap", [" ", "\n"])
def test_each_gnu_licence_gets_its_own_label(spark, wrap):
    kinds = {"": ("gpl", ("2", "3")), "Lesser ": ("lgpl", ("2.1", "3")), "Affero ": ("agpl", ("3",))}
    rows, expected = [], {}
    for kind, (name, versions) in kinds.items():
        for version in versions:
            notice = f"This work is licensed under the GNU {kind}General Public License, version {version}."
            expected[len(rows)] = {"gpl", f"{name}-{version if '.' in version else version + '.0'}"}
            rows.append((len(rows), f"{prose(20, len(rows))}\n{notice.replace(' ', wrap)}\n{prose(20, 70)}"))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: set(r.labels.split(",")) for r in found} == expected


def test_pipeline_keeps_the_columns_of_documents(spark, odd):
    import corpus_pipeline
    docs = corpus_pipeline.table(spark, odd, "documents")
    stage, before = docs, docs.count()
    for name, run in corpus_pipeline.STAGES[:-1]:
        stage = corpus_pipeline.stored(run(spark, stage, odd), "test_stage")
        assert stage.columns == docs.columns, name
        assert 0 < stage.count() <= before
        before = stage.count()
    assert corpus_pipeline.STAGES[-1][1](spark, stage, odd).count() == before
    assert os.environ["TOKENIZER_DIR"]
