"""Text operators against brute-force versions over small made-up rows."""

import hashlib
import os
import random
import re
import sys
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import WORD, documents, texts

from comanda.llm import (exact_duplicates, language, licenses, mixing, near_duplicates, packing, quality,
                         repeated_passages, sharding, toxicity)


def words(text):
    return WORD.findall(text or "")


def key(row):
    return tuple((x is None, x) for x in row)


def same(got, want):
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_repeated_passages_match_brute_force(spark):
    first = {}
    for i, text in sorted(texts(), key=lambda r: (r[0] is None, r[0] or 0)):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), (i is None, i))
    want = []
    for i, text in texts():
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (i is None, i):
                gone[k:k + 13] = [True] * 13
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want.append((i, len(w), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(x[2] for x in want) > 100
    same(repeated_passages.remove_repeats(documents(spark), blocks=5).collect(), want)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    sets = {}
    for i, text in texts():
        if i is not None:
            w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # until labels have travelled everywhere
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    want = [(i, len(sets[i]), group[i], i == group[i]) for i, _ in texts() if i is not None]
    got = near_duplicates.group_near_duplicates(documents(spark), width)
    same(got.where("doc_id is not null").collect(), want)
    assert got.where("doc_id is null and kept").count() == 2


def test_links_not_through_the_lowest_document_are_found(spark):
    """2 and 3 are alike, 1 is close to both but linked with neither."""
    base = [f"w{i}" for i in range(100)]
    near = [*base[:84], *(f"x{i}" for i in range(16))]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join([*near[:-1], "y"]))]
    got = near_duplicates.group_near_duplicates(documents(spark, rows), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 2}


def test_exact_duplicates_match_brute_force(spark):
    groups = defaultdict(list)
    for i, text in texts():
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    want = [(i, min(g)[3], len(g), i == min(g)[3]) for g in groups.values() for *_, i in g]
    same(exact_duplicates.group_duplicates(documents(spark)).select("doc_id", "keep_id", "group_size", "kept").collect(), want)


def test_filters_decide_row_by_row(spark):
    """Ids that several texts share, repeated rows and copies without an id."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d + " "), (None, a), (4, "12"), (4, b + " more")]

    def left(docs):
        return sorted(((r.doc_id, r.text) for r in docs.collect()), key=key)

    exact = [(1, a), (2, b), (3, c), (4, "12"), (4, b + " more"), (None, d + " ")]
    assert left(exact_duplicates.drop_duplicates(documents(spark, rows))) == sorted(exact, key=key)
    near = [(1, a), (2, b), (3, c), (4, "12"), (None, d + " ")]
    assert left(near_duplicates.drop_near_duplicates(documents(spark, exact))) == sorted(near, key=key)
    profiles = language.Profiles({"en": [a + b]})
    assert left(language.keep_identified(documents(spark, near + [(4, d)]), profiles)) == sorted(
        [x for x in near if x[1] != "12"] + [(4, d)], key=key)


def test_quality_measures_match_brute_force(spark):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(7, 47)], "doc_id long, quality int, toxic int")
    want = []
    for i, text in texts():
        text, w = text or "", words(text)
        count, again, seen, lines = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7)), [False] * len(w), set(), 0
        for k in range(len(w) - 7):
            if count[tuple(w[k:k + 8])] > 1:
                again[k:k + 8] = [True] * 8
        for line in text.split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), lines, sum(again),
                     len(w) < 20 or 100 * sum(again) > 30 * len(w)))
    got = quality.rate(documents(spark), labels)
    same(got.drop("score", "kept").collect(), want)
    assert got.where("base_failed and kept").count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    got = sharding.assign_shards(documents(spark), 3).collect()
    same([(r.doc_id, r.size, r.text_crc32) for r in got],
         [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts()])
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = documents(spark, [(i, "x" * 92) for i in range(600)])
    assert all(abs(r.bytes - 20000) <= 300 for r in
               sharding.assign_shards(even, 3).groupBy("shard").agg(F.sum("size").alias("bytes")).collect())


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90)) for i in range(3, 400)] + [(0, None), (1, "")]
    got = mixing.mix_sources(documents(spark, rows), (3, 1, 2), 1.5).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    taken, goal = Counter(), {}
    for r in got:
        taken[r.source_size] += r.taken
        goal[r.source_size] = r.target
    assert abs(sum(goal.values()) - 1.5 * sum(r.size for r in got)) < 1
    assert all(abs(taken[s] - goal[s]) <= 0.01 * goal[s] for s in goal)


def test_targets_fill_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.share_targets(sources, (3, 1, 2), 1.5).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(295 / 3) and got[None] == pytest.approx(590 / 3)


def test_packing_is_tight_and_token_exact(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary())
    rows = [*texts(), (60, "Don't  I'LL b_c 12ab é’s İst <|endoftext|>x\x1cy\xa0z ŉ")]
    want = []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 128):
            part = ids[k:k + 128]
            want.append((i, k // 128, k, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))))
    got = packing.pack(documents(spark, rows), vocabulary(), 128).collect()
    same([r[:5] for r in got], want)
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(parts[-1]), 0)])) and sum(parts[-1]) <= 128
        assert parts[0][0] == 0
    assert len(filled) <= -(-sum(x[3] for x in want) // 128) + 1


def test_fillings_waste_as_little_as_possible():
    """Also where the longest piece that fits leads astray, and many short ones hide the way back."""
    counts = [0] * 1001
    counts[600], counts[500] = 1, 2
    for n in range(6, 397, 6):
        counts[n] = 50
    assert packing.best_filling(counts, 1000) == [500, 500]
    dice = random.Random(3)
    for _ in range(200):
        pieces = [dice.randint(1, 30) for _ in range(dice.randint(0, 8))]
        room = dice.randint(0, 60)
        sums = {0}
        for n in pieces:
            sums |= {x + n for x in sums if x + n <= room}
        got = packing.best_filling([pieces.count(n) for n in range(61)], room)
        assert sum(got) == max(sums) and not Counter(got) - Counter(pieces)


def test_bin_completion_finds_the_fewest_sequences():
    """Against trying every place for every piece."""
    def fewest(pieces, rooms=()):
        if not pieces:
            return len(rooms)
        n, *rest = pieces
        fits = {r: (*rooms[:i], r - n, *rooms[i + 1:]) for i, r in enumerate(rooms) if r >= n}
        return min(fewest(rest, after) for after in [*fits.values(), (*rooms, size - n)])

    dice = random.Random(8)
    cases = [(dice.randint(8, 30), dice.randint(0, 8)) for _ in range(150)]
    cases = [(size, [dice.randint(1, size // dice.randint(1, 2)) for _ in range(n)]) for size, n in cases]
    for size, pieces in [(20, [10, 7, 7, 6, 5, 5]), *cases]:
        got = packing.complete([pieces.count(n) for n in range(size + 1)], size)
        assert Counter(n for times, filling in got for n in filling * times) == Counter(pieces)
        assert all(sum(filling) <= size for _, filling in got)
        assert sum(times for times, _ in got) == fewest(sorted(pieces, reverse=True))


def test_licenses_in_other_spellings(spark):
    rows = [(1, licenses.MIT.replace("\n", " ").replace("MIT License Copyright (c) <year> <copyright holders>", "MIT LICENSE")),
            (2, "some text\n\nCopyright 2020 A. Person\nreleased under the mit licence"),
            (3, "This work is licensed under the GNU General Public License v3"), (4, "the MIT License is short"), (5, None)]
    got = licenses.scan_licenses(documents(spark, rows), licenses.known_digests(spark)).collect()
    assert {(r.doc_id, r.license_id, r.scope) for r in got} == {
        (1, "MIT", "text"), (1, "MIT", "line"), (2, "MIT", "line"), (3, "GPL-3.0-only", "text"), (3, "GPL-3.0-only", "line")}


@pytest.mark.parametrize("width", [30, 47, 60, 72, 79, 100, 5000])
def test_licenses_at_any_line_width(spark, width):
    known = [("MIT", licenses.MIT), ("ISC", licenses.ISC)]
    rows = []
    for i, (_, text) in enumerate(known):
        title, owner, *body = text.split("\n")
        rows.append((i, "\n".join([title, owner, *textwrap.wrap(" ".join(body), width)])))
    for name, text in licenses.whole_texts():
        if "<name of author>" not in text:  # there a copyright statement stands within a paragraph
            owned = re.sub(r"(?mi)^(\W*copyright \(c\).*)$", r"\n\1\n", text)
            known.append((name, text))
            rows.append((len(rows), "\n\n".join(
                x if re.match(r"(?i)\W*copyright [(\[]", x) else textwrap.fill(x, width, break_long_words=False)
                for x in re.split(r"\n\s*\n", owned))))
    got = licenses.scan_licenses(documents(spark, rows), licenses.known_digests(spark)).where("scope = 'text'").collect()
    assert {(r.doc_id, r.license_id) for r in got} == {(i, name) for i, (name, _) in enumerate(known)}


def test_whole_licenses_with_and_without_titles(spark):
    """One text of each licence that has a short title on lines of its own."""
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License",
              "BSD-3-Clause": "BSD 3-Clause License", "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
              "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
              "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "MPL-2.0": "Mozilla Public License Version 2.0",
              "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC-BY-4.0": "Attribution 4.0 International",
              "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International"}
    rows, want = [], set()
    for name, title in titles.items():
        text = "\n".join(x.strip() for x in max((t for n, t in licenses.KNOWN if n == name), key=len).split("\n"))
        bare = text.removeprefix("MIT License\n").removeprefix(title).strip()
        assert name.startswith("BSD") or bare != text.strip()
        for form in (bare, f"{title}\n\n{bare}"):
            want.add((len(rows), name))
            rows.append((len(rows), form))
    got = licenses.scan_licenses(documents(spark, rows), licenses.known_digests(spark)).where("scope = 'text'").collect()
    assert {(r.doc_id, r.license_id) for r in got} == want


def test_language_and_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, language.learn_profiles(docs, ~held)).where(held).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    chain = toxicity.learn(docs, labels, ~held)
    scored = toxicity.score(docs, chain).where(held).join(labels, "doc_id").select("score", "toxic").collect()
    hits = sum(r.toxic for r in scored if r.score >= 0.3)
    assert hits >= 0.6 * sum(r.toxic for r in scored) and hits >= 0.85 * sum(r.score >= 0.3 for r in scored)
    odd = {r.doc_id: r for r in language.identify(documents(spark), language.Profiles({})).collect()}
    assert odd[0].lang_pred == odd[6].lang_pred == "und"
    assert toxicity.score(documents(spark), chain).count() == len(texts())


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (repeated_passages.remove_repeats(docs), near_duplicates.group_near_duplicates(docs),
                  exact_duplicates.group_duplicates(docs), quality.rate(docs, labels), sharding.assign_shards(docs, 3),
                  mixing.mix_sources(docs, (1,), 1.0), packing.pack(docs, vocabulary()),
                  licenses.scan_licenses(docs, licenses.known_digests(spark)),
                  language.identify(docs, language.learn_profiles(docs)), toxicity.score(docs, toxicity.learn(docs, labels))):
        assert found.count() == 0
