"""Spelling forms, collocations and fingerprints against plain Python on small invented rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from daybook.llm import phrases, simhash, spelling

CLASHING = "doc_id long, text string, lang string, n long, word string, fingerprint string, phrase string, part int, number long"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def invented_texts(count, seed, letters="abéÀ"):
    """Texts made up of a few words, so that near words and phrases are common; with odd blanks and marks."""
    chance = random.Random(seed)
    words = ["".join(chance.choices(letters, k=chance.randint(4, 8))) for _ in range(60)]
    words += [w[:2] + w[3:] for w in words[:20]] + [w.upper() for w in words[:10]] + ["×÷×÷×", "x1", "aabbb", "aabb"]
    often = [9] * 60 + [1] * (len(words) - 60)
    gaps = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "\x0b", " ", "\r\n"]
    texts = ["".join(chance.choices(words, often)[0] + chance.choice(gaps) for _ in range(chance.randint(0, 60))) for _ in range(count)]
    return [None, "", " ", ".", *texts, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented_texts(150, 5)
    langs = [None, "de", "en", "en"]
    rows = [(k if k % 50 else None, t, langs[k % 4], 1, "a", "b", "c", 2, 3) for k, t in enumerate(texts)]
    rows += rows[-2:]
    return spark.createDataFrame(rows, CLASHING)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], CLASHING)


def plain_spelling_forms(rows, least):
    counts = Counter()
    for row in rows:
        for word in map(lowered, re.findall("[A-Za-zÀ-ÿ]+", row.text or "")):
            check = zlib.crc32(f"{'' if row.doc_id is None else row.doc_id}:{word}".encode())
            at = check % len(word)
            counts[word[:at] + word[at + 1 :] if check % 97 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        longer, shorter = sorted((a, b), key=len, reverse=True)
        return len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), counts[w], len(around[w]), counts.get(form.get(w))) for w in counts}


def test_spelling_forms_equal_a_comparison_of_all_words(spark, docs, empty):
    found = [tuple(r) for r in spelling.spelling_forms(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_spelling_forms(docs.collect(), 3)
    assert sum(1 for r in found if r[1]) > 10
    assert spelling.spelling_forms(empty).count() == 0


def test_a_very_long_word_has_near_words_too(spark):
    long = "ab" * 20_000
    texts = [long] * 9 + [long[:500] + long[501:]] * 3
    found = spelling.spelling_forms(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")).collect()
    assert sorted((len(r.word), r.form == long, r.n_near) for r in found) == [(39_999, True, 1), (40_000, False, 1)]


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(row.text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*(words[k:] for k in range(size)), strict=False))
    found = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in frequent.items():
            covers = [b for other, b in frequent.items() if len(other) == 3 and phrase in (other[:2], other[1:])]
            if not any(100 * b >= 50 * a for b in covers):
                cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("least, top", [(3, 2000), (2, 3)])
def test_collocations_equal_plain_counts(docs, empty, least, top):
    found = [tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()]
    assert len(found) == len(set(found)) > 5
    assert set(found) == plain_collocations(docs.collect(), least, top)
    assert phrases.collocations(empty).count() == 0


def test_a_summary_keeps_every_frequent_key():
    chance = np.random.default_rng(3)
    keys = np.r_[chance.integers(0, 1 << 32, 40_000, np.uint32), np.repeat(np.arange(50, dtype=np.uint32), 20)]
    chance.shuffle(keys)
    summary = phrases.Summary(len(keys), 20)
    for part in np.array_split(keys, 40):
        summary.add(*phrases.merged([part], [np.ones(len(part), np.int64)]))
    kept = summary.survivors()
    assert set(range(50)) <= set(kept.tolist())
    assert summary.lowered > 0 and len(kept) <= summary.counters


def test_phrases_of_many_distinct_words_are_counted_without_packing():
    columns = [np.array([5, 5, 1 << 30]), np.array([7, 7, 7]), np.array([0, 0, 0])]
    for limit in (1 << 31, 1 << 20):
        rows, counts = phrases.distinct_rows([c % limit for c in columns], limit)
        expected = Counter(zip(*(c % limit for c in columns), strict=True))
        assert dict(zip(zip(*rows, strict=True), counts.tolist(), strict=True)) == expected


def test_cohesion_is_exact_for_huge_counts(spark):
    row = (3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_003)
    found = spark.createDataFrame([row], "a long, l long, r long").select(phrases.cohesion("a", "l", "r")).first()[0]
    assert found == 10**6 * row[0] ** 2 // (row[1] * row[2])


def plain_fingerprint(text, size=3):
    words = re.findall("[^\x20\x09-\x0d]+", lowered(text))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(values, radius):
    label = list(range(len(values)))
    for a, x in enumerate(values):
        for b, y in enumerate(values[:a]):
            if (x ^ y).bit_count() <= radius and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if k == old else k for k in label]
    return label


def test_simhash_components_equal_all_pairs(docs, empty, monkeypatch):
    monkeypatch.setattr(simhash, "TEXT_AT_ONCE", 50)  # so that short texts are read in parts, too
    rows = docs.collect()
    marks = [plain_fingerprint(r.text) for r in rows]
    ids = defaultdict(list)
    for row, label in zip(rows, plain_classes(marks, 3), strict=True):
        ids[label].append(row.doc_id)
    least = {label: min((i for i in own if i is not None), default=None) for label, own in ids.items()}
    expected = Counter((r.doc_id, f"{m:016x}", least[k]) for r, m, k in zip(rows, marks, plain_classes(marks, 3), strict=True))
    assert Counter(map(tuple, simhash.simhash_components(docs).collect())) == expected
    assert simhash.simhash_components(empty).count() == 0


@pytest.mark.parametrize("tree_points", [1000, 7])
def test_near_fingerprints_are_all_found_in_large_shards(spark, tree_points):
    chance = random.Random(8)
    centres = [chance.getrandbits(64) for _ in range(12)]
    values = set()
    for centre in centres * 25:
        for bit in chance.sample(range(64), chance.randint(0, 5)):
            centre ^= 1 << bit
        values.add(centre)
    values = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 3, tree_points).collect()
    place = {v: k for k, (v,) in enumerate(signed)}
    label = np.arange(len(values))
    simhash.connect(label, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert label.tolist() == plain_classes(values, 3)
