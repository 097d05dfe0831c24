"""Fill-in-middle, source divergence and benchmark leakage against brute force, on rows built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shiftlake.llm import divergence, infill, leakage

ROW = "doc_id long, text string, lang string, source string, words string, row string, n_hit int, zero int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "été", "中", "n7") for b in ("", "m", "RU", "ß", "i'x")]
    made = [None, "", "\n", "\n\n\n", "one", "a <P> mark\nstays", "<\nS>\n<S\n>x", "x" * 200_000, "y z " * 30_000, "ÀB\r\nàb\n"]
    made += ["\n".join(" ".join(draw.choices(vocabulary, k=draw.randrange(14))) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    made += [made[20]] * 40 + [made[30]] * 3
    found = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]), "w", "r", 1, 2) for i, t in enumerate(made)]
    # A repeated row, a row without an id, and a language whose texts hold no terms.
    return [*found, found[25], (None, made[21], "en", "a", "w", "r", 1, 2), (900, "12 34", "xx", "a", "w", "r", 1, 2), (901, None, "xx", "b", "w", "r", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, ROW).repartition(5)


def filled(key, text):
    """The expected row for one document."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(digest(f"7:{'' if key is None else key}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text):
        return key, len(units), "plain", None, None, digest(text), digest(text)
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(units), "spm" if spm else "psm", len(prefix), len(middle), digest(out), digest(text)


def test_infill_equals_brute_force(docs, rows):
    got = Counter(tuple(r) for r in infill.infill_report(docs).collect())
    assert got == Counter(filled(r[0], r[1]) for r in rows)


def test_infill_rate_leaves_the_others_plain(docs):
    forms = Counter(r.form for r in infill.fill_in_middle(docs, rate=30, suffix_first=0).collect())
    assert 0 < forms["psm"] < forms["plain"] and not forms["spm"]


def leaked(text, windows):
    words = leakage_words(text)
    hit, items = set(), set()
    for window, owners in windows.items():
        for start in range(len(words) - len(window) + 1):
            if words[start] == window[0] and tuple(words[start : start + len(window)]) == window:
                hit |= set(range(start, start + len(window)))
                items |= owners
    return len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)


def leakage_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.mark.parametrize("pass_bytes", [leakage.PASS_BYTES, 3000])
def test_leakage_equals_brute_force(spark, docs, rows, monkeypatch, pass_bytes):
    monkeypatch.setattr(leakage, "PASS_BYTES", pass_bytes)
    texts = [r[1] for r in rows if r[1]]
    whole = [" ".join(leakage_words(t)[2:30]) for t in texts[20:32]]
    items = [*enumerate([*whole, whole[0].upper(), "y z y z y z y z y z y z", "ONE", "kam lom", "never seen here", "", None, "?!"]), (3, whole[3])]
    windows = defaultdict(set)
    for item, text in items:
        words = leakage_words(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[start : start + 10])].add(str(item))
    found = leakage.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == Counter((r[0], *leaked(r[1], windows)) for r in rows)
    assert 12 <= sum(r.contaminated for r in found) < len(rows)


def diverging(rows):
    """Expected rows, straight from the definitions over every term and pair."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        counts[lang, source].update(map(lowered, terms))
        documents[lang].update(set(map(lowered, terms)))
        sources[lang].add(source)
    for lang, held in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def portions(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: portions(counts[lang, s]) for s in held}
        common = portions(sum((counts[lang, s] for s in held), Counter()))
        for s in held:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in held if o != s]
            terms = [(-((own[s][t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > common[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(values))


def test_divergence_equals_brute_force(docs, rows):
    got = Counter(tuple(r) for r in divergence.source_divergence(docs).collect())
    assert got == Counter(diverging(rows)) and len(got) > 60


def test_words_reach_spark_as_one_row_per_term_and_source_of_a_slice():
    # Texts made up for the test.
    texts = ["Ab ab,AB " * 500 + "é", "ab", None, "x1ab", "ab" * 3]
    part = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "source": ["s", "t", "t", "s", "s"], "rows": [2, 1, 1, 3, 1], "text": texts})
    found = divergence._slice_counts(part).to_pylist()
    assert sorted(tuple(r.values()) for r in found) == [
        ("en", "s", "ab", 3003, 5), ("en", "s", "ababab", 1, 1), ("en", "s", "x", 3, 3), ("en", "s", "é", 2, 2), ("en", "t", "ab", 1, 1),
    ]


def test_empty_tables_give_no_rows(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert infill.infill_report(none).isEmpty() and divergence.source_divergence(none).isEmpty()
    assert leakage.contamination_report(none, items).isEmpty()
    assert leakage.contamination_report(docs, items.limit(0)).where("contaminated or n_hit > 0 or n_items > 0").isEmpty()
