"""Line rules of quality and terms that disclose personal data, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from shiftlake.llm import pii, quality



def prose(name, end=".", words=9):
    """Lines of different words, so that no rule on repetition applies."""
    return "\n".join(" ".join(f"{name}{line}{word}" for word in "abcdefghi"[:words]) + end for line in range(12))


PROSE = prose("word")
MENU = "\n".join(f"{a} {b}".strip() for a in ("Home", "About", "Produkte", "Équipe", "Tienda") for b in ("", "us", "heute", "FR", "shop", "news", "A-Z", "2024", "map", "help"))
CLEAN = {
    "headings": "\n\n".join(f"Chapter {name}\n{prose(name)}" for name in ("one", "two", "three")),
    "bullets": PROSE + "\n" + "\n".join(f"- item {i}" for i in range(30)),
    "numbers": PROSE + "\n" + "\n".join(f"{i}. part {i}" for i in range(30)),
    "verse": prose("verse", ",", 5),
    "few links": "Home\nAbout us\nContact\n" + PROSE,
}
FURNITURE = {"en": "Read more", "de": "Alle Rechte vorbehalten", "fr": "Lire la suite", "es": "Todos los derechos reservados"}


def test_pages_of_links_are_rejected_and_clean_lines_stay(spark):
    rows = [("menu", MENU), ("spaced", MENU.replace("\n", "\n\n")), ("both", PROSE + "\n" + MENU), *CLEAN.items()]
    texts = spark.createDataFrame(rows, "doc_id string, text string")
    kept = {r.doc_id: r.kept for r in quality.quality_report(texts).collect()}
    assert not kept["menu"] and not kept["spaced"] and all(kept[name] for name in CLEAN)
    cleaned = {r.doc_id: r.text for r in quality.clean_lines(texts).collect()}
    assert cleaned["both"] == PROSE and all(cleaned[name] == text for name, text in CLEAN.items())


def test_furniture_of_four_languages_is_removed(spark):
    texts = spark.createDataFrame([(lang, f"{PROSE}\n{line}") for lang, line in FURNITURE.items()], "doc_id string, text string")
    assert {r.text for r in quality.clean_lines(texts).collect()} == {PROSE}


def marked(spark, rows):
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    return {r.doc_id: {s.value for s in r.spans if pii.KINDS[s.kind] == "term"} for r in found}


def test_short_names_are_found_also_in_repeated_rows(spark):
    # An invented person, named in letters of either script.
    rows = [(i, f"no {i}: Kim Zhu 王芳 kz@mail.example.com") for i in range(5)]
    rows += [(i, f"no {i}: nothing of note") for i in range(5, 30)] + [(40, "Zhu?")]
    for copies in (1, 3):
        terms = marked(spark, rows * copies)
        assert terms[0] == {"Kim", "Zhu", "王芳"} and terms[40] == {"Zhu"} and not terms[9]


@pytest.mark.parametrize("seed", [1, 2])
def test_terms_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    people = [(f"Name{i}", f"p{i}@mail.example.com") for i in range(8)]
    rows = []
    for i in range(150):
        words = draw.choices([f"w{n}" for n in range(60)], k=6)
        for name, address in draw.sample(people, draw.choice([0, 0, 1, 1, 2, 6])):
            words += [name] * (draw.random() < 0.8) + [address] * (draw.random() < 0.8)
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
    rows += rows[:10]
    held, near, owners = defaultdict(set), defaultdict(set), defaultdict(set)
    for i, text in rows:
        for word in re.findall(r"\w+", text):
            held[word].add(i)
        for part in text.split():
            (owners if "@" in part else near)[part].add(i)
    disclosing = set()
    for term, places in near.items():
        for documents in owners.values():
            both, population = len(places & documents), 150 + pii.PRIOR_DOCUMENTS
            if both >= 3 and 2 * both >= len(held[term]) and math.log2(population / len(documents)) - math.log2(len(held[term]) / both) >= 2:
                disclosing.add(term)
    assert len(disclosing) >= 3
    terms = marked(spark, rows)
    assert set().union(*terms.values()) == disclosing
    assert all(terms[i] == {w for w in re.findall(r"\w+", text) if w in disclosing} for i, text in rows)
