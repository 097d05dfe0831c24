"""Quality rules that clean a text line by line before they judge it.

A line fails if it shouts, is full of symbols, stands in a run of link texts, or is boilerplate of
web pages in one of four languages. A document is rejected if its failing lines hold too much of its text, or if it is too short or
repeats itself. All rules are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.expressions import let, lines_of, unused_name, words_of

SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS, MOST_REPEATED_PERCENT, MOST_LOST_PERCENT = 50, 50, 40
# Phrases of page furniture in English, German, French and Spanish; a short line with one of them is boilerplate.
BOILERPLATE = (
    "accept cookies|all rights reserved|back to top|click here|cookie policy|enable javascript|log in|privacy policy"
    "|read more|share this|sign in|sign up|skip to content|subscribe to our|terms of (?:service|use)"
    "|alle rechte vorbehalten|cookies akzeptieren|datenschutzerklärung|hier klicken|jetzt anmelden|nach oben|newsletter abonnieren|weiterlesen|zum inhalt springen"
    "|accepter les cookies|aller au contenu|cliquez ici|conditions d'utilisation|haut de page|lire la suite|mentions légales|politique de confidentialité|tous droits réservés"
    "|aceptar (?:las )?cookies|aviso legal|haga clic aquí|iniciar sesión|ir al contenido|leer más|política de privacidad|todos los derechos reservados|volver arriba"
)
BOILERPLATE_WORDS = 25
# Navigation: so many lines in a row of so few words each that neither end like a sentence or
# clause nor begin like an item of a list.
MENU_LINES, MENU_WORDS = 10, 3
MENU_LINE = rf"^\s*(?![-*•·]|\d+[.)])\S+(?:\s+\S+){{0,{MENU_WORDS - 1}}}(?<![.,;:!?…。！？،؟])\s*$"


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule; a line without words breaks none."""
    words = F.regexp_count(line, F.lit("[^\\x20\\x09-\\x0D]+"))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    shouts = F.regexp_count(line, F.lit("[!?]{2,}"))
    furniture = (words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE)
    return (words > 0) & ((5 * symbols > words) | (5 * shouts > words) | furniture)


def menu_lines(lines: Column) -> Column:
    """For each line whether it stands in a run of link texts; empty lines between them count as such."""
    marks = F.array_join(F.transform(lines, lambda line: F.when((F.btrim(line) == "") | line.rlike(MENU_LINE), "m").otherwise("-")), "")
    # Every start of MENU_LINES marks in a row, and then the rest of each run.
    starts = F.regexp_replace(marks, f"m(?=m{{{MENU_LINES - 1}}})", "M")
    runs = F.regexp_replace(starts, f"(?<=M)m{{{MENU_LINES - 1}}}", "M" * (MENU_LINES - 1))
    return F.transform(F.split(runs, "", -1), lambda mark: mark == "M")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def of_hashes(hashes: Column) -> Column:
        def of_sorted(keys: Column) -> Column:
            def same(x: Column, other: Column) -> Column:
                return F.coalesce(x["hash"] == other["hash"], F.lit(False))

            twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
            return let(F.sort_array(F.transform(twice, lambda x: x["place"])), covered)

        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(F.sort_array(placed), of_sorted))

    def of_words(held: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(held) - 3), lambda i: F.xxhash64(held[i], held[i + 1], held[i + 2]))
        return F.when(F.size(held) < 4, F.lit(0).cast("long")).otherwise(let(windows, of_hashes))

    return let(words, of_words)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    full = F.filter(lines_of(text), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(full, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long")


def clean_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the failing lines taken out of ``text``, and ``lost_percent`` of its characters.

    A null text stays null and loses nothing; so does an empty one. A column of ``df`` named
    ``lost_percent`` is replaced.
    """
    df = df.drop("lost_percent")
    cleaned = unused_name(df, "cleaned")

    def stay(lines: Column) -> Column:
        return let(menu_lines(lines), lambda menu: F.filter(lines, lambda line, i: ~(F.get(menu, i) | line_fails(line))))

    stays = F.array_join(let(lines_of(F.col(text)), stay), "\n")
    size = F.char_length(text)
    return df.withColumn(cleaned, F.when(F.col(text).isNotNull(), stays)).select(
        *[F.col(cleaned).alias(c) if c == text else F.col(c) for c in df.columns],
        F.coalesce(F.when(size > 0, 100 * (size - F.char_length(cleaned)) / size), F.lit(0.0)).alias("lost_percent"),
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Per document the measures of its text, whether they fail it, and the verdict.

    A null text has no words and fails. ``lost_percent`` tells how much the line rules remove.
    """
    texts = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = clean_lines(texts.withColumn("whole", F.col("text"))).withColumn("text", F.col("whole"))
    words = F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    spaces = F.regexp_count("text", F.lit("[\\x20\\x09-\\x0D]"))
    measured = judged.select(
        "doc_id", words.alias("n_words"), (F.char_length("text") - spaces).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(words_of(F.col("text"))).alias("n_repeat_words"), "lost_percent",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_percent") <= MOST_LOST_PERCENT))
