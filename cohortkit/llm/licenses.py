"""Known licence texts found by the digest of their canonical form.

A text is canonical in lower case, without copyright lines, names of parties and
punctuation, with one spelling for words that licences write in several ways.  Equal digests of whole texts then
mean the same licence.  Runs of whole lines are looked up, from a one-line notice to the
entire document, where a line begins like a known text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import settle

MOST_KNOWN = 20_000   # known texts, whose digests every executor holds
OPENING = 24          # characters at most that tell where a known text may begin

# How a notice names its licence.
NOTICES = tuple(f"{subject}{verb} under {article}" for subject in ("", *(f"This {thing} is " for thing in (
    "work", "project", "program", "software", "document"))) for verb in ("licensed", "released", "distributed") for article in (
    "", "the ", "the terms of the "))


def _read_known() -> Iterator[tuple[str, str]]:
    """Licences and their texts from ``known_licenses.jsonl``, full texts before notices.

    A line has the SPDX identifier ``license``; ``bodies``, texts that often stand under a
    heading; ``texts``, which include theirs, and standard headers of source files;
    ``names`` for headings and notices; and ``tags`` for SPDX lines.
    """
    for line in files(__package__).joinpath("known_licenses.jsonl").read_text("utf-8").splitlines():
        entry = json.loads(line)
        names, bodies = entry.get("names", []), entry.get("bodies", [])
        headings = [f"{article}{name}{short}" for name in names for article in ("", "The ") for short in ("", f" ({entry['license']})")]
        texts = [*bodies, *entry.get("texts", []), *(f"{heading}\n\n{body}" for body in bodies for heading in headings),
                 *(f"SPDX-License-Identifier: {tag}" for tag in entry["tags"]), *(notice + name for name in names for notice in NOTICES)]
        yield from ((entry["license"], text) for text in texts)


KNOWN = tuple(_read_known())

# Spellings that licences use for one another, and the one kept.
SPELLINGS = (("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
             ("organisation", "organization"), ("favour", "favor"), ("merchantibility", "merchantability"),
             ("http", "https"), ("v", "version"))
# A copyright line, but not a line of a licence's own sentences that begins with the word.
NOTICE = (r"^(copyright(?! (notices?|holders?|owners?|laws?|licenses?|statements?|interests?|permissions?|treaty|treaties|disclaimers?|"
          r"doctrines?|rights?|status|and|or|in|on|is|as|to|for|resulting|the (software|library|work|program))\b)|"
          r"c [12]\d{3}|all rights reserved$)\b")
# The parties that a licence names, between the words around them.
BEFORE_PARTY = r"\b(names?\sof|provided\sby|shall|as\sis\sand)\s"
PARTIES = BEFORE_PARTY + r"(?:\S+\s){1,12}?(nor\sthe\snames?|as\sis|be\sliable|disclaims?)\b"


def canonical_lines(text: Column) -> Column:
    """A text's lines as lower-case words with single spaces, copyright lines left out."""
    text = F.regexp_replace(F.lower(text), r"(?<=\d)\+(?![\d+])", " or later ")  # as in GPL-2.0+
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for other, kept in SPELLINGS:
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {kept} "))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.replace(line, F.lit("  "), F.lit(" "))))
    return F.transform(lines, lambda line: F.when(F.regexp_like(line, F.lit(NOTICE)), "").otherwise(line))


def joined(lines: Column, mark: str = " ") -> Column:
    """The lines as one text, without the names of parties."""
    return F.regexp_replace(F.array_join(lines, mark), PARTIES, "$1 $2")


def filled(lines: Column) -> Column:
    return F.filter(lines, lambda line: line != "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: ``license``, ``text``."""
    return spark.createDataFrame(KNOWN, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences in ``docs``, one row per place.

    ``known`` has ``license`` and ``text``, with at most 20,000 texts.  Returns ``doc_id``,
    ``line`` (where the text begins, from 0; -1 for the whole document) and ``license``.  A
    document of one line that is a known text has both rows.  A text within a longer known
    text of several lines has no row of its own.  Texts that are blank in canonical form
    never match.  NULL texts have no rows, repeated documents one set each, and a text
    listed under two licences gives a row for each.
    """
    forms = settle(known.select("license", joined(filled(canonical_lines(F.col("text")))).alias("form")).where(
        "form <> ''").distinct(), "license-forms")
    before_party = F.length(F.regexp_extract("form", f"^.*?(?={BEFORE_PARTY}|$)", 0))
    count, shortest = forms.agg(F.count("*"), F.min(before_party)).first()
    if count > MOST_KNOWN:
        raise ValueError(f"{count} known licence texts; at most {MOST_KNOWN} are looked up")
    size = min(OPENING, shortest or 0)
    openings = forms.groupBy(F.substring("form", 1, size).alias("opening")).agg(
        F.collect_set(F.length("form")).alias("lengths"), F.max(F.length("form")).alias("most"))
    begun = {r["opening"] for r in openings.select("opening").collect()}
    begun |= {o[:k] for o in begun for k, letter in enumerate(o) if letter == " "}  # the first line may be short

    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), canonical_lines(F.col("text")).alias("lines")).select(
        "doc_id", "version", filled(F.col("lines")).alias("filled"),
        F.filter(F.transform("lines", lambda line, k: F.when(line != "", k)), lambda k: k.isNotNull()).alias("places"))
    starts = F.filter(F.transform("filled", lambda line, k: F.when(F.substring(line, 1, size).isin(begun), k)), lambda k: k.isNotNull())
    after = lambda count: F.slice("filled", F.col("first") + 1, count)
    rest = lines.select("*", F.explode(starts).alias("first")).withColumn(
        "opening", F.substring(F.array_join(after(F.lit(max(size, 1))), " "), 1, size)).join(F.broadcast(openings), "opening").select(
        "doc_id", "version", "first", F.get("places", "first").alias("line"), "lengths",
        # Enough lines for the longest text, even if each has one letter or names a party.
        F.substring(joined(after(8 * F.col("most")), "\n"), F.lit(1), F.col("most") + 1).alias("rest"))
    runs = rest.select("*", F.explode("lengths").alias("length")).withColumns({
        "run": F.substring("rest", F.lit(1), F.col("length")), "next": F.substring("rest", F.col("length") + 1, F.lit(1))}).where(
        "length(run) = length and next in ('', '\n')")
    found = runs.select(
        "doc_id", "version", "first", "line", (F.length("run") - F.length(F.replace("run", F.lit("\n")))).alias("breaks"),
        F.expr("first = 0 and next = ''").alias("whole"), F.sha2(F.translate("run", "\n", " "), 256).alias("digest")).join(
        F.broadcast(forms.select("license", F.sha2("form", 256).alias("digest"))), "digest")

    # Earlier begun or longer runs come first; one that reaches this far contains the run.
    order = (F.col("first").cast("long") + 1) * 2**32 - F.col("breaks")
    longer = Window.partitionBy("doc_id", "version").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("breaks") > 0, F.col("first") + F.col("breaks"))).over(longer)
    places = F.when(~F.col("whole"), F.array("line")).when(F.col("breaks") > 0, F.array(F.lit(-1))).otherwise(F.array(F.lit(-1), "line"))
    return found.withColumn("reach", reach).where("reach is null or reach < first").select(
        "doc_id", F.explode(places).alias("line"), "license")
