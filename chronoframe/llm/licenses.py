"""Find licences by ordered signature rules, in DataFrame expressions only.

The words of a text are joined by single spaces, so that line breaks and punctuation inside
a notice don't matter. A text without any telling word is done after one look; of the rest
only rules whose keyword occurs are run. Of overlapping detections those survive that
no detection of an earlier rule contains and no longer one of any rule.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.license_rules import CC_TERMS, CC_VERSIONS, SIGNATURES, TAGGED
from chronoframe.llm.privacy import running

#: Phrases that always count, whatever the rules say.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A text without any of these, in lower case and with words joined by spaces, names no licence.
_TELLING = (
    "licen", "gpl", "apache", "mozilla", "creative", "cc0", " cc by", "bsd", "unencumbered", "public domain", "publicdomain", "permission",
    "redistribution", "openrail", "open rail", "spdx", "rights reserved", "proprietary", "without prior", "expat mit", "under mit", "under the mit", "mit no attribution", "wtfpl", "free software", "same terms", "endorse",
    "provided as is", "advertising materials", "opensource", "x consortium", "openssl", "affero", "do what the", "scripts sil", "gfdl", "cecill", "eclipse",
)


def rules() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) in order of priority."""
    found = [(name, "spdx", f"spdx license identifier {name.replace('-', ' ').replace('.', ' ')}(?: only| or later)?") for name in TAGGED.split()]
    for terms, words in CC_TERMS.items():
        for version in CC_VERSIONS:
            label, spaced = f"cc-{terms}-{version}", f"{terms} {version}".replace("-", " ").replace(".", " ")
            found.append((label, "cc by", f"cc {spaced}(?: international)?"))
            found.append((label, "attribution", f"creative commons {words} {version.replace('.', ' ')}(?: international| unported| generic)?"))
            found.append((label, "creativecommons", f"creativecommons org licenses {spaced}"))
        found.append((f"cc-{terms}", "attribution", f"creative commons {words}"))
        found.append((f"cc-{terms}", "cc by", f"cc {terms.replace('-', ' ')}"))
    for line in SIGNATURES.strip().splitlines():
        label, keyword, patterns = line.split(" | ")
        found += [(label, keyword, pattern) for pattern in patterns.split(" ; ")]
    return found


def joined_words(text: Column) -> Column:
    """The words of a text, each between single spaces; case is kept."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), _BREAKS, " ")


def words_in(joined: Column) -> Column:
    return F.length(joined) - F.length(F.replace(joined, F.lit(" "), F.lit(""))) - 1


def places(joined: Column, pattern: Column | str) -> Column:
    """First and last word of each match. Matches are marked where they begin and end, and the
    words of the marked text numbered, so the cost doesn't depend on how many there are."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    marked = F.regexp_replace(joined, F.concat(F.lit("(?i) ("), pattern, F.lit(")(?= )")), F.lit(" \x01$1\x02"))

    def numbered(text: Column) -> Column:
        return F.when(F.contains(text, F.lit("\x01")), F.transform(F.split(text, " "), lambda w, i: F.struct(w.alias("word"), i.alias("at"))))

    def spans(words: Column) -> Column:
        at = lambda mark: F.transform(F.filter(words, lambda x: mark(x["word"])), lambda x: x["at"] - 1)
        return F.zip_with(at(lambda w: w.startswith("\x01")), at(lambda w: w.endswith("\x02")), lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    return F.coalesce(once(once(marked, numbered), spans), F.array().cast("array<struct<first:int,last:int>>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed one time, however often it is used."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def phrase_places(phrase: str, label: str) -> Column:
    return F.transform(places(F.col("joined"), phrase), lambda x: F.struct(F.lit(label).alias("label"), x["first"].alias("first"), x["last"].alias("last")))


def detections(joined: Column, low: Column) -> Column:
    """Every match of every rule whose keyword occurs: label, rank of the rule, first and last word."""
    table = F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(a).alias("label"), F.lit(b).alias("keyword"), F.lit(c).alias("pattern")) for i, (a, b, c) in enumerate(rules())))
    gated = F.filter(table, lambda r: F.contains(low, r["keyword"]))
    one = lambda r: F.transform(places(joined, r["pattern"]), lambda x: F.struct(r["label"].alias("label"), r["rank"].alias("rank"), x["first"].alias("first"), x["last"].alias("last")))
    return F.flatten(F.transform(gated, one))


def surviving(texts: DataFrame) -> DataFrame:
    """`texts` with `licenses`: what is left of `found` once all that lies inside a longer detection, or
    inside an equally long one of an earlier rule, is dropped.

    In order of their first word, the longer and then the earlier rule first, a detection lies inside
    another just if one before it reaches as far. So one pass is enough, however many there are."""
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(x["first"].alias("first"), (-x["last"]).alias("back"), x["rank"].alias("rank"), x["label"].alias("label"))))
    texts = texts.withColumn("found", F.coalesce(ordered, F.array().cast("array<struct<first:int,back:int,rank:int,label:string>>")))
    texts = texts.withColumn("lasts", F.transform("found", lambda x: (-x["back"]).cast("long")))
    kept = once(running("lasts", "max"), lambda reach: F.filter("found", lambda x, i: (i == 0) | (F.get(reach, i - 1) < -x["back"])))
    whole = F.transform(kept, lambda x: F.struct(x["label"].alias("label"), x["rank"].alias("rank"), x["first"].alias("first"), (-x["back"]).alias("last")))
    return texts.withColumn("licenses", whole).drop("found", "lasts")


def license_scan(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes.

    Takes `doc_id` and `text`; other columns are ignored. Returns per document `doc_id`,
    `n_words`, `phrases` (label, first and last word of each place where one of PHRASES stands, in
    order), `licenses` (label, rank, first and last word of each surviving detection, in order) and `score`:
    0 without any sign, else from 0.5 for a vague notice to 1 for a licence named with its
    version. A null or empty text has no words. A repeated row is scanned for itself.
    """
    joined = docs.select("doc_id", joined_words(F.col("text")).alias("joined")).withColumn("low", F.lower("joined"))
    joined = joined.withColumn("telling", reduce(or_, (F.contains("low", F.lit(x)) for x in _TELLING)))
    none = "array<struct<label:string,first:int,last:int>>"
    telling = F.col("telling")
    each = [phrase_places(phrase, label) for phrase, label in PHRASES.items()]
    by_place = lambda a, b: F.when(a["first"] < b["first"], -1).when(a["first"] > b["first"], 1).otherwise(0)
    found = joined.select(
        "doc_id", words_in(F.col("joined")).cast("long").alias("n_words"),
        F.when(telling, F.array_sort(F.concat(*each), by_place)).otherwise(F.array().cast(none)).alias("phrases"),
        F.when(telling, detections(F.col("joined"), F.col("low"))).alias("found"),
    )
    kept = surviving(found)
    exact = F.exists("licenses", lambda x: x["label"].rlike("[0-9]"))
    named = F.exists("licenses", lambda x: x["label"] != "license-notice") | (F.size("phrases") > 0)
    return kept.withColumn("score", F.when(exact, 1.0).when(named, 0.8).when(F.size("licenses") > 0, 0.5).otherwise(0.0))
