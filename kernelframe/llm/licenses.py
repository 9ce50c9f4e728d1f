"""Detection of licence names, notices and texts by ordered signatures."""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import lower_ascii
from kernelframe.sources.tables import read_table

WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
# Phrases reported wherever they stand: phrase and label.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Sentences that only stand in licence texts and notices: pattern over
# lower-case words (its first word is the lead word) and label.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("neither the name of .{1,60} may be used to endorse", "bsd-3-clause"),
    ("all advertising materials mentioning features or use of this software", "bsd-4-clause"),
    ("this program is free software you can redistribute it", "gpl"),
    ("this library is free software you can redistribute it", "lgpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("everyone is permitted to copy and distribute verbatim copies", "gpl"),
    ("do what the fuck you want to public license", "wtfpl"),
    ("boost software license version 1 0", "bsl-1.0"),
    ("this software is provided as is without any express or implied warranty", "zlib"),
    ("all rights reserved", "proprietary"),
    ("dedicated to the public domain", "public-domain"),
    ("released into the public domain", "public-domain"),
]

# Licence families: label, pattern of the name, versions in use.
FAMILIES = [
    ("agpl", "gnu affero general public|affero general public|gnu agpl|agpl", ["3 0", "3", "1 0"]),
    ("lgpl", "gnu (?:lesser|library) general public|(?:lesser|library) general public|gnu lgpl|lgpl",
     ["2 0", "2 1", "3 0", "2", "3"]),
    ("gfdl", "gnu free documentation|free documentation|gfdl", ["1 1", "1 2", "1 3"]),
    ("gpl", "gnu general public|general public|gnu gpl|gpl", ["1 0", "2 0", "3 0", "1", "2", "3"]),
    ("apache", "apache software|apache", ["1 0", "1 1", "2 0", "2"]),
    ("mpl", "mozilla public|mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse public|epl", ["1 0", "2 0"]),
    ("eupl", "european union public|eupl", ["1 0", "1 1", "1 2"]),
    ("cddl", "common development and distribution|cddl", ["1 0", "1 1"]),
    ("cpl", "common public", ["0 5", "1 0"]),
    ("ms-pl", "microsoft public|ms pl", []),
    ("ms-rl", "microsoft reciprocal|ms rl", []),
    ("artistic", "perl artistic|artistic", ["1 0", "2 0"]),
    ("afl", "academic free", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("osl", "open software", ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("ofl", "sil open font|open font|ofl", ["1 0", "1 1"]),
    ("odbl", "open database|odbl", ["1 0"]),
    ("odc-by", "open data commons attribution|odc by", ["1 0"]),
    ("pddl", "public domain dedication and|pddl", ["1 0"]),
    ("bsl", "boost software|boost", ["1 0"]),
    ("busl", "business source|busl", ["1 0", "1 1"]),
    ("sspl", "server side public|sspl", ["1"]),
    ("python", "python software foundation|python", ["2", "2 0", "2 0 1"]),
    ("php", "php", ["3 0", "3 01"]),
    ("zope", "zope public", ["1 1", "2 0", "2 1"]),
    ("ruby", "ruby", []),
    ("isc", "isc", []),
    ("zlib", "zlib libpng|zlib", []),
    ("x11", "x11", []),
    ("ncsa", "university of illinois ncsa|ncsa", []),
    ("ecl", "educational community", ["1 0", "2 0"]),
    ("upl", "universal permissive|upl", ["1 0"]),
    ("bsd", "modified bsd|simplified bsd|new bsd|revised bsd|bsd", ["2 clause", "3 clause", "4 clause"]),
    ("mit", "mit x11|expat|mit", []),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv[a-z]*)",
     ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)",
     ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", "(?:cc|creative commons) (?:by nd|attribution no ?deriv[a-z]*)", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", "(?:cc|creative commons) (?:by sa|attribution share ?alike)", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc0", "cc0|(?:cc|creative commons) (?:0|zero)", ["1 0"]),
    ("cc-by", "(?:cc|creative commons) (?:by|attribution)", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
]
# Names that mean nothing without "license" or a version after them.
PLAIN_WORDS = {"python", "php", "ruby", "isc", "x11", "boost", "apache", "mit", "expat", "artistic", "zlib", "bsd",
               "mit x11", "academic free", "open software", "common public", "general public", "perl artistic",
               "apache software", "python software foundation", "open font", "open database", "zlib libpng"}


def signatures() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: lead word, pattern, label, confidence.

    Notices come first, then every family with each of its versions, with
    "license" after it, and bare where the name can't mean anything else.
    """
    rules = [(text.split(" ")[0], text, label, 1.0) for text, label in NOTICES]
    for label, names, versions in FAMILIES:
        named = []
        for name in _alternatives(names):
            for lead, rest in _leads(name):
                bare = name not in PLAIN_WORDS
                for version in sorted(versions, key=len, reverse=True):
                    named.append((lead, f"{rest}(?: public)?(?: licen[cs]e)?(?: version| v)? ?v?{version}",
                                  f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}", 0.95))
                named.append((lead, f"{rest}(?: public)? licen[cs]e", label, 0.8))
                if bare:
                    named.append((lead, rest, label, 0.6))
        rules += sorted(named, key=lambda rule: -rule[3])
    return rules


def gate() -> str:
    """Pattern over raw text that holds wherever a phrase or a rule of signatures() does.

    Each rule adds the name or sentence it starts with.  A name that needs
    "license" or a version after it is asked for the start of these as well.
    """
    word = r"0-9a-zA-Z\x{80}-\x{10FFFF}"
    alone, followed = {phrase for phrase, _ in PHRASES}, set()
    for _, pattern, _, _ in signatures():
        name, more, _ = pattern.split(" .{")[0].partition("(?: public)?")
        (followed if more else alone).add(name)
    keywords = [name + rf"(?:(?![{word}])|v?[0-9])" for name in alone]
    keywords += [name + rf"[^{word}]*+(?:public|licen[cs]e|v|[0-9])" for name in followed - alone]
    # By first letter, so that most words fail after a few comparisons.
    letters = [f"{letter}(?:{'|'.join(k[1:] for k in same)})" for letter, same in groupby(sorted(keywords), lambda k: k[0])]
    return rf"(?i)(?<![{word}])(?:{'|'.join(letters)})".replace(" ", f"(?:[^{word}]++)")


def spans() -> dict[str, int]:
    """Most words that a rule or phrase can match, by lead word.

    Each space of a pattern can stand between two words, and a gap of n
    characters can hold a word in every second of them.
    """
    longest: dict[str, int] = {}
    for lead, pattern in [(phrase.split(" ")[0], phrase) for phrase, _ in PHRASES] + [rule[:2] for rule in signatures()]:
        gaps = sum(int(gap) // 2 for gap in re.findall(r"\.\{\d+,(\d+)\}", pattern))
        longest[lead] = max(longest.get(lead, 0), pattern.count(" ") + 1 + gaps)
    return longest


def _alternatives(names: str) -> list[str]:
    """Split a pattern at its top-level bars."""
    parts, depth = [""], 0
    for c in names:
        depth += (c == "(") - (c == ")")
        if c == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += c
    return parts


def _leads(name: str) -> list[tuple[str, str]]:
    """First words a name can start with, each with the pattern that then holds."""
    if not name.startswith("(?:"):
        return [(name.split(" ")[0], name)]
    group, rest = name[3:].split(")", 1)
    return [(first.split(" ")[0], first + rest) for first in group.split("|")]


def _found(window: Column, lead: Column) -> Column:
    """The first rule of a lead word that matches at the start of a window."""
    by_lead: dict[str, list] = {}
    for rank, (word, pattern, label, score) in enumerate(signatures()):
        by_lead.setdefault(word, []).append((rank, pattern, label, score))
    branches = None
    for word, rules in by_lead.items():
        tried = F.array(*[F.struct(
            F.regexp_extract(window, rf"^(?:{pattern})(?= |$)", 0).alias("match"), F.lit(rank).alias("rank"),
            F.lit(label).alias("label"), F.lit(score).alias("score")) for rank, pattern, label, score in rules])
        first = F.get(F.filter(tried, lambda rule: rule["match"] != ""), F.lit(0))
        branches = F.when(lead == word, first) if branches is None else branches.when(lead == word, first)
    return branches


def detect_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add licence detections to each document.

    New columns: ``n_words``, ``base`` (every place of a phrase in PHRASES:
    start word and label) and ``found`` (detections by the signatures: start
    and end word, label, score).  A document is searched only if it holds one
    of the keywords in gate(), and a rule is tried only where its lead word
    stands.  Of the rules that match at a word, the first in order counts; a
    detection inside the interval of an earlier-ranked or longer one is dropped.

    A null text has no words.  Everything happens within the row: nothing is
    shuffled.  Behind a lead word, as many words are read as its longest rule
    can match, and a detection is compared only with those near enough to hold
    it, so time grows with a text's length.
    """
    longest = spans()
    widest = max(longest.values())
    text = F.coalesce(text_col, F.lit(""))
    n_words = F.regexp_count(text, F.lit(WORD.replace("a-z", "a-zA-Z"))).cast("long")
    words = F.when(text.rlike(gate()), F.regexp_extract_all(lower_ascii(text), F.lit(f"({WORD})"), F.lit(1)))
    marked = docs.withColumn("n_words", n_words).withColumn("_words", words).withColumn(
        "_at", F.filter(F.transform("_words", lambda w, i: F.when(w.isin(sorted(longest)), i)), lambda i: i.isNotNull()))

    def span(lead: Column) -> Column:
        """Words to read behind a lead word: few behind most, more where a rule has a gap."""
        usual = sorted(longest.values())[len(longest) * 9 // 10]
        return reduce(lambda c, long: c.when(lead == long, longest[long]), [w for w in longest if longest[w] > usual],
                      F.when(F.lit(False), 0)).otherwise(usual)

    windows = marked.withColumn("_windows", F.transform("_at", lambda i: F.struct(
        i.alias("start"), F.get("_words", i).alias("lead"),
        F.array_join(F.slice("_words", i + 1, span(F.get("_words", i))), " ").alias("text"))))

    def phrase_at(window: Column) -> Column:
        label = reduce(lambda c, p: c.when(F.concat(window["text"], F.lit(" ")).startswith(p[0] + " "), F.lit(p[1])),
                       PHRASES[1:], F.when(F.concat(window["text"], F.lit(" ")).startswith(PHRASES[0][0] + " "),
                                           F.lit(PHRASES[0][1])))
        return F.struct(window["start"].alias("start"), label.alias("label"))

    def rule_at(window: Column) -> Column:
        return F.struct(window["start"].alias("start"), _found(window["text"], window["lead"]).alias("rule"))

    base = F.filter(F.transform("_windows", phrase_at), lambda x: x["label"].isNotNull())
    hits = F.transform(
        F.filter(F.transform("_windows", rule_at), lambda x: x["rule"].isNotNull()),
        lambda x: F.struct(
            x["start"].alias("start"), (x["start"] + F.size(F.split(x["rule"]["match"], " "))).alias("end"),
            x["rule"]["rank"].alias("rank"), x["rule"]["label"].alias("label"), x["rule"]["score"].alias("score")))
    ruled = windows.withColumn("base", base).withColumn("_hits", hits)

    def covered(hit: Column, i: Column) -> Column:
        before = F.slice("_hits", F.greatest(i - widest + 1, F.lit(1)), F.least(i, F.lit(widest)))
        return F.exists(before, lambda other: other["end"] >= hit["end"])

    found = F.transform(F.filter("_hits", lambda hit, i: ~covered(hit, i)), lambda hit: F.struct(
        hit["start"].alias("start"), hit["end"].alias("end"), hit["label"].alias("label"), hit["score"].alias("score")))
    return ruled.withColumn("found", found).drop("_words", "_at", "_windows", "_hits")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: phrase places, labels of phrases and signatures, and the best confidence."""
    found = detect_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    nothing = F.array().cast("array<string>")
    base = F.coalesce(F.transform("base", lambda x: x["label"]), nothing)
    other = F.coalesce(F.transform("found", lambda x: x["label"]), nothing)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.greatest(F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)),
                      F.when(F.size(base) > 0, 0.8).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["start"])).cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, other)).alias("labels"), best.alias("score"))
