from __future__ import annotations

import re

from pyspark.sql import functions as F

from kernelframe.llm.licenses import PHRASES, detect_licenses, signatures

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(text: str | None) -> tuple:
    """Words, and the places and labels of the fixed phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), places


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r["n_words"], [tuple(x) for x in r["base"] or []], [(x["label"], x["start"]) for x in r["found"] or []])
            for r in detect_licenses(docs).orderBy("doc_id").collect()]


def test_phrases_match_brute_force(spark):
    texts = ["MIT License", "the MIT\n--License, cc-by and CC BY.", None, "", "mit licenses", "Xmit license", "émit license",
             "GNU General Public License; gnu general public license v3", "apache_license", "mit mit license license",
             "cc by", "cc by cc by", "a " * 5000 + "MIT license " * 300 + "b", "Apache", "4apache license",
             "mit\x00license", "\U0001F600 mit license"]
    got = found(spark, texts)
    assert [(n, base) for n, base, _ in got] == [brute_force(t) for t in texts]


def test_signatures(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1"],
        "released under CC BY-SA 4.0": ["cc-by-sa-4.0"],
        "GNU Affero General Public License version 3": ["agpl-3"],
        "BSD 3-Clause License": ["bsd-3-clause"],
        "a python and a boost for copyright lawyers": [],
        "The software was written in ruby": [],
    }
    got = found(spark, list(cases))
    assert [[label for label, _ in rules] for _, _, rules in got] == list(cases.values())


def test_names_and_notices_without_other_keywords(spark):
    cases = {
        "Released under Apache 2.0": "apache-2.0", "BSD 3-Clause": "bsd-3-clause", "Artistic 2.0": "artistic-2.0",
        "Mozilla Public 2.0": "mpl-2.0", "NCSA": "ncsa", "GNU GPLv3": "gpl-3", "All\nrights  --  reserved": "proprietary",
        "released into the public\r\n * domain": "public-domain", "Creative\nCommons Attribution 4.0": "cc-by-4.0",
    }
    got = found(spark, list(cases))
    assert [[label for label, _ in rules] for _, _, rules in got] == [[label] for label in cases.values()]


def test_notices_in_their_usual_sentences(spark):
    cases = {
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote": "bsd-3-clause",
        "Neither the name of a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 may be used to endorse": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This software is provided 'as-is', without any express or implied warranty.": "zlib",
    }
    got = found(spark, list(cases))
    assert all(label in [name for name, _ in rules] for (_, _, rules), label in zip(got, cases.values()))


def test_contained_detections_are_dropped(spark):
    assert len(signatures()) > 200
    labels = [label for label, _ in found(spark, ["GNU General Public License version 3"])[0][2]]
    assert labels == ["gpl-3"]


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, words string, label int"
    assert detect_licenses(spark.createDataFrame([], schema)).count() == 0
    row = detect_licenses(spark.createDataFrame([(1, "MIT license", "w", 2)] * 2, schema)).select(
        "words", "label", F.size("base").alias("n")).collect()
    assert [tuple(r) for r in row] == [("w", 2, 1)] * 2
