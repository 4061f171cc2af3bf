"""Licence notices in documents: known sentences become identifiers, and ordered rules match their sequences."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sentence ends at a full stop, colon, semicolon, question or exclamation mark before white space.
SENTENCE_END = r"(?<=[.:;?!])\s+"
#: A line without letters and digits, such as the bare comment mark between two paragraphs of a file header.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
#: A line that names a copyright holder. It seldom ends in a full stop, and the licence may follow on the next line.
COPYRIGHT_LINE = r"(?im)^([^\p{L}\p{N}\n]*+copyright[^\p{L}\p{N}\n]*+(?:c\)|\d{4})[^\n]*+)\n"
#: Passages of public licence texts and notices, by identifier. They are split like the documents.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is '
                    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without '
                 'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the '
                 'Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-no-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                          "promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
}
#: Passages that show a licence when they follow each other in a document, with no other known sentence between.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-long", "apache-compliance"]),
    ("Apache-2.0", ["apache-compliance", "apache-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-no-endorsement"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
]


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences_of(text: Column) -> Column:
    """The text's sentences read in two ways: across line ends, for wrapped licence texts, and line by line.

    Blank lines and lines that name a copyright holder end a sentence in both.
    """
    text = F.coalesce(text, F.lit(""))
    wrapped = F.regexp_replace(text, COPYRIGHT_LINE, "$1\n\n")
    return F.array(F.split(wrapped, f"{SENTENCE_END}|{BLANK_LINE}"), F.split(text, rf"{SENTENCE_END}|\n"))


def scan_licenses(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document and licence found in it: ``key`` and ``license``.

    Documents without a match, null and empty texts give no row; repeated rows count as one document.
    """
    parts = {name: [(f"{name}.{i}", x) for i, x in enumerate(re.split(SENTENCE_END, text))] for name, text in SENTENCES.items()}
    known = (documents.sparkSession.createDataFrame(sum(parts.values(), []), "id string, text string")
             .select("id", normalised(F.col("text")).alias("sentence")))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f"|{'|'.join(i for x in ids for i, _ in parts[x])}|").alias("ids"))
                      for name, ids in RULES])
    read = documents.select(key, F.posexplode(sentences_of(F.col("text"))).alias("reading", "sentences"))
    sentences = read.select(key, "reading", F.posexplode("sentences").alias("position", "sentence"))
    found = (sentences.withColumn("sentence", normalised(F.col("sentence"))).join(F.broadcast(known), "sentence")
             .groupBy(key, "reading").agg(F.sort_array(F.collect_set(F.struct("position", "id"))).alias("found")))
    sequence = F.concat(F.lit("|"), F.array_join("found.id", "|"), F.lit("|"))
    return (found.withColumn("sequence", sequence)
            .select(key, F.explode(F.filter(rules, lambda r: F.contains(F.col("sequence"), r["ids"]))["license"]).alias("license"))
            .distinct())
