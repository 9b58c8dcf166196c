"""The licence of every file, from its own header or the nearest licence file above it.

Whole texts, header comments, paragraphs and sentences that speak of licences
are compared with full licence texts, standard headers and usual notices by the
cosine of their TF-IDF vectors, joined word by word. A file without a licence of
its own takes that of the licence file in the nearest directory above.

Everything here is Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrends.llm.licence_texts import full_texts
from clicktrends.operators.joins import materialize

# The header that the GNU licences ask for in every file.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details. "
    "You should have received a copy of the GNU {0} Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")
GNU_LICENCES = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
    "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License.")

# Usual notices and opening words of common licences.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a "
            "copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with "
                     "or without modification, are permitted"),
    ("CC0-1.0", "Released under CC0 1.0 Universal, public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
SPEAKS = r"(?i)licen[cs]e|released under|copyright|public domain|redistribution|permission is hereby|free software"
# A few words before the first that speaks of a licence, and the rest of its sentence.
REST = r"[^\n]*?(?:[.!?](?=\s)|(?=\n)|\z)"
SENTENCE = rf"(?i)(?:\b[\w.-]{{1,20}} ){{0,3}}\b(?:{SPEAKS[4:]}){REST}"
# The same without the words before, which may belong to other prose.
GRANT = rf"(?i)\b(?:licen[cs]ed|released) under{REST}"
# Comment lines at the top of a file, and the signs that begin them.
HEADER = r"\A(?:[ \t]*(?:#|//|/?\*|;|--|<!--)[^\n]*+(?:\n|\z))++"
WORDS = r"[a-z]+|[0-9]+"
MIN_COSINE = 0.6
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"


def templates() -> list[tuple[str, str]]:
    """``(licence, text)`` of all full texts, standard headers and usual notices."""
    gnu = [(licence, text.format(name, version)) for licence, name, version in GNU_LICENCES
           for text in (GNU_HEADER[0], " ".join(GNU_HEADER))]
    return [*full_texts(), *gnu, ("Apache-2.0", APACHE_HEADER), *NOTICES]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))


def _notices(text: Column) -> Column:
    """The whole text, its header comment, and every paragraph and sentence that speaks of a licence."""
    paragraphs = F.filter(F.split(text, r"\n[^\w\n]*\n"), lambda p: p.rlike(SPEAKS))
    pieces = F.concat(F.array(text, F.regexp_extract(text, HEADER, 0)), paragraphs,
                      *(F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (SENTENCE, GRANT)))
    return F.when(text.rlike(SPEAKS), F.array_distinct(F.filter(pieces, lambda p: p != "")))


def word_counts(texts: DataFrame) -> DataFrame:
    """In how many rows of ``text`` each word occurs: ``word, texts``."""
    return texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(
        F.count("*").alias("texts"))


def notice_matches(notices: DataFrame, files: DataFrame, known: list[tuple[str, str]],
                   min_cosine: float = MIN_COSINE) -> DataFrame:
    """The best template for each distinct ``notice`` with a cosine of ``min_cosine`` or more: ``id, licence, cosine``.

    ``notices`` has ``id`` and ``notice``, equal for equal notices. A word
    weighs its count times 1 + ln((1 + n) / (1 + texts)), where ``texts`` of all
    n rows of ``files`` have it. Words that no template has count towards a
    notice's length. Ties go to the first licence by name.
    """
    spark = notices.sparkSession
    n = files.count()
    seen = materialize(word_counts(files))

    def weighted(counted: DataFrame) -> DataFrame:
        rarity = 1 + F.log((1 + n) / (1 + F.coalesce("texts", F.lit(0))))
        return counted.join(seen, "word", "left").withColumn("weight", F.col("count") * rarity)

    listed = spark.createDataFrame([(i, *t) for i, t in enumerate(known)], "template int, licence string, notice string")
    words = materialize(weighted(listed.select("template", "licence", F.explode(_words(F.col("notice"))).alias("word"))
                                 .groupBy("template", "licence", "word").count()))
    norms = words.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    template_words = words.join(norms, "template").groupBy("word").agg(F.collect_list(F.struct(
        "template", "licence", (F.col("weight") / F.col("norm")).alias("weight"))).alias("templates"))

    own = materialize(weighted(notices.groupBy("id").agg(F.first("notice").alias("notice"))
                               .select("id", F.explode(_words(F.col("notice"))).alias("word")).groupBy("id", "word").count()))
    own_norm = own.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    # The templates are fixed, and so is the size of their word list.
    cosines = (own.join(F.broadcast(template_words), "word").select("id", "weight", F.explode("templates").alias("t"))
               .groupBy("id", "t.template", "t.licence").agg(F.sum(F.col("weight") * F.col("t.weight")).alias("dot"))
               .join(own_norm, "id").withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
               .where(F.col("cosine") >= min_cosine))
    best = F.min(F.struct((-F.col("cosine")).alias("cosine"), "licence"))
    return cosines.groupBy("id").agg(best.alias("best")).select(
        "id", F.col("best.licence").alias("licence"), (-F.col("best.cosine")).alias("cosine"))


def directory(path: Column) -> Column:
    """The path without its last part; the root is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, known: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row a file: ``path, licence, cosine, found_in``.

    ``files`` has ``path`` and ``text``; ``known`` lists licences and texts to
    compare with, by default those of :func:`templates`. ``found_in`` is the file's own path if
    its text holds a notice (of several, the closest to a template counts), or
    the directory whose licence file (LICENSE, COPYING) covers it. Files under
    no licence have NULLs, as have those with a NULL path and no notice. Equal
    rows are judged alike; NULL and empty texts hold no notice.
    """
    thin = materialize(files.select("path", _notices(F.col("text")).alias("notices"))
                       .withColumn("row", F.monotonically_increasing_id()))
    said = thin.select("row", "path", F.explode("notices").alias("notice")).withColumn("id", F.md5("notice"))
    matches = notice_matches(said, files.select("text"), templates() if known is None else known, min_cosine)
    matched = materialize(said.select("row", "path", "id").join(matches, "id"))
    own = matched.groupBy("row").agg(F.min(F.struct(
        (-F.col("cosine")).alias("cosine"), "licence")).alias("own"))

    in_directory = (matched.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
                    .groupBy(directory(F.col("path")).alias("found_in"))
                    .agg(F.min(F.struct((-F.col("cosine")).alias("cosine"), "licence")).alias("given")))
    folders = thin.select(directory(F.col("path")).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("found_in")).join(in_directory, "found_in")
               .groupBy("folder").agg(F.max_by(F.struct("found_in", "given"), F.length("found_in")).alias("near")))
    licence = F.coalesce("own", "near.given")
    return (thin.join(own, "row", "left").join(nearest, directory(F.col("path")) == F.col("folder"), "left")
            .select("path", licence["licence"].alias("licence"), (-licence["cosine"]).alias("cosine"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.found_in")).alias("found_in")))

