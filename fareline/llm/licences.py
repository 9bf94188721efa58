"""Licence scan: a paragraph classifier confirmed by comparison with templates."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import staged
from fareline.operators.clean import evaluate_once

# Usual notices of each licence family.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "Eclipse": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
# Titles and identifiers.  They have so few words that all must be there, side by side.
TITLES = {
    "AGPL": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "SPDX-License-Identifier: BSD",
            "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "Boost": ["Boost Software License", "SPDX-License-Identifier: BSL-1.0"],
    "Creative Commons": ["Creative Commons Attribution", "Creative Commons License", "Creative Commons Legal Code",
                         "SPDX-License-Identifier: CC", "SPDX-License-Identifier: CC-BY-4.0",
                         "SPDX-License-Identifier: CC-BY-SA-4.0", "SPDX-License-Identifier: CC0-1.0"],
    "Eclipse": ["Eclipse Public License", "SPDX-License-Identifier: EPL-1.0", "SPDX-License-Identifier: EPL-2.0"],
    "GPL": ["GNU General Public License", "GNU General Public License, Version 2", "GNU General Public License, Version 3",
            "SPDX-License-Identifier: GPL", "SPDX-License-Identifier: GPL-2.0", "SPDX-License-Identifier: GPL-3.0"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "LGPL": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1", "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
UNKNOWN = "unknown"

# Words that say nothing about a licence.  Without them every notice keeps more
# than MISSING of its words, so a paragraph that can match a notice has one of them.
COMMON = ("a", "an", "and", "any", "are", "as", "by", "can", "except", "in", "is", "it", "may", "not", "of", "or", "the",
          "that", "this", "to", "under", "use", "with", "you", "work", "v", "0", "2", "3", "4")
MISSING = 0.3
FEATURES = 1 << 14
# Most words in a notice of several lines: twice the longest one's, as its first and last line may hold other text.
LONGEST = 2 * max(len(re.findall(r"\w+", notice)) for notices in NOTICES.values() for notice in notices)


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def grams(found: Column) -> Column:
    """Single words and pairs of neighbours."""
    return F.concat(found, F.zip_with(found, F.slice(found, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)))


def notices(spark) -> DataFrame:
    """family, notice, whether it is a title, and its distinct words."""
    rows = F.array(*(F.struct(F.lit(f).alias("family"), F.lit(t).alias("notice"), F.lit(table is TITLES).alias("title"))
                     for table in (NOTICES, TITLES) for f, ts in table.items() for t in ts))
    return (spark.range(1).select(F.explode(rows).alias("row")).select("row.*")
            .withColumn("known", F.array_distinct(words(F.col("notice")))))


def telling(known: DataFrame) -> Column:
    """All words of the notices that say something, as one constant array."""
    found = known.select(F.explode("known").alias("w")).where(~F.col("w").isin(*COMMON)).distinct().collect()
    return F.array(*(F.lit(r.w) for r in sorted(found)))


def closeness(paragraph: Column, known: Column) -> Column:
    """Share of a notice's words that the paragraph has."""
    return F.size(F.array_intersect(paragraph, known)) / F.size(known)


def titled(paragraph: Column, title: Column) -> Column:
    """Whether the paragraph has the title's words side by side and few others."""
    return ((F.size(paragraph) <= 2 * F.size(title))
            & F.contains(F.concat(F.lit(" "), F.array_join(paragraph, " "), F.lit(" ")),
                         F.concat(F.lit(" "), F.array_join(title, " "), F.lit(" "))))


def likeness(paragraph: Column, known: Column) -> Column:
    """The best closeness to any of the notices; 1 for a title."""
    return F.array_max(F.transform(known, lambda k: F.when(k["title"], titled(paragraph, k["known"]).cast("double"))
                                   .otherwise(closeness(paragraph, k["known"]))))


class LicenceModel:
    """A fitted classifier; probabilities under ``threshold`` count as unknown."""

    def __init__(self, classifier, families: list[str], threshold: float):
        self.classifier, self.families, self.threshold = classifier, families, threshold


def fit_licences(paragraphs: DataFrame, sample: int = 4000, variants: int = 60) -> LicenceModel:
    """Train on varied notices and on a bounded sample of ordinary paragraphs.

    Each notice gives ``variants`` examples with some of its words left out;
    titles stay whole.
    About ``sample`` paragraphs that resemble no notice are the unknown class;
    every fourth is held out, and the threshold is set above nearly all of the
    held-out ones' best licence probabilities.
    """
    spark = paragraphs.sparkSession
    known = notices(spark)
    families = [*NOTICES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    lucky = F.pmod(F.xxhash64("variant", "i", "w"), F.lit(6)) > 0
    varied = (known.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(variants))))
              .select("family", "notice", "title", "variant", F.posexplode(words(F.col("notice"))).alias("i", "w"))
              .where(lucky | F.col("title") | (F.col("variant") == 1)).groupBy("family", "notice", "variant")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "w"))), lambda x: x.w).alias("words"))
              .select("family", "words"))
    total = paragraphs.count()
    luck = F.xxhash64("paragraph", F.lit("sample")) / F.lit(2.0**64) + 0.5
    drawn = (paragraphs.where(luck < sample / max(total, 1)).select(F.lit(UNKNOWN).alias("family"), "words")
             .where(~F.arrays_overlap("words", telling(known)) | (F.size("words") > 200))
             .unionByName(known.select(F.lit(UNKNOWN).alias("family"),
                                       F.filter("known", lambda w: w.isin(*COMMON)).alias("words"))))
    rows = staged(varied.union(drawn).withColumn("label", number.cast("double"))
                  .withColumn("grams", grams(F.col("words"))), "licence-training")
    rows = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)
    held = F.pmod(F.xxhash64("grams"), F.lit(4)) == 0
    fitted = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(
        rows.where((F.col("family") != UNKNOWN) | ~held))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(families) - 1))
    unknown = fitted.transform(rows.where((F.col("family") == UNKNOWN) & held)).agg(F.percentile_approx(best, 0.999))
    return LicenceModel(fitted, families, max(0.5, unknown.first()[0] or 0.0))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """doc_id, place (from 0), paragraph and words of every non-blank line."""
    return (docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("place", "paragraph"))
            .where(F.length(F.trim("paragraph")) > 0).withColumn("words", words(F.col("paragraph"))))


def possible_notices(docs: DataFrame, known: DataFrame, confirm: float) -> DataFrame:
    """doc_id, place, paragraph and words of every stretch of lines that resembles a notice.

    Lines that resemble one by themselves come first.  The others are joined
    with the lines after them, up to a blank one, so that it does not matter
    where a notice is wrapped or whether other text adjoins it.  Of stretches
    that overlap, the one closest to a notice is kept, then the shortest.
    """
    telling_words = telling(known)
    table = F.array(*(F.struct(F.lit(r.title).alias("title"), F.array(*map(F.lit, r.known)).alias("known"))
                      for r in known.select("title", "known").collect()))
    lines = F.split(F.col("text").cast("string"), "\n")
    found = F.transform(F.transform(lines, words), lambda w: F.struct(
        w.alias("words"), F.size(w).alias("n"), F.arrays_overlap(w, telling_words).alias("telling")))
    read = evaluate_once(docs.select("doc_id", lines.alias("lines"), found.alias("found")))
    read = read.where(F.exists("found", lambda x: x["telling"]))

    def joined(at, n):
        return F.flatten(F.transform(F.slice("found", at + 1, n), lambda x: x["words"]))

    def reach(at):
        """How many lines from this one on make up at most LONGEST words."""
        def add(so_far, x):
            fits = (x["n"] > 0) & (so_far["n"] + x["n"] <= LONGEST)
            return F.struct(F.when(fits, so_far["n"] + x["n"]).otherwise(LONGEST).alias("n"),
                            (so_far["lines"] + fits.cast("int")).alias("lines"))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("lines"))
        return F.greatest(F.aggregate(F.slice("found", at + 1, LONGEST), none, add)["lines"], F.lit(1))

    def stretches(at):
        ends = F.filter(F.sequence(F.lit(1), reach(at)), lambda n: F.get("found", at + n - 1)["telling"])
        return F.transform(ends, lambda n: F.struct(
            (n > 1).alias("several"), (-likeness(joined(at, n), table)).alias("unlike"), n.alias("n"), at.alias("at")))

    starts = F.filter(F.sequence(F.lit(0), F.size("found") - 1), lambda at: F.get("found", at)["telling"])
    alike = F.filter(F.flatten(F.transform(starts, stretches)), lambda s: s["unlike"] <= -confirm)
    kept = F.aggregate(F.array_sort(alike), F.slice(alike, 1, 0), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["at"] < s["at"] + s["n"]) & (s["at"] < k["at"] + k["n"])), kept)
        .otherwise(F.concat(kept, F.array(s))))
    return (read.withColumn("s", F.explode(kept))
            .select("doc_id", F.col("s.at").alias("place"),
                    F.array_join(F.slice("lines", F.col("s.at") + 1, F.col("s.n")), "\n").alias("paragraph"),
                    joined(F.col("s.at"), F.col("s.n")).alias("words")))


def find_licences(docs: DataFrame, model: LicenceModel | None = None, confirm: float = 1 - MISSING) -> DataFrame:
    """doc_id, place, paragraph, family and probability of every licence notice.

    A paragraph is a line of text, or several lines over which a notice is
    wrapped; place is its first line.  It is reported if the classifier gives a
    licence family with more than the calibrated probability, and the paragraph
    has at least the share ``confirm`` of the words of one of that family's
    notices, or one of its titles or identifiers.  Only paragraphs that pass
    this comparison with some family are classified.  NULL and blank texts have
    no paragraphs; repeated rows repeat; other columns are ignored.
    """
    model = model or fit_licences(paragraphs_of(docs))
    known = notices(docs.sparkSession)
    table = known.groupBy("family").agg(F.collect_list(F.struct("title", "known")).alias("known"))  # one row per family
    possible = possible_notices(docs, known, confirm).withColumn("grams", grams(F.col("words")))
    scored = model.classifier.transform(
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(possible))
    chance = F.slice(vector_to_array("probability"), 1, len(model.families) - 1)
    return (scored.withColumn("chance", chance).withColumn("probability", F.array_max("chance"))
            .where(F.col("probability") >= model.threshold)
            .withColumn("family", F.element_at(F.array(*map(F.lit, model.families)),
                                               F.array_position("chance", F.col("probability")).cast("int")))
            .join(F.broadcast(table), "family")
            .where(likeness(F.col("words"), F.col("known")) >= confirm)
            .select("doc_id", "place", "paragraph", "family", "probability"))
