"""Find licence notices in documents and name their family.

A logistic regression over hashed word n-grams judges every line that speaks of
licensing, alone and joined with its neighbours, as notices are often wrapped.
It is trained on known notices with words left out, and as the class "unknown"
on notices of other licences, on notices without their licence's name and on
ordinary paragraphs; how sure it must be is set so that held-back notices of
other licences stay unknown. A judgement counts only if
the passage also resembles a known notice of that family. Of overlapping
passages, the one closest to a notice is reported.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import landed

# Notices by which licences are commonly applied, and their families.
NOTICES = (
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC BY", "Licensed under CC BY 4.0"),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0"),
    ("Proprietary", "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission."),
)
# Words that tell the families apart; a notice without them names no licence.
NAMING = frozenset("apache mit gnu affero general public lesser bsd mozilla cc cc0 creative commons attribution by sa nc sharealike "
                   "noncommercial".split())
# Text that speaks of licensing but belongs to no family above.
OTHERS = (
    "Released under the ISC License",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "This work is licensed under the GNU Affero General Public License, version 3",
    "This work is licensed under the GNU Free Documentation License, version 1.3",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "This project is licensed under the terms of the Eclipse Public License.",
    "Licensed under the European Union Public Licence, version 1.2",
    "Distributed under the Boost Software License, Version 1.0.",
    "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "This is free and unencumbered software released into the public domain under the Unlicense.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself, the Artistic License",
    "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "This database is made available under the Open Database License",
    "Licensed under CC BY-ND 4.0",
    "Licensed under CC BY-NC-ND 4.0",
    "Licensed under CC BY-NC-SA 4.0",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "A driving license is required, and parking is permitted only with the written permission of the owner.",
)
# Notices of further licences, held back from training to calibrate on.
HELD_BACK = (
    "Released under the zlib License",
    "This project is licensed under the terms of the Python Software Foundation license.",
    "Licensed under the Academic Free License, Version 3.0",
    "This work is licensed under the Microsoft Public License, version 1",
    "This Source Code Form is subject to the terms of the Q Public License, v. 1.0.",
    "This library is licensed under the IBM Public License, version 1.0",
    "Use of this source code is governed by a commercial license",
    "This work is licensed under the Open Software License, version 3",
)
UNKNOWN = "unknown"
# Every known notice holds one of these, in any case; paragraphs without any
# are unknown.
CUES = ("license", "licence", "copyright", "permission", "permitted", "redistribut")
# Documents whose ordinary paragraphs train and calibrate the unknown class.
FIT_DOCUMENTS = 500
FEATURES = 1 << 14
# Share of a notice's words that a passage must contain.
RESEMBLANCE = 0.7
# A notice may be wrapped over any lines up to the next blank one; a passage
# ends with the line in which it reaches the words of the longest notice.
LONGEST = max(len(re.findall(r"[^\W_]+", notice)) for _, notice in NOTICES)


def speaks_of_licensing(text: Column) -> Column:
    return reduce(or_, [F.lower(text).contains(cue) for cue in CUES])


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def ngrams(tokens: Column) -> Column:
    """The words and all pairs of neighbouring words."""
    pairs = F.zip_with(tokens, F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, F.filter(pairs, lambda p: p.contains(" ")))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, paragraph (its number, from 0) and passage, one row per line."""
    return docs.select(F.col(key).alias("key"), F.posexplode_outer(F.split(text, "\n")).alias("paragraph", "passage"))


def passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, row, paragraph (number of the first line), n_lines and passage.

    One row per run of lines that speaks of licensing, from one line up to the
    words of the longest notice; lines without words end a run. row tells documents apart whose keys are equal.
    """
    def extent(lines: Column) -> Column:
        """How many lines the longest passage from the first of these covers."""
        def add(so_far: Column, line: Column) -> Column:
            here = F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))
            goes_on = (so_far["words"] < LONGEST) & (here > 0) & (so_far["n"] >= 0)
            # A number below 0 keeps the extent of a passage that has ended.
            return F.struct(F.when(goes_on, so_far["n"] + 1).when(so_far["n"] >= 0, -so_far["n"] - 1).otherwise(so_far["n"]).alias("n"),
                            (so_far["words"] + here).alias("words"))

        n = F.aggregate(lines, F.struct(F.lit(0).alias("n"), F.lit(0).alias("words")), add)["n"]
        return F.when(n < 0, -n - 1).otherwise(n)

    split = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.split(text, "\r?\n").alias("lines"))
    split = split.withColumn("cues", F.transform("lines", speaks_of_licensing))
    # Every line of a passage has a word, so LONGEST lines always suffice.
    near = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.exists(F.slice("cues", i + 1, F.lit(LONGEST)), lambda cue: cue))
    starts = F.transform(near, lambda i: F.struct(i.alias("paragraph"), F.slice("lines", i + 1, F.lit(LONGEST)).alias("lines")))
    starts = split.select("key", "row", F.explode(starts).alias("start")).select("key", "row", "start.*")
    extents = F.transform(F.sequence(F.lit(1), extent(F.col("lines"))), lambda n: F.struct(
        n.alias("n_lines"), F.array_join(F.slice("lines", F.lit(1), n), "\n").alias("passage")))
    return (starts.filter(extent(F.col("lines")) > 0).select("key", "row", "paragraph", F.explode(extents).alias("run"))
            .select("key", "row", "paragraph", "run.*").filter(speaks_of_licensing(F.col("passage"))))


def _apart(found: Column) -> Column:
    """Of passages sorted best first, those that overlap no better one."""
    def free(kept: Column, one: Column) -> Column:
        return ~F.exists(kept, lambda k: (k["paragraph"] < one["paragraph"] + one["n_lines"])
                         & (one["paragraph"] < k["paragraph"] + k["n_lines"]))

    return F.aggregate(found, F.slice(found, 1, 0), lambda kept, one: F.when(free(kept, one), F.concat(kept, F.array(one)))
                       .otherwise(kept))


def _vectors(df: DataFrame) -> DataFrame:
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(df.withColumn("words", words(F.col("passage"))).withColumn("grams", ngrams(F.col("words"))))


def _without_a_word(notice: str) -> list[str]:
    """The notice whole and with any one of its words left out, but for those
    that name its licence."""
    parts = notice.split(" ")
    return [notice, *(" ".join(parts[:i] + parts[i + 1:]) for i, part in enumerate(parts) if not _names(part))]


def _names(text: str) -> set[str]:
    return NAMING.intersection(re.findall(r"[^\W_]+", text.lower()))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text"):
    """The model, the family names by class number, and the probability halfway
    between the likeliest held-back notice of another licence and the least
    likely known one."""
    spark = docs.sparkSession
    families = [UNKNOWN, *dict.fromkeys(family for family, _ in NOTICES)]
    told = [(float(families.index(f)), passage) for f, notice in NOTICES for passage in _without_a_word(notice)]
    told += [(0.0, passage) for notice in OTHERS for passage in _without_a_word(notice)]
    told += [(0.0, " ".join(part for part in notice.split(" ") if not _names(part))) for _, notice in NOTICES if _names(notice)]
    sample = docs.select(key, text).orderBy(F.xxhash64(F.col(key)), key).limit(FIT_DOCUMENTS).checkpoint()
    ordinary = (paragraphs(sample, key, text).filter(F.col("passage").isNotNull() & ~speaks_of_licensing(F.col("passage")))
                .select(F.lit(0.0).alias("label"), "passage"))
    known = spark.createDataFrame(told, "label double, passage string")
    # The sample is bounded, and every training step is a job: few tasks serve it best.
    examples = _vectors(known.unionByName(ordinary)).select("label", "features").coalesce(2).checkpoint()
    model = LogisticRegression(regParam=1e-3, maxIter=50, family="multinomial").fit(examples)
    held = _vectors(spark.createDataFrame([(notice,) for notice in HELD_BACK], "passage string").coalesce(1))
    known_odds = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    doubt = model.transform(held).agg(F.max(known_odds)).first()[0]
    named = _vectors(spark.createDataFrame([(notice,) for _, notice in NOTICES], "passage string").coalesce(1))
    sure = model.transform(named).agg(F.min(known_odds)).first()[0]
    return model, families, (doubt + sure) / 2


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices in all documents.

    One row per notice found: key, paragraph (number of its first line, from
    0), license, probability, resemblance (share of the closest notice's
    words) and passage, which may be several wrapped lines. Passages
    of the unknown class are left out; null and empty texts have none.
    Repeated documents are reported as often as they occur.
    """
    model, families, least = train(docs, key, text)
    told = passages(docs.filter(speaks_of_licensing(F.col(text))), key, text)
    # Stored, so that the conditions below read the model's judgement instead
    # of each working it out anew.
    judged = (model.transform(_vectors(told))
              .select("key", "row", "paragraph", "n_lines", "passage", "words", F.col("prediction").cast("int").alias("number"),
                      vector_to_array("probability").alias("chances")).checkpoint())
    closeness = [F.when((F.col("license") == family) & F.forall(F.array(*map(F.lit, sorted(_names(notice)))).cast("array<string>"),
                                                                lambda name: F.array_contains("words", name)),
                        F.size(F.array_intersect("words", known)) / F.size(known))
                 for family, notice in NOTICES
                 for known in [F.array_distinct(words(F.lit(notice)))]]
    found = (judged.select("key", "row", "paragraph", "n_lines", "passage", "words",
                           F.get(F.array(*[F.lit(f) for f in families]), F.col("number")).alias("license"),
                           F.get("chances", F.col("number")).alias("probability"))
             .filter((F.col("license") != UNKNOWN) & (F.col("probability") >= least))
             .withColumn("resemblance", F.greatest(*closeness)).filter(F.col("resemblance") >= RESEMBLANCE))
    best_first = F.struct((-F.col("resemblance")).alias("distance"), "n_lines", (-F.col("probability")).alias("doubt"), "paragraph",
                          "license", "probability", "resemblance", "passage")
    apart = (found.groupBy("row").agg(F.first("key").alias("key"), F.sort_array(F.collect_list(best_first)).alias("found"))
             .select("key", F.explode(_apart(F.col("found"))).alias("notice")))
    return apart.select(F.col("key").alias(key), *[f"notice.{c}" for c in ("paragraph", "license", "probability", "resemblance", "passage")])


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All licence notices in the landed documents."""
    return find_licenses(landed(spark, folder, "documents").select("doc_id", "text"))
