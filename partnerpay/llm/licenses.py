"""Licences of files by their headers, their licence files and the folders they lie in.

Passages that speak of licensing are compared with known notices by TF-IDF
cosine. A file without a notice of its own takes the licence of the licence
file in its own folder or the nearest folder above. A notice that resembles no
known one makes the licence ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import stored, text_key

CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
# Standard notices by SPDX identifier, as their stewards publish them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {reach} License.") for short, long in CC_TERMS.items() for version, reach in CC_VERSIONS.items()),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in CC_TERMS for version in CC_VERSIONS),
    ("CC0-1.0", "This work is dedicated to the public domain under the CC0 1.0 Universal dedication."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]
UNKNOWN = "unknown"
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|permission (?:is hereby|to use)|public domain|redistribut|creative commons|\bcc[ -]by\b"
# Such a text leaves the terms to the licence file.
POINTS_TO_FILE = r"(?i)\b(?:licen[cs]e|copying)(?:\.\w+)?[\"'`]?\s+file\b|\b(?:see|in|read)\s+(?:the\s+)?(?:file\s+)?[\"'`]?(?-i:LICEN[CS]E|COPYING)\b"
# Both BSD licences begin alike; only the one with three clauses has this one.
NO_ENDORSEMENT = r"(?i)used\s+to\s+endorse\s+or\s+promote"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice|unlicense)(?:[.-][^/]*)?$"
TERM = r"[\p{L}\p{N}]+(?:\.[\p{N}]+)*"
MIN_COSINE = 0.6


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def _weights(counts: DataFrame, key: list[str], rarity: DataFrame) -> DataFrame:
    """TF-IDF weights of unit length for each ``key``; terms that no notice holds only add to the length."""
    weighed = counts.join(rarity, "term").withColumn("w", F.col("tf") * F.col("idf"))
    return weighed.join(weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm")), key).select(*key, "term", (F.col("w") / F.col("norm")).alias("w"))


def match_notices(passages: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The most similar notice of each distinct ``passage`` (with its number of ``files``): ``license`` and ``cosine``.

    Rarity is counted over all passages and notices. Passages below
    ``min_cosine`` are left out; of equally similar notices the first by name wins.
    """
    spark = passages.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, body string")
    known_terms = known.select("notice", "license", F.explode(_terms(F.col("body"))).alias("term")).groupBy("notice", "license", "term").agg(F.count("*").alias("tf"))
    terms = stored(passages.select("passage", "files", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("passage", "files", "term").agg(F.count("*").alias("tf")))
    seen = terms.select("term", "files").union(known_terms.select("term", F.lit(1).cast("long"))).groupBy("term").agg(F.sum("files").alias("df"))
    total = (passages.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]) + len(notices)
    rarity = stored(seen.select("term", (F.log((1 + F.lit(total)) / (1 + F.col("df"))) + 1).alias("idf")))
    # The notices are a fixed list, so their weights are small whatever the input.
    notice_weights = F.broadcast(_weights(known_terms, ["notice", "license"], rarity).withColumnRenamed("w", "v"))
    cosine = _weights(terms.drop("files"), ["passage"], rarity).join(notice_weights, "term").groupBy("passage", "notice", "license").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"))
    best = cosine.groupBy("passage").agg(F.min(F.struct((-F.round("cosine", 9)).alias("rank"), "license")).alias("best"))
    return best.select("passage", F.col("best.license").alias("license"), (-F.col("best.rank")).alias("cosine")).filter(F.col("cosine") >= min_cosine)


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per file: the id, its path, ``license``, ``cosine`` and ``found_in`` (``text``, ``folder`` or null).

    Every line that speaks of licensing is a passage, alone and with the two
    lines after it. For ``folder``, ``licensed_by`` names the folder of the
    licence file. Null or empty texts have no notice of their own; a null path
    has no folder. Repeated rows stay. If a folder has several licence files,
    the most similar notice counts. A text that speaks of licensing like no
    notice is ``unknown`` without a cosine, unless it points to a licence file
    that is found.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), text_key(F.col(text_col)).alias("key"),
                        text.rlike(SPEAKS_OF_LICENCE).alias("speaks"), text.rlike(POINTS_TO_FILE).alias("points"), text.rlike(NO_ENDORSEMENT).alias("three"),
                        F.when(text.rlike(SPEAKS_OF_LICENCE), F.split(text, "\n")).alias("lines"))
    marked = F.filter(F.transform("lines", lambda line, at: F.struct(line.alias("line"), at.alias("at"))), lambda x: x["line"].rlike(SPEAKS_OF_LICENCE))
    around = lambda x: F.array(x["line"], F.array_join(F.slice("lines", x["at"] + 1, F.lit(3)), " "))
    speaking = base.filter("lines is not null").select("key", F.explode(F.array_distinct(F.flatten(F.transform(marked, around)))).alias("passage"))
    passages = stored(speaking.distinct())
    matched = match_notices(passages.groupBy("passage").agg(F.count("*").alias("files")), notices, min_cosine)
    own = passages.join(matched, "passage").groupBy("key").agg(F.max(F.struct("cosine", "license")).alias("own"))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    unknown = F.struct(F.lit(None).cast("double").alias("cosine"), F.lit(UNKNOWN).alias("license"))
    name = F.when(F.col("three") & (F.col("own.license") == "BSD-2-Clause"), "BSD-3-Clause").otherwise(F.col("own.license"))
    notice = F.when(F.col("own").isNotNull(), F.struct(F.col("own.cosine").alias("cosine"), name.alias("license"))).when(F.col("speaks") & ~F.col("points"), unknown)
    scanned = stored(base.drop("lines").join(own, "key", "left").select("id", "path", folder.alias("folder"), "speaks", notice.alias("own")))

    licensed = scanned.filter(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    folders = scanned.filter("own is null and path is not null").select("folder").distinct().select("folder", F.explode(above).alias("up")).select("folder", "up.*")
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "given")).alias("near"))
    # A text that points to a licence file that is not there has unknown terms.
    placed = scanned.join(nearest, "folder", "left").withColumn("own", F.when(F.col("own").isNull() & F.col("near").isNull() & F.col("speaks"), unknown).otherwise(F.col("own")))
    taken = F.coalesce("own", "near.given")
    return placed.select(F.col("id").alias(id_col), F.col("path").alias(path_col), taken["license"].alias("license"), taken["cosine"].alias("cosine"),
                         F.when(F.col("own").isNotNull(), "text").when(F.col("near").isNotNull(), "folder").alias("found_in"),
                         F.when(F.col("own").isNull(), F.col("near.above")).alias("licensed_by"))
