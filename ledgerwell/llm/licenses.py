"""Finds licence notices and texts in documents, with Spark expressions only.

Every line, paragraph and whole text is compared with licence templates by the
Dice coefficient of their word pairs. A coefficient of at least ``threshold``
is only possible between sizes of a bounded ratio, which prunes most templates.
Notices inside longer passages are found in windows of each template's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence names (SPDX) and the wording of their notices and short texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("EPL-2.0", "The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, reproduction or distribution of the program constitutes recipient's acceptance of this agreement."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
THRESHOLD = 0.8


def _normalised(text: Column) -> Column:
    """Lower-case words separated by one blank; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _pairs(words: str) -> Column:
    """The pairs of neighbours in an array column, hashed."""
    count = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count), lambda a, b: F.xxhash64(a, b))


def _words(passage: Column) -> Column:
    return F.split(F.trim(passage), r"[ \n]+")


def _templates(spark, templates: list[tuple[str, str]]) -> DataFrame:
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, text string")
    words = rows.select("template", "license", _words(_normalised(F.col("text"))).alias("words"))
    pairs = words.select("template", "license", _pairs("words").alias("pairs"))
    return pairs.withColumn("template_size", F.size("pairs"))


def _within(texts: DataFrame, wanted: DataFrame, threshold: float) -> DataFrame:
    """(id, dice, license) of notices anywhere in a text.

    The best window of a template's length starts at one of its pairs. Only
    starts followed closely enough by others can reach the threshold. Of
    overlapping windows the closest one counts.
    """
    numbered = texts.select("id", F.monotonically_increasing_id().alias("number"), _words(F.col("text")).alias("words"))
    pairs = numbered.filter(F.size("words") > 1).select("id", "number", F.posexplode(_pairs("words")).alias("position", "pair"))
    of = ["id", "number", "template", "license", "template_size"]
    need = F.ceil(F.col("template_size") * threshold - 1e-9).cast("int")
    hits = (
        pairs.join(wanted, "pair").groupBy(*of).agg(F.collect_list(F.struct("position", "pair", "times")).alias("hits"))
        .withColumn("need", need).filter(F.size("hits") >= F.col("need")).withColumn("hits", F.array_sort("hits"))
    )
    starts = F.expr("filter(sequence(0, size(hits) - need), i -> hits[i + need - 1].position < hits[i].position + template_size)")
    windows = hits.withColumn("start", F.explode(starts)).select(
        *of, F.expr("hits[start].position").alias("first"), F.explode(F.expr("slice(hits, start + 1, template_size)")).alias("hit"))
    inside = windows.filter("hit.position < first + template_size").groupBy(*of, "first", "hit.pair", "hit.times").count()
    alike = (
        inside.groupBy(*of, "first").agg(F.sum(F.least("count", "times")).alias("common"))
        .withColumn("dice", F.col("common") / F.col("template_size")).filter(F.col("dice") >= threshold)
    )
    found = alike.groupBy("id", "number").agg(
        F.sort_array(F.collect_list(F.struct("dice", "license", "first", (F.col("first") + F.col("template_size")).alias("end"))), asc=False).alias("found"))
    apart = F.expr("""aggregate(found, slice(found, 1, 0), (kept, x) ->
        if(exists(kept, y -> y.first < x.end and x.first < y.end), kept, concat(kept, array(x))))""")
    return found.select("id", F.explode(apart).alias("best")).select("id", "best.dice", "best.license")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``licenses`` (an array of ``license`` and
    its best ``dice``, by name) and ``licensed`` (whether there is any).

    A null or empty text has no licence, nor has a passage of a single word.
    Rows that repeat an id all carry what was found in any of them. A null id
    is reported without licences.
    """
    known = _templates(docs.sparkSession, templates or TEMPLATES)
    most = F.lit((2 - threshold) / threshold)
    smallest, largest = known.agg(F.min(F.col("template_size") / most), F.max(F.col("template_size") * most)).first()

    whole = _normalised(F.col(text))
    texts = docs.filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), whole.alias("text"))
    # A paragraph of one line, or a text of one paragraph, is not compared twice.
    paragraphs = F.filter(F.split("text", r"\n[ \n]*\n"), lambda paragraph: paragraph.contains("\n"))
    passages = F.concat(F.split("text", "\n"), paragraphs, F.filter(F.array("text"), lambda t: t.rlike(r"\n[ \n]*\n")))
    rows = texts.select("id", F.explode(passages).alias("passage"))
    sized = (
        rows.select("id", F.monotonically_increasing_id().alias("number"), _words(F.col("passage")).alias("words")).withColumn("size", F.size("words") - 1)
        .filter(F.col("size").between(smallest, largest))
        .select("id", "number", "size", F.explode(_pairs("words")).alias("pair"))
    )
    # The templates are a fixed list, so their pairs may be broadcast.
    wanted = F.broadcast(
        known.select("template", "license", "template_size", F.explode("pairs").alias("pair"))
        .groupBy("template", "license", "template_size", "pair").agg(F.count("*").alias("times")))
    fits = (F.col("size") >= F.col("template_size") / most) & (F.col("size") <= F.col("template_size") * most)
    candidate = ["id", "number", "size", "template", "template_size", "license"]
    shared = (
        sized.join(wanted, "pair").filter(fits).groupBy(*candidate, "pair", "times").count()
        .groupBy(*candidate).agg(F.sum(F.least("count", "times")).alias("common"))
    )
    alike = shared.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("template_size"))).filter(F.col("dice") >= threshold)
    # Licences whose notices differ in a word are told apart by the closer one.
    # Part of a notice may be equally close to several of them.
    ties = F.expr("array_sort(transform(filter(alike, a -> a.dice = dice), a -> a.license))")
    closest = (
        alike.groupBy("id", "number").agg(F.max("dice").alias("dice"), F.collect_set(F.struct("dice", "license")).alias("alike"))
        .select("id", "dice", ties.alias("ties"))
        .unionByName(_within(texts, wanted, threshold).select("id", "dice", F.array("license").alias("ties")))
    )
    found = closest.groupBy("id", "ties").agg(F.max("dice").alias("dice")).groupBy("id").agg(F.collect_list(F.struct("ties", "dice")).alias("found"))
    # Such a part adds nothing where the text names one of these licences elsewhere.
    clear = found.withColumn("clear", F.expr("flatten(transform(filter(found, f -> size(f.ties) = 1), f -> f.ties))"))
    kept = clear.select("id", F.expr("filter(found, f -> size(f.ties) = 1 or not arrays_overlap(f.ties, clear))").alias("kept"))
    names = F.expr("array_sort(array_distinct(transform(kept, k -> array_max(k.ties))))")
    best = kept.withColumn("names", names).select("id", F.expr("""transform(names, name -> struct(
        name as license, array_max(transform(filter(kept, k -> array_max(k.ties) = name), k -> k.dice)) as dice))""").alias("licenses"))
    found = docs.select(F.col(doc_id).alias("id")).join(best, "id", "left")
    return found.select(
        F.col("id").alias(doc_id), F.coalesce("licenses", F.array().cast("array<struct<license: string, dice: double>>")).alias("licenses"),
        F.col("licenses").isNotNull().alias("licensed"))
