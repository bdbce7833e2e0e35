"""Licence notices in texts, found by the Dice coefficient of word pairs with known notices."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short notices and standard file headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)"
        " any later version.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-3.0": [
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}


def all_word_pairs(passages: Column) -> Column:
    """For each passage of an array, its pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.transform(passages, lambda p: F.array_remove(F.split(F.lower(p), r"[^\p{L}\p{N}]+"), ""))
    count = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    pair = lambda a, b: F.concat(a, F.lit(" "), b)
    return F.transform(words, lambda w: F.zip_with(F.slice(w, F.lit(1), count(w)), F.slice(w, F.lit(2), count(w)), pair))


def word_pairs(passages: Column) -> Column:
    """For each passage of an array, its distinct pairs of neighbouring words."""
    return F.transform(all_word_pairs(passages), F.array_distinct)


def notice_pairs(spark: SparkSession, notices: Mapping[str, list[str]]) -> DataFrame:
    """license_id, notice, run (all pairs in order), pairs (distinct) and n_pairs of every notice of at least two words."""
    rows = [(name, n, text) for name, texts in notices.items() for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "license_id string, notice int, text string")
    table = table.select("license_id", "notice", all_word_pairs(F.array("text"))[0].alias("run"))
    return table.withColumn("pairs", F.array_distinct("run")).withColumn("n_pairs", F.size("pairs")).where("n_pairs > 0")


def telling_words(table: list, least: float) -> list[str]:
    """Words of which every passage that matches a notice holds at least one.

    A match shares at least least * n / (2 - least) of a notice's n pairs, so it
    can't miss more than the rest. Words are taken until the pairs that hold
    one of them are more than that rest: long words first, then those in few
    notices, since both are rarer in other texts.
    """
    chosen: set[str] = set()
    uses = Counter(w for row in table for w in {w for pair in row.pairs for w in pair.split(" ")})
    for row in table:
        spare = int(row.n_pairs - least * row.n_pairs / (2 - least) + 1e-9)
        words = {w for pair in row.pairs for w in pair.split(" ")}
        for word in sorted(words, key=lambda w: (w not in chosen, -len(w), uses[w], w)):
            if sum(not chosen.isdisjoint(pair.split(" ")) for pair in row.pairs) > spare:
                break
            chosen.add(word)
    return sorted(chosen)


def notice_windows(run: Column, table: list, least: float) -> Column:
    """Places in a text, given by all its word pairs, that match a notice: less (the score below zero), license_id, at and end.

    A match holds at least one of a notice's longest pairs, by the same count
    as for telling words. Around each, windows of the notice's own length are
    compared with it, shifted by as many words as a match can lack. Of
    matches that overlap only the best counts.
    """
    anchors: dict[str, list[Column]] = {}
    for row in table:
        spare = int(row.n_pairs - least * row.n_pairs / (2 - least) + 1e-9)
        chosen = sorted(row.pairs, key=lambda p: (-len(p), p))[: spare + 1]
        notice = [F.lit(row.license_id).alias("license_id"), F.array(*map(F.lit, row.pairs)).alias("pairs"), F.lit(len(row.run)).alias("n")]
        for offset, pair in enumerate(row.run):
            if pair in chosen:
                anchors.setdefault(pair, []).append(F.struct(*notice, F.lit(offset).alias("offset"), F.lit(spare).alias("spare")))
    known = F.create_map(*(c for pair, found in anchors.items() for c in (F.lit(pair), F.array(*found))))

    def window(notice: Column, at: Column) -> Column:
        return F.struct(notice["license_id"].alias("license_id"), notice["pairs"].alias("pairs"), notice["n"].alias("n"), at.alias("at"))

    def around(pair: Column, i: Column) -> Column:
        shifts = lambda a: F.sequence(F.greatest(i + 1 - a["offset"] - a["spare"], F.lit(1)), F.greatest(i + 1 - a["offset"] + a["spare"], F.lit(1)))
        return F.when(pair.isin(*anchors), F.flatten(F.transform(known[pair], lambda a: F.transform(shifts(a), lambda at: window(a, at)))))

    def score(w: Column) -> Column:
        held = F.array_distinct(F.slice(run, w["at"], w["n"]))
        dice = F.size(F.array_intersect(held, w["pairs"])) * 2 / (F.size(held) + F.size(w["pairs"]))
        return F.struct((-dice).alias("less"), w["license_id"].alias("license_id"), w["at"].alias("at"), (w["at"] + w["n"] + 1).alias("end"))

    windows = F.array_distinct(F.flatten(F.array_compact(F.transform(run, around))))
    matches = F.sort_array(F.filter(F.transform(windows, score), lambda m: m["less"] <= -least))
    apart = lambda kept, m: ~F.exists(kept, lambda k: (k["at"] < m["end"]) & (m["at"] < k["end"]))
    none = F.array().cast("array<struct<less:double,license_id:string,at:int,end:int>>")
    return F.aggregate(matches, none, lambda kept, m: F.when(apart(kept, m), F.concat(kept, F.array(m))).otherwise(kept))


def scan_licenses(documents: DataFrame, notices: Mapping[str, list[str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """doc_id, license_id, best score and number of passages for every licence noticed in a text.

    Passages are the text's lines, and its paragraphs of several lines, since
    long notices are often wrapped. A passage counts for a notice if twice the
    shared distinct word pairs are at least ``least`` times the pairs of both.
    That needs a passage of between least / (2 - least) and (2 - least) / least
    times the notice's size, and at least one of a few telling words, so other
    passages are passed over before their pairs are built, and a passage is
    compared only with notices in its size range. Each passage counts for its
    best notice only, ties going to the first identifier.

    Notices with other words around them, in running sentences or in comment
    blocks, are found by windows of words. Since these also find most notices
    that are passages of their own, the number of passages is the larger of both
    counts. Texts that are null, empty or without notices give no rows; repeated
    rows of a doc_id count together.
    """
    spark = documents.sparkSession
    table = notice_pairs(spark, notices).collect()  # as long as the parameter
    telling = "(?:^|[^a-z0-9])(?:" + "|".join(telling_words(table, least)) + ")"
    low = min(r.n_pairs for r in table) * least / (2 - least)
    high = max(r.n_pairs for r in table) * (2 - least) / least

    lines = F.split("text", r"\r\n|\n|\r")
    paragraphs = F.filter(F.split("text", r"(?:\r\n|\n|\r)[ \t]*(?:\r\n|\n|\r)"), lambda p: p.rlike(r"[^\r\n][\r\n]+[^\r\n]"))
    # A passage of n pairs has more than 2 * n characters.
    pairs = word_pairs(F.filter(F.concat(lines, paragraphs), lambda p: (F.length(p) > 2 * low) & F.lower(p).rlike(telling)))
    possible = F.filter(pairs, lambda p: F.size(p).between(low, high))
    # An outer explode, since for a plain one Spark also filters on the array and so builds it twice.
    found = documents.where(F.lower("text").rlike(telling)).select("doc_id", F.explode_outer(possible).alias("pairs"))
    known = F.array(
        *(
            F.struct(F.lit(r.license_id).alias("license_id"), F.lit(r.n_pairs).alias("n"), F.array(*map(F.lit, r.pairs)).alias("pairs"))
            for r in table
        )
    )
    found = found.where(F.col("pairs").isNotNull())
    size = F.size("pairs")
    near = F.filter(known, lambda n: size.between(n["n"] * (least / (2 - least)), n["n"] * ((2 - least) / least)))
    dice = lambda n: F.size(F.array_intersect(F.col("pairs"), n["pairs"])) * 2 / (size + n["n"])
    scored = F.transform(near, lambda n: F.struct((-dice(n)).alias("less"), n["license_id"].alias("license_id")))
    best = F.array_min(scored)
    whole = found.select("doc_id", best.alias("best"), F.lit(1).alias("whole")).where(F.col("best.less") <= -least)
    places = F.transform(all_word_pairs(F.array("text")), lambda run: notice_windows(run, table, least))[0]
    within = documents.where(F.lower("text").rlike(telling)).select("doc_id", F.explode_outer(places).alias("best"))
    within = within.where("best is not null").select("doc_id", F.struct("best.less", "best.license_id").alias("best"), F.lit(0).alias("whole"))
    return (
        whole.unionAll(within)
        .groupBy("doc_id", F.col("best.license_id").alias("license_id"))
        .agg((-F.min("best.less")).alias("score"), F.greatest(F.count_if(F.col("whole") == 1), F.count_if(F.col("whole") == 0)).alias("passages"))
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
