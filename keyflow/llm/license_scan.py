"""Find licence notices inside documents.

Texts are cut into overlapping windows of words about twice as long as a notice. A window retrieves
a template if both have the same MinHash in some band; then the share of the template's shingles
that the window holds decides. With :data:`BANDS` bands of one hash each, a window that holds a
whole notice retrieves it with a probability of 1 - (1 - J)^32, where J, the Jaccard similarity of
window and notice, is a quarter or more: over 0.9999.

A window can only share a template's MinHash if it holds the shingle that has that hash. So texts
without any such shingle are left out before windows are made; this changes no result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 32
WIDTH = 3

#: Short notices that projects put into files and pages.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "bsd-3-clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_GNU = "GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
#: Opening passages of licence texts, standard file headers and usual short wordings.
WORDINGS = {
    "apache-2.0": (
        "Apache License Version 2.0, January 2004", "under the Apache License 2.0", "under the Apache 2.0 License",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    ),
    "mit": (
        "under the MIT License", "of the MIT License", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction",
    ),
    "gpl-2.0": (_GNU.format("General Public License", "2"), "GNU General Public License Version 2, June 1991", "under the GPL v2", "under the GNU GPL v2", "under the GPLv2"),
    "gpl-3.0": (_GNU.format("General Public License", "3"), "GNU General Public License Version 3, 29 June 2007", "under the GPL v3", "under the GNU GPL v3", "under the GPLv3"),
    "lgpl-2.1": (_GNU.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999", "under the LGPL v2.1"),
    "lgpl-3.0": (_GNU.format("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June 2007", "under the LGPL v3"),
    "agpl-3.0": (_GNU.format("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007", "under the AGPL v3"),
    "isc": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd-3-clause": ("under the BSD 3-Clause License", "under the 3-Clause BSD License"),
    "mpl-2.0": ("Mozilla Public License Version 2.0", "under the MPL 2.0"),
    "cc-by-4.0": ("Creative Commons Attribution 4.0 International",),
    "cc-by-nc-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "cc-by-sa-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International", "Licensed under CC BY-SA 4.0"),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: All wordings of each licence, its identifier line included.
LIBRARY = {
    name: (*([NOTICES[name]] if name in NOTICES else []), *texts, f"SPDX-License-Identifier: {name}") for name, texts in WORDINGS.items()
}


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """One hash per word that begins ``WIDTH`` words in a row, in text order."""
    return F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WIDTH)])),
        F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(0)),
    )


def _once(value: Column) -> Column:
    """``value`` as the one row of a generator: computed once, never copied into what uses it.

    The optimizer would put the expression for a text's words into the function that runs for each
    word, and split the text again every time.
    """
    return F.explode(F.array(value))


def _minhash(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = LIBRARY, id_col: str = "doc_id", text_col: str = "text",
    containment: float = 0.75,
) -> DataFrame:
    """One row per notice found: the id, ``license, first_word, containment``.

    ``first_word`` counts the text's words before the first matching shingle, and ``containment``
    is the share of the notice's shingles found. A licence has one wording or several. Where wordings
    overlap in a text, the one with most shingles found counts, so a version or variant isn't taken for
    another. Notices have ``WIDTH`` words at least; they are a
    parameter held in the plan, meant for a library of up to some thousands. Null and empty texts
    hold none. Repeated rows give the same row once; rows with a null id are scanned, too.
    """
    spark = docs.sparkSession
    wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    templates = spark.createDataFrame(wordings, "license string, notice string").select(
        "license", F.array_distinct(_shingles(_words(F.col("notice")))).alias("template"),
    ).where(F.size("template") > 0).withColumn(
        # Notices of like length share a window size, a power of two.
        "span", F.pow(2, F.ceil(F.log2(F.size("template") + F.lit(WIDTH - 1.0))) + 1).cast("int")
    )
    signed = templates.select(
        "license", "template", "span", F.posexplode(F.array(*[_minhash(F.col("template"), b) for b in range(BANDS)])).alias("band", "value")
    )
    # The shingles behind the templates' MinHashes, and the window sizes: a few per notice.
    behind = signed.select(F.explode("template").alias("h"), "band", "value").where(F.xxhash64("h", "band") == F.col("value"))
    anchors = [r.h for r in behind.select("h").distinct().collect()]
    spans = [r.span for r in templates.select("span").distinct().collect()]

    hashed = docs.select(F.col(id_col).alias("_id"), _once(_words(F.col(text_col))).alias("_words")).select(
        "_id", _once(_shingles(F.col("_words"))).alias("_hashes")
    ).where(F.arrays_overlap("_hashes", F.lit(anchors).cast("array<bigint>")))
    hashed = hashed.withColumn("_text", F.xxhash64("_hashes"))
    starts = F.array(*[F.lit(s) for s in spans])
    windows = (
        hashed.withColumn("span", F.explode(starts))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("_hashes") - 1, F.floor(F.col("span") / 2).cast("int"))))
        .select("_id", "_text", "span", "start", _once(F.slice("_hashes", F.col("start") + 1, F.col("span"))).alias("window"))
        .where(F.arrays_overlap("window", F.lit(anchors).cast("array<bigint>")))
    )
    retrieved = (
        windows.select("*", F.posexplode(F.array(*[_minhash(F.col("window"), b) for b in range(BANDS)])).alias("band", "value"))
        # The library is a parameter of bounded size; windows with their shingles aren't shuffled for it.
        .join(F.broadcast(signed), ["span", "band", "value"])
        .withColumn("containment", F.size(F.array_intersect("template", "window")) / F.size("template"))
        .where(F.col("containment") >= containment)
        .withColumn("found", F.array_intersect("window", "template"))
        .withColumn("places", F.transform("found", lambda h: F.array_position("window", h)))
        .select("_id", "_text", F.struct(
            F.size("found").alias("matched"), "containment", (F.col("start") + F.array_min("places") - 1).cast("long").alias("first_word"),
            (F.col("start") + F.array_max("places") - 1 + WIDTH).cast("long").alias("end"), "license",
        ).alias("hit"))
    )
    # Overlapping windows and wordings see one notice several times.
    better = lambda g, h: (g > h) & (g.first_word < h.end) & (g.end > h.first_word)
    return (
        retrieved.groupBy("_id", "_text").agg(F.collect_set("hit").alias("hits"))
        .select("_id", F.explode(F.filter("hits", lambda h: ~F.exists("hits", lambda g: better(g, h)))).alias("hit"))
        .groupBy(F.col("_id").alias(id_col), F.col("hit.license").alias("license"), F.col("hit.first_word").alias("first_word"))
        .agg(F.max("hit.containment").alias("containment"))
    )
