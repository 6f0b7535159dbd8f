"""Finding license notices in documents.

Notices are compared as three-word shingles of lower-case words. Documents
and templates are cut into overlapping windows of words, and a document
window retrieves a template when one of their minhashes agrees. The windows
are laid out so that every template piece lies whole within some window and
makes up at least a fifth of it; 32 bands of one minhash then miss it less
than once in a thousand. What is retrieved is checked exactly: the share of
the template's shingles that stand close together in the document.

A document without any shingle of a template can't contain one, so most
documents are set aside before windows are built. All of it is column
expressions on the document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.sources.tables import read_table

WINDOW = 16
STRIDE = 8
BANDS = 32
MIN_CONTAINMENT = 0.8

#: Templates of different licenses that share at least this much can match the same place.
RELATED = 0.5


def _gnu(name: str, version: str, later: bool = True) -> str:
    """The paragraph by which a file puts itself under a license of the GNU family."""
    chosen = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation{';' if later else ','} {chosen}"
    )


def _gnu_title(name: str, version: str, date: str) -> str:
    return f"GNU {name} Version {version}, {date} Copyright (C)"


def _creative_commons(code: str, name: str) -> dict[str, list[str]]:
    """The usual notices of one Creative Commons license in its international and unported versions."""
    return {
        f"CC-{code}-{version}": [
            f"Licensed under CC {code} {version}",
            f"licensed under a Creative Commons {name} {version} {area} License",
            f"licensed under the Creative Commons {name} {version} {area} License",
            f"Creative Commons {name} {version} {area} Public License" if version == "4.0" else f"Creative Commons {name} {version} {area}",
        ]
        for version, area in (("4.0", "International"), ("3.0", "Unported"))
    }


#: Notices, file headers and openings of license texts, by SPDX name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        _gnu_title("General Public License", "3", "29 June 2007"),
    ],
    "GPL-3.0-or-later": [_gnu("General Public License", "3")],
    "GPL-3.0-only": [_gnu("General Public License", "3", later=False)],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        _gnu_title("General Public License", "2", "June 1991"),
    ],
    "GPL-2.0-or-later": [_gnu("General Public License", "2")],
    "GPL-2.0-only": [_gnu("General Public License", "2", later=False)],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        _gnu_title("Lesser General Public License", "3", "29 June 2007"),
    ],
    "LGPL-3.0-or-later": [_gnu("Lesser General Public License", "3")],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        _gnu_title("Lesser General Public License", "2.1", "February 1999"),
    ],
    "LGPL-2.1-or-later": [_gnu("Lesser General Public License", "2.1")],
    "LGPL-2.0-or-later": [_gnu("Library General Public License", "2")],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        _gnu_title("Affero General Public License", "3", "19 November 2007"),
    ],
    "AGPL-3.0-or-later": [_gnu("Affero General Public License", "3")],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Licensed under the ISC License",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, Version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0",
        "Eclipse Public License - v 2.0",
    ],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0",
        "Eclipse Public License - v 1.0",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely"
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Artistic-2.0": ["licensed under the Artistic License 2.0", "The Artistic License 2.0 Copyright (c)"],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    ],
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def _let(value: Column, body) -> Column:
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingles_of(text: Column) -> Column:
    """The hashes of all three-word shingles in text order; words are runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _let(
        words,
        lambda w: F.when(
            F.size(w) >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _windows(shingles: Column, size: int, stride: int) -> Column:
    """(first shingle, minhashes) of overlapping windows over a non-empty array of shingles."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(stride))
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(
        starts,
        lambda at: F.struct(
            at.alias("at"),
            _let(
                F.slice(shingles, at + 1, F.lit(size)),
                lambda own: F.transform(
                    bands, lambda band: F.xxhash64(band, F.array_min(F.transform(own, lambda s: F.xxhash64(s, band))))
                ),
            ).alias("keys"),
        ),
    )


def license_matches(docs: DataFrame, notices: dict[str, list[str]] | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and license it names: (doc_id, license, containment, first_shingle).

    Where related licenses match the same place, like the versions of one
    header, only the one with the highest containment is reported.
    Null, empty and shorter texts name none. Documents listed twice are
    reported once per ``doc_id``.
    """
    spark = docs.sparkSession
    rows = [(name, i, text) for name, texts in (notices or NOTICES).items() for i, text in enumerate(texts)]
    templates = spark.createDataFrame(rows, "license string, variant int, notice string")
    templates = templates.withColumn("wanted", F.array_distinct(shingles_of(F.col("notice")))).drop("notice")
    pieces = templates.select("license", "variant", F.explode(_windows(F.col("wanted"), STRIDE, STRIDE)).alias("piece"))
    pieces = pieces.select("license", "variant", F.explode("piece.keys").alias("key")).distinct()
    other = templates.select(F.col("license").alias("_license"), F.col("wanted").alias("_wanted"))
    related = F.size(F.array_intersect("wanted", "_wanted")) >= F.size("wanted") * RELATED
    rivals = F.collect_list(F.when(related & (F.col("license") != F.col("_license")), F.col("_wanted"))).alias("rivals")
    templates = templates.crossJoin(other).groupBy("license", "variant", "wanted").agg(rivals)
    any_wanted = [r[0] for r in templates.select(F.explode("wanted")).distinct().collect()]

    likely = docs.select("doc_id", shingles_of(F.col("text")).alias("shingles")).where(
        F.arrays_overlap("shingles", F.lit(any_wanted).cast("array<bigint>"))
    )
    windows = likely.select("doc_id", "shingles", F.explode(_windows(F.col("shingles"), WINDOW, STRIDE)).alias("window"))
    retrieved = (
        windows.select("doc_id", F.col("window.at").alias("at"), "shingles", F.explode("window.keys").alias("key"))
        .join(F.broadcast(pieces), "key")
        .join(F.broadcast(templates), ["license", "variant"])
    )

    def contained(wanted: Column) -> Column:
        size = F.size(wanted)
        near = F.slice("shingles", F.greatest(F.col("at") + 1 - size, F.lit(1)), size * 2 + WINDOW)
        return F.size(F.array_intersect(wanted, near)) / size

    return (
        retrieved.select("doc_id", "license", "at", "shingles", "rivals", contained(F.col("wanted")).alias("containment"))
        .where(F.col("containment") >= min_containment)
        .where(~F.exists("rivals", lambda rival: contained(rival) > F.col("containment")))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("at").alias("first_shingle"))
    )


def license_notices_job(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that documents name."""
    return license_matches(read_table(spark, base, "documents", ["doc_id", "text"]))
