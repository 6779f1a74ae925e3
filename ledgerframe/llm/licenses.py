"""Find license notices in texts with Spark's own functions.

Overlapping windows of words are compared with known notices by MinHash: each
band keeps the least of a text window's shingle hashes under one hash
function, and a notice that shares it with a window is retrieved. The share of
the notice's shingles that the text contains then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.columns import let

# License notices as they stand in files, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
SHINGLE_WORDS = 3
WINDOW_WORDS, STEP_WORDS = 8, 4
# The shortest notices have 5 words, which always lie whole in some window and are 3 of its 6
# shingles. 16 bands of one row retrieve them with probability 1 - 0.5 ** 16 = 0.99998. Longer
# notices share at least 3 of 7 shingles with each of two windows or more, which fails still less often.
BANDS = 16
CONTAINMENT = 0.8


def shingles(text: Column) -> Column:
    """Hashes of the runs of 3 words of ``text``, in order; words are runs of a-z, 0-9 and dots within numbers, in either case."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return let(
        words,
        lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array().cast("array<long>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
        ),
    )


def _band_mask(band: int) -> int:
    """The number that turns a shingle's hash into that of the band's hash function, by exclusive or.

    It is signed and uses all 64 bits: if no band flipped the sign, negative hashes would be the least in every band.
    """
    return ((band + 1) * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63)


def _band_minima(hashes: Column, band: int) -> Column:
    """The band's value of each window."""
    size = WINDOW_WORDS - SHINGLE_WORDS + 1
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(STEP_WORDS))
    return let(
        F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(_band_mask(band)))),
        lambda own: F.transform(starts, lambda i: F.array_min(F.slice(own, i, size))),
    )


def _notice_rows(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> list:
    """Each notice with its shingle hashes and, for each band, the minima of its own windows."""
    rows = spark.createDataFrame(list(notices), "license string, notice string").withColumn("hashes", shingles(F.col("notice")))
    return rows.select("license", "hashes", *(_band_minima(F.col("hashes"), b).alias(f"band{b}") for b in range(BANDS))).collect()


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``docs`` with one more column ``licenses``: the distinct identifiers of the notices in ``text``, in order.

    A notice counts as found if the text contains at least 80 % of its
    shingles. Null, empty and very short texts have none. Every row and column
    is kept; a column of this name is replaced. ``notices`` is a list of known
    texts, at most a few hundred, that goes to every task.
    """
    known = _notice_rows(docs.sparkSession, notices)

    def longs(values: list[int]) -> Column:
        return F.array(*(F.lit(v) for v in values)).cast("array<long>")

    def found(hashes: Column) -> Column:
        def hits(band: int) -> Column:
            values = sorted({v for row in known for v in row[f"band{band}"]})
            return F.filter(_band_minima(hashes, band), lambda v: v.isin(values))

        def verified(retrieved: Column) -> Column:
            names = []
            for row in known:
                keys = sorted({v for b in range(BANDS) for v in row[f"band{b}"]})
                own = longs(sorted(set(row["hashes"])))
                contained = F.size(F.array_intersect(own, hashes)) >= CONTAINMENT * len(set(row["hashes"]))
                names.append(F.when(F.arrays_overlap(longs(keys), retrieved) & contained, F.lit(row["license"])))
            return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))

        return let(F.concat(*(hits(b) for b in range(BANDS))), lambda r: F.when(F.size(r) > 0, verified(r)).otherwise(F.array().cast("array<string>")))

    return docs.withColumn("licenses", let(shingles(F.coalesce("text", F.lit(""))), found))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named in each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))
