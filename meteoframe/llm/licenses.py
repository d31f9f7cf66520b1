"""Find licence notices in texts.

Short overlapping windows of each text look up windows of the notices by MinHash
bands, and a notice found that way is then verified shingle by shingle.  A band
is a single MinHash, so a window finds a notice's window unless all 32 bands
differ: with a quarter of their shingles in common, one time in 10,000.

A text without any shingle of a notice can't match in any band, so such texts are
left out before the windows are built; that is most of a corpus.  Everything is
joins and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.columns import ascii_lower, let
from meteoframe.llm.storage import stored

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"

#: Notices by SPDX identifier, as their licences tell authors to state them, and the runs
#: of five or more words that tell them from related licences and other versions.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", ["the Apache License Version 2"]),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END, ["nor the names of its"]),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["Creative Commons Attribution 4.0"]),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", ["CC BY-NC 4.0"]),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", ["CC BY-SA 4.0"]),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", ["General Public License, version 3"]),
    ("MIT", "Released under the MIT License", []),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software", ["subject to the following conditions"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License, v. 2"]),
    ("BSD-2-Clause", _BSD + _BSD_END, ["with the distribution. This software"]),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", ["under CC BY 4.0"]),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0", ["CC BY-ND 4.0"]),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0", ["BY-NC-SA 4.0"]),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0", ["BY-NC-ND 4.0"]),
    *((f"CC-BY-{short}-4.0", f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License", [f"{name} 4.0 International License"])
      for short, name in (("SA", "ShareAlike"), ("NC", "NonCommercial"), ("ND", "NoDerivatives"),
                          ("NC-SA", "NonCommercial-ShareAlike"), ("NC-ND", "NonCommercial-NoDerivatives"))),
    *((license, f"This work is licensed under the {name}, version {version}", [f"General Public License, version {version}"])
      for license, name, version in (("GPL-2.0", "GNU General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
                                     ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"))),
    *((license, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU " + kind +
       f"General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
       [f"of the GNU {kind}General Public", f"version {version} of the License"])
      for license, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
                                     ("AGPL-3.0", "Affero ", "3"))),
    ("MIT", "Licensed under the MIT License", []),
    ("MIT", "Distributed under the MIT License", []),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", ["Apache License Version 2.0"]),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0", ["Mozilla Public License 2.0"]),
    *((f"{short}-{version}.0", f"{verb} under the {short} v{version}", []) for verb in ("Licensed", "Released", "Distributed")
      for short, version in (("GPL", "2"), ("GPL", "3"), ("AGPL", "3"), ("LGPL", "3"))),
    # The tags of source files.  That of the MIT licence has four words only, too few for a run of five.
    *((license, f"SPDX-License-Identifier: {license}", [f"License-Identifier: {license}"])
      for license in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
                      "AGPL-3.0", "MPL-2.0")),
]
BANDS, WINDOW, STEP, SHINGLE = 32, 4, 2, 5
#: A notice is present if this share of its shingles is.
CONTAINED = 0.75


def _shingles(text: Column) -> Column:
    """Hashes of five-word runs; case and punctuation don't count."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.when(F.size(w) < SHINGLE, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))))


def _banded(df: DataFrame) -> DataFrame:
    """A row for each window of `shingles` and each band, with the window's first shingle in `at`."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("shingles") - (WINDOW - STEP), F.lit(1)), F.lit(STEP))
    windows = df.select("*", F.explode(starts).alias("at"))
    window = F.slice("shingles", F.col("at"), WINDOW)
    minima = let(window, lambda w: F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda seed: F.array_min(
        F.transform(w, lambda h: F.xxhash64(h, seed)))))
    return windows.select("*", F.posexplode(minima).alias("band", "minhash"))


def notices(spark: SparkSession, texts: list[tuple[str, str, list[str]]]) -> DataFrame:
    """Notices from licence name, text and decisive runs; a text needs five words or more, and so does a run."""
    return (spark.createDataFrame(texts, "license string, notice string, runs array<string>")
            .select("license", "notice", F.array_distinct(_shingles(F.col("notice"))).alias("shingles"),
                    F.flatten(F.transform("runs", _shingles)).alias("decisive")))


def find_licenses(docs: DataFrame, licenses: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text and licence found: the key, `license`, `containment` and `word`.

    `containment` is the share of the notice's shingles that stand close together
    in the text, at least 0.75, and all decisive runs are among them.  Where notices
    of several licences match the same words, the one with the highest containment
    counts.  `word` counts the words before the first window that found it.  Null,
    empty and shorter texts hold no notice.  Rows that share a key count as one text
    with the best match of each licence.
    """
    # The notices are an argument, small whatever the corpus holds.  In one file their windows
    # take little space, so Spark broadcasts them unless there are very many notices.
    index = stored(_banded(licenses.select("notice", "shingles")).select("notice", "band", "minhash").distinct().coalesce(1), "license-bands")
    known = licenses.select(F.explode("shingles").alias("h")).agg(F.collect_set("h")).first()[0]
    suspects = (docs.select(F.col(key).alias("_key"), _shingles(F.col(text)).alias("shingles"))
                .where(F.arrays_overlap("shingles", F.lit(known).cast("array<bigint>"))))
    wanted = licenses.select("notice", "license", "decisive", F.col("shingles").alias("wanted"))
    around = F.slice("shingles", F.greatest(F.col("at") - F.size("wanted"), F.lit(1)), 2 * F.size("wanted") + WINDOW)
    matches = (_banded(suspects).join(index, ["band", "minhash"]).join(F.broadcast(wanted), "notice")
               .withColumn("around", around)
               .withColumn("containment", F.size(F.array_intersect("wanted", "around")) / F.size("wanted"))
               .where((F.col("containment") >= CONTAINED) & (F.size(F.array_except("decisive", "around")) == 0)))
    # Words of a notice find all notices that have them too.
    best = (matches.groupBy("_key", "at").agg(F.max("containment").alias("most"), F.collect_set(F.struct("license", "containment")).alias("found"))
            .select("_key", "at", "most", F.inline("found")).where("containment = most"))
    return (best.groupBy(F.col("_key").alias(key), "license")
            .agg(F.max("containment").alias("containment"), (F.min("at") - 1).alias("word")))
