"""Licence texts and notices in documents, by the Dice coefficient of word bigrams.

Each line, each paragraph and the whole text are compared, in lower case and without
punctuation, with every template.  The coefficient is twice the number of common
bigrams over the sum of both numbers, so it can only reach the threshold if the two
numbers are close.  A word count therefore rules out most parts of a text, and the
number of distinct bigrams most templates, before any bigram is compared.

A notice can also stand inside a longer line.  Every template has one of a few marking
words, such as "licensed"; wherever a text has one, each template with that word is
laid over the text there and compared with as many words as it has itself.  A text
without any marking word is not searched at all.

The work is one column expression per document: no shuffle, and nothing leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.texts import let

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")

# Licence identifier and a notice or text by which it is granted.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-or-later", GNU_NOTICE.format("program", "General Public License", "2")),
    ("LGPL-2.1-or-later", GNU_NOTICE.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", GNU_NOTICE.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", GNU_NOTICE.format("program", "Affero General Public License", "3")),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
                  "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    *((f"CC-{code}-{version}", text.format(code=code.replace("-", " ", 1), terms=terms, version=version, scope=scope))
      for code, terms in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
      for text in ("Licensed under CC {code} {version}.",
                   "This work is licensed under a Creative Commons {terms} {version} {scope} License.")),
)

# Every template has one of these words.
MARKING = ("license", "licensed", "permission", "permitted", "unencumbered", "anyone", "waived")
# Words that a notice and its template must both have or both lack.
TELLING = ("affero", "lesser", "noncommercial", "nc", "noderivatives", "nd", "sharealike", "sa")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, where anything but letters and digits parts words; licence is spelt with an s."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), "")


def pairs_of(words: Column) -> Column:
    """The pairs of neighbouring words in their order, each as a 64-bit hash."""
    return let(words, lambda w: F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.xxhash64(F.get(w, i), x)))


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(pairs_of(words))


def telling(words: Column) -> Column:
    return F.array_sort(F.array_intersect(words, F.array(*map(F.lit, TELLING))))


def _known(spark: SparkSession, templates) -> tuple[Column, int, int]:
    """The templates as a constant column, and the fewest and most words of one."""
    rows = spark.range(1).select(*[F.struct(plain_words(F.lit(t)).alias("w"), bigrams(plain_words(F.lit(t))).alias("b"))
                                   .alias(f"t{k}") for k, (_, t) in enumerate(templates)]).first()
    known = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, r.b)).alias("bigrams"), F.lit(len(r.w)).alias("n"),
                               F.array(*[F.lit(r.w.index(m) if m in r.w else -1) for m in MARKING]).alias("marks"),
                               F.array(*map(F.lit, sorted(set(r.w) & set(TELLING)))).cast("array<string>").alias("telling"))
                      for (name, _), r in zip(templates, rows)])
    return known, min(len(r.w) for r in rows), max(len(r.w) for r in rows)


def with_licences(df: DataFrame, text_col: str = "text", templates=TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """``row`` (the whole input row) and ``licences`` for every row of ``df``.

    ``licences`` lists ``licence, dice, passage`` for each line, paragraph or whole
    text that matches, with its best template only (of equal ones, the longest, then
    the first by name), then for each licence found only inside longer ones, with the
    passage in plain words.  Repeated bigrams count for a passage's size, not for the
    coefficient.  The list is empty for null and empty texts and for texts without a
    match; repeated rows each have their own, and an empty table gives an empty one.
    """
    known, fewest, most = _known(df.sparkSession, templates)
    text = F.col("text")
    parts = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.array(text)))
    reach = (2 - min_dice) / min_dice

    def compared(own: Column, t: Column) -> Column:
        dice = 2 * F.size(F.array_intersect(own, t["bigrams"])) / (F.size(own) + F.size(t["bigrams"]))
        return F.struct((-dice).alias("less"), (-t["n"]).alias("shorter"), t["licence"].alias("licence"), t["telling"].alias("telling"))

    def best(own: Column) -> Column:
        near = F.filter("templates", lambda t: (F.size(t["bigrams"]) <= reach * F.size(own))
                        & (F.size(own) <= reach * F.size(t["bigrams"])))
        return F.array_min(F.transform(near, lambda t: compared(own, t)))

    def agreeing(found: Column) -> Column:
        near = F.filter(found, lambda x: (x["best"]["less"] <= -min_dice) & (telling(x["words"]) == x["best"]["telling"]))
        return F.transform(near, lambda x: F.struct(
            x["best"]["licence"].alias("licence"), (-x["best"]["less"]).alias("dice"), x["passage"].alias("passage")))

    sized = F.filter(F.transform(parts, lambda p: F.struct(plain_words(p).alias("words"), p.alias("passage"))),
                     lambda x: F.size(x["words"]).between(int((fewest - 1) / reach) + 1, int((most - 1) * reach) + 1))
    whole = agreeing(F.transform(sized, lambda x: F.struct(
        let(bigrams(x["words"]), best).alias("best"), x["words"].alias("words"), x["passage"].alias("passage"))))

    def inside(x: Column) -> Column:
        """The best template laid over each marking word of ``x.words``."""
        marks = F.filter(F.transform(x["words"], lambda w, i: F.struct(
            i.alias("at"), F.array_position(F.array(*map(F.lit, MARKING)), w).cast("int").alias("mark"))), lambda m: m["mark"] > 0)

        def laid(m: Column) -> Column:
            fits = F.filter("templates", lambda t: F.get(t["marks"], m["mark"] - 1).between(0, m["at"]))
            return F.array_min(F.transform(fits, lambda t: let(
                F.array_distinct(F.slice(x["pairs"], m["at"] - F.get(t["marks"], m["mark"] - 1) + 1, t["n"] - 1)),
                lambda own: F.struct(compared(own, t).alias("best"), (m["at"] - F.get(t["marks"], m["mark"] - 1) + 1).alias("start")))))

        found = F.filter(F.transform(marks, laid), lambda y: y["best"]["less"] <= -min_dice)
        return agreeing(F.transform(found, lambda y: let(F.slice(x["words"], y["start"], -y["best"]["shorter"]), lambda w: F.struct(
            y["best"].alias("best"), w.alias("words"), F.array_join(w, " ").alias("passage")))))

    within = let(plain_words(text), lambda w: let(F.struct(w.alias("words"), pairs_of(w).alias("pairs")), inside))

    def joined(both: Column) -> Column:
        named = F.transform(both["whole"], lambda x: x["licence"])
        more = F.filter(both["within"], lambda x: ~F.array_contains(named, x["licence"]))
        return F.concat(both["whole"], F.array_distinct(more))

    marked = text.rlike("(?i)" + "|".join(MARKING).replace("license|licensed", "licen[cs]e"))
    return (df.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), known.alias("templates"))
            .select("row", F.when(marked, let(F.struct(whole.alias("whole"), within.alias("within")), joined))
                    .otherwise(F.array().cast("array<struct<licence:string,dice:double,passage:string>>")).alias("licences")))
