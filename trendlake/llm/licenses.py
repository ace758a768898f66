"""Finding licence notices by the Dice coefficient of word pairs, in Spark expressions only.

A text becomes its lower-case words, whatever lines they stand on.  Runs of
words that begin and end with a pair of a licence template are compared with
it, so a notice is found inside a longer line as well as across lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction, including without limitation the"
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the"
    " Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED"
    " TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
    " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,"
    " TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_BSD_REST = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES,"
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF"
    " THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Usual short notices and full licence texts, by SPDX identifier.
NOTICES = [
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_REST),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_NAMES + _BSD_REST),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License.",
    ),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def plain_words(text: Column) -> Column:
    """Runs of letters and digits; copyright marks and punctuation fall away."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """All pairs of neighbouring words."""
    one_less = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, one_less), F.slice(words, 2, one_less), lambda a, b: F.concat_ws(" ", a, b))


def _template_pairs(notice: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _matches(hits: Column, template: Column, threshold: float) -> Column:
    """From each pair of the template that a text has, the run of words most like the template."""
    bound = (2 - threshold) / threshold
    size, reach = template["size"], F.floor(template["size"] * bound).cast("int")

    def with_last(own: Column) -> Column:
        """Every pair with the index of the same pair before it, as far as a run may reach, or -1."""

        def last(hit: Column, k: Column) -> Column:
            before = F.reverse(F.slice(own, F.greatest(k - reach, F.lit(0)) + 1, F.least(k, reach)))
            back = F.array_position(F.transform(before, lambda h: h["pair"]), hit["pair"]).cast("int")
            return F.struct(hit["at"].alias("at"), F.when(back > 0, k - back).otherwise(-1).alias("last"))

        return F.transform(own, last)

    def best_from(own: Column, start: Column, k: Column) -> Column:
        def longer(best: Column, hit: Column) -> Column:
            shared = best["shared"] + (hit["last"] < k).cast("int")
            dice = 2.0 * shared / (hit["at"] - start["at"] + 1 + size)
            better = dice >= best["dice"]
            return F.struct(
                shared.alias("shared"),
                F.when(better, dice).otherwise(best["dice"]).alias("dice"),
                F.when(better, shared).otherwise(best["common"]).alias("common"),
                F.when(better, hit["at"]).otherwise(best["end"]).alias("end"),
            )

        nothing = F.struct(F.lit(0).alias("shared"), F.lit(0.0).alias("dice"), F.lit(0).alias("common"), F.lit(-1).alias("end"))
        return F.aggregate(
            F.slice(own, k + 1, reach),
            nothing,
            longer,
            lambda best: F.struct(
                best["common"].alias("common"),
                best["dice"].alias("dice"),
                template["license"].alias("license"),
                start["at"].alias("at"),
                (best["end"] - start["at"]).alias("length"),
            ),
        )

    def runs(own: Column) -> Column:
        # A run this alike has at least `need` pairs of the template within reach.
        near = lambda hit, k: F.get(own, k + template["need"] - 1)["at"] - hit["at"] < reach
        found = F.transform(own, lambda hit, k: F.when(near(hit, k), best_from(own, hit, k)))
        return F.filter(found, lambda run: run["dice"] >= threshold)

    # A list of one, so that each step works on a value and computes nothing twice.
    own = F.array(F.filter(hits, lambda hit: F.array_contains(template["pairs"], hit["pair"])))
    return F.flatten(F.transform(F.transform(own, with_last), runs))


def scan_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """List the passages of every text that are licence notices.

    Returns (id, license, dice, passage) for each run of words whose best
    template reaches the threshold; passage holds its words.  Of runs that
    overlap, the one that shares most pairs with its template is listed, then the
    most alike, then the last licence name in alphabetical order.  A notice that a text repeats gives a row each
    time; within a run, a repeated pair matches once.  Null and empty texts have
    no notices.  Repeated rows and null ids are scanned like any other.
    """
    templates = [(name, _template_pairs(text)) for name, text in notices]
    known = sorted({pair for _, pairs in templates for pair in pairs})
    need = lambda pairs: max(1, math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9))
    listed = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.lit(len(pairs)).alias("size"),
                F.lit(need(pairs)).alias("need"),
                F.array(*map(F.lit, pairs)).alias("pairs"),
            )
            for name, pairs in templates
        )
    )
    least = min(need(pairs) for _, pairs in templates)

    pairs = F.transform(word_pairs(plain_words(F.lower(text_col))), lambda pair, at: F.struct(at.alias("at"), pair.alias("pair")))
    hits = F.filter(pairs, lambda hit: hit["pair"].isin(known))
    # Exploding lists of one or none keeps each step's result instead of computing it again.
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.explode(F.array(hits)).alias("hits"))
    found = found.where(F.size("hits") >= least)
    likely = F.filter(listed, lambda t: F.size(F.array_intersect(F.transform("hits", lambda h: h["pair"]), t["pairs"])) >= t["need"])
    found = found.select("id", "text", "hits", F.explode(F.array(likely)).alias("likely")).where(F.size("likely") > 0)
    runs = F.flatten(F.transform("likely", lambda t: _matches(F.col("hits"), t, threshold)))
    found = found.select("id", "text", F.explode(F.array(F.sort_array(runs, asc=False))).alias("runs")).where(F.size("runs") > 0)
    apart = lambda a, b: (a["at"] + a["length"] + 1 < b["at"]) | (b["at"] + b["length"] + 1 < a["at"])
    chosen = F.aggregate(
        "runs",
        F.slice("runs", 1, 0),
        lambda kept, run: F.when(F.forall(kept, lambda k: apart(k, run)), F.concat(kept, F.array(run))).otherwise(kept),
    )
    return (
        found.select("id", F.explode(F.array(plain_words(F.col("text")))).alias("words"), chosen.alias("chosen"))
        .select("id", "words", F.explode("chosen").alias("run"))
        .select(
            F.col("id").alias(id_col),
            "run.license",
            "run.dice",
            F.concat_ws(" ", F.slice("words", F.col("run.at") + 1, F.col("run.length") + 2)).alias("passage"),
        )
    )
