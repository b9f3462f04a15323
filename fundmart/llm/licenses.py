"""License scans: plain license phrases, and license notices found by an exact set-similarity join.

A block of text matches a notice when it holds at least ``CONTAINMENT`` of the notice's distinct words. Blocks overlap,
run across line breaks and are in proportion to the notice, so each notice lies in one block as a whole. Words are
ordered by how rare they are in the corpus. A block and a notice that share enough words must share one within their
first few rarest words (prefix filter), a block needs enough words at all (length filter), and the places of a shared
word in both orders bound how much can still be shared (positional filter). Only pairs that pass are compared. Most words of a
short notice are common to all licenses, so it must also name its license in so many words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.text import fold
from fundmart.storage import materialize

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
CONTAINMENT = 0.8
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, "
    "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event "
    "shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential "
    "damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence "
    "or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_GNU_TERMS = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free "
    "Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope "
    "that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular "
    "purpose. See the GNU {1} for more details."
)
#: Distinct words of a short notice at most, and the phrases of which one must stand in the text for it to count.
SHORT = 16
NAMES = {
    "mit": ["mit license", "under the mit"],
    "apache": ["apache license", "under the apache"],
    "gpl": ["general public license"],
    "lgpl": ["lesser general public license"],
    "mpl": ["mozilla public license"],
    "bsd": ["bsd license", "bsd 3 clause"],
    "cc-by": ["cc by"],
    "cc-by-sa": ["cc by sa"],
    "cc-by-nc": ["cc by nc", "attribution noncommercial"],
    "proprietary": ["all rights reserved"],
}
#: Customary notices and full texts of well-known licenses, and their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "Licensed under the GNU General Public License, version 2 or later"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 3"),
    ("mpl", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Licensed under the BSD 3-Clause License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("proprietary", "All rights reserved. No part may be reproduced without permission"),
    ("proprietary", "All rights reserved"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("gpl", _GNU_TERMS.format("program", "General Public License", "3")),
    ("gpl", _GNU_TERMS.format("program", "General Public License", "2")),
    ("lgpl", _GNU_TERMS.format("library", "Lesser General Public License", "3")),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included "
        "in all copies or substantial portions of the Software. The Software is provided \"as is\", without warranty of any kind, express "
        "or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
        "contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.",
    ),
    ("bsd", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    (
        "bsd",
        _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. " + _BSD_DISCLAIMER,
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies. The software is provided \"as is\" and the author "
        "disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness. In no event "
        "shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from "
        "loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software.",
    ),
]


def notice_words(notice: str) -> list[str]:
    """The distinct lower-cased words of a notice."""
    return sorted({word for word in re.split(NOT_WORDS, notice.lower()) if word})


def words_needed(notice: str) -> int:
    return math.ceil(CONTAINMENT * len(notice_words(notice)) - 1e-9)


def by_length(notices: list[tuple[str, str]]) -> dict[int, list[tuple[str, str]]]:
    """The notices by their number of words, rounded up to a power of two."""
    found: dict[int, list[tuple[str, str]]] = {}
    for label, text in notices:
        n = len([word for word in re.split(NOT_WORDS, text) if word])
        found.setdefault(1 << max(0, n - 1).bit_length(), []).append((label, text))
    return found


def blocks_for(length: int, notices: list[tuple[str, str]]) -> Column:
    """The blocks of twice ``length`` words, one every ``length`` words, that have enough words of any of the notices.

    Each block is a struct of its first word's place and its distinct words that the notices have. Texts without
    enough words of any notice (``known`` has a text's distinct ones) are not cut into blocks.
    """
    vocabulary = F.array(*map(F.lit, sorted({word for _, text in notices for word in notice_words(text)})))
    possible = [F.size(F.array_intersect("known", F.array(*map(F.lit, notice_words(text))))) >= words_needed(text) for _, text in notices]
    starts = F.sequence(F.lit(0), F.greatest(F.size("all_words") - length - 1, F.lit(0)), F.lit(length))
    cut = F.transform(starts, lambda at: F.struct(at.alias("at"), F.array_intersect(F.slice("all_words", at + 1, 2 * length), vocabulary).alias("words")))
    fewest = min(words_needed(text) for _, text in notices)
    return F.when(reduce(or_, possible), F.filter(cut, lambda block: F.size(block["words"]) >= fewest))


def _is_part_of_another(match: Column, matches: Column) -> Column:
    """Whether a better match close by has all the words of this one, as a notice that names a license in other words."""
    return F.exists(
        matches,
        lambda other: (other["label"] != match["label"])
        & (F.abs(other["at"] - match["at"]) <= F.greatest(other["length"], match["length"]))
        & (F.size(F.array_except(match["common"], other["common"])) == 0)
        & (F.struct(F.size(other["common"]), other["share"]) > F.struct(F.size(match["common"]), match["share"])),
    )


def _is_named(match: Column, named: Column) -> Column:
    """Whether a match is of a long notice, or the text has one of the license's names and the block all words of it."""
    known = F.exists(named, lambda name: (name["label"] == match["label"]) & (F.size(F.array_except(F.split(name["phrase"], " "), match["common"])) == 0))
    return (match["size"] > SHORT) | ~match["label"].isin(list(NAMES)) | known


def matching_notices(lines: DataFrame, notices: list[tuple[str, str]], containment: float = CONTAINMENT) -> DataFrame:
    """Every (row, line, label, share, size, common) for which a line of ``lines`` (row, line, words) holds enough of a notice.

    ``share`` is the part of the notice's ``size`` words that the line has, ``common`` these words.

    A line's ``words`` must be distinct and may leave out words that no notice has. Lines without words match nothing.
    """
    spark = lines.sparkSession
    counts = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame(
        [(n, label, notice_words(text), math.ceil(containment * len(notice_words(text)) - 1e-9)) for n, (label, text) in enumerate(notices)],
        "notice int, label string, words array<string>, needed int",
    )
    # Rarity of each notice word in one row: at most as many entries as the notices have words.
    known = listed.select(F.explode("words").alias("word")).distinct().join(counts, "word", "left")
    ranked = known.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("order"))
    order = materialize(ranked.select(F.transform("order", lambda x: x["word"]).alias("order")), "word_order").first()[0]
    order = F.array(*map(F.lit, order))

    first = F.slice(F.col("words"), F.lit(1), F.size("words") - F.col("needed") + 1)
    prefixes = listed.withColumn("words", F.array_intersect(order, "words")).select(
        "notice", "label", "needed", F.col("words").alias("notice_words"), F.posexplode(first).alias("notice_place", "word")
    )
    fewest = min(math.ceil(containment * len(notice_words(text)) - 1e-9) for _, text in notices)
    ordered = lines.where(F.size("words") >= fewest).withColumn("words", F.array_intersect(order, "words"))
    placed = ordered.select("row", "line", "words", F.posexplode(F.slice("words", F.lit(1), F.size("words") - fewest + 1)).alias("place", "word"))
    possible = 1 + F.least(F.size("words") - F.col("place"), F.size("notice_words") - F.col("notice_place")) - 1
    common = F.array_intersect("words", "notice_words")
    share = F.size(common) / F.size("notice_words")
    pairs = placed.join(prefixes, "word").where((F.size("words") >= F.col("needed")) & (possible >= F.col("needed")))
    found = pairs.select("row", "line", "label", share.alias("share"), F.size("notice_words").alias("size"), common.alias("common"))
    return found.where(F.col("share") >= containment - 1e-9)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _starts_with(phrase: str) -> Callable[[Column], Column]:
    return lambda piece: piece.startswith(phrase + " ")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def license_report(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): words, places of the plain phrases, labels, and the best notice match.

    ``first_word`` and ``last_word`` are the smallest and largest start of a phrase, null without one. Null and empty
    texts have no words and no labels (an empty string). Repeated rows are judged one by one.
    """
    notices = notices or NOTICES
    known = F.array(*map(F.lit, sorted({word for _, text in notices for word in notice_words(text)})))
    lower = fold(F.col("text"))
    any_phrase = "|".join(PHRASES)
    lengths = by_length(notices)
    scanned = (
        docs.select("doc_id", F.concat(F.lit(" "), F.regexp_replace(lower, NOT_WORDS, " "), F.lit(" ")).alias("line"))
        .withColumn("line", F.regexp_replace("line", "^ +| +$", " "))
        # Cut before every phrase: all pieces but the first start with one.
        .withColumn("pieces", F.split("line", f"(?<= )(?=(?:{any_phrase}) )"))
        .withColumn("all_words", F.split(F.trim("line"), " "))
        .withColumn("known", F.array_intersect("all_words", known))
        .withColumn("n_words", F.greatest(_spaces(F.col("line")) - 1, F.lit(0)).cast("long"))
    )
    found = F.slice("pieces", 2, F.greatest(F.size("pieces") - 1, F.lit(0)))
    labels = [F.when(F.exists("found", _starts_with(phrase)), F.lit(label)) for phrase, label in PHRASES.items()]
    n_base = F.size("found").cast("long")
    names = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase")) for label, phrases in NAMES.items() for phrase in phrases])
    line = F.col("line")
    base = scanned.withColumn("found", found).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.when(n_base > 0, _spaces(F.element_at("pieces", 1)) - 1).cast("long").alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - _spaces(F.element_at("pieces", -1))).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        F.filter(names, lambda name: line.contains(F.concat(F.lit(" "), name["phrase"], F.lit(" ")))).alias("named"),
        *[blocks_for(length, own).alias(f"blocks_{length}") for length, own in lengths.items()],
    )
    base = materialize(base, "license_scan")  # fixes the row numbers
    matches = []
    for length, own in lengths.items():
        blocks = base.select("row", F.explode(f"blocks_{length}").alias("block")).select("row", F.col("block.at").alias("line"), "block.words")
        matches.append(matching_notices(blocks, own).withColumn("length", F.lit(2 * length)))
    match = F.struct("label", "share", "size", "common", "length", F.col("line").alias("at"))
    by_row = reduce(DataFrame.union, matches).groupBy("row").agg(F.collect_set(match).alias("every"))
    by_row = by_row.join(base.select("row", "named"), "row").withColumn("all", F.filter("every", lambda match: _is_named(match, F.col("named"))))
    own = F.filter("all", lambda match: ~_is_part_of_another(match, F.col("all")))
    best = by_row.select("row", F.array_distinct(F.transform(own, lambda m: m["label"])).alias("more"), F.array_max(F.transform(own, lambda m: m["share"])).alias("share"))
    return base.join(best, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        _joined(F.col("base")).alias("base_labels"),
        _joined(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("score"),
    )
