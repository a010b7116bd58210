"""Licence scans: passages compared with licence notices by Dice coefficient over word bigrams.

Each line, sentence and paragraph of a text is lower-cased and reduced to words. The Dice
coefficient of two bigram sets can reach a threshold only if their sizes are close, so most
notices are ruled out by size before any bigrams are compared, and passages without any of
the words that a match needs are not even split. A sentence may also quote a whole notice
among other words. All of it is column expressions on one row: nothing is shuffled, however
often a notice repeats.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: Frequent words, which say little about whether a passage is a notice.
FREQUENT = frozenset("by is of or the this to".split())
#: A line without letters or digits, as between the paragraphs of a comment.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
SENTENCE_END = r"(?<=[.!?])\s+|(?<=:)[ \t\r]*\n"

#: SPDX identifiers and the names that notices give the licences.
LICENCE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.0": "the GNU Library General Public License, version 2",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "Unlicense": "the Unlicense",
}
#: How short notices are worded.
NOTICES = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")
#: The GNU licences: how a header names the licence and its version, and how the licence text is headed.
GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", ", either version 3", "Version 3, 19 November 2007"),
    "GPL-2.0": ("General", "; either version 2", "Version 2, June 1991"),
    "GPL-3.0": ("General", ", either version 3", "Version 3, 29 June 2007"),
    "LGPL-2.0": ("Library General", "; either version 2", "Version 2, June 1991"),
    "LGPL-2.1": ("Lesser General", "; either version 2.1", "Version 2.1, February 1999"),
    "LGPL-3.0": ("Lesser General", ", either version 3", "Version 3, 29 June 2007"),
}
#: What headers call the work; the last is for all other names, so that these favour no licence.
GNU_WORKS = ("This program is ", "This library is ", "")
GNU_HEADER = (
    "{}free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation{} of the License, or (at your option) any later version."
)
CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
}
#: Wording that two licences share counts for the second if the text has wording of its own too, else for the first.
SHARED = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}
#: Headers and paragraphs of the other licences.
PARAGRAPHS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
     "this software without specific prior written permission."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
     "public domain worldwide."),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
     "https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
     "above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
     "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
     "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
     "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
     "binary, for any purpose, commercial or non-commercial, and by any means."),
)


def default_templates() -> list[tuple[str, str]]:
    short = [(licence, notice.format(name)) for licence, name in LICENCE_NAMES.items() for notice in NOTICES]
    gnu = [(licence, GNU_HEADER.format(work, name, version)) for licence, (name, version, _) in GNU_LICENCES.items() for work in GNU_WORKS]
    gnu += [(licence, f"GNU {name} Public License {heading}") for licence, (name, _, heading) in GNU_LICENCES.items()]
    commons = [(licence, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for licence, name in CREATIVE_COMMONS.items()]
    return short + gnu + commons + list(PARAGRAPHS)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def words(passage: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def bigrams(own: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word has none."""
    return F.array_distinct(F.transform(F.slice(own, 2, F.greatest(F.size(own), F.lit(1))), lambda word, at: F.concat_ws(" ", F.get(own, at), word)))


def _notice_words(notice: str) -> list[str]:
    """The words of a notice, which is plain ASCII."""
    return re.findall("[a-z0-9]+", notice.lower())


def _notice_bigrams(notice: str) -> list[str]:
    own = _notice_words(notice)
    return list(dict.fromkeys(map(" ".join, zip(own, own[1:]))))


def _telling_words(notices: list[list[str]], near: float) -> list[str]:
    """Words of which a passage has at least one if it shares a part ``near`` of any notice's bigrams."""
    telling: list[str] = []
    told = lambda gram: any(word in gram for word in telling)
    for own in sorted(notices, key=len):
        rest = sorted({word for gram in own for word in gram.split()}, key=lambda word: (word in FREQUENT, -len(word), word))
        while rest and sum(map(told, own)) <= len(own) * (1 - near) + 1e-9:
            telling.append(rest.pop(0))
    return [word for word in dict.fromkeys(telling) if not any(other in word for other in telling if other != word)]


def _settle_shared(found: Column) -> Column:
    """Name one licence where a passage has the wording of two."""
    for name, (first, second) in SHARED.items():
        rename = lambda other: F.transform(found, lambda one: F.when(one["licence"] == name, one.withField("licence", F.lit(other))).otherwise(one))
        found = F.when(F.exists(found, lambda one: one["licence"] == second), rename(second)).otherwise(rename(first))
    return found


def licences(text: Column | str, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> Column:
    """An array of ``licence``, ``dice`` and ``passage``, one for each passage that resembles a notice.

    A passage counts for the notice it is most like, on ties for the licence last by name. A
    sentence that is like none counts fully for every notice that it quotes word for word. A
    null or empty text has none. Notices of fewer than two words match nothing."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    grams = [(name, _notice_bigrams(notice), _notice_words(notice)) for name, notice in templates or default_templates()]
    grams = [one for one in grams if one[1]]
    known = F.array(
        *[
            F.struct(
                F.lit(name).alias("licence"), F.lit(len(own)).alias("size"), F.split(F.lit("|".join(own)), r"\|").alias("grams"),
                F.lit(f" {' '.join(notice)} ").alias("quote"),
            )
            for name, own, notice in grams
        ]
    )
    near = least / (2 - least)
    longest = max(len(own) for _, own, _ in grams) / near
    telling = _telling_words([own for _, own, _ in grams], near)

    def promising(passage: Column) -> Column:
        return _let(F.lower(passage), lambda lower: reduce(or_, [F.contains(lower, F.lit(word)) for word in telling]))

    def best(grams: Column) -> Column:
        size = F.size(grams)
        fitting = F.filter(known, lambda one: (one["size"] >= near * size) & (near * one["size"] <= size))
        dice = lambda one: 2 * F.size(F.array_intersect(grams, one["grams"])) / (size + one["size"])
        return F.array_max(F.transform(fitting, lambda one: F.struct(dice(one).alias("dice"), one["licence"].alias("licence"))))

    def result(licence: Column, dice: Column, passage: Column) -> Column:
        return F.struct(licence.alias("licence"), dice.alias("dice"), passage.alias("passage"))

    def judge(passage: Column) -> Column:
        # Each distinct word but the first ends a bigram of its own, so more words than this are too many bigrams.
        fits = lambda own: (F.size(own) > 1) & (F.size(F.array_distinct(own)) <= longest + 1)
        found = _let(words(passage), lambda own: F.when(fits(own), _let(bigrams(own), best)))
        return _let(found, lambda one: result(one["licence"], one["dice"], passage))

    def quoted(passage: Column) -> Column:
        whole = F.concat(F.lit(" "), F.array_join(words(passage), " "), F.lit(" "))
        names = _let(whole, lambda own: F.transform(F.filter(known, lambda one: F.contains(own, one["quote"])), lambda one: one["licence"]))
        return F.transform(F.array_distinct(names), lambda name: result(name, F.lit(1.0), passage))

    def judge_sentence(passage: Column) -> Column:
        return _let(judge(passage), lambda one: F.when(one["dice"] >= least, F.array(one)).otherwise(quoted(passage)))

    def search(paragraphs: Column) -> Column:
        pieces = lambda end: F.filter(F.flatten(F.transform(paragraphs, lambda part: F.split(part, end))), promising)
        several = F.filter(paragraphs, lambda part: F.contains(F.trim(part, F.lit(" \t\r\n")), F.lit("\n")))
        alike = F.filter(F.transform(F.concat(pieces("\n"), several), judge), lambda one: one["dice"] >= least)
        return _let(F.concat(alike, F.flatten(F.transform(pieces(SENTENCE_END), judge_sentence))), _settle_shared)

    return _let(F.when(promising(text), F.filter(F.split(text, PARAGRAPH_END), promising)).otherwise(F.array().cast("array<string>")), search)


def scan(docs: DataFrame, text: str = "text", name: str = "licences") -> DataFrame:
    """Add the licences found in each whole text as ``name``; other columns stay as they are."""
    return docs.withColumn(name, licences(text))
