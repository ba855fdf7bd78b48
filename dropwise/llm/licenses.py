"""Licence notices in documents, by their likeness to known texts."""

from __future__ import annotations

from functools import reduce
from math import ceil, floor
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import free_name, read_table
from dropwise.llm.expressions import let

MIN_DICE = 0.8

# Words that tell related licences apart, or deny one. A notice has exactly
# those of its template; others may differ a little.
TELLING = (
    "mit", "apache", "gnu", "lesser", "library", "affero", "mozilla", "cc0", "sharealike", "sa", "noncommercial", "nc",
    "noderivatives", "noderivs", "nd", "not", "never", "0", "1", "2", "3", "4", "5",
)
DENIALS = ("not", "never")
# How far before a notice a word may deny it.
DENIAL_REACH = 3

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."

# Licence, whether anyone may use the text and change it, and a notice that names or grants it.
TEMPLATES = (
    ("MIT", True, "Released under the MIT License."),
    ("MIT", True, "Licensed under the MIT License."),
    ("MIT", True, "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        True,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", True, "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        True,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    # Both BSD licences begin with this; only the longer one has the next clause.
    (
        "BSD-2-Clause",
        True,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        True,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        True,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", False, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", False, "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", False, "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", False, GNU_NOTICE.format("General Public License", "2")),
    ("GPL-3.0", False, GNU_NOTICE.format("General Public License", "3")),
    ("LGPL-2.1", False, GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", False, GNU_NOTICE.format("Lesser General Public License", "3")),
    ("AGPL-3.0", False, GNU_NOTICE.format("Affero General Public License", "3")),
    ("CC0-1.0", True, "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", True, "Licensed under CC0 1.0."),
    ("CC-BY-4.0", True, "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", True, CREATIVE_COMMONS.format("Attribution")),
    ("CC-BY-SA-4.0", True, "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", True, CREATIVE_COMMONS.format("Attribution-ShareAlike")),
    ("CC-BY-ND-4.0", False, "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", False, CREATIVE_COMMONS.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-4.0", False, "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", False, CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("CC-BY-NC-SA-4.0", False, CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", False, CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives")),
    ("All rights reserved", False, "All rights reserved."),
)


def normalised(text: Column) -> Column:
    """Lower case, words only, one blank between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def pairs(words: Column) -> Column:
    """The pairs of adjacent words, in order."""
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat(F.get(words, i), F.lit(" "), w))


def bigrams(words: Column) -> Column:
    """The distinct pairs of adjacent words; the word itself if there is one only."""
    return F.when(F.size(words) > 1, F.array_distinct(pairs(words))).otherwise(words)


def telling(words: Column) -> Column:
    """Which of the telling words an array has, as a sorted text."""
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(*TELLING)))), " ")


def template_telling(text: str) -> str:
    """What ``telling`` gives for a template."""
    return " ".join(sorted(set(template_words(text)) & set(TELLING)))


def template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def template_bigrams(text: str) -> list[str]:
    """What ``bigrams(normalised(...))`` gives for a template."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])}) or words


def constant_array(grams: list[str]) -> Column:
    """An array of bigrams, split from one literal: a literal for each takes seconds to plan."""
    return F.split(F.lit("\n".join(grams)), "\n")


def least_common(n: int, min_dice: float) -> int:
    """Of a template's ``n`` bigrams, how many a text must have to reach ``min_dice``."""
    return ceil(n * min_dice / (2 - min_dice) - 1e-9)


def best_template(line: Column, templates: tuple = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """The template most like a text as struct (dice, license, open), or null.

    The Dice coefficient is twice the number of common bigrams over the sum of
    both numbers. It can only reach ``min_dice`` if the numbers lie within a
    factor of (2 - min_dice) / min_dice, so templates of other sizes, and for
    most lines all of them, are ruled out before bigrams are compared. The
    telling words of both have to be the same.
    """
    sets = [template_bigrams(t[2]) for t in templates]
    factor = (2 - min_dice) / min_dice
    longest = floor(max(map(len, sets)) * factor)

    def compare(grams: Column, told: Column) -> Column:
        found = []
        for (name, is_open, notice), own in zip(templates, sets):
            in_bounds = F.size(grams).between(ceil(len(own) / factor), floor(len(own) * factor))
            dice = 2.0 * F.size(F.array_intersect(grams, constant_array(own))) / (F.size(grams) + len(own))
            found.append(F.when(in_bounds & (told == template_telling(notice)), F.struct(dice.alias("dice"), F.lit(name).alias("license"), F.lit(is_open).alias("open"))))
        return F.array_max(F.filter(F.array(*found), lambda m: m["dice"] >= min_dice))

    # Repeated words make fewer bigrams than words, never more; very long
    # lines can't be told by their number of words alone.
    def judge(words: Column) -> Column:
        return let(bigrams(words), lambda grams: F.when(F.size(grams) <= longest, let(telling(words), lambda told: compare(grams, told))))

    return let(F.split(normalised(line), " "), judge)


def may_have_notices(text: Column, templates: tuple, min_dice: float) -> Column:
    """Whether a text has enough bigrams of any template, wherever they stand."""
    sets = [template_bigrams(t[2]) for t in templates]
    if any(" " not in own[0] for own in sets):
        return F.lit(True)
    every = constant_array(sorted(set().union(*sets)))
    enough = lambda found: reduce(or_, [F.size(F.array_intersect(found, constant_array(own))) >= least_common(len(own), min_dice) for own in sets])
    return let(F.split(normalised(text), " "), lambda words: let(F.array_intersect(pairs(words), every), enough))


def notices_in_words(words: Column, templates: tuple, min_dice: float) -> Column:
    """The notices anywhere in ``words``, an array of struct (word, line).

    Every span of words that begins and ends with a bigram of a template, and
    has at most (2 - min_dice) / min_dice times its length, is compared with
    it; other ends would only lower the Dice coefficient. Of spans that
    overlap, the one whose common bigrams outnumber its others most is kept.
    A span needs the telling words of its template, and none before it that
    denies it.
    """
    factor = (2 - min_dice) / min_dice
    long = [(name, is_open, template_bigrams(text), floor((len(template_words(text)) - 1) * factor), template_telling(text)) for name, is_open, text in templates if len(template_words(text)) > 1]
    every = sorted({gram for _, _, own, *_ in long for gram in own})

    def is_meant(span: Column, told: str) -> Column:
        own = F.slice(words["word"], span["start"] + 1, span["stop"] - span["start"] + 1)
        before = F.slice(words["word"], F.greatest(span["start"] + 1 - DENIAL_REACH, F.lit(1)), F.least(span["start"], F.lit(DENIAL_REACH)))
        return (telling(own) == told) & ~F.exists(before, lambda w: w.isin(*DENIALS))

    def spans(grams: Column, hits: Column, name: str, is_open: bool, own: list[str], reach: int, told: str) -> Column:
        needed = least_common(len(own), min_dice)

        def compare(first: Column, last: Column) -> Column:
            part = F.slice(grams, first["at"] + 1, last["at"] - first["at"] + 1)
            sizes = let(part, lambda p: F.struct(F.size(F.array_intersect(p, constant_array(own))).alias("common"), F.size(F.array_distinct(p)).alias("all")))
            return let(sizes, lambda n: F.struct(
                (2 * n["common"] - n["all"]).alias("lead"),
                (2.0 * n["common"] / (n["all"] + len(own))).alias("dice"),
                F.lit(name).alias("license"),
                F.lit(is_open).alias("open"),
                first["line"].alias("line"),
                first["at"].alias("start"),
                (last["at"] + 1).alias("stop"),
            ))

        def best_from(h: Column, first: Column, i: Column) -> Column:
            near = lambda last: last["at"] - first["at"] < reach
            lasts = F.filter(F.slice(h, i + needed, F.lit(reach)), near)
            best = F.array_max(F.filter(F.transform(lasts, lambda last: compare(first, last)), lambda s: s["dice"] >= min_dice))
            return F.when(near(F.get(h, i + (needed - 1))), best)

        own_hits = F.filter(hits, lambda h: F.array_contains(constant_array(own), h["gram"]))
        return let(own_hits, lambda h: F.filter(F.transform(h, lambda first, i: best_from(h, first, i)), lambda s: s.isNotNull() & is_meant(s, told)))

    def apart(found: Column) -> Column:
        overlap = lambda a, b: (a["start"] <= b["stop"]) & (b["start"] <= a["stop"])
        return F.aggregate(found, F.slice(found, 1, 0), lambda kept, s: F.when(F.exists(kept, lambda k: overlap(k, s)), kept).otherwise(F.concat(kept, F.array(s))))

    def search(grams: Column) -> Column:
        placed = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"), F.get(words, i)["line"].alias("line")))
        hits = F.filter(placed, lambda h: h["gram"].isin(every))
        found = let(hits, lambda h: F.flatten(F.array(*[spans(grams, h, *t) for t in long])))
        return let(F.sort_array(found, asc=False), apart)

    return let(pairs(words["word"]), search)


def license_notices(docs: DataFrame, templates: tuple = TEMPLATES, min_dice: float = MIN_DICE, into: str = "notices", text_col: str = "text") -> DataFrame:
    """Add the licence notices of each document as array ``into``, with underscores if that name is taken.

    Each line is compared with the templates. The words of the lines that are
    no notice as a whole are then searched for notices with line ends ignored,
    so wrapped notices and those inside a sentence are found too. Templates of
    one word have to fill a line.

    An entry has ``line`` (from 1, where the notice begins), ``license``,
    ``open`` and ``dice``. Ties go to the licence whose name sorts last. Null,
    empty and unlicensed texts have an empty array. Rows are judged one by
    one: nothing is shuffled.
    """
    entry = lambda line, n: F.struct(line.alias("line"), n["license"].alias("license"), n["open"].alias("open"), n["dice"].alias("dice"))

    def line_words(line: Column) -> Column:
        # A line that is a notice itself stands as one word that no template has.
        words = F.filter(F.split(normalised(line["text"]), " "), lambda w: w != "")
        return F.transform(F.when(line["best"].isNull(), words).otherwise(F.array(F.lit(""))), lambda w: F.struct(w.alias("word"), line["line"].alias("line")))

    def search(lines: Column) -> Column:
        whole = F.transform(F.filter(lines, lambda x: x["best"].isNotNull()), lambda x: entry(x["line"], x["best"]))
        words = F.flatten(F.transform(lines, line_words))
        inside = let(words, lambda w: F.transform(notices_in_words(w, templates, min_dice), lambda n: entry(n["line"], n)))
        return F.sort_array(F.concat(whole, inside))

    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(line.alias("text"), (i + 1).alias("line"), best_template(line, templates, min_dice).alias("best")))
    found = let(lines, search)
    # Most texts have too few of the templates' bigrams and need no search.
    return docs.withColumn(free_name(docs.columns, into), F.when(may_have_notices(text, templates, min_dice), found).otherwise(F.array()))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices, and whether all of them allow reuse (null without notices)."""
    docs = license_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"])))
    return docs.select("doc_id", "notices", names.alias("licenses"), F.when(F.size("notices") > 0, F.forall("notices", lambda n: n["open"])).alias("reusable"))
