"""Licence statements in texts, by their likeness to templates.

A statement can stand anywhere: inside a paragraph, or wrapped over several
lines above other text. Runs of consecutive words are compared with the
templates by the Dice coefficient of their word pairs. A run that is like enough
has at least one of the template's rare pairs, so texts and places without one
are passed over. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import computed_once, document_key

#: GNU licences: SPDX identifier, title, version and the date in the heading of the full text.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
#: Creative Commons licences and their versions, by short and long name.
COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
COMMONS_VERSIONS = [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_2 = (_BSD + " Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
          "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
          "following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Notices and headings of full texts by SPDX identifier, as they are usually given.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *[(name, notice) for name, title, version, date in GNU for notice in (
        f"This work is licensed under the {title}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"{title} Version {version}, {date}")],
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(f"CC-{code}-{version}", notice) for code, title in COMMONS for version, scope in COMMONS_VERSIONS for notice in (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {title} {version} {scope} License.")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
]


def word_pairs(text: str) -> list[str]:
    """Different pairs of neighbouring words of a template, compared like those of documents."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def numbers_of(text: str) -> list[str]:
    """Different words of a template with a digit: a passage has to name the same version."""
    return sorted(set(re.findall(r"[a-z0-9]*[0-9][a-z0-9]*", text.lower())))


def either_pair(pairs: list[str]) -> str:
    """A pattern for any of the pairs of words; pairs with the same first word share it."""
    begun: dict[str, list[str]] = {}
    for first, second in (pair.split(" ") for pair in pairs):
        begun.setdefault(first, []).append(second)
    either = "|".join(f"{first}[^A-Za-z0-9]++(?:{'|'.join(seconds)})" for first, seconds in begun.items())
    return f"(?i)(?<![A-Za-z0-9])(?:{either})(?![A-Za-z0-9])"


def rare_pairs(pairs: list[str], least: float) -> list[str]:
    """Pairs of a template of which every passage that reaches ``least`` has one; long pairs are taken as rare."""
    needed = ceil(len(pairs) * least / (2 - least) - 1e-9)
    return sorted(pairs, key=lambda pair: (-len(pair), pair))[:len(pairs) - needed + 1]


def find_passages(docs: DataFrame, least: float, templates: list[tuple[str, str]]) -> DataFrame:
    """(doc, copy, begin, end, gain, dice, name, passage): the likest passage from each place where one can begin.

    ``begin`` and ``end`` are numbers of word pairs in the text, ``copy`` tells texts of one id apart.
    ``gain`` is the number of pairs that the passage shares with the template less those that only one has.
    """
    known = [(name, own, rare_pairs(own, least), int(len(own) * (2 - least) / least + 1e-9), numbers_of(text))
             for name, text, own in ((name, text, word_pairs(text)) for name, text in templates)]
    rare = sorted({pair for _, _, pairs, _, _ in known for pair in pairs})
    # A piece is a word with what follows it up to the next one, so that pieces add up to the text.
    plain = F.trim(F.lower(F.regexp_replace("text", "[^A-Za-z0-9]+", " ")))
    worded = computed_once(
        docs.where(F.col("text").rlike(either_pair(rare))).select(document_key().alias("doc"), F.xxhash64("text").alias("copy"), "text"),
        words=F.split(plain, " "), pieces=F.regexp_extract_all("text", F.lit("[A-Za-z0-9]++[^A-Za-z0-9]*+"), F.lit(0)))
    paired = computed_once(worded.drop("text"), pairs=F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
        lambda a, b: F.concat(a, F.lit(" "), b)), numbers=F.filter("words", lambda word: word.rlike("[0-9]"))).drop("words")
    notices = F.array(*[
        F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, own)).alias("own"),
                 F.array(*map(F.lit, few)).alias("rare"), F.lit(most).alias("most"),
                 F.array(*map(F.lit, numbers)).cast("array<string>").alias("numbers")) for name, own, few, most, numbers in known])
    near = paired.select("*", F.explode(F.filter(notices, lambda t: (F.size(F.array_except(t["numbers"], "numbers")) == 0)
                                                 & F.arrays_overlap("pairs", t["rare"]))).alias("t"))
    # The likest passage begins where the template's pairs begin: one more of them in front only adds to the likeness.
    begun = near.select("doc", "copy", "t", F.explode(F.expr("""
        transform(
            filter(sequence(1, size(pairs)), k ->
                array_contains(t.own, pairs[k - 1]) and (k = 1 or not array_contains(t.own, pairs[k - 2]))
                and arrays_overlap(slice(pairs, k, 2 * t.most), t.rare)),
            k -> named_struct('begin', k, 'ahead', slice(pairs, k, 2 * t.most), 'said', slice(pieces, k, 2 * t.most + 1)))
        """)).alias("place")).select("doc", "copy", "t", "place.*")
    fresh = computed_once(begun, fresh=F.slice(F.array_distinct("ahead"), F.lit(1), F.col("t.most")))
    shared = computed_once(fresh, shared=F.expr("transform(fresh, pair -> int(array_contains(t.own, pair)))"))
    likest = computed_once(shared, likest=F.expr("""
        aggregate(shared, named_struct('n', 0, 'both', 0, 'best', named_struct('dice', 0D, 'less', 0, 'both', 0)),
            (a, one) -> named_struct('n', a.n + 1, 'both', a.both + one, 'best', greatest(a.best, named_struct(
                'dice', 2D * (a.both + one) / (a.n + 1 + size(t.own)), 'less', -(a.n + 1), 'both', a.both + one))),
            a -> a.best)""")).where(F.col("likest.dice") >= least)
    ended = computed_once(likest, n=F.expr("int(array_position(ahead, fresh[-likest.less - 1]))"))
    said = F.split(F.array_join(F.slice("ahead", F.lit(1), F.col("n")), " "), " ")
    return ended.where(F.size(F.array_except("t.numbers", said)) == 0).select(
        "doc", "copy", "begin", (F.col("begin") + F.col("n") - 1).alias("end"),
        F.expr("3 * likest.both + likest.less - size(t.own)").alias("gain"), "likest.dice", "t.name",
        F.expr(r"concat(array_join(slice(said, 1, n), ''), regexp_extract(said[n], r'^\S+', 0))").alias("passage"))


def scan_licences(docs: DataFrame, least: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Per document the licence statements found: doc_id, doc and ``licences``.

    ``licences`` has each licence once, with name, dice and passage of the words
    that are most like one of its templates and reach ``least``; numbers of the
    template, such as versions, must all be there. Of passages that overlap only
    the one counts that agrees with most of its template, less what differs, then
    the likest, then the one whose name sorts last. Case and everything but ASCII letters and digits are
    ignored. Documents without a statement, also null and empty texts, have an
    empty list. Rows that repeat an id each have the statements of all of them.
    """
    passages = find_passages(docs, least, templates).groupBy("doc", "copy").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end", "gain", "dice", "name", "passage"))).alias("found"))
    apart = passages.select("doc", F.explode(F.expr("""
        aggregate(found, slice(found, 1, 0), (kept, x) -> case
            when size(kept) = 0 or element_at(kept, -1).end < x.begin then array_append(kept, x)
            when struct(x.gain, x.dice, x.name)
                    > struct(element_at(kept, -1).gain, element_at(kept, -1).dice, element_at(kept, -1).name)
                then array_append(slice(kept, 1, size(kept) - 1), x)
            else kept end)""")).alias("one")).select("doc", "one.*")
    found = (apart.groupBy("doc", "name").agg(F.max(F.struct("dice", "passage")).alias("likest"))
             .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("name", "likest.dice", "likest.passage")))
                                 .alias("licences")))
    none = F.array().cast("array<struct<name: string, dice: double, passage: string>>")
    return (docs.select(document_key().alias("doc"), F.col("doc_id").cast("long")).join(found, "doc", "left")
            .select("doc", "doc_id", F.coalesce("licences", none).alias("licences")))
