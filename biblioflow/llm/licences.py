"""Find licence texts in documents by their likeness to known templates.

A passage (a line or a paragraph) and a template are sets of word bigrams,
taken from lower-cased words without punctuation.  They match from a Dice
coefficient of ``LIKE``.  Sizes too far apart for that rule a template out before
any bigram is compared.  Notices that share their passage with other words are
found in windows of each template's length.  Everything is a column expression
on the document's own row: nothing is shuffled, whatever lines the documents share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIKE = 0.8

# Public licence notices and the main paragraphs of short licences, by SPDX name where there is one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0."),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
    ("GPL-2.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.0", "Licensed under the GNU Library General Public License v2.0."),
    ("LGPL-2.0-or-later", "This work is licensed under the GNU Library General Public License, version 2 or later."),
    ("LGPL-2.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License v2.1."),
    ("LGPL-2.1-or-later", "This work is licensed under the GNU Lesser General Public License, version 2.1 or later."),
    ("LGPL-2.1-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
    ("LGPL-3.0-or-later", "This work is licensed under the GNU Lesser General Public License, version 3 or later."),
    ("LGPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License v3.0."),
    ("AGPL-3.0-or-later", "This work is licensed under the GNU Affero General Public License, version 3 or later."),
    ("AGPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, Version 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "Licensed under the Eclipse Public License, Version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License."),
    ("CC-BY-NC-3.0", "Licensed under CC BY-NC 3.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-3.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 Unported License."),
    ("CC-BY-ND-3.0", "Licensed under CC BY-ND 3.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License."),
    ("CC-BY-NC-SA-3.0", "Licensed under CC BY-NC-SA 3.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 Unported License."),
    ("CC-BY-NC-ND-3.0", "Licensed under CC BY-NC-ND 3.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All rights reserved", "All rights reserved."),
]

# Frequent words of any English text, a last resort for telling licences apart.
_EVERYDAY = set("a and any by for from have in is it of on or that the this to under with without".split())
_WORDS = r"[\p{L}\p{N}]+"


def bigrams(text: str) -> set[str]:
    """The word bigrams of a text after normalisation (a single word stands alone)."""
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(p) for p in zip(words, words[1:], strict=False)} or set(words)


def _telling_words(sets: list[set[str]], like: float) -> list[str]:
    """Words of which every passage that matches a template holds at least one.

    A match shares at least ``like / (2 - like)`` of the template's bigrams, so
    the chosen words must leave fewer than that uncovered.  Rare words go first.
    """
    common = Counter(w for s in sets for w in {w for b in s for w in b.split()})
    chosen: set[str] = set()
    for s in sorted(sets, key=len):
        left = {b for b in s if not chosen & set(b.split())}
        while len(left) >= len(s) * like / (2 - like) - 1e-9:
            words = Counter(w for b in left for w in b.split())
            best = max(words, key=lambda w: (w not in _EVERYDAY, len(w) > 3, common[w], len(w), words[w], w))
            chosen.add(best)
            left = {b for b in left if best not in b.split()}
    return sorted(chosen)


def _bigrams(passage: Column) -> Column:
    words = F.regexp_extract_all(F.lower(passage), F.lit(f"({_WORDS})"))
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(n - 1, F.lit(0))), F.slice(words, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.when(n > 1, pairs).otherwise(words))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _notices_within(passage: Column, known: Column, shared: list[str], like: float) -> Column:
    """Notices inside a passage, as ``(passage, licence, dice)``.

    A window runs from one of a template's bigrams to the last that lies within
    the template's length.  Of windows that overlap, the one that shares most
    bigrams with its template counts, then the likest.  ``shared`` has the
    bigrams of all templates.
    """
    words = F.regexp_extract_all(passage, F.lit(f"({_WORDS})"))

    def pairs(w: Column) -> Column:
        n = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.lower(F.concat_ws(" ", a, b)))

    def alike(own: Column, hits: Column, t: Column) -> Column:
        """The windows of ``own`` that match template ``t``."""

        def windows(places: Column) -> Column:
            # Too few of the template's bigrams within its length rule a window out.
            return F.filter(
                F.transform(places, lambda at, k: F.when(
                    F.get(places, k + t["least"] - 1) < at + t["length"],
                    F.struct(at.alias("start"), F.array_max(F.filter(F.slice(places, k + 1, t["length"]), lambda x: x < at + t["length"])).alias("end")),
                )),
                lambda w: w.isNotNull(),
            )

        def scored(w: Column) -> Column:
            def score(inside: Column) -> Column:
                both = F.size(F.array_intersect(inside, t["bigrams"]))
                return F.struct(
                    both.alias("both"),
                    (2 * both / (F.size(inside) + F.size(t["bigrams"]))).alias("dice"),
                    (-t["at"]).alias("order"),
                    (-w["start"]).alias("early"),
                    w["start"].alias("start"),
                    w["end"].alias("end"),
                    t["licence"].alias("licence"),
                )

            return _once(F.array_distinct(F.slice(own, w["start"] + 1, w["end"] - w["start"] + 1)), score)

        places = F.transform(F.filter(hits, lambda h: F.array_contains(t["bigrams"], h["bigram"])), lambda h: h["at"])
        return F.filter(F.transform(_once(places, windows), scored), lambda m: m["dice"] >= like)

    def apart(found: Column) -> Column:
        """The best of the windows that overlap.  Neighbours may share a word, not a bigram of both."""
        return F.aggregate(
            F.sort_array(found, asc=False),
            F.filter(found, lambda m: F.lit(False)),
            lambda kept, m: F.when(
                F.exists(kept, lambda k: (k["start"] <= m["end"]) & (m["start"] <= k["end"])), kept
            ).otherwise(F.concat(kept, F.array(m))),
        )

    def search(own: Column) -> Column:
        hits = F.filter(F.transform(own, lambda b, i: F.struct(i.alias("at"), b.alias("bigram"))), lambda h: h["bigram"].isin(shared))
        return _once(hits, lambda h: F.flatten(F.transform(known, lambda t: alike(own, h, t))))

    def quoted(found: Column) -> Column:
        """The windows with their text as it stands in the passage."""
        pieces = F.regexp_extract_all(passage, F.lit(rf"({_WORDS}[^\p{{L}}\p{{N}}]*)"))
        return _once(pieces, lambda p: F.transform(found, lambda m: F.struct(
            F.regexp_replace(F.array_join(F.slice(p, m["start"] + 1, m["end"] - m["start"] + 2), ""), r"[^\p{L}\p{N}]+$", "").alias("passage"),
            m["licence"].alias("licence"),
            m["dice"].alias("dice"),
        )))

    matches = _once(_once(words, pairs), search)
    return _once(matches, lambda found: F.when(F.size(found) > 0, _once(apart(found), quoted)))


def find_licences(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, like: float = LIKE
) -> DataFrame:
    """``(doc_id, licences, matches)`` for every document.

    ``matches`` lists each distinct passage that is like a template, with the
    likest one (first in ``templates`` of equals) as ``(passage, licence, dice)``,
    then the notices inside paragraphs that no such passage of their licence holds;
    ``licences`` has the names found, sorted.  Both are empty for texts without
    a match, null and empty ones too.  Every row counts for itself.
    """
    sets = [bigrams(t) for _, t in templates]
    telling = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_telling_words(sets, like))})(?![\p{{L}}\p{{N}}])"
    known = F.array(*[
        F.struct(
            F.lit(i).alias("at"),
            F.lit(name).alias("licence"),
            F.array(*[F.lit(b) for b in sorted(s)]).alias("bigrams"),
            F.lit(max(1, len(re.findall(r"[^\W_]+", text)) - 1)).alias("length"),
            # A match shares at least so many of the template's bigrams.
            F.lit(max(1, math.ceil(len(s) * like / (2 - like) - 1e-9))).alias("least"),
        )
        for i, ((name, text), s) in enumerate(zip(templates, sets, strict=True))
    ])

    def likest(passage: Column) -> Column:
        """The best match of one passage, or null."""

        def scored(own: Column) -> Column:
            size = F.size(own)
            # 2 min / (a + b) bounds the coefficient from sizes alone.
            near = F.filter(known, lambda t: 2 * F.least(size, F.size(t["bigrams"])) >= like * (size + F.size(t["bigrams"])))
            dice = F.transform(near, lambda t: F.struct(
                (2 * F.size(F.array_intersect(own, t["bigrams"])) / (size + F.size(t["bigrams"]))).alias("dice"),
                (-t["at"]).alias("order"),
                t["licence"].alias("licence"),
            ))
            return F.array_max(F.filter(dice, lambda d: d["dice"] >= like))

        # A one-element array holds the bigrams, so that they are computed once.
        best = F.transform(F.array(_bigrams(passage)), scored)[0]
        return F.when(best.isNotNull(), F.struct(passage.alias("passage"), best["licence"].alias("licence"), best["dice"].alias("dice")))

    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, r"\R")
    paragraphs = F.when(text.rlike(r"\R[ \t]*\R"), F.split(text, r"\R(?:[ \t]*\R)+")).otherwise(F.array(text))
    passages = F.filter(F.array_union(lines, paragraphs), lambda p: p.rlike(telling))
    whole = F.filter(F.transform(passages, likest), lambda m: m.isNotNull())
    none = F.array().cast("array<struct<passage: string, licence: string, dice: double>>")
    shared = sorted(set().union(*sets))
    within = F.flatten(F.transform(
        F.filter(F.array_distinct(paragraphs), lambda p: p.rlike(telling)),
        lambda p: F.coalesce(_notices_within(p, known, shared, like), none),
    ))
    found = F.when(text.rlike(telling), _once(whole, lambda ms: F.concat(ms, F.filter(
        F.array_distinct(within),
        lambda n: ~F.exists(ms, lambda m: (m["licence"] == n["licence"]) & F.contains(m["passage"], n["passage"])),
    ))))
    return docs.select("doc_id", F.coalesce(found, none).alias("matches")).select(
        "doc_id", F.array_sort(F.array_distinct(F.col("matches.licence"))).alias("licences"), "matches"
    )


def dice(a: str, b: str) -> float:
    """The Dice coefficient of two texts' word bigrams."""
    x, y = bigrams(a), bigrams(b)
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 0.0
