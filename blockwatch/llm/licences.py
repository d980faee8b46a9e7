"""Licence notices in texts, by a trained paragraph classifier.

A sparse logistic regression over word pairs and words names the licence family
of a paragraph or calls it unknown; a prediction stands if the paragraph also
holds most of one of the family's notices.  The model is fitted on notices and
other sentences made from the parts below, and then applied as column
expressions.  The probability that a family needs is set on wordings that the
fit has not seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import columns_except, free_prefix, table

#: How notices name the licences of each family.
NAMES = {
    "agpl": ["the GNU Affero General Public License version 3", "the AGPL license", "GNU AGPL v3"],
    "apache": ["the Apache License, Version 2.0", "the Apache 2.0 license", "the Apache Software License"],
    "bsd": ["the BSD license", "the 3-clause BSD license", "the 2-clause BSD license", "a BSD-style license"],
    "cc-by": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution license"],
    "cc-by-nc": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "the Creative Commons Attribution-NonCommercial license"],
    "cc-by-sa": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "the Creative Commons Attribution-ShareAlike license"],
    "gpl": ["the GNU General Public License, version 3", "the GPL license", "the GNU General Public License, version 2", "GNU GPL v2"],
    "lgpl": ["the GNU Lesser General Public License version 3", "the LGPL license", "GNU LGPL v2.1"],
    "mit": ["the MIT License", "the MIT/Expat license", "an MIT-style license"],
    "mpl": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the MPL 2.0 license"],
    "public-domain": ["the CC0 license", "the CC0 1.0 Universal public domain dedication", "the Unlicense"],
}
#: Ways to put a text under a licence.
GRANTS = [
    "licensed under {}", "released under {}", "this work is licensed under {}", "this software is distributed under the terms of {}",
    "the source code is available under {}", "this file is subject to the terms of {}", "published under {}", "this project is covered by {}",
    "you may use this library under the terms of {}", "all contents are licensed under {}", "this package is free software under {}", "provided under {}",
]
#: Ways to mention a licence without putting anything under it.
MENTIONS = [
    "{} was discussed at the meeting", "she compared {} with other licenses", "he gave a lecture on the history of {}", "the students read {} in class",
    "a book about {} was sold there", "the court had to explain {}", "they asked who wrote {}", "critics of {} wrote a letter",
    "many people have heard of {}", "the article describes {} and its authors", "lawyers disagree about {}", "the first draft of {} was short",
]
#: Sentences of the licences and of notices that name none.
PASSAGES = {
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at www.apache.org"],
    "bsd": ["redistribution and use in source and binary forms, with or without modification, are permitted",
            "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "gpl": ["you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "you should have received a copy of the GNU General Public License along with this program"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "you should have received a copy of the GNU Lesser General Public License along with this library"],
    "mit": ["permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mpl": ["this source code form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["all rights reserved", "no part may be reproduced without written permission of the copyright owner",
                    "no part of this publication may be copied or distributed without the prior written permission of the publisher",
                    "unauthorized copying of this file is strictly prohibited, all rights reserved"],
    "public-domain": ["this work is released into the public domain", "the author dedicates this work to the public domain",
                      "this is free and unencumbered software released into the public domain"],
}
FAMILIES = sorted(NAMES | PASSAGES)
UNKNOWN = "unknown"
#: Sentences that use the notices' words for something else.
OTHER = [
    "her driving license was renewed in the spring", "he lost his license after the accident", "a fishing licence is needed at the lake",
    "the warranty covers parts for two years", "with the permission of the owner they crossed the field", "all seats were reserved for the evening",
    "copyright law is taught in the second year", "the rights of the public were discussed", "the license plate was found on the road",
    "you need a license to sell food at the market", "permission was granted by the mayor to use the hall", "the nature reserve is open to the public",
    "the committee asked for permission to copy the records", "copyright and the press were the subject of the talk", "a general licence for the public house",
    "the software was installed on every computer of the school", "the terms of the contract were made available to all", "wealth was to be redistributed among the towns",
    "the pilot showed a valid license at the gate", "he had no permission to enter the building", "this file holds the names of all members",
    "the bar may lose its licence next year", "the rights to the film were sold in may", "a copy of the letter was sent to the court",
]
#: Licence identifiers by family, as SPDX tags name them.
IDENTIFIERS = {
    "agpl": "AGPL-", "apache": "Apache-", "bsd": "0?BSD", "cc-by": "CC-BY-[0-9]", "cc-by-nc": "CC-BY-NC-", "cc-by-sa": "CC-BY-SA-", "gpl": "GPL-", "lgpl": "LGPL-",
    "mit": "MIT(?:-|$)", "mpl": "MPL-", "proprietary": "LicenseRef-.*Proprietary", "public-domain": "CC0-|Unlicense$|PDDL-",
}
_IDENTIFIER = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
TAG = rf"(?i)SPDX-License-Identifier:\s*({_IDENTIFIER}(?:\s+(?:AND|OR|WITH)\s+{_IDENTIFIER})*)"
#: No notice above is longer, so a wrapped one lies within so many words around each of its lines.
NOTICE_WORDS = 24
#: Every notice has one of these, so other paragraphs need no features.
ANCHOR = r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|public domain"
#: The share of a notice's word pairs that a paragraph must hold to confirm a prediction.
CONFIRMED_SHARE = 0.6
#: So many of a notice's words and pairs must come from a line itself, not from those around it.
OWN_GRAMS = 2
#: The share of unknown paragraphs with unseen wordings whose best family may pass the threshold.
FALSE_SHARE = 0.02
#: One of so many wordings is kept from the fit to set the threshold.
HELD_OUT = 3


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _grams(paragraph: Column) -> Column:
    """Distinct words and pairs of neighbouring words, in lower case."""
    words = _words(paragraph)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def _quoted(gram: str) -> str:
    """A gram as a SQL string; grams have only letters, digits and spaces."""
    return f"'{gram}'"


def _training_rows(spark: SparkSession) -> DataFrame:
    """Example paragraphs with their family; ``held`` ones have wordings that the others lack.

    Notices come whole, with a word missing and inside other text.  Unknown
    ones are mentions of licences, other sentences, and notices whose words are
    out of order.
    """
    rows = []
    inside = lambda i, text: f"{OTHER[i % len(OTHER)]}. {text}. {OTHER[(i + 7) % len(OTHER)]}."
    for family, names in NAMES.items():
        for i, (grant, mention) in enumerate(zip(GRANTS, MENTIONS)):
            held = i % HELD_OUT == HELD_OUT - 1
            for j, name in enumerate(names):
                notice = grant.format(name)
                rows += [(family, notice, held), (family, inside(i + j, notice), held), (UNKNOWN, mention.format(name), held)]
    for family, passages in PASSAGES.items():
        for i, passage in enumerate(passages):
            words = passage.split()
            rows += [(family, passage, False), (family, f"copyright 2020 by the authors, {passage}", False)]
            rows += [(family, inside(i + n, passage), False) for n in range(0, len(OTHER), 4)]
            rows += [(family, " ".join(words[:n] + words[n + 1 :]), False) for n in range(len(words)) if len(words) > 6]
            rows += [(UNKNOWN, " ".join(words[n::step]), False) for step in (2, 3) for n in range(step) if len(words) > 4]
    for i, text in enumerate(OTHER):
        words = text.split()
        rows += [(UNKNOWN, " ".join(words[n:] + words[:n]), i % HELD_OUT == HELD_OUT - 1) for n in range(len(words))]
    return spark.createDataFrame(rows, "family string, text string, held boolean").coalesce(1).select("family", "held", _grams(F.col("text")).alias("grams"))


class NoticeModel:
    """Weights of words and pairs for each family, and the probability from which a family counts as known."""

    def __init__(self, spark: SparkSession):
        rows = _training_rows(spark).cache()
        self.families = FAMILIES + [UNKNOWN]
        labelled = rows.where("not held").withColumn("label", F.array_position(F.array(*map(F.lit, self.families)), F.col("family")).cast("double") - 1)
        counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3.0).fit(labelled)
        fitted = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=1.0, maxIter=60).fit(counter.transform(labelled))
        self.bias = fitted.interceptVector.toArray().tolist()
        weights = zip(counter.vocabulary, fitted.coefficientMatrix.toArray().T.tolist())
        self.weights = {gram: by_family for gram, by_family in weights if any(by_family)}
        unseen = rows.where(F.col("held") & (F.col("family") == UNKNOWN))
        best = unseen.select(F.array_max(F.slice(self.probabilities(F.col("grams")), 1, len(FAMILIES))).alias("p"))
        self.threshold = max(0.5, best.agg(F.percentile("p", F.lit(1 - FALSE_SHARE))).first()[0])
        rows.unpersist()
        notices = [(place, grant) for place, family in enumerate(FAMILIES) for grant in [GRANTS[0].format(name) for name in NAMES.get(family, [])] + PASSAGES.get(family, [])]
        listed = spark.createDataFrame(notices, "place int, text string").select("place", _grams(F.col("text")).alias("grams")).collect()
        array = lambda items: f"array({', '.join(items)})"
        of_family = [[array(map(_quoted, r.grams)) for r in listed if r.place == place] for place in range(len(FAMILIES))]
        #: By family, the words and pairs of each of its notices.
        self.templates = F.expr(array(map(array, of_family)))

    def probabilities(self, grams: Column) -> Column:
        """By family, in the order of ``families``."""
        numbers = lambda values: f"array({', '.join(f'{v:.6g}D' for v in values)})"
        weights = F.expr(f"map({', '.join(f'{_quoted(g)}, {numbers(w)}' for g, w in self.weights.items())})")
        known = F.array_intersect(grams, F.expr(f"array({', '.join(map(_quoted, self.weights))})"))
        odds = F.aggregate(known, F.expr(numbers(self.bias)), lambda total, gram: F.zip_with(total, weights[gram], lambda a, b: a + b))
        powers = F.transform(odds, F.exp)
        return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def find_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``notices``, an array of ``family``, ``probability`` and ``paragraph`` (its line, from 0), to ``docs``.

    It is empty for a null or empty text.  Paragraphs are lines.  One that
    mentions licensing without being a known notice is read again together with
    the words around it, over as many lines as they take, as notices are often
    wrapped; a wrapped notice counts once, at its first such line.  What stays unknown has the family
    ``unknown``.  An SPDX tag gives one notice for each licence it names.
    Other columns of ``docs`` are kept; one named ``notices`` is replaced.
    """
    model = NoticeModel(docs.sparkSession)
    own = free_prefix(docs)
    families = F.array(*map(F.lit, model.families))
    empty = F.array().cast("array<struct<family:string,probability:double,at:int>>")

    def decide(x: Column) -> Column:
        top = F.array_max(F.slice(x["p"], 1, len(FAMILIES)))
        place = F.array_position(x["p"], top).cast("int")
        shared = lambda t, grams: F.size(F.array_intersect(t, x[grams]))
        holds = F.exists(model.templates[place - 1], lambda t: (shared(t, "grams") >= CONFIRMED_SHARE * F.size(t)) & (shared(t, "grams") - shared(t, "others") >= OWN_GRAMS))
        family = F.when((top >= model.threshold) & holds, F.element_at(families, place)).otherwise(UNKNOWN)
        return F.struct(family.alias("family"), top.alias("probability"), x["at"].alias("at"))

    def judged(table: DataFrame, lines: str, name: str) -> DataFrame:
        """Adds the verdict on each of ``lines`` (at, line and others, the text around it)."""
        counted = F.transform(lines, lambda x: F.struct(x["at"].alias("at"), _grams(x["line"]).alias("grams"), _grams(x["others"]).alias("others")))
        scored = F.transform(f"{own}grams", lambda x: F.struct(x["at"].alias("at"), x["grams"].alias("grams"), x["others"].alias("others"), model.probabilities(x["grams"]).alias("p")))
        return table.withColumn(f"{own}grams", counted).withColumn(f"{own}scored", scored).withColumn(name, F.coalesce(F.transform(f"{own}scored", decide), empty))

    def tagged(x: Column) -> Column:
        names = F.regexp_replace(F.regexp_extract(x["line"], TAG, 1), r"(?i)\s+WITH\s+\S+|[()]", "")
        family = lambda name: reduce(lambda rest, f: F.when(name.rlike(f"(?i)^(?:{IDENTIFIERS[f]})"), f).otherwise(rest), IDENTIFIERS, F.lit(UNKNOWN))
        return F.transform(F.split(names, r"(?i)\s+(?:AND|OR)\s+"), lambda n: F.struct(
            family(n).alias("family"), F.lit(1.0).alias("probability"), x["at"].alias("at")))

    def around(reads: Callable[[Column], Column]) -> Callable[[Column], Column]:
        """Puts a line together with the words before and after it in lines that ``reads`` accepts.

        Every line has a word, so as many lines as a notice has words are enough.
        """
        words_in = lambda lines: F.flatten(F.transform(F.filter(lines, reads), lambda y: _words(y["line"])))

        def joined(x: Column) -> Column:
            before = F.reverse(words_in(F.slice(f"{own}all", F.greatest(x["at"] - NOTICE_WORDS, F.lit(0)) + 1, F.least(x["at"], F.lit(NOTICE_WORDS)))))
            before = F.reverse(F.slice(before, 1, NOTICE_WORDS))
            after = F.slice(words_in(F.slice(f"{own}all", x["at"] + 2, F.lit(NOTICE_WORDS))), 1, NOTICE_WORDS)
            return F.struct(x["at"].alias("at"), F.array_join(F.concat(before, F.array(x["line"]), after), " ").alias("line"),
                            F.array_join(F.concat(before, after), " ").alias("others"))

        return joined

    def once(done: Column, n: Column) -> Column:
        """Leaves out further lines of a wrapped notice; two lines that are notices by themselves both count."""
        last = F.try_element_at(done, F.lit(-1))
        between = F.slice(f"{own}all", last["at"] + 2, F.greatest(n["at"] - last["at"] - 1, F.lit(0)))
        n_between = F.aggregate(between, F.lit(0), lambda total, y: total + F.size(_words(y["line"])))
        whole = lambda x: F.array_contains(f"{own}settled", x["at"])
        again = (n["family"] == last["family"]) & ~(whole(n) & whole(last)) & (n_between < NOTICE_WORDS)
        return F.when(F.coalesce(again, F.lit(False)), done).otherwise(F.concat(done, F.array(n)))

    def places(notices: Column) -> Column:
        return F.transform(notices, lambda n: n["at"])

    is_known = lambda n: n["family"] != UNKNOWN
    in_order = lambda notices: F.array_sort(notices, lambda a, b: a["at"] - b["at"])
    lines = F.transform(F.split(F.col(text), "\n"), lambda line, i: F.struct(i.alias("paragraph"), line.alias("line")))
    lines = F.transform(F.filter(lines, lambda x: x["line"].rlike(r"[\p{L}\p{N}]")), lambda x, i: F.struct(i.alias("at"), x["paragraph"].alias("paragraph"), x["line"].alias("line")))
    found = docs.withColumn(f"{own}all", F.when(F.col(text).rlike(ANCHOR), lines))
    found = found.withColumn(f"{own}tags", F.coalesce(F.flatten(F.transform(F.filter(f"{own}all", lambda x: x["line"].rlike(TAG)), tagged)), empty))
    found = found.withColumn(f"{own}lines", F.filter(f"{own}all", lambda x: x["line"].rlike(ANCHOR) & ~x["line"].rlike(TAG)))
    # Each line by itself, then with the lines around it that aren't notices, then with all lines around it.
    found = judged(found.withColumn(f"{own}near", F.transform(f"{own}lines", lambda x: F.struct(x["at"].alias("at"), x["line"].alias("line"), F.lit("").alias("others")))), f"{own}near", f"{own}alone")
    found = found.withColumn(f"{own}known", F.filter(f"{own}alone", is_known))
    found = found.withColumn(f"{own}settled", places(F.concat(f"{own}known", f"{own}tags")))
    for reads in (lambda y: ~F.array_contains(f"{own}settled", y["at"]), lambda y: ~F.array_contains(places(F.col(f"{own}tags")), y["at"])):
        open_lines = F.filter(f"{own}lines", lambda x: ~F.array_contains(places(F.col(f"{own}known")), x["at"]))
        found = judged(found.withColumn(f"{own}near", F.transform(open_lines, around(reads))), f"{own}near", f"{own}wrapped")
        found = found.withColumn(f"{own}known", F.concat(f"{own}known", F.filter(f"{own}wrapped", is_known)))
    rest = F.filter(f"{own}alone", lambda n: ~F.array_contains(places(F.col(f"{own}known")), n["at"]))
    every = in_order(F.concat(rest, f"{own}tags", F.aggregate(in_order(F.col(f"{own}known")), empty, once)))
    notices = F.transform(every, lambda n: F.struct(n["family"].alias("family"), n["probability"].alias("probability"),
                                                       F.element_at(f"{own}all", n["at"] + 1)["paragraph"].alias("paragraph")))
    return found.select(*columns_except(docs, "notices"), notices.alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that each document's notices name, with their number and the number of unknown ones."""
    found = find_notices(table(spark, data_dir, "documents").select("doc_id", "text"))
    families = F.transform(F.filter("notices", lambda n: n["family"] != UNKNOWN), lambda n: n["family"])
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct(families)), ",").alias("licences"), F.size(families).alias("n_notices"),
                        (F.size("notices") - F.size(families)).alias("n_unknown"), F.array_min(F.transform("notices", lambda n: n["probability"])).alias("least_probability"))
