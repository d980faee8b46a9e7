"""Licence notices in wordings that the classifier was not fitted on, and wrapped or odd ones."""

import pytest

from blockwatch.llm import licences


@pytest.fixture(scope="module")
def families(spark):
    def find(texts):
        rows = spark.createDataFrame([*enumerate(texts)], "id long, text string")
        return {r.id: [(n.family, n.paragraph) for n in r.notices] for r in licences.find_notices(rows).collect()}

    return find


def test_notices_and_mentions_in_unseen_wordings(families):
    notices = {
        "This module may be copied under the terms of the MIT License.": "mit", "Code in this repository is offered under the Apache License, Version 2.0": "apache",
        "Our documentation is shared under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Use of this source code is governed by the 3-clause BSD license.": "bsd", "Photos in this album: licensed under CC BY-NC 4.0, ask us for others": "cc-by-nc",
        "The library is licensed to you under the GNU Lesser General Public License version 3 or later": "lgpl", "Copyright 2019 Example Press. All rights reserved.": "proprietary",
        "The kernel module is licensed under the GNU General Public License, version 2.": "gpl",
    }
    others = ["The mayor spoke about the license of the market hall.", "Nobody at the table had read the Apache License before.", "Copyright was the topic of the evening.",
              "Permission to park is given at the town hall.", "Her paper compares the MIT License and its history."]
    got = families([*notices, *others])
    assert [[f for f, _ in got[i]] for i in range(len(notices))] == [[f] for f in notices.values()]
    assert all(f == "unknown" for i in range(len(notices), len(got)) for f, _ in got[i])


def test_a_notice_wrapped_after_every_word_counts_once(families):
    notice = "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    prose = "\n".join("The river and the old stone house were quiet in the winter light." for _ in range(20))
    got = families([prose + "\n\n" + notice.replace(" ", "\n\n") + "\n\n" + prose, (prose + "\n" + notice + "\n") * 3, prose + " " + notice.replace(" ", "\n", 8)])
    assert [f for f, _ in got[0]] == ["gpl"] and 21 <= got[0][0][1] <= 55
    assert got[1] == [("gpl", 20), ("gpl", 41), ("gpl", 62)]
    assert [f for f, _ in got[2]] == ["gpl"]


def test_empty_tables_and_long_texts(spark, families):
    assert licences.find_notices(spark.createDataFrame([], "id long, text string")).count() == 0
    long = "the river and the house " * 100_000
    assert families([None, "", " \n ", long + "\nReleased under the MIT License.\n" + long]) == {0: [], 1: [], 2: [], 3: [("mit", 1)]}
