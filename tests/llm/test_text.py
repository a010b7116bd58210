"""Language, quality, licences and main text on small texts that are made up for these tests."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from replenish.llm import language, licences, main_text, quality

SPEECH = {"en": "the cat and the dog went to the house", "fr": "le chat et le chien vont dans la maison", "de": "der hund und die katze gehen in das haus"}
DOCS = "doc_id long, text string, lang string, source string, found string"  # the last clashes with no result column


def test_language_knows_words_and_falls_back_to_grams(spark):
    rows = [(k, text, name, "s", "x") for k, (name, text) in enumerate(SPEECH.items())] + [(9, None, "en", "s", "x"), (10, "the", None, "s", "x")]
    model = language.train(spark.createDataFrame(rows, DOCS))
    assert model.languages == ["de", "en", "fr"]
    asked = ["THE HOUSE", "chienne", None, "", "12 !?", "½", "漢字", "the " * 50_000]
    found = spark.createDataFrame([(t,) for t in asked], "text string").select(language.identify("text", model).alias("p")).collect()
    names = [row.p.lang_pred for row in found]
    assert names == ["en", "fr", "und", "und", "und", "und", "de", "en"]  # unknown letters tie, and the first name wins
    assert all(0 <= row.p.score <= 1 for row in found)


def test_language_of_empty_table_is_undetermined(spark):
    model = language.train(spark.createDataFrame([], DOCS))
    assert spark.createDataFrame([("a",)], "text string").select(language.identify("text", model).alias("p")).first().p.lang_pred == "und"


def test_language_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    held = F.pmod("doc_id", F.lit(4)) == 1
    found = docs.where(held).select("lang", language.identify("text", language.train(docs.where(~held))).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang_pred")).cast("int"))).first()[0] > 0.98


def slow_counts(text: str) -> tuple[int, int, int, int]:
    words = text.encode().split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(repeated), len(lines) - len(set(lines))


def test_counts_match_slow_ones(spark):
    texts = ["a b c a b c", "x\nx\n\n \n é é\x85é #|", "", "a a a a", "one"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality.text_counts("text").alias("c")).collect()
    for row in found:
        assert slow_counts(row.text) == (row.c.n_words, row.c.word_chars, row.c.n_symbols, row.c.n_repeat_words, row.c.n_dup_lines)


def test_rules_find_bad_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    taught = F.col("doc_id") % 2 == 0
    rules = quality.fit(docs, labels.where(taught))
    judged = quality.judge(docs.join(labels.where(~taught), "doc_id"), rules).where("NOT quality_verdict.base_failed")
    right = (F.col("quality") == 1) == F.col("quality_verdict.kept")
    assert rules and judged.agg(F.avg(right.cast("int"))).first()[0] > 0.97


def test_rules_without_labels_keep_what_passes_the_base(spark):
    docs = spark.createDataFrame([(1, None), (2, " ".join(map(str, range(60)))), (None, "")], "doc_id long, text string")
    rules = quality.fit(docs, spark.createDataFrame([(None, 0), (2, None)], "doc_id long, quality int"))
    assert rules == []
    assert [row.v.kept for row in quality.judge(docs, rules, name="v").orderBy("doc_id").collect()] == [False, False, True]


def test_licences_by_dice(spark):
    texts = ["words\nReleased under the MIT License.", "released UNDER the mit licence", None, "", "License", "Licensed under CC BY-NC 4.0.\nLicensed under the ISC License"]
    texts.append("Released under the MIT License. " * 500)  # one long line with few distinct bigrams
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [{one.licence for one in row.licences} for row in found] == [{"MIT"}, set(), set(), set(), set(), {"CC-BY-NC-4.0", "ISC"}, {"MIT"}]


GNU = (
    "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
    "Free Software Foundation{} either version {} of the License, or (at your option) any later version."
)
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission.",
)


def test_standard_headers_name_their_own_licence(spark):
    texts = {
        GNU.format("This program", ";", "General", ";", "2"): "GPL-2.0",
        GNU.format("This program", ":", "General", ",", "3"): "GPL-3.0",
        GNU.format("This library", ";", "Lesser General", ";", "2.1"): "LGPL-2.1",
        GNU.format("This program", ":", "Lesser General", ",", "3"): "LGPL-3.0",
        GNU.format("Example", ":", "Lesser General", ",", "3"): "LGPL-3.0",
        GNU.format("This program", ":", "Affero General", ",", "3"): "AGPL-3.0",
        f"{BSD}\n\n{CLAUSES[0]}": "BSD-2-Clause",
        f"{BSD}\n\n{CLAUSES[0]}\n\n{CLAUSES[1]}": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    texts |= {notice: licences.SHARED.get(name, (name,))[0] for name, notice in licences.default_templates()}
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {row.text: {one.licence for one in row.licences} for row in found} == {text: {name} for text, name in texts.items()}


def test_notices_among_other_words(spark):
    header = "\n".join(
        " * " + line
        for line in (
            "Example, a made-up program\n\nThis program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
            "Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.\n\n"
            "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY."
        ).split("\n")
    )
    texts = {
        "Copyright 2020 Jane Doe. Licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        "You may use it as licensed under the ISC License or, if you like that better, as released under\nthe MIT License": {"ISC", "MIT"},
        f"/*\n{header}\n */": {"GPL-2.0"},
        "# " + BSD.replace("forms, ", "forms,\n# ") + "\n# " + CLAUSES[0] + "\n# " + CLAUSES[1]: {"BSD-3-Clause"},
        "The license of this software is not yet settled. We will say under which terms it comes.": set(),
    }
    found = licences.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {row.text: {one.licence for one in row.licences} for row in found} == texts


def test_main_text_drops_the_frame(spark):
    body = "A long sentence with many words that belongs to the article and says something of interest. " * 3
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body class='has-sidebar'><nav><a href=/>Home</a></nav>"
        f"<div class=ad>Buy now</div><article><h1>A headline of this article here</h1><p>{body}<p>fish &amp;  chips<b>!</b></article>"
        "<section id=comments><p>I do not agree with any of this at all, and neither do my many friends.</p></section><footer>&copy; me</footer>"
    )
    plain = f"<div><a>Home</a></div><div><a>News</a></div><p>{body}</p><p>{body}</p><div><a>More</a> <a>Links</a></div>"
    pages = [page, plain, None, "", "<p>", "<nav>only a menu</nav>"]
    found = [row.t for row in spark.createDataFrame([(p,) for p in pages], "html string").select(main_text.main_text("html").alias("t")).collect()]
    assert found == [f"A headline of this article here {body.strip()} fish & chips!", f"{body.strip()} {body.strip()}", "", "", "", ""]


def test_main_text_after_many_open_elements():
    body = "A long sentence with many words that belongs to the article and says something of interest. " * 3
    tree = main_text.default_tree()
    for item in ("<li><a href=/>Home</a>", "<li><span>Home", "<p>Home", "<dt>Home<dd>Page"):
        page = f"<body><nav><ul>{item * 400}</ul></nav><article><p>{body}<p>{body}</article>"
        assert main_text.extract(page, tree) == f"{body.strip()} {body.strip()}"


def test_elements_end_where_their_successors_start():
    def markup(page: str) -> dict[str, tuple[int, int]]:
        parser = main_text.BlockParser(page)
        parser.feed(page)
        parser.close()
        parser.finish_block()
        return {text: (linked, markup) for text, _, linked, markup, _ in parser.blocks}

    frame, unknown = (0, main_text.FRAME), (0, main_text.UNKNOWN)
    assert markup("<ul><li class=ad>a<li>b</ul>") == {"a": frame, "b": unknown}
    assert markup("<ul><li class=ad>a<ul><li>b</li></li><li>c</ul>d</ul>e") == {"a": frame, "b": frame, "c": frame, "d": frame, "e": unknown}
    assert markup("<table><tr class=ad><td>a<td>b<tr><td>c</table>") == {"a": frame, "b": frame, "c": unknown}
    assert markup("<p class=ad>a<a href=/><div>b</div></a>c") == {"a": frame, "b": (1, main_text.UNKNOWN), "c": unknown}


BODY = "A long sentence with many words that belongs to the article and says something of interest. " * 3
MENU = "<div><a href=/>Home</a></div><div><a href=/n>News</a></div>"


def extracted(page: str) -> str:
    return main_text.extract(page, main_text.default_tree())


def test_names_that_only_mention_the_frame_keep_the_article():
    for names in ("content has-sidebar", "post no-comments", "market-share story", "with-banner entry"):
        assert extracted(f"{MENU}<div class='{names}'><p>{BODY}</p></div><div class=site-footer>{BODY}</div>") == BODY.strip()
    page = f"<body><form action=/>{MENU}<p>{BODY}</p><p>{BODY}</p></form>"
    assert extracted(page) == f"{BODY.strip()} {BODY.strip()}"
    assert extracted(f"<article><p>{BODY}</p></article><form><p>Leave your address and we will write to you every week</p></form>") == BODY.strip()


def test_elements_without_an_end_hide_nothing_else():
    assert extracted(f"<article><object data=x><p>{BODY}</p></article>") == BODY.strip()
    assert extracted(f"<article><svg><svg>a</svg>b</svg><p>{BODY}</p></article>") == BODY.strip()
    assert extracted(f"<article><svg><svg>a</svg><p>{BODY}</p></article>") == BODY.strip()


def test_neighbours_decide_where_markup_says_nothing():
    short = "<div>Seven words that stand on their own</div>"
    assert "Seven words" in extracted(f"{MENU}<p>{BODY}</p>{short}<p>{BODY}</p>{MENU}")
    assert "Seven words" not in extracted(f"<p>{BODY}</p>{MENU}{short}{MENU}")


def test_pages_cut_off_inside_a_tag_take_linear_time():
    start = time.process_time()
    for part in ("<a ", "<a href=\"", "<a b='x' ", "<!--", "</a ", "<"):
        assert extracted(f"<article><p>{BODY}</p></article>" + part * (1_000_000 // len(part))).startswith(BODY.strip())
    assert time.process_time() - start < 20
