"""Packing, chat templates, pages, licences and languages. All texts, pages and chat turns are made up for the tests."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.llm import chat_templates, language, licences, packing, page_text

WEIGHTS = {"text:p": 3.0, "text:h1": 3.0, "tag:p": -0.05, "tag:h1": -0.05, "tag:div": -1.0}


def test_packing_keeps_every_token_once(spark, sf001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").filter("doc_id < 300")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "two  spaces \n\n and <|endoftext|> "),
                                              (-4, "hello <|endoftext|> you"), (-5, "<|endoftext|><|endoftext|>  x")], docs.schema)).repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    fills = []
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        fills.append(at)
    assert max(fills) <= 2048 and sum(f < 2048 for f in fills) <= 3


def test_sum_of_squares_prefers_the_smallest_growth():
    packer = packing.SumOfSquares(10, 0)
    assert packer.place(("a",), 6) is None
    assert packer.place(("b",), 3) is None and packer.count[9] == 1  # on top of the first: no level gains a second sequence
    assert packer.place(("c",), 1) == (0, [("a",), ("b",), ("c",)]) and not packer.count.any()


def test_chat_round_trip(spark):
    said = [(-7, 0, "user", r"\### Assistant: </turn> ok"), (-7, 1, "assistant", r"\### Assistant: </turn> ok"),
            (1, 1, "assistant", "\\n<"), (1, 0, "assistant", "<|end|>\n<|turn|>user\nx\\"), (1, 2, "a\nb", None), (1, None, None, "|end|>"),
            (1, 2, "assistant", "same"), (1, 2, "assistant", "same")]
    turns = spark.createDataFrame([(*s, 0) for s in said], "conv_id long, turn long, role string, text string, part int")
    for part_chars in (5, 1 << 16):
        got = {r.conv_id: r for r in chat_templates.read_back(chat_templates.format_conversations(turns, part_chars=part_chars)).collect()}
        for conv in (-7, 1):
            rows = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in said if c == conv)
            whole = "".join(f"{r}\n{x}\n" for *_, r, x in rows)
            loss = "".join(x for *_, r, x in rows if r == "assistant")
            assert tuple(got[conv])[1:5] == (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                                             hashlib.sha256(loss.encode()).hexdigest())


def test_template_language():
    render = lambda t, **names: "".join(p for p, _ in chat_templates.compile_template(t)(names))
    assert render("{% if a == 'x' or not b %}1{% elif b %}2{% else %}3{% endif %}{{ 'p' + a | upper }}", a="y", b="z") == "2pY"
    assert render("{{ a.__class__ }}{{ a.b }}", a={"b": 1}) == "1"
    folded = chat_templates.fold(chat_templates.parse("a{{ 'b' + 'c' | upper }}{% if 'x' == 'x' %}d{% endif %}"))
    assert [p.parts[0].value for p in folded.parts][0].startswith("abC")
    for bad in ("{% for x in y %}", "{{ a( }}", "{% import os %}", "{{ a | eval }}", "{{ }}"):
        with pytest.raises(chat_templates.TemplateError):
            chat_templates.parse(bad)


def test_main_text_without_an_article_element():
    page = """<html><head><title>T</title></head><body><header>Site name</header><ul class="main-menu"><li><a href=/a>Home</a></ul>
      <div class="cookie-notice">We use cookies, many of them, on every page.</div>
      <div><h1>A&nbsp;title &amp; more</h1><p>First
      paragraph of the <b>text</b>.<p>Second one,<br>with a break.<div class="ad">Buy this now, it is very cheap today.</div>
      <form><p>Your name</p></form><p>Last one.</p></div>
      <section id="comments"><p>I liked this a lot, thank you for it.</p></section><footer>All rights reserved</footer></body></html>"""
    assert page_text.main_text(page, WEIGHTS) == (
        "A title & more\n\nFirst paragraph of the text.\n\nSecond one, with a break.\n\nLast one.")
    assert page_text.main_text(None, WEIGHTS) == ""


@pytest.mark.parametrize("page", [
    "<body><div class='content has-sidebar'><article>{}</article></div><div class=sidebar>Most read today</div></body>",
    "<body class='comments-closed no-sidebar'><div class=sidebar-right><main>{}</main></div></body>",
    "<body><div class=widget><div>{}</div></div><nav>Home</nav></body>",
    "<body><div>{}</div><ol class=comment-list>" + "<li>I liked this a lot, thank you for it." * 9 + "</ol></body>",
])
def test_names_around_and_inside_the_article_do_not_drop_it(page):
    text = ("<h1>Title</h1><p>Some words to begin this text with.</p><h2 id=related>Related work</h2><p>Others did the same long before.</p>"
            "<div id=search-methods><p>We looked at all of it twice.</p></div><div data-state=hidden><p>This can be seen.</p></div>")
    assert page_text.main_text(page.format(text), WEIGHTS) == (
        "Title\n\nSome words to begin this text with.\n\nRelated work\n\nOthers did the same long before.\n\n"
        "We looked at all of it twice.\n\nThis can be seen.")


@pytest.mark.parametrize("around", ["article", "div"])
def test_short_parts_at_the_edges_of_the_article_stay(around):
    page = (f"<body><header>Site name</header><{around}><h3>Title</h3><ul><li><b><i></i></b></ul><p>Some words to begin this text with.</p>"
            f"<table><tr><td>a</td><td>b</td></tr><tr><td>c</td><td>d</td></tr></table></{around}><footer>All rights reserved</footer></body>")
    assert page_text.main_text(page, {}) == "Title\n\nSome words to begin this text with.\n\na b\n\nc d"


def test_pages_of_the_table(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    rows = page_text.extract_pages(pages.withColumn("text", F.lit("clash"))).collect()
    assert len(rows) == pages.count()
    assert all(r.n_chars == len(r.text) > 0 and "<p>" not in r.text for r in rows)


@pytest.mark.parametrize("name", sorted(licences.SENTENCES))
def test_each_sentence_is_known(name):
    text = "A heading\n# " + licences.SENTENCES[name].replace(", ", ",\n# ") + " And more.\n"
    assert licences.sentence_ids(text) == [name]


@pytest.mark.parametrize(("text", "licences_found"), [
    ("Licensed under the MIT License\n\n## Usage\nCall it.", ["MIT"]),
    ("About\nReleased under the MIT License\nLicensed under CC BY 4.0", ["MIT", "CC-BY-4.0"]),
    (" ".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
     + "\n * Neither the name of Example Inc. nor the names of its\n * contributors may be used to endorse or promote products derived from\n"
       " * this software without specific prior written permission.", ["BSD-3-Clause"]),
    (licences.SENTENCES["lgpl21-free"].replace("{name}", "library"), ["LGPL-2.1-or-later"]),
    (licences.SENTENCES["agpl3-free"].replace("{name}", "program"), ["AGPL-3.0-or-later"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["GPL-2.0-only", "MIT"]),
    ("// SPDX-License-Identifier: Apache-2.0\nimport x", ["Apache-2.0"]),
    ("It is not licensed under the MIT License of old.", []),
])
def test_notices_without_full_stops_names_and_further_licences(text, licences_found):
    assert licences.licences_of(licences.sentence_ids(text)) == licences_found


def test_rules_take_the_whole_licence_first(spark):
    texts = [" ".join(licences.SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-as-is")) + "\nLicensed under CC BY 4.0.",
             " ".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")), "No licence here.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()} == {
        0: ["MIT", "CC-BY-4.0"], 1: ["BSD-2-Clause"], 2: [], 3: []}


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(-1, None, "en"), (-2, "12 !?", "en"), (-3, "", None)], docs.schema))
    rows = language.identify(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2).join(docs, "doc_id").collect()
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert np.mean([r.accepted for r in held]) > 0.99
    assert all(r.lang_pred == "und" and r.score == 0 and not r.accepted for r in rows if r.doc_id < 0)


def test_packing_many_texts_of_equal_length():
    packer = packing.SumOfSquares(2048, 0)
    full = [packer.place((i,), 1500) for i in range(9000)]
    assert not any(full) and packer.count[1500] == 9000
    assert packer.place((-1,), 548)[1] == [(8999,), (-1,)]


def test_language_does_not_depend_on_neighbours():
    rng = np.random.default_rng(4)
    model = language.LanguageModel(["a", "b"], rng.normal(0, 9, (language.BUCKETS, 2)).astype(np.float32), np.zeros(2), 0.0)
    texts = [b"der", b"x", b"the cat", b"", b"ab " * 200_000, "größe".encode(), b"der"]

    def scores(batch):
        return model.scores(np.frombuffer(b"".join(batch), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in batch])]))

    alone = np.concatenate([scores([t]) for t in texts])
    assert (scores(texts) == alone).all() and (scores(texts[::-1]) == alone[::-1]).all()
    shares = np.array(language._shares(texts)[0], float)
    assert np.allclose(alone[0], language._softmax((shares @ model.table)[None])[0], atol=1e-4)
