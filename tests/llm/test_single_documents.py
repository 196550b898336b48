"""Operators that judge or change each document on its own. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailfold.llm import licenses, main_text, mixing, ngrams, packing, quality_network, quality_rules, sharding, words

ODD_TEXTS = [None, "", "  \n\t ", "one", "é ü\x0bß", "a a a a a\na a a a a\n \n \n", "x" * 5000, "The " * 3000, "A b C d e f g"]


def test_word_hashes_match_split(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 16)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab \n\té") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    hashes, offsets = words.word_hashes(*words.text_bytes(pa.array(texts)))
    runs, run_offsets = words.windows(hashes, offsets, 5)
    by_word, by_run = {}, {}
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        assert len(own) == offsets[i + 1] - offsets[i]
        for word, value in zip(own, hashes[offsets[i] : offsets[i + 1]].tolist(), strict=True):
            assert by_word.setdefault(word, value) == value
        expected = [tuple(own[j : j + 5]) for j in range(max(len(own) - 4, min(len(own), 1)))]
        for run, value in zip(expected, runs[run_offsets[i] : run_offsets[i + 1]].tolist(), strict=True):
            assert by_run.setdefault(run, value) == value
    assert len(set(by_word.values())) == len(by_word)
    assert len(set(by_run.values())) == len(by_run)


def plain_counts(text):
    own = (text or "").encode().split()
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return len(own), sum(len(w.decode()) for w in own), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)


def test_base_counts():
    texts = [t if t is None or len(t) < 6000 else t[:400] for t in ODD_TEXTS] + ["a b c a b c # x|y\nq\nq", "to be or not to be or"]
    counts = ngrams.base_counts(pa.array(texts))
    assert list(zip(*[counts[c].tolist() for c in quality_rules.COUNTS], strict=True)) == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts are random words; bad ones carry symbols."""
    rng = random.Random(2)
    rows = []
    for i in range(240):
        good = i % 3 > 0
        rows.append((i, " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) + ("" if good else "%%") for _ in range(80)), int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality").where("doc_id % 5 > 0")


def test_quality_rules(spark, labelled):
    docs, labels = labelled
    model = quality_rules.train(docs, labels)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    judged = quality_rules.apply_quality_rules(docs.withColumn("kept", F.lit("clash")).union(odd), model).collect()
    assert len(judged) == 240 + 2 * len(ODD_TEXTS)
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in judged if r["doc_id"] < 1000)
    assert not any(r["kept"] for r in judged if r["doc_id"] >= 1000)
    nothing = quality_rules.train(docs.limit(0), labels.limit(0))
    assert quality_rules.apply_quality_rules(docs.limit(0), nothing).count() == 0


def test_quality_network(spark, labelled):
    docs, labels = labelled
    vectors = quality_network.corpus_vectors(docs)
    model = quality_network.train(docs, labels.where(~quality_network.held_out(F.col("doc_id"))), vectors)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in quality_network.score_documents(docs.union(odd), vectors, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(240) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(right) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    empty = docs.limit(0)
    nothing = quality_network.corpus_vectors(empty)
    assert quality_network.score_documents(empty, nothing, quality_network.train(empty, labels, nothing)).count() == 0


def test_licenses(spark):
    known = dict(licenses.known_licenses())
    mit = [t for n, t in licenses.known_licenses() if n == "MIT"][0]
    changed = mit.replace("<year> <copyright holders>", "2020 Some One").replace("sublicense", "Sublicence").upper().replace(" ", "  ").replace("MIT LICENSE", "The MIT License")
    texts = [mit, changed, mit + " and more", "Some words.\nReleased under the MIT licence\nMore.\nLicensed under CC BY-NC 4.0.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("license_id", F.lit("clash"))
    found = {r["doc_id"]: (r["license_id"], r["notice_ids"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, [])}
    full = spark.createDataFrame([(n, t) for n, t in known.items()], "name string, text string")
    assert licenses.scan_licenses(full).where("license_id is null or license_id <> name").count() == 0


def test_gnu_and_mozilla_licenses(spark):
    full = {n: t for n, t in licenses.known_licenses() if len(t) > 5000}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(full)
    gpl = max((t for n, t in licenses.known_licenses() if n == "GPL-2.0"), key=len)
    moved = gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    assert moved != gpl
    texts = [gpl, moved, gpl[: gpl.index("END OF TERMS")], *[f"# SPDX-License-Identifier: {x}" for x in ("GPL-2.0", "GPL-2.0+", "GPL-2.0-only", "GPL-2.0-or-later")], "SPDX-License-Identifier: LGPL-2.1-or-later", gpl + " and more"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["license_id"] for r in found] == ["GPL-2.0"] * 7 + ["LGPL-2.1", None]


PAGES = {
    "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy.</div><article><h1>Big &amp; small</h1><div><p>First  text,\n with <b>bold</b>ness.</p><p>Second, longer text. It goes on."
    "</div><aside>See also</aside><section class='comments'><p>Nice, very nice article. I liked it, really.</p></section></article><footer>&copy; me</footer>": "Big & small\nFirst text, with boldness.\nSecond, longer text. It goes on.",
    "<body><div id=menu><a>Home</a><a>About</a></div><div id=page><p>A paragraph, with words and marks.<p>Another one; it has more words.</div><form>Your name</form><script>var a='</p>';</script>": "A paragraph, with words and marks.\nAnother one; it has more words.",
    "": "",
    None: "",
    "<nav>Only a menu</nav>": "",
    "plain text": "plain text",
}


def test_main_text(spark):
    assert {html: main_text.main_text(html) for html in PAGES} == PAGES
    pages = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(PAGES)], "page_id int, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: (t, len(t)) for i, t in enumerate(PAGES.values())}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


ARTICLE = "<h1>A title</h1><p>The first paragraph, with some words. It goes on.</p><p>The second one; it has more words, and marks.</p>"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='site has-sidebar'><div class=menu><a>Home</a></div><article>{}</article><div class=sidebar><p>Other news, not this.</p></div></div>",
        "<div class='with-sidebar'><div>{}</div><div class=sidebar><p>Other news.</p></div></div><footer>All rights reserved</footer>",
        "<div id=page class=nav-open><main>{}</main></div><p>Welcome to our pages, dear reader.</p>",
        "<form id=aspnetForm><input type=hidden><div class=has-sidebar><div>{}</div></div><div id=footer>Contact us.</div></form>",
        "<main><div class=has-sidebar>{}</div></main>",
        "<div class=post>{}</div><div id=comments><p>" + "A long comment, with many words. " * 50 + "</p></div>",
        "<div class=post>{}</div><div class=cookie-consent><p>" + "We use cookies, as others do. " * 50 + "</p></div>",
        "<div class=post>{}</div><div class=related><article><p>Read this, too.</p></article></div>",
    ],
)
def test_main_text_inside_wrappers_named_like_furniture(page):
    assert main_text.main_text(f"<html><body>{page.format(ARTICLE)}</body></html>") == "A title\nThe first paragraph, with some words. It goes on.\nThe second one; it has more words, and marks."


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 50 == 0 else f"g{rng.randint(0, 800)}", rng.randint(1, 100)) for i in range(3000)] + [(1, "g1", 5)] * 3
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id int, g string, size int"), "g", "size", 6, ["doc_id", "g", "size"]).toPandas()
    assert len(placed) == len(rows)
    assert (placed.fillna("null").groupby("g").shard.nunique() == 1).all()
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.02 * loads.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in placed.groupby("shard").slot)
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id int, g string, size int"), "g", "size", 6, ["doc_id"]).count() == 0


def test_raking_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice("xyy"), rng.randint(0, 200)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long").withColumn("weight", F.lit("clash"))
    mixed = mixing.mix_documents(docs, ["source", "lang"], targets={"source": {"a": 1, "b": 1, "": 2}, "lang": {"x": 1, "y": 1}}, keep=0.3).toPandas()
    raked = (mixed.tokens * mixed.weight) / mixed.tokens.sum()
    assert np.allclose(raked.groupby(mixed.source.fillna("")).sum()[["", "a", "b"]], [0.5, 0.25, 0.25], atol=1e-3)
    assert np.allclose(raked.groupby(mixed.lang).sum(), 0.5, atol=1e-3)
    assert abs((mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() - 0.3) < 1e-6
    assert abs(mixed.tokens[mixed.sampled].sum() / mixed.tokens.sum() - 0.3) < 0.05
    assert not mixed.sampled[mixed.tokens == 0].any()
    assert mixing.mix_documents(docs.limit(0), ["source", "lang"]).count() == 0


def test_mixture_reaches_targets_of_scarce_levels(spark):
    rows = [(i, "es" if i % 20 == 0 else "en", 10) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, tokens long")
    mixed = mixing.mix_documents(docs, ["lang"], targets={"lang": {"es": 1, "en": 4}}, keep=0.8)
    found = {r["lang"]: r for r in mixing.shares(mixed, "lang").collect()}
    assert abs(found["es"]["present"] - 0.05) < 1e-9
    assert abs(found["es"]["target"] - 0.2) < 1e-6
    assert abs(found["es"]["reached"] - 0.2) < 0.01
    assert abs(mixed.agg(F.sum("copies")).first()[0] / 20000 - 0.8) < 0.02


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a  b <|endoftext|> c", "it's \x1c we'll\xa0 go"] + [" ".join(rng.choice(["red", "blue", "über", "10%"]) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    pieces = packing.pack_documents(docs.repartition(3), path, with_ids=True).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        expected = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), np.uint16).tolist() == expected
        assert (own.doc_tokens == len(expected)).all()
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert all(zlib.crc32(np.array(expected[s : s + n], "<u4").tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32, strict=True))
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert own.length.sum() in [1 << k for k in range(11)]
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packing_puts_similar_documents_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 16)
    rng = random.Random(6)
    subjects = [[f"{rng.choice('bdfgklmn')}{rng.randint(100, 999)}" for _ in range(30)] for _ in range(60)]
    texts = [" ".join(rng.choice(subjects[i % 60]) for _ in range(80)) for i in range(600)] + ["the very same words " * 20] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).toPandas()
    assert pieces.groupby("doc_id").length.sum().eq(pieces.groupby("doc_id").doc_tokens.first()).all()
    own = pieces[pieces.doc_id < 600]
    same = own.groupby(["sequence_id", own.doc_id % 60]).size()
    assert (same**2).sum() / (own.groupby("sequence_id").size() ** 2).sum() > 0.6


def test_only_the_whole_text_is_a_licence(spark):
    terms = dict(licenses.known_licenses())["MIT"]
    prose = "Это просто текст.\n" * 3000
    rows = [(1, terms), (2, "Copyright (c) 2020 Ada\n\n" + terms), (3, prose + "Copyright (c) 2020 Ada\n" + terms)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.license_id for r in found.collect()} == {1: "MIT", 2: "MIT", 3: None}


def test_tag_paths_find_articles_without_telling_names(monkeypatch):
    words = "Some words, and more. They go on, and on, as in most articles. Then they end, at last."
    links = "".join(f"<li><a>Read about thing number {i}</a></li>" for i in range(40))
    page = f"<body><div><ul>{links}</ul></div><div>Now cheaper.</div><div><h2>A title</h2>{f'<p>{words}</p>' * 5}<p>Short.</p></div><div>&copy; somebody</div>"
    article = "\n".join(["A title", *[words] * 5, "Short."])
    assert main_text.main_text(page) == article
    cells = page.replace("Now cheaper.", "<p>Now cheaper.</p>").replace("<body>", "<body><table><tr>").replace("<div>", "<td>").replace("</div>", "</td>")
    assert main_text.main_text(cells) == article
    monkeypatch.setattr(main_text, "path_scores", lambda paths, texts: np.ones(len(texts)))
    assert main_text.main_text(page) != article


def test_broken_and_deep_pages():
    assert main_text.main_text("<p>One, two.</p><![foo[x]]><p>Three, four.</p><![ x ]><p>Five.") == "One, two.\nThree, four.\nFive."
    deep = "<div>x" * 20_000 + "<p>" + "Hello, world. " * 20_000
    assert main_text.main_text(deep).endswith("Hello, world.")
    assert main_text.main_text("<b>x" * 20_000 + "</i>" * 20_000) == "x" * 20_000


def test_white_space_of_any_length_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ranks, special = packing.read_vocabulary(path)
    plain, spaces = (tiktoken.Encoding("test", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (packing.SPLIT_PATTERN, r"\s+"))
    library = Tokenizer.from_file(path)
    for text in (" " * 12_000 + "word", "a" + "\n" * 11_000, "a " + " \n" * 6000 + "b", "x" + "\t" * 10_001 + "  7", "\x1c" * 12_000 + "a"):
        assert packing.encode_text(plain, spaces, text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(packing.encode_text(plain, spaces, " " * 1_000_000 + "b")) == 1_000_000
