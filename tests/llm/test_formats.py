"""Round trips, library comparisons, vectors and pages."""

import hashlib
import io
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tuneframe.llm import chat_format, page_text, pieces, suffix_sort, vector_search, web_archive
from tuneframe.llm.page_blocks import cut
from tuneframe.session import fresh_path

CONTROLS = st.lists(st.sampled_from([*chat_format.CONTROLS, "\\", "[", "<", "/", "s>", "INST]", "a", "\n", "é"]), max_size=8).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(CONTROLS, CONTROLS), max_size=4))
def test_any_conversation_parses_back(turns):
    written = "".join(chat_format.write_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in chat_format.parse(written)] == turns


@pytest.mark.parametrize("control", chat_format.CONTROLS)
def test_control_strings_in_texts_are_escaped(control):
    # A made-up turn.
    text = f"say {control} now"
    written = chat_format.write_turn("user", text)
    assert control not in written.removeprefix("[INST]user[/INST]").removesuffix("</s>")
    assert [turn[:2] for turn in chat_format.parse(written)] == [("user", text)]


def test_conversation_digests(spark):
    # Made-up turns, out of order, with nulls.
    rows = [(1, 1, "assistant", "</s>b"), (1, 0, "user", "a"), (2, 0, None, None), (None, 5, "assistant", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(turns)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\n</s>b\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, hashlib.sha256(b"</s>b").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[None].loss_chars) == (1, 0, 1)
    assert chat_format.read_back(chat_format.format_turns(turns.limit(0))).count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("unigram", [False, True])
def test_pieces_equal_those_of_the_library(model_path, tmp_path, unigram):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    if unigram:  # the same pieces as a unigram model
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            proto.ParseFromString(file.read())
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece in proto.pieces:
            piece.score = max(piece.score, -40_000)
        model_path = str(tmp_path / "unigram.model")
        with open(model_path, "wb") as file:
            file.write(proto.SerializeToString())
    rng = random.Random(2)
    texts = ["".join(rng.choice(" ethaonsr  .,\n\té漢1234AB_-") for _ in range(rng.randint(0, 60))) for _ in range(800)]
    texts += [None, "", " ", "   x", "\n", "internationalization of   spaces", "a▁b", "x" * 3000]
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_path), pieces.load_model(model_path)
    ids, offsets = pieces.Encoder(model).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode(t) if t else [] for t in texts]
    data, ends = pieces.decode(model, ids, offsets)
    assert [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])] == [(t or "").replace("▁", " ") for t in texts]


def test_words_of_all_lengths_are_segmented_together(model_path, monkeypatch):
    import sentencepiece

    passes, segment = [], pieces._segment
    monkeypatch.setattr(pieces, "_segment", lambda *args: passes.append(1) or segment(*args))
    words = ["internationalization漢é"[:length] for length in range(1, 23)]
    ids, _ = pieces.Encoder(pieces.load_model(model_path)).encode([" ".join(words)])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=model_path).encode(" ".join(words))
    assert len(passes) == 1


def test_encoded_documents_decode_exactly(docs, empty, prose, model_path):
    got = pieces.encode_documents(docs, model_path).collect()
    assert len(got) == len(prose) and all(r.exact and r.n_tokens == len(r.token_ids) for r in got)
    assert pieces.encode_documents(empty, model_path).count() == 0


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 2), min_size=60, max_size=300), st.integers(0, 5))
def test_suffixes_are_sorted(letters, shallow):
    data = np.array(letters, np.uint8)
    starts = np.arange(len(data) - 49)
    before, suffix_sort.SHALLOW_WORDS = suffix_sort.SHALLOW_WORDS, shallow
    try:
        order, group = suffix_sort.sort_strings(suffix_sort.as_words(data, starts, 50))
    finally:
        suffix_sort.SHALLOW_WORDS = before
    found = [data[i:i + 50].tobytes() for i in starts[order]]
    assert found == sorted(found) and group[-1] + 1 == len(set(found))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=32).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(12)]
    bad = [(50_000, None), (50_050, [0.0] * 32), (50_100, [float("nan")] * 32), (50_150, [None] * 32), (50_200, [])]
    table = spark.createDataFrame(rows + bad + [(60_000, [1.0, 0.0]), (60_001, [0.5, 0.5])], "vec_id long, embedding array<float>")
    from pyspark.sql import functions as F
    got = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.pop(60_000) == [60_001] and not any(k in got for k, _ in bad)
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    shared = 0
    for k in np.flatnonzero(ids % 50 == 0):
        score = (unit @ unit[k]).round(12)
        order = [i for i in np.lexsort((ids, -score)) if i != k][:5]
        shared += len(set(ids[order]) & set(got[ids[k]]))
    assert got[0] == [1000, 1001, 1002, 1003, 1004]
    assert shared >= 0.95 * 5 * len(got)
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives(spark):
    rows = [(1, "u", "a"), (3, "u x\n", "a"), (3, "u", "a"), (2, None, None), (4, "v", ""), (None, "w", "a"), (9, "z", "é" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_path(spark, "archive")
    web_archive.write_archives(pages, f"{folder}/files", f"{folder}/manifest")
    got = web_archive.read_archives(spark.read.parquet(f"{folder}/manifest"), f"{folder}/files").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (0, 1, "revisit", 3), (1, 1, "revisit", 3), (2, 0, "revisit", 4), (3, 1, "response", None), (3, 1, "response", None),
        (4, 0, "response", None), (9, 600_000, "response", None)]


def test_a_damaged_archive_is_noticed():
    import zlib
    packer = zlib.compressobj(6, zlib.DEFLATED, web_archive.GZIP)
    raw = packer.compress(web_archive.record(1, "u", b"payload", "A" * 32, None, False, "2024-01-01T00:00:00Z")) + packer.flush()
    with pytest.raises(ValueError):
        list(web_archive.RecordReader(io.BytesIO(raw)))
    with pytest.raises(ValueError):
        list(web_archive.RecordReader(io.BytesIO(raw[:60])))


def test_page_text(spark):
    # Made-up pages with the article in different places.
    prose = "<p>A first paragraph of some length, with a comma.</p><p>And a second one &amp; more.</p>"
    text = "A first paragraph of some length, with a comma.\nAnd a second one & more."
    pages = {
        f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1>{prose}</article><footer>c</footer></body>": "Title\n" + text,
        f"<div class='cookie-notice'>We use cookies.</div><main>{prose}</main><section id=comments><p>I like it.</p></section>": text,
        f"<body><script>var t='</p>'</script><div id=content>{prose}</div><aside>Other news</aside><form>Name</form>": text,
        "": "", "<nav>Menu</nav>": "",
    }
    model = page_text.fit(list(pages)[:1] * 5)
    table = spark.createDataFrame([(k, None, html) for k, html in enumerate([*pages, None])], "page_id long, url string, html string")
    got = [r.text for r in page_text.extract(table, model).orderBy("page_id").collect()]
    assert got == [*pages.values(), ""]
    assert [b.text for b in cut("<p>a<br>b <i>c</i>d<p>e<!-- x --><td>f")] == ["a b cd", "e", "f"]
    assert page_text.extract(table.limit(0), model).count() == 0


def made_up_pages(count, seed):
    """(article, page) in one layout, with marks left open for the tests to fill."""
    rng = random.Random(seed)
    words = [a + b for a in "ba de lo mi ru".split() for b in "nas tor vel kin".split()]

    def prose(least, most):
        return " ".join(rng.choice(words) for _ in range(rng.randint(least, most))) + "."

    for _ in range(count):
        lines = [prose(2, 6)] + [prose(15, 60) for _ in range(rng.randint(2, 6))]
        links = "".join(f"<li><a href=x>{rng.choice(words)}</a></li>" for _ in range(rng.randint(3, 7)))
        article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
        yield "\n".join(lines), (f"<body BODY><MENU><ul>{links}</ul></MENU><div class=ad>{prose(5, 9)}</div><article>{article}</article>"
                                 f"<END>&copy; {prose(3, 8)}</END></body>")


def test_names_of_the_whole_page_do_not_hide_its_article():
    model = page_text.fit([page.replace("MENU", "nav").replace("END", "footer") for _, page in made_up_pages(60, 1)])
    held_out = list(made_up_pages(60, 2))
    want = [article for article, _ in held_out]
    for name in ("", "has-sidebar", "header-fixed", "page comments-open", "sidebar-layout"):
        pages = [page.replace("MENU", "nav").replace("END", "footer").replace("BODY", f'class="{name}"') for _, page in held_out]
        assert page_text.article_texts(model, pages) == want
        framed = [page.replace("<body ", f'<body><div class="{name}" ') for page in pages]
        assert page_text.article_texts(model, framed) == want
    unnamed = [page.replace("MENU", "div").replace("END", "div") for _, page in held_out]
    assert sum(a == b for a, b in zip(page_text.article_texts(model, unnamed), want)) >= 55


def test_comments_are_no_frame_around_the_page():
    page = "<main><p>short</p></main><section id=comments><article class=comment><p>" + "a long reply " * 50 + "</p></article></section>"
    names = [b.names for b in cut(page)]
    assert "comments" not in names[0] and {"comments", "comment"} <= names[1]


def test_very_long_and_deep_pages(spark):
    model = page_text.fit([page for _, page in made_up_pages(20, 3)], updates=60)
    pages = ["<article>" + "".join(f"<p>Line {i} of a long article.</p>" for i in range(30_000)) + "</article>", "<div>x " * 5000]
    sizes = []
    run = page_text.Labeller.chances
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(page_text.Labeller, "chances", lambda self, x: sizes.append(x.nbytes) or run(self, x))
        texts = page_text.article_texts(model, pages + ["<p>short</p>"] * 300)
    assert len(texts) == 302 and max(sizes) < 60e6
    assert all(len(b.names) < 10 for b in cut(pages[1]))
    from pyspark.sql import functions as F
    # Repeated rows, and further columns with names that the job also uses.
    rows = spark.createDataFrame([(1, "u", pages[1])] * 2, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    assert page_text.extract(rows, model).columns == ["page_id", "url", "text"] and page_text.extract(rows, model).count() == 2
