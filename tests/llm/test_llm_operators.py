"""Corpus operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from affinis.llm import (byte_bpe, id_match, mixing, quality, simhash, site_text, tokens, toxicity, vector_links,
                         words)

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, block int"


def _texts(n=60):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdéfgh", k=draw.randint(1, 8))) for _ in range(300)]
    made = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 40, 300]))) for _ in range(n)]
    return [*made, None, "", " ", "\n\n a  b\tc \n", "It's ＦＵＬＬ 12² <|endoftext|> 日本 x\x1cy", made[4], made[4], "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, with columns whose names the operators use themselves."""
    rows = [(k, t, None, None if k % 9 == 0 else f"s{k % 4}", None, 7, 1) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_words():
    column = pa.array(["one Two", "", "two one, one", "é"])
    hashes, rows = words.word_hashes(column)
    assert rows.tolist() == [0, 0, 2, 2, 2, 3]
    assert hashes[0] == hashes[3] == hashes[4] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_a_new_word_keeps_the_fingerprint_in_a_large_vocabulary(spark):
    texts = [" ".join(f"w{k}x{j}" for j in range(50)) for k in range(30)]
    pairs = spark.createDataFrame([(2 * k + new, text + f" new{k}" * new) for k, text in enumerate(texts) for new in (0, 1)],
                                  "doc_id long, text string")
    others = spark.range(100, 120).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(0, 99999), x -> hex(id * 100000 + x)), ' ') AS text")
    got = {r["id"]: r["fingerprint"] for r in id_match.fingerprints(pairs.union(others)).where("id < 100").collect()}
    assert all(got[2 * k] == got[2 * k + 1] for k in range(30)) and len(set(got.values())) == 30


def test_fingerprints_and_edited_copies(docs, empty):
    rows = sorted(id_match.edit_likeness(docs).collect(), key=lambda r: -r["doc_id"])
    texts = [t or "" for t in _texts()][::-1]
    assert [r["n_chars"] for r in rows] == [len(t) for t in texts]
    for row, own, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    by_text = {}
    for row, text in zip(rows, texts, strict=True):
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
    assert id_match.edit_likeness(empty).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, tmp_path, bits):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokens.write_tokens(docs, path, str(tmp_path / "ids"), bits=bits)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(tokens.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), _texts(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc32(ids.tobytes()))
        assert bytes(row["ids"]) == ids.tobytes()
        start += len(ids)


def test_token_files_of_an_empty_table(spark, empty, tmp_path):
    tokens.write_tokens(empty, f"{FOLDER}/word_bpe_49k.json", str(tmp_path / "ids"))
    assert tokens.read_tokens(spark, str(tmp_path / "ids")).count() == 0


def test_byte_bpe_equals_tiktoken(docs, empty):
    with open(byte_bpe.rank_file(), "rb") as file:
        ranks = {t: k for k, t in enumerate(byte_bpe.read_ranks(file.read()))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row, text in zip(byte_bpe.round_trip(docs, byte_bpe.rank_file()).orderBy("doc_id").collect(), _texts(), strict=True):
        ids = np.array(reference.encode_ordinary(text or ""), dtype="<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_texts(empty, byte_bpe.rank_file()).count() == 0


def _components(ids, linked):
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_simhash_fingerprint_by_definition():
    for text in _texts():
        parts = (text or "").encode().lower().split()
        size = min(3, len(parts))
        hashes = [xxh64_intdigest(b" ".join(parts[k:k + size]), 42) for k in range(len(parts) - size + 1)] if parts else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text or "") == want


@pytest.mark.parametrize("group_rows", [4096, 3])
def test_simhash_classes(docs, empty, group_rows):
    rows = simhash.near_duplicates(docs, group_rows=group_rows).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == _components(list(prints), linked)
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_finds_every_group():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (20, 30, 2), dtype=np.uint64)
    fps = np.unique(centres[:, None] ^ flips[..., 0] ^ flips[..., 1])
    near = np.argwhere(np.bitwise_count(fps[:, None] ^ fps[None]) <= 3)
    found = simhash.trie_links(fps, np.zeros(1, np.int64), 3)
    everyone = range(len(fps))
    assert _components(everyone, near.tolist()) == _components(everyone, found.tolist())
    assert (np.bitwise_count(fps[found[:, 0]] ^ fps[found[:, 1]]) <= 3).all()


def test_vector_links(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    near = [(centres[k % 12] + draw.normal(size=8) * 0.12).tolist() for k in range(400)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, near[0], near[0]]
    rows = [(k, v, None if k % 50 == 7 else k % 2) for k, v in enumerate(near + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(vectors, shard_rows=90).collect()}
    usable = [(k, np.float32(v).astype(float), label) for k, v, label in rows if label is not None and (k < 400 or k >= 406)]
    linked = [(a, b) for a, x, p in usable for b, y, q in usable
              if a != b and p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    label = _components(range(len(rows)), linked)
    assert {k: r["component_id"] for k, r in got.items()} == label
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(a == k for a, _ in linked) for k in got}
    assert vector_links.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_mixing_keeps_to_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert len(rows) == len(_texts())
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert all(r["taken"] <= 3 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1e-3
    assert mixing.mix(empty).count() == 0


def test_page_text(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div>Our site of {}</div><div class=ad>Buy</div>{}<footer>End</footer></body></html>")
    bodies = [f"<div><h2>Title {k}</h2><p>Fish &amp; chips\n {k}<p>More<br>text {k}<script>x='</p>'</script></div>" for k in range(6)]
    rows = [(k, "http://a.example/x", page.format("ours", b)) for k, b in enumerate(bodies)]
    rows += [(6, None, None), (7, "nonsense", ""), (8, "http://b.example/", "<article><p>Kept</article><div class='comments'>No</div>")]
    got = {r["page_id"]: r["text"] for r in site_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Title {k}\nFish & chips {k}\nMore text {k}" for k in range(6)}, 6: "", 7: "", 8: "Kept"}


def _page_texts(spark, pages):
    rows = [(k, "http://a.example/x", page) for k, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r["text"] for r in site_text.extract(table).collect()}
    return [got[k] for k in range(len(rows))]


def test_copied_pages_and_shared_passages_keep_their_text(spark):
    words = [f"Story {k} tells of river {k * 7} and of the stones in it, at some length." for k in range(8)]
    shared = "<{0}><p>The same passage, quoted by several pages.</p></{0}>"
    copy = f"<div><h2>Copied</h2><section><p>{words[0]}</p></section><div><p>{words[1]}</p></div></div>"
    copies = [f"<body><div>Offer {k}</div>{copy}</body>" for k in range(5)]
    for text in _page_texts(spark, copies):
        assert text.split("\n")[1:] == ["Copied", words[0], words[1]]
    for outer in ("article", "div"):
        for wrapper in ("div", "section"):
            pages = [f"<body><div>Our site</div><{outer}><h1>T{k}</h1><p>{w}</p>{shared.format(wrapper) if k < 3 else ''}"
                     f"<h2>References</h2><p>Book {k}</p></{outer}></body>" for k, w in enumerate(words)]
            assert _page_texts(spark, pages) == [
                "\n".join([f"T{k}", w, *["The same passage, quoted by several pages."] * (k < 3), "References", f"Book {k}"])
                for k, w in enumerate(words)]


def test_template_of_hosts_with_many_pages(spark):
    page = "<body><x-top><div>Our banner</div></x-top><x-note>Our note</x-note>{}<div><p>Story {} of the river and its stones.</p></div></body>"
    numbers = [max(k - 390, 0) for k in range(400)]
    assert _page_texts(spark, [page.format("", k) for k in numbers]) == [f"Story {k} of the river and its stones." for k in numbers]
    pages = [page.format("<div>Section news</div>" * (k < 60), k) for k in range(1500)]
    assert _page_texts(spark, pages) == [f"Story {k} of the river and its stones." for k in range(1500)]


def test_names_are_hints_only():
    def text(page):
        site_text.digest(root := site_text.parse(page))
        return site_text.main_text(root)

    story = "<h1>Title</h1><p>A long story of the river and of all the stones in it.</p>"
    want = "Title\nA long story of the river and of all the stones in it."
    for names in ("content has-sidebar", "layout no-sidebar", "sidebar"):
        assert text(f'<div class="{names}">{story}</div><div class="cookie-banner">Cookies!</div>') == want
        assert text(f'<div class="{names}"><article>{story}</article></div><div class="menu-left">Home</div>') == want
    inside = ('<section id="related-work"><p>Others wrote too.</p></section><h2 id="notice">Notice</h2><p id="share">A share.</p>'
              '<div class="ad-slot">Buy</div><div class="related">More posts</div>')
    assert text(f"<article>{story}{inside}</article>") == f"{want}\nOthers wrote too.\nNotice\nA share."


def test_pages_without_names_lose_their_template_by_counts(spark):
    page = "<body><div><div>Home and shop</div><div>Write to us</div></div><div><p>{}</p></div><div>All rights ours</div></body>"
    stories = [f"Story {k} tells of river {k * 7} and of the stones in it." for k in range(12)]
    assert _page_texts(spark, [page.format(s) for s in stories]) == stories


@pytest.mark.parametrize("part", ["<a href=x ", "<!x", "<div>", "</x>", "<b>", '<a "x', "<p class='"])
def test_parsing_time_grows_in_step_with_length(part):
    seconds = []
    for n in (20_000, 160_000):
        start = time.process_time()
        site_text.digest(site_text.parse(part * n))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * seconds[0] + 0.5


def test_text_beside_articles(spark):
    story = "<p>A long story of the river and of all the stones in it.</p><p>It goes on for a while.</p>"
    text = "A long story of the river and of all the stones in it.\nIt goes on for a while."
    cards = "<article><a href='/b'>Other</a><p>Another post, in short.</p></article>" * 5
    pages = [f"<main>{story}</main>{cards}", f"<div>{story}</div>{cards}",
             f"<h1>Title</h1><p>The lead.</p><article>{story}</article><div>Offer</div>", f"<article>{story}</article>" * 2]
    main, div, lead, two = _page_texts(spark, pages)
    assert main == text and div.startswith(text)
    assert lead == f"Title\nThe lead.\n{text}" and two == f"{text}\n{text}"


@pytest.mark.parametrize(("model", "label"), [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_rows(spark, docs, empty, model, label):
    draw = random.Random(2)
    plain = [" ".join(draw.choices(["stone", "river", "light", "house", "green", "walk"], k=30)) for _ in range(300)]
    texts = [t + " vile vile vile" * (k % 3 == 0) + "!!! $$$ " * 9 * (k % 3 == 0) for k, t in enumerate(plain)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(0, 300)], f"doc_id long, {label} int")
    fitted = model.fit(table, labels, model.training_fold(model.F.col("id")))
    held = [r for r in model.with_scores(table, fitted).where(~model.training_fold(model.F.col("doc_id"))).collect()]
    assert held and np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in model.with_scores(docs, fitted).collect())
    untrained = model.fit(empty, labels, model.F.lit(True))
    assert model.with_scores(docs, untrained).count() == docs.count()


def test_pipeline_stages_keep_the_columns(spark, docs, empty, tmp_path):
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for table in (docs, empty):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, table, str(tmp_path))
            assert out.columns[:len(docs.columns)] == docs.columns
            assert number == len(corpus_pipeline.STAGES) - 1 or len(out.columns) == len(docs.columns)
            out.count()


def _plain_texts(n=400):
    """Made-up texts in ordinary punctuation; every other one is written like an advertisement."""
    draw = random.Random(1)
    plain, poor = "river stone light house morning letter".split(), "cheap click offer winner bonus pills".split()
    common = "the and of to in a is it for on with as by at from this".split()
    return [" ".join(" ".join(draw.choices(poor if k % 2 else plain, k=3) + draw.choices(common, k=12)).capitalize() + "." for _ in range(4))
            for k in range(n)]


def test_quality_knows_poor_text_by_its_words():
    texts = _plain_texts()
    voters = quality.train(texts[:300], np.arange(300) % 2)
    scores = voters.score(pa.array(texts[300:], pa.large_string()))
    assert np.mean((scores >= 0.5) == np.arange(100) % 2) > 0.95


def test_quality_scores_equal_a_vote_by_hand():
    texts = _plain_texts(90)
    voters = quality.train(texts[:60], np.arange(60) % 3 == 0)
    column = pa.array(texts[60:], pa.large_string())
    for score, vector in zip(voters.score(column), voters.vectors_of(column), strict=True):
        nearest = sorted(((float(vector @ v), label) for v, label in zip(voters.vectors, voters.labels, strict=True)), reverse=True)[:15]
        assert np.isclose(score, sum(c ** 8 * label for c, label in nearest) / sum(c ** 8 for c, _ in nearest), atol=1e-4)


STAGE = dict(corpus_pipeline.STAGES)
ROW = "doc_id long, text string, lang string, source string, n_chars long, text_digest string, copy int, toxicity int"


def _rows_after(spark, stage, rows, folder="", schema=ROW):
    out = STAGE[stage](spark, spark.createDataFrame([(*r, None, "a", 1, "own", 2, 3) for r in rows], schema).repartition(3), folder)
    assert out.columns == schema.replace(" ", ",").split(",")[::3] and {tuple(r)[2:] for r in out.collect()} <= {(None, "a", 1, "own", 2, 3)}
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=repr)


def test_near_duplicate_stage_keeps_one_document_of_each_text(spark):
    river, stone = ("the river runs past the old mill and on to the sea", "every stone in this wall was laid by hand long ago")
    rows = [(5, river), (5, stone), (5, stone), (7, river), (3, "a third text about nothing much at all"), (None, stone), (None, "only here, and without an id"),
            (9, None), (8, "")]
    assert _rows_after(spark, "near-duplicates", rows) == sorted(
        [(5, river), (5, stone), (3, rows[4][1]), (None, rows[6][1]), (8, "")], key=repr)


def test_mixing_stage_gives_each_row_its_own_copies(spark):
    # One source, whose target is its own size: every document is taken once.
    rows = [(5, "one two"), (5, "three four five"), (6, "one two"), (None, "six"), (7, None), (8, "seven"), (8, "seven")]
    assert _rows_after(spark, "mixing", rows) == sorted(rows, key=repr)


def test_filter_stages_drop_the_rejected_rows_alone(spark, tmp_path):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["stone", "river", "light", "house", "green", "walk"], k=30)) + " vile vile vile $$$ !!!" * (k % 3 == 0) * 3
             for k in range(240)]
    spark.createDataFrame([(k, int(k % 3 != 0), int(k % 3 == 0)) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for stage in ("toxicity", "quality"):
        kept = _rows_after(spark, stage, [*enumerate(texts), (1, texts[1])], str(tmp_path))
        assert kept == sorted([(k, t) for k, t in [*enumerate(texts), (1, texts[1])] if k % 3], key=repr)
